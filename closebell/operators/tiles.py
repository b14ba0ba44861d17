"""Tiled pairwise comparison within groups, without materializing every pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from closebell.operators.joins import with_group_aggregates


def group_into_tiles(
    df: DataFrame, keys: Sequence[str], id_col: str, block_size: int
) -> GroupedData:
    """Group rows into tiles of bounded size, so each pair of rows in a group is compared in exactly one tile.

    Each group is split into blocks, and each pair of blocks forms a tile. A small group is a single tile; a large
    one becomes many that run in parallel. See `group_by_block_pair` for the tile layout.
    """
    block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return group_by_block_pair(
        with_blocks(df, keys, id_col, block_size).withColumn("partner", block_ids), keys
    )


def with_blocks(
    df: DataFrame, keys: Sequence[str], id_col: str, block_size: int
) -> DataFrame:
    """Hash each group into ``n_blocks`` blocks of about ``block_size`` rows, and add the 0-based ``block`` index."""
    with_counts = with_group_aggregates(
        df, keys, id_col, n_blocks=F.ceil(F.count("*") / block_size)
    )
    return with_counts.withColumn("block", F.pmod(F.hash(id_col), F.col("n_blocks")))


def group_by_block_pair(df: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group rows into tiles by ``keys`` and the unordered pair of their ``block`` and ``partner`` block.

    Adds ``on_left`` and ``on_right``, both true when a block is paired with itself. The function applied to a tile
    should compare its left and right rows with a matrix product and emit only the qualifying pairs.
    """
    block, partner = F.col("block"), F.col("partner")
    tile_keys = {
        "left_block": F.least(block, partner),
        "right_block": F.greatest(block, partner),
    }
    side_flags = {"on_left": block <= partner, "on_right": block >= partner}
    return df.withColumns({**tile_keys, **side_flags}).groupBy(*keys, *tile_keys)
