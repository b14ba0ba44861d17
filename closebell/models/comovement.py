"""Find co-moving assets. Pairs are compared in matrix tiles, and only qualifying pairs are emitted as rows."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from closebell.market.registry import with_company_fields
from closebell.models import kernels
from closebell.models.series import MIN_RETURNS, build_return_series, build_unit_series
from closebell.operators.tiles import group_by_block_pair, group_into_tiles, with_blocks
from closebell.workspace import materialize, materialize_with_metrics

_SKETCH_BITS = 512
_MIN_BAND_BITS = 3


def find_correlated_peers(
    returns: DataFrame,
    registry: DataFrame,
    top_k: int = 3,
    min_days: int = MIN_RETURNS,
    block_size: int = 512,
) -> DataFrame:
    """Return each asset's ``top_k`` most correlated industry peers over their common dates. The result is exact.

    Each tile emits a local top-k per ticker, and these are merged into the global top-k. This distributes an
    industry of any size over tasks that hold ``2 * block_size`` series each.
    """
    series = with_company_fields(
        build_return_series(returns, min_days), registry, "industry"
    ).filter(F.col("industry").isNotNull())
    candidates = group_into_tiles(
        materialize(series), ["industry"], "ticker", block_size
    ).applyInArrow(
        lambda tile: kernels.find_top_peers_in_tile(tile, top_k, min_days),
        "ticker string, peer string, n_days long, correlation double, level double",
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("level"), "peer")
    ranked = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top_k
    )
    return ranked.select(
        "ticker", F.col("place").cast("long"), "peer", "n_days", "correlation"
    )


@dataclass(frozen=True)
class HashingPlan:
    """Parameters for locality-sensitive hashing (LSH) with random hyperplanes (Charikar, 2002).

    Attributes:
        bands: Number of independent hash bands used to bucket the series.
        band_bits: Hyperplanes per band. Grows with the number of series to keep bucket sizes stable.
        max_distance: Maximum Hamming distance between the sketches of a candidate pair.
    """

    bands: int
    band_bits: int
    max_distance: int

    @classmethod
    def design(
        cls, n_series: int, threshold: float, miss_rate: float, bucket_size: int
    ) -> "HashingPlan":
        """Return the cheapest plan that misses about ``miss_rate`` of the pairs at the threshold, and fewer above it."""
        bit_mismatch_prob = math.acos(threshold) / math.pi
        band_bits = max(
            _MIN_BAND_BITS, math.ceil(math.log2(max(n_series, 1) / bucket_size))
        )
        collision_prob = (1 - bit_mismatch_prob) ** band_bits
        bands = (
            1
            if collision_prob == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        )
        distance_stddev = math.sqrt(
            _SKETCH_BITS * bit_mismatch_prob * (1 - bit_mismatch_prob)
        )
        return cls(
            bands,
            band_bits,
            math.ceil(_SKETCH_BITS * bit_mismatch_prob + 4 * distance_stddev),
        )


def find_comoving_pairs(
    returns: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.01,
    bucket_size: int = 512,
) -> DataFrame:
    """Find asset pairs across the market whose `build_unit_series` have a cosine similarity of at least ``threshold``.

    Similarities are exact, so there are no false positives. Only LSH candidates are compared, giving a false
    negative rate of about ``miss_rate`` at the threshold.
    """
    series, metrics = materialize_with_metrics(
        build_unit_series(returns), n_series=F.count("*")
    )
    plan = HashingPlan.design(metrics["n_series"], threshold, miss_rate, bucket_size)
    candidates = _find_candidate_blocks(series, plan, 2 * bucket_size).join(
        series, "ticker"
    )
    return group_by_block_pair(candidates).applyInArrow(
        lambda tile: kernels.find_similar_pairs_in_tile(tile, threshold),
        "ticker_a string, ticker_b string, similarity double",
    )


def _find_candidate_blocks(
    series: DataFrame, plan: HashingPlan, block_size: int
) -> DataFrame:
    """Return each ``ticker`` and its ``block``, once per ``partner`` block that contains a candidate match.

    Bucketing shuffles only 64-byte sketches. A first pass over a subset of the bands assigns each ticker a leader,
    the smallest ticker with a similar sketch, and tickers are blocked by leader. Near-duplicates therefore land in
    a few blocks, and a full series is shuffled once per partner block instead of once per pair.
    """
    bands = plan.bands
    band_bits = plan.band_bits
    max_distance = plan.max_distance
    signatures = materialize(
        series.mapInArrow(
            lambda batches: kernels.compute_lsh_signatures(
                batches, _SKETCH_BITS, bands, band_bits
            ),
            "ticker string, sketch binary, buckets array<long>",
        )
    )

    def group_into_bucket_tiles(df: DataFrame, n_bands: int) -> GroupedData:
        members = df.select(
            "*", F.posexplode(F.slice("buckets", 1, n_bands)).alias("band", "bucket")
        )
        return group_into_tiles(
            members.drop("buckets"), ["band", "bucket"], "ticker", block_size
        )

    leader_candidates = group_into_bucket_tiles(
        signatures, math.ceil(bands / 3)
    ).applyInArrow(
        lambda tile: kernels.find_leaders_in_tile(tile, max_distance),
        "ticker string, leader string",
    )
    leaders = leader_candidates.groupBy("ticker").agg(F.min("leader").alias("leader"))
    clustered = materialize(
        signatures.join(leaders, "ticker", "left").withColumn(
            "leader", F.coalesce("leader", "ticker")
        )
    )
    blocked = with_blocks(clustered, ["leader"], "ticker", block_size).withColumn(
        "home", F.xxhash64("leader", "block")
    )
    candidates = group_into_bucket_tiles(
        blocked.select(*signatures.columns, "home"), bands
    ).applyInArrow(
        lambda tile: kernels.find_candidate_blocks_in_tile(tile, max_distance),
        "ticker string, block long, partner long",
    )
    return candidates.distinct()
