"""Exact top-k inner-product search using score-at-a-time evaluation over an impact-ordered index.

Vectors are hash-partitioned into shards of bounded size. Each shard's index has one posting segment per dimension and
signed, quantized impact. Each query block scans the segments in descending order of impact magnitude. A vector's
unscanned residual can add at most its norm times the query norm to the score, which allows candidates to be pruned.
Once few remain, the query terminates early and rescores them exactly. Spark then merges the per-shard top-k results.

See Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts" (2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm import ragged
from closebell.workspace import materialize_and_count, materialize_as_table

_SHARD_SCHEMA = (
    "shard int, ids array<long>, components array<long>, "
    "impacts array<long>, dimensions array<long>, sizes array<long>, postings array<int>"
)

# Up to this squared norm, the inner product of any two vectors fits in a long.
_MAX_SQUARED_LENGTH = 9.2e18

_QUERY_BATCH_SIZE = 128

# Skip pruning while the residuals exceed this fraction of the shard's total squared norm.
_PRUNING_FALLBACK_THRESHOLD = 0.25

# Rescoring this fraction of a shard costs about as much as scanning one more impact tier.
_RESCORE_THRESHOLD = 1 / 16

# Safety margin on the score bounds, well above the rounding error of floating-point sums.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ImpactIndex:
    """An index with one row per shard, holding its vectors and its posting segments in descending impact order."""

    shards: DataFrame
    n_shards: int


def quantize_vector(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Values that are non-finite or overflow a long become null."""
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    return F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )


def build_index(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "vector",
    n_impacts: int = 8,
    shard_cells: int = 1 << 19,
) -> ImpactIndex:
    """Index all valid integer vectors and materialize the index in the shared directory.

    Rows are dropped if the key, the vector or any component is null, or if their scores could overflow a long.
    Shorter vectors are zero-padded.

    Args:
        n_impacts: Number of magnitude levels used to quantize a shard's components.
        shard_cells: Approximate number of vector components per shard.
    """
    vectors = _filter_valid_vectors(df, key, vector)
    n_vectors, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_shards = max(1, math.ceil(n_vectors * (n_dims or 1) / shard_cells))

    def index_shard(shard_rows: pa.Table) -> pa.Table:
        return _index_shard(shard_rows, n_impacts)

    shards = (
        vectors.withColumn("shard", _hash_partition_id(n_shards))
        .groupBy("shard")
        .applyInArrow(index_shard, _SHARD_SCHEMA)
    )
    return ImpactIndex(materialize_as_table(shards), n_shards)


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    block_rows: int = 1024,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by ascending ``vec_id``. Invalid queries (see `build_index`) produce no rows. Duplicate indexed
    rows are ranked separately, and queries with the same key share one ranking.

    Args:
        exclude_self: Exclude rows with the same key as the query.
        block_rows: Approximate number of queries searched against a shard at a time.
    """
    queries, n_queries = materialize_and_count(
        _filter_valid_vectors(queries, key, vector).distinct()
    )
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    n_tasks = min(
        2 * index.n_shards * n_blocks,
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    query_blocks = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(index.n_shards)
    )
    shards = index.shards.withColumn("block", _explode_partition_ids(n_blocks))
    shards, query_blocks = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (shards, query_blocks)
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k, exclude_self)

    shard_top_k = shards.cogroup(query_blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(F.isnotnull("id") & (squared_norm <= _MAX_SQUARED_LENGTH))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id", "vector"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray, min_dims: int = 0) -> np.ndarray:
    components, offsets = ragged.from_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_dims)), np.int64)
    matrix[ragged.parent_indices(lengths), ragged.concat_ranges(0, lengths)] = (
        components
    )
    return matrix


def _index_shard(shard_rows: pa.Table, n_impacts: int) -> pa.Table:
    shard_rows = shard_rows.sort_by("id")
    vectors = _to_matrix(shard_rows["vector"])
    step = max(1, math.ceil(np.abs(vectors).max(initial=0) / n_impacts))
    quantized = np.rint(vectors / step).astype(np.int64) * step
    dimensions, rows = np.nonzero(quantized.T)
    impacts = quantized[rows, dimensions]
    order = np.lexsort((impacts, -np.abs(impacts)))
    impacts = impacts[order]
    dimensions = dimensions[order]
    rows = rows[order]
    segment_starts = np.flatnonzero(
        ragged.run_starts(impacts) | ragged.run_starts(dimensions)
    )
    arrays = {
        "ids": shard_rows["id"].to_numpy(),
        "components": vectors.ravel(),
        "impacts": impacts[segment_starts],
        "dimensions": dimensions[segment_starts],
        "sizes": np.diff(segment_starts, append=len(rows)),
        "postings": rows.astype(np.int32),
    }
    columns = {
        name: ragged.to_lists(values, np.array([0, len(values)]))
        for name, values in arrays.items()
    }
    return pa.table({"shard": shard_rows["shard"][:1], **columns})


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(shard) and len(block) and k > 0:
        index = _Shard(shard)
        n_dims = index.vectors.shape[1]
        query_ids = block["id"].to_numpy()
        queries = _to_matrix(block["vector"], n_dims)[:, :n_dims]
        for batch in np.array_split(
            np.arange(len(block)), math.ceil(len(block) / _QUERY_BATCH_SIZE)
        ):
            excluded = (query_ids[batch, None] == index.ids) & exclude_self
            for i, candidates in index.possible_members(queries[batch], excluded, k):
                scores = index.vectors[candidates] @ queries[batch[i]]
                top_k = np.argsort(-scores, kind="stable")[:k]
                results.append(
                    [
                        np.full(len(top_k), query_ids[batch[i]]),
                        index.ids[candidates[top_k]],
                        scores[top_k],
                    ]
                )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


class _Shard:
    """An in-memory shard with its vectors sorted by id.

    Queries are batched, so segments with the same impact magnitude are grouped into a *tier*: a matrix over the
    vectors in their postings, which updates the accumulators for the whole batch in one matrix multiplication.
    """

    def __init__(self, shard: pa.Table):
        ids, components, impacts, dimensions, sizes, postings = (
            shard[name][0].values.to_numpy()
            for name in (
                "ids",
                "components",
                "impacts",
                "dimensions",
                "sizes",
                "postings",
            )
        )
        self.ids = ids
        self.vectors = components.reshape(len(ids), len(components) // len(ids))
        impacts = np.repeat(impacts, sizes)
        dimensions = np.repeat(dimensions, sizes)
        residuals = self.vectors.astype(np.float64)
        self.lengths = np.linalg.norm(residuals, axis=1)
        self.tiers = []
        for tier in np.split(
            np.arange(len(postings)), np.flatnonzero(np.diff(np.abs(impacts))) + 1
        ):
            tier_rows, columns = np.unique(postings[tier], return_inverse=True)
            matrix = np.zeros((residuals.shape[1], len(tier_rows)))
            matrix[dimensions[tier], columns] = impacts[tier]
            residuals[tier_rows] -= matrix.T
            self.tiers.append((tier_rows, matrix, np.linalg.norm(residuals, axis=1)))

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and sorted candidate rows, guaranteed to include its top ``k`` and any ties."""
        active = np.arange(len(queries))
        weights = queries.astype(np.float64)
        accumulators = np.where(excluded.T, -np.inf, 0.0).copy()
        for n_remaining, (tier_rows, matrix, residual_norms) in zip(
            reversed(range(len(self.tiers))), self.tiers
        ):
            accumulators[tier_rows] += matrix.T @ weights[active].T
            if (
                n_remaining
                and residual_norms @ residual_norms
                > _PRUNING_FALLBACK_THRESHOLD * (self.lengths @ self.lengths)
            ):
                continue
            error_bounds = np.outer(
                np.linalg.norm(weights[active], axis=1),
                residual_norms + _ROUNDING_TOLERANCE * self.lengths,
            )
            partial_scores = accumulators.T.copy()
            is_candidate = (
                partial_scores + error_bounds
                >= self._bar(queries[active], partial_scores, k)
            ) & ~excluded[active]
            is_done = (
                is_candidate.sum(axis=1) <= max(k, _RESCORE_THRESHOLD * len(self.ids))
            ) | (n_remaining == 0)
            yield from zip(active[is_done], map(np.flatnonzero, is_candidate[is_done]))
            if is_done.all():
                return
            active = active[~is_done]
            accumulators = accumulators.compress(~is_done, axis=1)

    def _bar(
        self, queries: np.ndarray, partial_scores: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's k-th best score: the minimum exact score of its current top ``k``."""
        if k >= len(self.ids):
            return np.full((len(queries), 1), -np.inf)
        top_k = np.argpartition(partial_scores, -k, axis=1)[:, -k:]
        scores = np.einsum("qkd,qd->qk", self.vectors[top_k], queries)
        is_eligible = np.isfinite(np.take_along_axis(partial_scores, top_k, axis=1))
        return np.where(is_eligible, scores, -np.inf).min(axis=1, keepdims=True)
