"""Matrix kernels that run inside Spark tasks on a bounded number of return series at a time.

A series is a row with a ``ticker`` and two lists of equal length, ``days`` and ``values``.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Serialize this module into task closures, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_MATRIX = 1024

# A one-pass variance below this fraction of its sum of squares suffers from catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5


def densify(
    series: pa.Table | pa.RecordBatch, absent: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a dense series-by-day matrix, with missing values set to ``absent``."""
    days, columns = np.unique(
        np.asarray(pc.list_flatten(series["days"])), return_inverse=True
    )
    rows = np.repeat(
        np.arange(len(series)), np.asarray(pc.list_value_length(series["days"]))
    )
    matrix = np.full((len(series), len(days)), absent)
    matrix[rows, columns] = np.asarray(pc.list_flatten(series["values"]))
    return days, matrix


def iter_dense_matrices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split batches of series into chunks of bounded size and `densify` each."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATRIX):
            chunk = batch.slice(start, _ROWS_PER_MATRIX)
            yield chunk, *densify(chunk)


def find_top_peers_in_tile(tile: pa.Table, top_k: int, min_days: int) -> pa.Table:
    """Return each series' ``top_k`` most correlated peers among the pairs compared in a tile."""
    tile = tile.sort_by("ticker")
    _, returns = densify(tile, absent=np.nan)
    left_idx, right_idx = _get_side_indices(tile)
    correlation, n_days = _correlate(returns[left_idx], returns[right_idx], min_days)
    views = [(left_idx, right_idx, correlation, n_days)]
    if left_idx is right_idx:
        lower = np.tril_indices(len(left_idx))
        correlation[lower] = correlation.T[lower]
        np.fill_diagonal(correlation, np.nan)
    else:
        views.append((right_idx, left_idx, correlation.T, n_days.T))

    results = []
    for ticker_idx, peer_idx, scores, counts in views:
        rounded_scores = np.round(scores, 8)
        # The sort is stable and puts NaN last, so ties are broken by ticker.
        top_idx = np.argsort(-rounded_scores, axis=1, kind="stable")[:, :top_k]
        row, rank = np.nonzero(
            ~np.isnan(np.take_along_axis(rounded_scores, top_idx, axis=1))
        )
        idx = row, top_idx[row, rank]
        pair = {
            "ticker": tile["ticker"].take(ticker_idx[idx[0]]),
            "peer": tile["ticker"].take(peer_idx[idx[1]]),
        }
        results.append(
            pa.table(
                {
                    **pair,
                    "n_days": counts[idx],
                    "correlation": scores[idx],
                    "level": rounded_scores[idx],
                }
            )
        )
    return pa.concat_tables(results)


def compute_lsh_signatures(
    batches: Iterable[pa.RecordBatch], sketch_bits: int, bands: int, band_bits: int
) -> Iterator[pa.RecordBatch]:
    """Hash each series with random hyperplanes into a bit-packed ``sketch`` and one bucket ID per band.

    Each day seeds its own hyperplane coordinates, so all tasks agree without sharing a calendar.
    """
    n_planes = sketch_bits + bands * band_bits
    coordinates = {}
    for chunk, days, matrix in iter_dense_matrices(batches):
        for day in set(days.tolist()) - coordinates.keys():
            coordinates[day] = np.random.default_rng(day % 2**32).standard_normal(
                n_planes, dtype=np.float32
            )
        sign_bits = matrix @ np.array([coordinates[day] for day in days.tolist()]) > 0
        sketches = [
            row.tobytes() for row in np.packbits(sign_bits[:, :sketch_bits], axis=1)
        ]
        buckets = sign_bits[:, sketch_bits:].reshape(len(chunk), bands, band_bits) @ (
            1 << np.arange(band_bits)
        )
        yield pa.record_batch(
            {"ticker": chunk["ticker"], "sketch": sketches, "buckets": list(buckets)}
        )


def find_leaders_in_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """For each ticker whose sketch matches a smaller ticker's in the tile, return the smallest match as ``leader``."""
    tile = tile.sort_by("ticker")
    matches_smaller = np.tril(_match_sketches(tile, max_distance))
    matched_idx = np.flatnonzero(matches_smaller.any(axis=1))
    leader_idx = matches_smaller[matched_idx].argmax(axis=1)
    return pa.table(
        {
            "ticker": tile["ticker"].take(matched_idx),
            "leader": tile["ticker"].take(leader_idx),
        }
    )


def find_candidate_blocks_in_tile(tile: pa.Table, max_distance: int) -> pa.Table:
    """Pair each ticker's own ``block`` (its ``home`` column) with every ``partner`` block that has a matching sketch."""
    tile = tile.sort_by("home")
    block_ids, offsets = np.unique(tile["home"], return_index=True)
    row, partner = np.nonzero(
        np.logical_or.reduceat(_match_sketches(tile, max_distance), offsets, axis=1)
    )
    return pa.table(
        {
            "ticker": tile["ticker"].take(row),
            "block": tile["home"].take(row),
            "partner": block_ids[partner],
        }
    )


def find_similar_pairs_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the pairs in a tile whose dot product is at least ``threshold``, with the smaller ticker first."""
    tile = tile.sort_by("ticker")
    _, series = densify(tile)
    left_idx, right_idx = _get_side_indices(tile)
    similarity = series[left_idx] @ series[right_idx].T
    is_similar = np.round(similarity, 8) >= threshold
    idx = np.nonzero(np.triu(is_similar, 1) if left_idx is right_idx else is_similar)
    ticker_a, ticker_b = (
        tile["ticker"].take(rows)
        for rows in np.sort([left_idx[idx[0]], right_idx[idx[1]]], axis=0)
    )
    return pa.table(
        {"ticker_a": ticker_a, "ticker_b": ticker_b, "similarity": similarity[idx]}
    )


def compute_scatter_products(
    batches: Iterable[pa.RecordBatch], calendar: np.ndarray, directions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute ``X.T @ X @ directions`` for one partition's series matrix X, emitting one row per direction."""
    total = np.zeros_like(directions)
    for _, days, matrix in iter_dense_matrices(batches):
        day_idx = np.searchsorted(calendar, days)
        total[day_idx] += matrix.T @ (matrix @ directions[day_idx])
    yield pa.record_batch(
        {"direction": np.arange(total.shape[1]), "product": list(total.T.copy())}
    )


def project_series(
    batches: Iterable[pa.RecordBatch], calendar: np.ndarray, factor: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute each series' dot product with ``factor``, a vector aligned to ``calendar``."""
    for chunk, days, matrix in iter_dense_matrices(batches):
        yield pa.record_batch(
            {
                "ticker": chunk["ticker"],
                "loading": matrix @ factor[np.searchsorted(calendar, days)],
            }
        )


def _get_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, as the same array object if they are equal."""
    left_idx = np.flatnonzero(tile["on_left"])
    right_idx = np.flatnonzero(tile["on_right"])
    return (
        (left_idx, left_idx)
        if np.array_equal(left_idx, right_idx)
        else (left_idx, right_idx)
    )


def _match_sketches(tile: pa.Table, max_distance: int) -> np.ndarray:
    """Return a symmetric mask of the left-right pairs whose sketches are within Hamming distance ``max_distance``."""
    words = (
        np.frombuffer(b"".join(tile["sketch"].to_pylist()), dtype=np.uint64)
        .reshape(len(tile), -1)
        .T
    )
    left_idx, right_idx = _get_side_indices(tile)
    distance = np.zeros((len(left_idx), len(right_idx)), dtype=np.int16)
    for word in words:
        distance += np.bitwise_count(word[left_idx, None] ^ word[right_idx])
    matches = np.zeros((len(tile), len(tile)), dtype=bool)
    row, column = np.nonzero(distance <= max_distance)
    matches[left_idx[row], right_idx[column]] = matches[
        right_idx[column], left_idx[row]
    ] = True
    np.fill_diagonal(matches, False)
    return matches


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Pearson correlations of rows over their common days (NaN if undefined) and the day counts."""
    has_left = (~np.isnan(left)).astype(float)
    has_right = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    n_days = has_left @ has_right.T
    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ has_right.T, has_left @ y.T
        sum_sq_x = (x * x) @ has_right.T
        sum_sq_y = has_left @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)

    defined = (n_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    correlation[~defined] = np.nan
    imprecise = defined & (
        (sq_dev_x < _CANCELLATION_THRESHOLD * sum_sq_x)
        | (sq_dev_y < _CANCELLATION_THRESHOLD * sum_sq_y)
    )
    for row in np.flatnonzero(imprecise.any(axis=1)):
        correlation[row, imprecise[row]] = _correlate_centred(
            left[row], right[imprecise[row]]
        )
    return np.clip(correlation, -1, 1), n_days.astype(np.int64)


def _correlate_centred(series: np.ndarray, peers: np.ndarray) -> np.ndarray:
    """Correlate one series with its peers, centring each pair on its common days to avoid catastrophic cancellation."""
    pairs = np.stack(np.broadcast_arrays(series, peers))
    pairs[:, np.isnan(pairs).any(axis=0)] = np.nan
    both_vary = (np.nanmax(pairs, axis=2) > np.nanmin(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    norm_products = np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)
    return np.divide(
        (x * y).sum(axis=1),
        norm_products,
        out=np.full(len(peers), np.nan),
        where=both_vary,
    )
