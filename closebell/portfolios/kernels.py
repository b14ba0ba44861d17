"""NumPy kernels that compute per-task partial aggregates for portfolios, a bounded number of series at a time.

A series is a row with two equal-length arrays, ``days`` and ``values``. ``calendar`` is the sorted union of all days.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from closebell.models.kernels import densify, iter_dense_matrices

# Pickle this module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gains are summed in fixed point, as integer multiples of these units, so summation order cannot affect the result.
COARSE_UNIT, FINE_UNIT = 2.0**-20, 2.0**-50

_SIMULATION_CHUNK_SIZE = 16


def simulate_scenario_gains(
    batches: Iterable[pa.RecordBatch],
    calendar: np.ndarray,
    horizon: int,
    n_scenarios: int,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    """Sum simulated gains per sector and scenario. The input series of daily factors must be sorted by ``sector``.

    Every task samples the same days from the seed, which preserves the correlation between assets.
    """
    draws = np.random.default_rng(seed).integers(
        len(calendar), size=(horizon, n_scenarios)
    )
    for sector, chunks in groupby(_chunk_by_sector(batches), key=itemgetter(0)):
        n_assets, coarse, fine = np.zeros((3, n_scenarios), np.int64)
        for _, chunk in chunks:
            gains = _compound_factors(chunk, calendar, draws) - 1
            coarse_units = np.rint(gains / COARSE_UNIT)
            n_assets += len(chunk)
            coarse += coarse_units.astype(np.int64).sum(axis=1)
            fine += (
                np.rint((gains - coarse_units * COARSE_UNIT) / FINE_UNIT)
                .astype(np.int64)
                .sum(axis=1)
            )
        keys = {
            "sector": pa.repeat(pa.scalar(sector, pa.string()), n_scenarios),
            "scenario": np.arange(n_scenarios),
        }
        yield pa.record_batch(
            {**keys, "n_assets": n_assets, "coarse": coarse, "fine": fine}
        )


def compute_risk_sums(
    batches: Iterable[pa.RecordBatch],
    calendar: np.ndarray,
    dual_vars: np.ndarray,
    shrinkage: float,
) -> Iterator[pa.RecordBatch]:
    """Yield indexed rows of partial sums over the unit series that have a positive weight at ``dual_vars``.

    Row 0 holds the total raw weight and the sum of squared risk exposures, row 1 the exposure-weighted sum of the
    series, and the remaining rows their scatter matrix.
    """
    totals = np.zeros(2)
    weighted_sum = np.zeros(len(calendar))
    scatter = np.zeros((len(calendar),) * 2)
    for chunk, days, matrix in iter_dense_matrices(batches):
        day_indices = np.searchsorted(calendar, days)
        volatility = np.asarray(chunk["volatility"])
        exposures = _compute_risk_exposures(
            matrix @ dual_vars[day_indices], volatility, shrinkage
        )
        active_series = matrix[exposures > 0]
        totals += np.sum(exposures / volatility), exposures @ exposures
        weighted_sum[day_indices] += exposures @ matrix
        scatter[np.ix_(day_indices, day_indices)] += active_series.T @ active_series
    rows = [totals, weighted_sum, *scatter]
    yield pa.record_batch({"row": np.arange(len(rows)), "sums": rows})


def compute_raw_weights(
    batches: Iterable[pa.RecordBatch],
    calendar: np.ndarray,
    dual_vars: np.ndarray,
    shrinkage: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each ticker's unnormalized weight as ``stake``. `compute_risk_sums` totals the same weights."""
    for chunk, days, matrix in iter_dense_matrices(batches):
        volatility = np.asarray(chunk["volatility"])
        exposures = _compute_risk_exposures(
            matrix @ dual_vars[np.searchsorted(calendar, days)], volatility, shrinkage
        )
        yield pa.record_batch(
            {
                "ticker": chunk["ticker"],
                "volatility": volatility,
                "stake": exposures / volatility,
            }
        )


def _compute_risk_exposures(
    comovement: np.ndarray, volatility: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return each asset's optimal raw weight times its volatility. Comovement with the portfolio reduces it."""
    return np.maximum(1 / volatility - comovement, 0) / shrinkage


def _chunk_by_sector(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str | None, pa.RecordBatch]]:
    for batch in batches:
        end = 0
        for sector, group in groupby(batch["sector"].to_pylist()):
            start, end = end, end + len(list(group))
            for offset in range(start, end, _SIMULATION_CHUNK_SIZE):
                yield sector, batch[offset : min(offset + _SIMULATION_CHUNK_SIZE, end)]


def _compound_factors(
    series: pa.RecordBatch, calendar: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Compound the factors of the sampled days into a scenarios-by-series matrix, using 1 for missing days."""
    days, matrix = densify(series, absent=1.0)
    factors = np.ones((len(calendar), len(series)))
    factors[np.searchsorted(calendar, days)] = matrix.T
    growth = np.ones((draws.shape[1], len(series)))
    for day_indices in draws:
        growth *= factors.take(day_indices, axis=0)
    return growth
