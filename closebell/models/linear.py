"""Column expressions for linear models with few features, whose training reduces to a few sum aggregations."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(features: Sequence[Column], weights: Sequence[Column | float]) -> Column:
    """Return the per-row dot product of ``features`` and ``weights``."""
    return reduce(
        operator.add,
        (feature * weight for feature, weight in zip(features, weights, strict=True)),
    )


def sum_outer_products(rows: Sequence[Column], columns: Sequence[Column]) -> Column:
    """Aggregate into a nested-array matrix whose entry (i, j) is the sum of ``rows[i] * columns[j]``."""
    return F.array(
        *(F.array(*(F.sum(row * column) for column in columns)) for row in rows)
    )
