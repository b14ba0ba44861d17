"""Helpers that prevent Spark from evaluating an expensive expression more than once."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that it is evaluated once. Use with ``withColumn``.

    Catalyst inlines a regular column's expression into every downstream filter on it, but not a generator's output.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), body)[0]
