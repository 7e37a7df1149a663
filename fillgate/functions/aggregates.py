"""Aggregates that skip missing values and have a defined result on empty input.

Medians and quantiles are implemented separately in `fillgate.operators.quantiles`, because Spark's
exact versions collect an entire group in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgate.functions.values import ColumnOrName, column, nan_to_null


def row_count() -> Column:
    """Count rows, including duplicates."""
    return F.count("*")


def mean(col: ColumnOrName) -> Column:
    """Return the unweighted mean, or null if there are no values or both +inf and -inf occur."""
    return nan_to_null(F.avg(_to_double(col)))


def total(col: ColumnOrName) -> Column:
    """Return the sum as a double: 0 if there are no values, null if both +inf and -inf occur."""
    return nan_to_null(F.coalesce(F.sum(_to_double(col)), F.lit(0.0)))


def any_match(condition: Column) -> Column:
    """Return whether any row satisfies `condition`; false for empty input."""
    return F.count_if(condition) > 0


def _to_double(col: ColumnOrName) -> Column:
    return nan_to_null(column(col).cast("double"))
