"""Column expressions for missing-value handling and arithmetic.

Throughout the library a value is *missing* if it is null or NaN, and missing results are null.
Infinities are not considered missing and pass through unchanged.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

ColumnOrName = Column | str


def column(name: ColumnOrName) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    if isinstance(name, Column):
        return name
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a floating-point column."""
    return F.nanvl(column(value), F.lit(None))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def is_finite_positive(value: ColumnOrName) -> Column:
    """Check that a number is finite and positive, in a form that supports predicate pushdown."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    value = column(value)
    return F.when(is_finite(value), value)


def divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without raising: nonzero / 0 returns signed infinity, and undefined results are null.

    The distinction matters for validation, where an infinite ratio passes and a missing one fails.
    """
    dividend = column(numerator).cast("double")
    divisor = column(denominator)
    return nan_to_null(
        F.when(divisor == 0, dividend * math.inf).otherwise(
            F.try_divide(dividend, divisor)
        )
    )


def cap(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """Clip a value to the upper bound `limit`. Unlike `least`, this preserves nulls."""
    value, limit = nan_to_null(value), column(limit)
    return F.when(value > limit, limit).otherwise(value)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return reduce(
        operator.add, (is_true(cond).cast("int") for cond in conditions), F.lit(0)
    )


def all_present(names: Iterable[str]) -> Column:
    """Check whether all the named key columns are non-null."""
    return all_of(column(name).isNotNull() for name in names)


def any_negative(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is negative, ignoring missing values."""
    return is_true(any_of(column(name) < 0 for name in names))


def is_missing(df: DataFrame, name: str) -> Column:
    """Check whether the value in the named column of `df` is null or NaN."""
    return (nan_to_null(name) if _can_hold_nan(df, name) else column(name)).isNull()


def any_missing(df: DataFrame, names: Sequence[str] | None = None) -> Column:
    """Check whether a row has a missing value in the named columns (default: all columns)."""
    return any_of(
        is_missing(df, name) for name in (df.columns if names is None else names)
    )


def missing_as_null(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the named columns (default: all columns)."""
    names = df.columns if names is None else names
    replacements = {
        name: nan_to_null(name) for name in names if _can_hold_nan(df, name)
    }
    return df.withColumns(replacements) if replacements else df


def _can_hold_nan(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, DoubleType | FloatType)
