"""Returns and rolling statistics over an ordered window. Window lengths are in rows, not days."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from fillgate.functions.values import ColumnOrName, column, divide, finite, nan_to_null


def cumulative_frame(window: WindowSpec, include_current: bool = True) -> WindowSpec:
    """Return a window frame of all preceding rows and, optionally, the current row."""
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def trailing_frame(window: WindowSpec, length: int) -> WindowSpec:
    """Return a window frame of the last `length` rows, including the current row."""
    if length < 1:
        raise ValueError(f"A window needs at least one row, not {length}.")
    return window.rowsBetween(1 - length, 0)


def change(value: ColumnOrName, window: WindowSpec, periods: int = 1) -> Column:
    """Compute the fractional change from the value `periods` rows earlier."""
    value = column(value)
    return divide(value, F.lag(value, periods).over(window)) - 1


def moving_mean(value: ColumnOrName, window: WindowSpec, length: int) -> Column:
    """Compute the rolling mean; null unless the frame contains `length` finite values."""
    return _over_full_frame(F.sum, value, window, length) / length


def moving_std(value: ColumnOrName, window: WindowSpec, length: int) -> Column:
    """Compute the rolling sample standard deviation, with the null semantics of `moving_mean`."""
    return _over_full_frame(F.stddev_samp, value, window, length)


def _over_full_frame(
    agg_func: Callable[[Column], Column],
    value: ColumnOrName,
    window: WindowSpec,
    length: int,
) -> Column:
    # NaN propagates to every frame containing it, which is far cheaper than a count per frame.
    finite_or_nan = F.coalesce(finite(value).cast("double"), F.lit(math.nan))
    is_full = F.lag(finite_or_nan, length - 1).over(window).isNotNull()
    return F.when(
        is_full,
        nan_to_null(agg_func(finite_or_nan).over(trailing_frame(window, length))),
    )
