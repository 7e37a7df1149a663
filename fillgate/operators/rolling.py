"""Percent change and rolling statistics for series of any length.

Window lengths are measured in rows in the given order, not in calendar time. Rows with a null key
belong to no series and produce null. To compute several statistics in one shuffle, pass expressions
from `fillgate.functions.windows` to `with_lookback`, as `fillgate.plans.stock.with_features` does.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fillgate.functions.values import all_present, column, divide, nan_to_null
from fillgate.functions.windows import change, moving_mean, moving_std
from fillgate.operators.ordered import (
    running_last,
    with_lookback,
    with_running_aggregates,
)
from fillgate.operators.segments import Segments


def pct_change(
    df: DataFrame, name: str, by: Sequence[str], order: str, periods: int, out: str
) -> DataFrame:
    """Add the fractional change over `periods` rows, forward filling missing values first."""
    if periods < 1:
        raise ValueError(f"A change looks back at least one row, not {periods}.")
    segments = Segments.plan(df, by, order)
    value = nan_to_null(column(name).cast("double"))
    if periods == 1:
        # Only the previous non-null value is needed, which avoids building overlap rows.
        lagged_df = with_running_aggregates(
            df, segments, {"_before": running_last(value)}, include_current=False
        )
        change_expr = divide(F.coalesce(value, "_before"), "_before") - 1
        return lagged_df.withColumn(out, F.when(all_present(by), change_expr)).drop(
            "_before"
        )
    filled_df = with_running_aggregates(df, segments, {"_known": running_last(value)})
    result_df = _with_rolling_column(
        filled_df, segments, periods, out, lambda w: change("_known", w, periods)
    )
    return result_df.drop("_known")


def rolling_mean(
    df: DataFrame, name: str, by: Sequence[str], order: str, length: int, out: str
) -> DataFrame:
    """Add the rolling mean over `length` rows.

    The result is null unless the window has `length` finite values.
    """
    segments = Segments.plan(df, by, order)
    return _with_rolling_column(
        df, segments, length - 1, out, lambda w: moving_mean(name, w, length)
    )


def rolling_std(
    df: DataFrame, name: str, by: Sequence[str], order: str, length: int, out: str
) -> DataFrame:
    """Add the rolling sample standard deviation over `length` rows.

    The result is null unless the window has `length` finite values.
    """
    segments = Segments.plan(df, by, order)
    return _with_rolling_column(
        df, segments, length - 1, out, lambda w: moving_std(name, w, length)
    )


def _with_rolling_column(
    df: DataFrame,
    segments: Segments,
    lookback: int,
    out: str,
    window_fn: Callable[[WindowSpec], Column],
) -> DataFrame:
    def add_column(labeled_df: DataFrame, window: WindowSpec) -> DataFrame:
        return labeled_df.withColumn(
            out, F.when(all_present(segments.by), window_fn(window))
        )

    return with_lookback(df, segments, lookback, add_column)
