"""Ordered window operations that scale to groups of any size.

Windows are evaluated within the segments defined in `fillgate.operators.segments`. Each segment
receives the state it needs from preceding segments: one row of prefix aggregates for running
aggregates, or a few overlap rows for sliding frames. The input itself is shuffled once.

The order column must be unique and non-null within each group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fillgate.functions.values import ColumnOrName, column
from fillgate.functions.windows import cumulative_frame
from fillgate.operators.joins import equi_join, union_by_name
from fillgate.operators.segments import SEGMENT, Segments, ordered_window
from fillgate.workspace import read_materialized

MAX_SCANS = 256

_OVERLAP = "_overlap"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be continued across segment boundaries.

    `fold` aggregates both input values and its own partial results. `merge` combines the result of
    the preceding segments with that of the current one; either may be null. `positional` marks a
    fold that selects the last value, which a `groupBy` must select by the order column instead.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate for the last non-null value."""
    return RunningAggregate(
        column(value),
        fold=lambda values: F.last(values, ignorenulls=True),
        merge=lambda previous, current: F.coalesce(current, previous),
        positional=True,
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(column(value), fold=F.max, merge=F.greatest)


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(column(value), fold=F.min, merge=F.least)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum."""
    return RunningAggregate(
        column(value), fold=F.sum, merge=lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_aggregates(
    df: DataFrame,
    segments: Segments,
    aggregates: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
    descending: bool = False,
) -> DataFrame:
    """Add running aggregates per group. They may overwrite any non-key column.

    Without grouping columns, the output is sorted ascending unless `descending` is set.
    """
    frame = cumulative_frame(segments.within(descending), include_current)
    window_exprs = {
        name: agg.fold(agg.value).over(frame) for name, agg in aggregates.items()
    }
    result_df = segments.distribute(segments.label(df)).withColumns(window_exprs)
    if segments.cuts and aggregates:
        hot_df = segments.label_hot(df)
        positional_cols = [name for name, agg in aggregates.items() if agg.positional]
        if set(df.columns) == {segments.order, *positional_cols}:
            # The prefix aggregates need the same rows the window shuffles, so both share one scan.
            hot_df = segments.distribute(hot_df)
        # Join the prefix aggregates after the window to keep them out of its shuffle.
        prefix_cols = {name: f"_carry_{i}" for i, name in enumerate(aggregates)}
        prefix_df = _compute_prefix_aggregates(
            hot_df,
            segments,
            {prefix_cols[name]: agg for name, agg in aggregates.items()},
            descending,
        )
        merge_exprs = {
            name: aggregates[name].merge(F.col(prefix_cols[name]), column(name))
            for name in prefix_cols
        }
        result_df = (
            join_per_segment(result_df, prefix_df, segments)
            .withColumns(merge_exprs)
            .drop(*prefix_cols.values())
        )
    if not segments.by and not descending:
        # This only declares the ordering; Spark skips the sort because the window already did it.
        result_df = result_df.sortWithinPartitions(SEGMENT, column(segments.order))
    return result_df.drop(SEGMENT)


def with_lookback(
    df: DataFrame,
    segments: Segments,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply `transform` to add window columns that depend on at most `lookback` preceding rows."""
    labeled_df = segments.label(df)
    if not segments.cuts or lookback == 0:
        return transform(labeled_df, segments.within()).drop(SEGMENT)
    overlap_df = _build_overlap_rows(df, segments, lookback).withColumn(
        _OVERLAP, F.lit(True)
    )
    padded_df = segments.distribute(
        labeled_df.withColumn(_OVERLAP, F.lit(False)).unionByName(overlap_df)
    )
    return (
        transform(padded_df, segments.within())
        .filter(~F.col(_OVERLAP))
        .drop(SEGMENT, _OVERLAP)
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order: str, out: str
) -> DataFrame:
    """Add a 1-based row number per group, as a long. `out` may overwrite the order column."""
    numbered_df = with_running_aggregates(
        df, Segments.plan(df, by, order), {"_number": running_sum(F.lit(1))}
    )
    return numbered_df.withColumn(out, F.col("_number")).drop("_number")


def in_order(df: DataFrame, segments: Segments) -> DataFrame:
    """Sort globally using known range boundaries. Unlike `orderBy`, this evaluates `df` only once."""
    partitioned_df = segments.distribute(segments.label(df))
    return partitioned_df.sortWithinPartitions(column(segments.order)).drop(SEGMENT)


def scan_in_order(materialized_df: DataFrame, segments: Segments) -> DataFrame:
    """Like `in_order`, for a DataFrame that was already sorted when passed to `materialize`.

    A single scan would order the files by size. Scanning each file separately preserves their order
    without a shuffle but grows the query plan, so more than `MAX_SCANS` files are sorted again.
    """
    paths = sorted(materialized_df.inputFiles())
    if not 0 < len(paths) <= MAX_SCANS:
        return in_order(materialized_df, segments)
    spark = materialized_df.sparkSession
    schema = materialized_df.schema
    return union_by_name(
        read_materialized(spark, unquote(path), schema) for path in paths
    )


def get_last_rows(df: DataFrame, by: Sequence[str], order: str, n: int) -> DataFrame:
    """Return the last `n` rows of each group. Spark also applies the limit before the shuffle."""
    reverse_rank = F.row_number().over(ordered_window(by, order, descending=True))
    return (
        df.withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") <= n)
        .drop("_from_end")
    )


def join_per_segment(
    labeled_df: DataFrame, per_segment_df: DataFrame, segments: Segments
) -> DataFrame:
    """Broadcast-join one row per hot segment (bounded by `MAX_SEGMENTS`) onto segment-labeled rows."""
    return equi_join(
        labeled_df, F.broadcast(per_segment_df), segments.keys, "left", nulls_match=True
    )


def _compute_prefix_aggregates(
    hot_df: DataFrame,
    segments: Segments,
    aggregates: Mapping[str, RunningAggregate],
    descending: bool,
) -> DataFrame:
    """Return one row per labeled segment in `hot_df`, aggregating its group's preceding segments."""
    order_col = column(segments.order)
    last_by = F.min_by if descending else F.max_by

    def aggregate_segment(agg: RunningAggregate) -> Column:
        if agg.positional:
            return last_by(agg.value, F.when(agg.value.isNotNull(), order_col))
        return agg.fold(agg.value)

    # Spark uses sort-based aggregation for strings unless a collection aggregate is also present.
    dummy_agg = F.collect_set(SEGMENT).alias("_gathered")
    summary_df = hot_df.groupBy(*map(column, segments.keys)).agg(
        dummy_agg,
        *(aggregate_segment(agg).alias(name) for name, agg in aggregates.items()),
    )
    if not all(
        isinstance(summary_df.schema[name].dataType, NumericType) for name in aggregates
    ):
        summary_df = summary_df.filter(F.size("_gathered") > 0)
    summary_df = summary_df.drop("_gathered")
    preceding_frame = cumulative_frame(
        segments.across(descending), include_current=False
    )
    return summary_df.withColumns(
        {
            name: agg.fold(F.col(name)).over(preceding_frame)
            for name, agg in aggregates.items()
        }
    )


def _build_overlap_rows(df: DataFrame, segments: Segments, lookback: int) -> DataFrame:
    """Copy the `lookback` rows preceding each hot segment and label them with that segment.

    Only the last `lookback` rows of each segment are candidates. Shorter segments are included in
    full, so a forward-looking window over these rows finds every segment that needs a given row.
    """
    tails_df = get_last_rows(
        segments.label_hot(df), segments.keys, segments.order, lookback
    )
    following_frame = ordered_window(segments.by, segments.order).rowsBetween(
        1, lookback
    )
    target_segments = F.array_remove(
        F.collect_set(SEGMENT).over(following_frame), F.col(SEGMENT)
    )
    return tails_df.withColumn(SEGMENT, target_segments).withColumn(
        SEGMENT, F.explode(SEGMENT)
    )
