"""Exact quantiles for groups of any size, plus quantile-based imputation and capping.

Spark's `percentile` holds all of a group's distinct values in one task's memory. This module
range-partitions hot groups by value instead. Row counts per range identify the ranges that contain
the target ranks, and only those are shuffled and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgate.functions.values import any_of, cap, column, nan_to_null
from fillgate.functions.windows import cumulative_frame
from fillgate.operators.fill import fill_from_defaults
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import join_per_segment
from fillgate.operators.segments import Segments

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000

_SOURCE = "_source"
_VALUE = "_value"
_COUNT = "_count"
_BELOW = "_below"
_THROUGH = "_through"


def quantile_summary(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Summarize each column per group as a struct of `value_count` and `quantiles`.

    Missing values are ignored. For n sorted values, quantile q is at zero-based position
    q * (n - 1), with linear interpolation; interpolating towards an infinity returns that infinity.
    A column with no values has null quantiles, and a group with no values at all may be omitted.
    `approximate` trades exactness for a single pass with a mergeable sketch. Pass `row_count`, if
    known, to avoid counting the DataFrame.
    """
    if not all(0 <= q <= 1 for q in probabilities):
        raise ValueError(f"Probabilities must lie between 0 and 1: {probabilities}")
    if approximate:
        summary_exprs = [
            _approx_summary(name, probabilities).alias(name) for name in columns
        ]
        return df.groupBy(*map(column, by)).agg(*summary_exprs)

    value_array = F.array(
        *(nan_to_null(column(name).cast("double")) for name in columns)
    )
    values_df = df.select(
        *map(column, by), F.posexplode(value_array).alias(_SOURCE, _VALUE)
    )
    values_df = values_df.filter(F.col(_VALUE).isNotNull())
    row_count = df.count() if row_count is None else row_count
    segments = Segments.plan(
        values_df, [*by, _SOURCE], _VALUE, row_count * len(columns)
    )
    ranked_df = _rank_values(values_df, segments, probabilities)
    return ranked_df.groupBy(*map(column, by)).agg(
        *(
            _exact_summary(i, probabilities).alias(name)
            for i, name in enumerate(columns)
        )
    )


def quantile(
    df: DataFrame,
    columns: Sequence[str],
    q: float,
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Return one row per group with each column's `q` quantile, keeping the column names."""
    summary_df = quantile_summary(
        df, columns, [q], by, approximate=approximate, row_count=row_count
    )
    return summary_df.withColumns(
        {name: column(name)["quantiles"][0] for name in columns}
    )


def median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Return each column's median per group. Even counts use the unrounded mean of the middle two."""
    return quantile(df, columns, 0.5, by, approximate=approximate)


def with_quantile(
    df: DataFrame,
    name: str,
    q: float,
    out: str,
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Add a column's per-group quantile to each row as `out`. Null keys form their own group."""
    quantile_df = quantile(df, [name], q, by, approximate=approximate)
    return join_lookup(
        df, quantile_df.withColumnRenamed(name, out), by, nulls_match=True
    )


def impute_median(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    *,
    approximate: bool = False,
) -> DataFrame:
    """Impute missing values with each column's median. The columns are widened to double."""
    return fill_from_defaults(df, median(df, columns, by, approximate=approximate), by)


def cap_at_quantile(
    df: DataFrame, name: str, q: float = 0.99, by: Sequence[str] = ()
) -> DataFrame:
    """Cap a column at its `q` quantile, preserving all rows and missing values."""
    return cap_at_limits(df, name, quantile(df, [name], q, by), by)


def cap_at_limits(
    df: DataFrame, name: str, limits_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Cap a column at the column of the same name in `limits_df`, which has one row per group."""
    joined_df = join_lookup(
        df, limits_df.withColumnRenamed(name, "_cap"), by, nulls_match=True
    )
    return joined_df.withColumn(name, cap(name, "_cap")).drop("_cap")


def _rank_values(
    values_df: DataFrame, segments: Segments, probabilities: Sequence[float]
) -> DataFrame:
    """Return distinct values near the target ranks, with cumulative and total counts per group."""
    labeled_df = segments.label(values_df)
    if segments.cuts:
        labeled_df = join_per_segment(
            labeled_df,
            _compute_segment_ranks(values_df, segments, probabilities),
            segments,
        )
        labeled_df = labeled_df.filter(F.coalesce("_wanted", F.lit(True)))
    else:
        labeled_df = labeled_df.withColumns(
            dict.fromkeys([_BELOW, _COUNT], F.lit(None).cast("long"))
        )

    # Range boundaries cannot split equal values, so pre-aggregate them before the shuffle.
    value_counts_df = labeled_df.groupBy(
        *map(column, segments.keys), _BELOW, _COUNT, _VALUE
    ).agg(F.count("*").alias("_copies"))
    window = segments.within()
    segment_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return value_counts_df.withColumns(
        {
            _THROUGH: F.coalesce(_BELOW, F.lit(0))
            + F.sum("_copies").over(cumulative_frame(window)),
            _COUNT: F.coalesce(_COUNT, F.sum("_copies").over(segment_frame)),
        }
    )


def _compute_segment_ranks(
    values_df: DataFrame, segments: Segments, probabilities: Sequence[float]
) -> DataFrame:
    """Return each hot segment's rank offset, group size, and whether it contains a target rank."""
    grouped = segments.label_hot(values_df).groupBy(*map(column, segments.keys))
    window = segments.across()
    group_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = grouped.agg(F.count("*").alias("_size")).withColumns(
        {
            _THROUGH: F.sum("_size").over(cumulative_frame(window)),
            _COUNT: F.sum("_size").over(group_frame),
        }
    )
    rank_offset = F.col(_THROUGH) - F.col("_size")
    positions = [(F.col(_COUNT) - 1) * q for q in probabilities]
    has_target_rank = any_of(
        (rank_offset <= F.ceil(pos)) & (F.floor(pos) < F.col(_THROUGH))
        for pos in positions
    )
    return counts_df.withColumns(
        {_BELOW: rank_offset, "_wanted": has_target_rank}
    ).drop("_size", _THROUGH)


def _exact_summary(source_idx: int, probabilities: Sequence[float]) -> Column:
    """Aggregate the ranked values of one column into its summary struct."""
    matches_source = F.col(_SOURCE) == source_idx
    value = F.col(_VALUE)
    cumulative_count = F.col(_THROUGH)
    value_count = F.max(F.when(matches_source, F.col(_COUNT)))
    quantiles = []
    for q in probabilities:
        rank = (F.col(_COUNT) - 1) * q
        low = F.min(F.when(matches_source & (cumulative_count > F.floor(rank)), value))
        high = F.min(F.when(matches_source & (cumulative_count > F.ceil(rank)), value))
        position = (value_count - 1) * q
        quantiles.append(_interpolate(low, high, position - F.floor(position)))
    return _summary_struct(F.coalesce(value_count, F.lit(0)), F.array(*quantiles))


def _interpolate(low: Column, high: Column, fraction: Column) -> Column:
    delta = high - low
    interpolated = F.when(delta < math.inf, low + delta * fraction).otherwise(
        low * (1 - fraction) + high * fraction
    )
    return F.when(low == high, low).otherwise(nan_to_null(interpolated))


def _approx_summary(name: str, probabilities: Sequence[float]) -> Column:
    value = nan_to_null(column(name).cast("double"))
    estimates = F.percentile_approx(value, list(probabilities), SKETCH_ACCURACY)
    return _summary_struct(F.count(value), estimates)


def _summary_struct(value_count: Column, quantiles: Column) -> Column:
    return F.struct(value_count.alias("value_count"), quantiles.alias("quantiles"))
