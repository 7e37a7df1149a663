"""Iteratively remove high outliers until each group converges (one-sided sigma clipping).

Only the highest values are removed, so a group's state is a decreasing list of upper limits.
A hot group is split into value ranges. Ranges below the current limit contribute only their count,
mean and variance, so a task needs only the range containing the limit and can run many iterations
on it in one pass. Another pass is needed only when the limit falls below that range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StructType

from fillgate.functions.values import column
from fillgate.operators.joins import join_lookup, equi_join
from fillgate.operators.segments import SEGMENT, Segments
from fillgate.session import register_pickle_by_value
from fillgate.workspace import ensure_checkpointed

register_pickle_by_value(__name__)


def trim_high_outliers(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    output_col: str,
    deviations: float = 3.0,
) -> DataFrame:
    """Add the 1-based iteration in which each row is trimmed, or null for retained rows.

    Each iteration trims all of a group's remaining values that are strictly above their mean
    plus `deviations` sample standard deviations. Values must be finite. Null keys form a group.
    """
    values = df.select(
        *map(column, by), column(value_col).cast("double").alias("_value")
    ).dropna(subset="_value")
    segments = Segments.plan(values, by, "_value")
    value_counts = ensure_checkpointed(
        segments.label(values)
        .groupBy(*segments.keys, "_value")
        .agg(F.count("*").alias("_copies"))
    )
    range_stats = ensure_checkpointed(
        segments.label(values)
        .groupBy(*segments.keys)
        .agg(
            F.count("*").alias("_count"),
            F.avg("_value").alias("_mean"),
            F.var_pop("_value").alias("_variance"),
            F.min("_value").alias("_least"),
        )
    )

    initial_state = {
        "_limits": F.array().cast("array<double>"),
        "_finished": F.lit(False),
    }
    groups = range_stats.select(*by).withColumns(initial_state).distinct()
    while not (pending := groups.filter(~F.col("_finished"))).isEmpty():
        updated = _trim_top_ranges(
            value_counts, _get_top_ranges(range_stats, pending, by), by, deviations
        )
        groups = ensure_checkpointed(groups.filter("_finished").unionByName(updated))

    n_passed = F.size(F.filter("_limits", lambda limit: column(value_col) <= limit))
    iteration = F.when(
        column(value_col).isNotNull() & (n_passed < F.size("_limits")), n_passed + 1
    )
    joined = join_lookup(df, groups.drop("_finished"), by, nulls_match=True)
    return joined.withColumn(output_col, iteration).drop("_limits")


def _get_top_ranges(
    range_stats: DataFrame, groups: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's highest non-empty range, with the combined moments of lower ranges."""
    limit = F.coalesce(F.array_min("_limits"), F.lit(math.inf))
    active = equi_join(range_stats, groups, by, nulls_match=True).filter(
        F.col("_least") <= limit
    )
    window = Window.partitionBy(*by)
    count = F.col("_count")
    mean = F.col("_mean")
    base = active.withColumn(
        "_count", F.when(F.col(SEGMENT) < F.max(SEGMENT).over(window), count)
    )
    base_mean = F.sum(count * mean).over(window) / F.sum(count).over(window)
    with_base_mean = base.withColumn("_centre", base_mean)
    sum_squares = count * (F.col("_variance") + (mean - F.col("_centre")) ** 2)
    return with_base_mean.groupBy(*by).agg(
        F.max(SEGMENT).alias(SEGMENT),
        F.first("_limits").alias("_limits"),
        F.coalesce(F.sum(count), F.lit(0)).alias("_base_count"),
        F.coalesce(F.max("_centre"), F.lit(0.0)).alias("_base_mean"),
        F.coalesce(F.sum(sum_squares), F.lit(0.0)).alias("_base_squares"),
    )


def _trim_top_ranges(
    value_counts: DataFrame, top_ranges: DataFrame, by: Sequence[str], deviations: float
) -> DataFrame:
    """Trim each group until it converges or its top range is exhausted."""

    def trim_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, counts = [], []
        for batch in batches:
            values.append(batch["_value"].to_numpy().copy())
            counts.append(batch["_copies"].to_numpy().copy())
        group_state = batch.slice(0, 1)
        limits, converged = _trim_range(
            np.concatenate(values),
            np.concatenate(counts),
            group_state.to_pylist()[0],
            deviations,
        )
        result = {
            "_limits": pa.array([limits], pa.list_(pa.float64())),
            "_finished": [converged],
        }
        yield pa.record_batch({name: group_state[name] for name in by} | result)

    schema = StructType([value_counts.schema[name] for name in by]).toNullable()
    schema.add("_limits", ArrayType(DoubleType())).add("_finished", BooleanType())
    joined = join_lookup(
        value_counts, top_ranges, [*by, SEGMENT], "inner", nulls_match=True
    )
    return joined.groupBy(*by, SEGMENT).applyInArrow(trim_group, schema)


def _trim_range(
    values: np.ndarray, counts: np.ndarray, state: dict, deviations: float
) -> tuple[list[float], bool]:
    """Trim one range and return the group's updated limits and whether it has converged."""
    sort_indices = np.argsort(values)
    values = values[sort_indices]
    counts = counts[sort_indices]
    limits = state["_limits"]
    base_count = state["_base_count"]
    base_mean = state["_base_mean"]
    while n_remaining := np.searchsorted(
        values, min(limits, default=math.inf), side="right"
    ):
        values = values[:n_remaining]
        counts = counts[:n_remaining]
        if n_remaining == 1 and base_count == 0:
            return limits, True
        total_count = base_count + counts.sum()
        mean = (base_count * base_mean + values @ counts) / total_count
        sum_squares = state["_base_squares"] + base_count * (base_mean - mean) ** 2
        sum_squares += (values - mean) ** 2 @ counts
        limit = float(mean + deviations * math.sqrt(sum_squares / (total_count - 1)))
        if not values[-1] > limit:
            return limits, True
        limits.append(limit)
    return limits, False
