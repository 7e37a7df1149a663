"""Track the version history of corrected price bars and diff feature values between runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.values import all_present, is_finite, is_true, missing_as_null
from fillgate.operators.joins import join_lookup, latest_per_key, union_by_name
from fillgate.operators.ordered import (
    running_sum,
    running_max,
    running_last,
    with_running_aggregates,
)
from fillgate.operators.segments import Segments
from fillgate.plans.corrections import get_null_key_rows
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, BAR_VALUES, FEATURES
from fillgate.sources.stored import KeyedTable
from fillgate.workspace import materialize

_EVENT_KEY = (*BAR_KEY, "correction_id")
_EVENT = (*_EVENT_KEY, *BAR_VALUES, "withdrawn", "happened_at")


class VersionHistory:
    """SCD Type 2 history of each bar, so that the input of any past run can be reproduced.

    No-op events are also stored, without a version number, because a late-arriving event can turn
    them into real changes. A merge reads and renumbers only the affected bars.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._events = KeyedTable(
            spark, folder, _EVENT_KEY, bucket_by=BAR_KEY, buckets=buckets
        )

    def load(self, prices: DataFrame) -> None:
        """Overwrite the history from a price file, using the last row per key as version 1."""
        bars = latest_per_key(prices.filter(all_present(BAR_KEY)), BAR_KEY, [ROW_SEQ])
        first_version = {
            "correction_id": F.lit(None).cast("long"),
            "withdrawn": F.lit(False),
            "happened_at": F.col("loaded_at"),
            "version_no": F.lit(1).cast("long"),
            "valid_from": F.col("loaded_at"),
            "valid_to": F.lit(None).cast(prices.schema["loaded_at"].dataType),
        }
        events = bars.withColumns(first_version).select(
            *BAR_KEY, *BAR_VALUES, *first_version
        )
        self._events.replace(missing_as_null(events), logged=get_null_key_rows(prices))

    def correct(self, corrections: DataFrame) -> None:
        """Merge corrections into the history. Idempotent and independent of arrival order."""
        is_delete = F.col("is_delete")
        incoming = missing_as_null(corrections.filter(all_present(BAR_KEY))).select(
            *_EVENT_KEY,
            *(F.when(~is_delete, F.col(name)).alias(name) for name in BAR_VALUES),
            is_delete.alias("withdrawn"),
            F.col("issued_at").alias("happened_at"),
        )
        stored = self._events.read(self._events.buckets_of(incoming)).select(*_EVENT)
        affected = join_lookup(
            stored, incoming.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi"
        )
        events = materialize(union_by_name([affected, incoming]).distinct(), "events")
        self._events.upsert(
            _assign_versions(events), logged=get_null_key_rows(corrections)
        )

    def read(self) -> DataFrame:
        """Return one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""
        metadata_cols = "withdrawn", "correction_id", "valid_from", "valid_to"
        versions = self._events.read().filter(F.col("version_no").isNotNull())
        return versions.select(*BAR_KEY, "version_no", *BAR_VALUES, *metadata_cols)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the bars as of a timezone-naive timestamp."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        is_current = (F.col("valid_from") <= as_of_ts) & ~is_true(
            F.col("valid_to") <= as_of_ts
        )
        return (
            self.read()
            .filter(is_current & ~F.col("withdrawn"))
            .select(*BAR_KEY, *BAR_VALUES)
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct bars and corrections quarantined for a missing series name or date."""
        return self._events.read_log().distinct()


def diff_features(
    old_df: DataFrame,
    new_df: DataFrame,
    names: Sequence[str] = FEATURES,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return one row per bar and feature 'added', 'removed' or 'changed' between two tables.

    Finite values are equal within `tolerance`, scaled by the old value's magnitude if above 1.
    """

    def pack_features(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*BAR_KEY, F.struct(*names).alias(alias))

    def build_diff_struct(name: str) -> Column:
        values = (F.col(side)[name].alias(f"{side}_value") for side in ("old", "new"))
        return F.struct(F.lit(name).alias("feature_name"), *values)

    change_kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    comparison_df = (
        pack_features(old_df, "old")
        .join(pack_features(new_df, "new"), list(BAR_KEY), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *BAR_KEY,
            change_kind.alias("change_kind"),
            F.inline(F.array(*map(build_diff_struct, names))),
        )
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    threshold = tolerance * F.greatest(F.abs(old_value), F.lit(1.0))
    is_unchanged = old_value.eqNullSafe(new_value) | is_true(
        is_finite(old_value) & (F.abs(new_value - old_value) <= threshold)
    )
    diff_df = comparison_df.filter((F.col("change_kind") != "changed") | ~is_unchanged)
    return diff_df.select(*BAR_KEY, "feature_name", "change_kind", old_value, new_value)


def _assign_versions(events: DataFrame) -> DataFrame:
    """Assign version numbers and validity intervals to each bar's changes, which may be numerous."""
    is_initial_load = F.col("correction_id").isNull()
    sort_key = F.struct(
        (~is_initial_load).alias("is_correction"), "happened_at", "correction_id"
    )
    # Null represents a missing or deleted bar.
    bar_values = F.when(~F.col("withdrawn"), F.struct(*BAR_VALUES))
    events = events.withColumn("turn", sort_key)
    segments = Segments.plan(events, BAR_KEY, "turn")

    preceding_aggs = {
        "previous": running_last(F.struct(bar_values.alias("values"))),
        "loaded_at": running_max(F.when(is_initial_load, F.col("happened_at"))),
    }
    flagged = with_running_aggregates(
        events, segments, preceding_aggs, include_current=False
    ).select(
        *events.columns,
        (~bar_values.eqNullSafe(F.col("previous.values"))).alias("counts"),
        F.greatest("happened_at", "loaded_at").alias("valid_from"),
    )
    is_change = F.col("counts")
    numbered = with_running_aggregates(
        materialize(flagged), segments, {"n": running_sum(is_change.cast("long"))}
    )
    valid_to_agg = {"valid_to": running_last(F.when(is_change, F.col("valid_from")))}
    intervals = with_running_aggregates(
        materialize(numbered),
        segments,
        valid_to_agg,
        include_current=False,
        descending=True,
    )
    version_no = F.when(is_change, F.col("n")).alias("version_no")
    return intervals.select(*_EVENT, version_no, "valid_from", "valid_to")
