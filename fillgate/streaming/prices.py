"""Streaming jobs for price bars and their corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.analytics.markets import DAY
from fillgate.functions.dates import calendar_day
from fillgate.functions.values import all_of, all_present, any_of, is_finite
from fillgate.operators.joins import (
    join_lookup,
    equi_join,
    latest_per_key,
    union_by_name,
)
from fillgate.operators.quality import RowRule
from fillgate.plans.corrections import BarTable, get_null_key_rows
from fillgate.plans.incremental import FeatureLog
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, BAR_VALUES, DATE, PRICES, SERIES, STOCK_RULES
from fillgate.sources.stored import KeyedTable
from fillgate.streaming.job import StreamJob
from fillgate.workspace import ensure_checkpointed

# Keep unbounded state on disk in RocksDB, with incremental changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeatureStream(StreamJob):
    """Computes and appends the six features for each bar. Bars must arrive in `row_seq` order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._features = FeatureLog(spark, f"{folder}/features")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self._features.append(batch_df)

    def read(self) -> DataFrame:
        return self._features.read()


class CorrectionStream(StreamJob):
    """Applies possibly out-of-order corrections to `bars`, which must be loaded first.

    Corrections with a null key column are written to the `quarantine` log.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = BarTable(spark, f"{folder}/bars")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.append_to("quarantine", get_null_key_rows(batch_df), batch_id)
        self.bars.correct(batch_df)

    def read(self) -> DataFrame:
        return self.bars.read()


class ValidationStream(StreamJob):
    """Maintains per-series counts of stock rule violations for raw bars arriving in any order.

    Spark's state store has one entry per series and date. There is no watermark, because duplicates
    must be counted no matter how late they arrive. The number of state partitions is fixed to the
    shuffle partition count of the first run.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._report = KeyedTable(
            spark, f"{folder}/report", [SERIES], buckets=num_partitions
        )

    def settings(self) -> dict[str, str]:
        return LARGE_STATE_SETTINGS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        violation_flags = [
            rule.condition(stream_df).cast("int").alias(rule.name)
            for rule in STOCK_RULES.rules
            if isinstance(rule, RowRule)
        ]
        # Count every row as a duplicate, then subtract one in the batch where a key first appears.
        increments = stream_df.select(
            SERIES,
            F.lit(1).alias("row_count"),
            *violation_flags,
            F.lit(1).alias("duplicate_rows"),
        )
        # current_timestamp() is constant within a batch and its replays. Unlike dropDuplicates,
        # groupBy partially aggregates hot keys before the shuffle.
        new_key_adjustments = (
            stream_df.withColumn("seen_at", F.current_timestamp())
            .groupBy(*BAR_KEY)
            .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
            .filter("is_new")
            .select(SERIES, F.lit(-1).alias("duplicate_rows"))
        )
        return union_by_name([increments, new_key_adjustments])

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_df.columns if name != SERIES
        ]
        # Evaluate the batch even if it is already in the report, so that the state store advances.
        counts = ensure_checkpointed(batch_df.groupBy(SERIES).agg(*sum_exprs))
        if self._report.note().get("batch_id") == batch_id:
            return
        if self._report.exists():
            stored = self._report.read(self._report.buckets_of(counts))
            previous = equi_join(
                stored, counts.select(SERIES), [SERIES], "semi", nulls_match=True
            )
            counts = union_by_name([counts, previous]).groupBy(SERIES).agg(*sum_exprs)
        failed = any_of(F.col(rule.name) > 0 for rule in STOCK_RULES.rules)
        self._report.upsert(
            counts.withColumn("failed", failed), note={"batch_id": batch_id}
        )

    def read(self) -> DataFrame:
        return self._report.read()


class DailyBarStream(StreamJob):
    """Aggregates bars arriving in any order into one bar per series and day.

    A restated bar can lower a day's high or volume, so the days affected by a batch are recomputed
    from their stored bars. Both tables are bucketed by day, and only the affected buckets are
    read. Those days' bars are deduplicated once, and the result is used to update both tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        bucket_options = {"bucket_by": [DAY], "buckets": buckets}
        self._bars = KeyedTable(spark, f"{folder}/bars", BAR_KEY, **bucket_options)
        self._days = KeyedTable(
            spark, f"{folder}/days", [SERIES, DAY], **bucket_options
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        has_valid_prices = all_of(
            is_finite(price) & (F.col(price) >= 0) for price in PRICES
        )
        bars = stream_df.select(
            ROW_SEQ, *BAR_KEY, calendar_day(DATE).alias(DAY), *BAR_VALUES
        )
        return bars.filter(all_present([SERIES, DAY]) & has_valid_prices)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = [batch_df.withColumn("is_stored", F.lit(False))]
        if self._bars.exists():
            candidates.append(
                self._stored_on_days_of(batch_df).withColumn("is_stored", F.lit(True))
            )
        latest_bars = latest_per_key(
            union_by_name(candidates), BAR_KEY, [ROW_SEQ, "is_stored"]
        )
        commit_version = self._bars.upsert(latest_bars.drop("is_stored"))
        self._days.upsert(
            aggregate_daily_bars(self._bars.read_upserted(commit_version))
        )

    def read(self) -> DataFrame:
        return self._days.read()

    def _stored_on_days_of(self, batch_df: DataFrame) -> DataFrame:
        """Return all stored bar versions for the (series, day) pairs in the batch.

        Using a hash as the join key shuffles far less data. Collisions are harmless: they only add
        another complete day, whose aggregate is unchanged.
        """
        day_hash = F.xxhash64(SERIES, DAY).alias("day_hash")
        stored = self._bars.read_versions(self._bars.buckets_of(batch_df)).select(
            "*", day_hash
        )
        affected_days = batch_df.select(day_hash).distinct()
        affected_days = affected_days.join(
            stored.select("day_hash").distinct(), "day_hash"
        )
        return join_lookup(stored, affected_days, ["day_hash"], "left_semi").drop(
            "day_hash"
        )


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one OHLCV bar per series and day. Input must be unique by series and date."""
    return bars.groupBy(SERIES, DAY).agg(
        F.min_by("open", DATE).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", DATE).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"),
        F.count("*").alias("bar_count"),
    )
