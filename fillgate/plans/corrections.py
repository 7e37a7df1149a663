"""Apply corrections to stored bars and restate the features that depend on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.values import all_present, missing_as_null
from fillgate.operators.joins import join_lookup, latest_per_key
from fillgate.operators.ordered import (
    running_last,
    with_lookback,
    with_running_aggregates,
)
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import (
    BAR_KEY,
    BAR_VALUES,
    DATE,
    FEATURES,
    SERIES,
    DEFAULT_FEATURE_SET,
)
from fillgate.sources.stored import KeyedTable
from fillgate.workspace import ensure_checkpointed

# When a bar has multiple corrections, the one that sorts highest by these columns is applied.
PRECEDENCE = ("issued_at", "correction_id")


def get_null_key_rows(df: DataFrame) -> DataFrame:
    """Return bars or corrections that cannot be merged because the series name or date is null."""
    return df.filter(~all_present(BAR_KEY))


class BarTable:
    """Stored bars, one per series and date.

    Each bar records the last correction applied to it, and deleted bars are kept as tombstones.
    A late-arriving older correction therefore cannot overwrite a bar or restore a deleted one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self._table = KeyedTable(spark, folder, BAR_KEY, buckets=buckets)

    def load(self, prices: DataFrame) -> None:
        """Overwrite the table with `prices`, deduplicated to the last row per key."""
        valid_df = prices.filter(all_present(BAR_KEY)).select(
            ROW_SEQ, *BAR_KEY, *BAR_VALUES
        )
        bars = missing_as_null(latest_per_key(valid_df, BAR_KEY, [ROW_SEQ])).drop(
            ROW_SEQ
        )
        correction_defaults = {
            "issued_at": F.lit(None).cast("timestamp_ntz"),
            "correction_id": F.lit(None).cast("long"),
            "is_delete": F.lit(False),
        }
        self._table.replace(
            bars.withColumns(correction_defaults), logged=get_null_key_rows(prices)
        )

    def correct(self, corrections: DataFrame) -> None:
        """Upsert and soft-delete bars. Idempotent and independent of arrival order."""
        valid_df = corrections.filter(all_present(BAR_KEY))
        bars = valid_df.select(*BAR_KEY, *BAR_VALUES, *PRECEDENCE, "is_delete")
        self._table.upsert_newer(
            missing_as_null(bars), PRECEDENCE, logged=get_null_key_rows(corrections)
        )

    def read(self) -> DataFrame:
        """Return the current bars with their last applied `correction_id` (null if uncorrected)."""
        bars = self._table.read().filter(~F.col("is_delete"))
        return bars.select(*BAR_KEY, *BAR_VALUES, "correction_id")

    def quarantined(self) -> DataFrame:
        """Return the distinct bars and corrections quarantined for a null series name or date."""
        return self._table.read_log().distinct()


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Forward-fill closes per series and compute the six features of unique bars in date order."""
    closes = bars.select(*BAR_KEY, "close")
    segments = Segments.plan(closes, [SERIES], DATE)
    filled = with_running_aggregates(closes, segments, {"close": running_last("close")})
    features = with_lookback(
        filled, segments, DEFAULT_FEATURE_SET.lookback, DEFAULT_FEATURE_SET.derive
    )
    return features.select(*BAR_KEY, *FEATURES)


class FeatureTable:
    """Stored features of a `BarTable`. `restated` marks the series that were recomputed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, BAR_KEY)

    def load(self, bars: DataFrame) -> None:
        """Compute features for all bars and overwrite the table."""
        self._table.replace(
            compute_bar_features(bars).withColumn("restated", F.lit(False))
        )

    def restate(self, corrected_bars: DataFrame, corrections: DataFrame) -> None:
        """Recompute only the series affected by `corrections`, removing rows for deleted bars."""
        series = ensure_checkpointed(
            corrections.filter(all_present(BAR_KEY)).select(SERIES).distinct()
        )
        bars = ensure_checkpointed(
            join_lookup(
                corrected_bars.select(*BAR_KEY, "close"), series, [SERIES], "left_semi"
            )
        )
        stored_keys = join_lookup(
            self._table.read().select(*BAR_KEY), series, [SERIES], "left_semi"
        )
        self._table.upsert(
            compute_bar_features(bars).withColumn("restated", F.lit(True)),
            deleted_keys=stored_keys.join(bars, list(BAR_KEY), "left_anti"),
        )

    def read(self) -> DataFrame:
        """Return the current features, one row per bar."""
        return self._table.read()
