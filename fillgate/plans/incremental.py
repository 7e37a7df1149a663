"""Update a feature table incrementally from the price feed, without recomputing its history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.literals import to_json_text, create_single_row_df
from fillgate.functions.values import missing_as_null
from fillgate.operators.joins import equi_join
from fillgate.operators.ordered import get_last_rows
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import (
    BAR_KEY,
    DATE,
    FEATURES,
    SERIES,
    DEFAULT_FEATURE_SET,
    clean_prices,
    with_features,
)
from fillgate.sources.stored import KeyedTable
from fillgate.workspace import materialize


class LateRowsError(ValueError):
    """Raised when rows at or below the high-water mark do not match any stored row."""


class FeatureIncrement(NamedTuple):
    """Features for new rows, and the updated lookback state (`tail`) of each affected series."""

    features: DataFrame
    tails: DataFrame


def extend_features(tails: DataFrame | None, cleaned: DataFrame) -> FeatureIncrement:
    """Compute features incrementally for new cleaned rows, exactly matching a full recompute.

    The only history used is `tails`, the most recent closes, for the series present in `cleaned`.
    """
    combined = cleaned.withColumn("is_new", F.lit(True))
    if tails is not None:
        series = cleaned.select(SERIES).distinct()
        matching_tails = equi_join(
            tails, series, [SERIES], "left_semi", nulls_match=True
        )
        history = materialize(matching_tails.select(SERIES, F.inline("tail")), "tails")
        combined = combined.unionByName(history, allowMissingColumns=True)
    closes = combined.select(SERIES, ROW_SEQ, "close")
    return FeatureIncrement(
        features=with_features(combined).filter("is_new").drop("is_new", "close"),
        tails=get_last_rows(closes, [SERIES], ROW_SEQ, DEFAULT_FEATURE_SET.lookback)
        .groupBy(SERIES)
        .agg(F.collect_list(F.struct(ROW_SEQ, "close")).alias("tail")),
    )


class FeatureLog:
    """An append-only feature table, updated one batch at a time.

    An append reads and writes only the tails of the affected series. They are committed atomically
    with the features and the last cleaned row (the forward-fill state), so a crash loses no data.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        self.folder = folder
        self._tails = KeyedTable(spark, folder, [SERIES], buckets=buckets)

    def append(self, prices: DataFrame) -> None:
        """Append rows above the high-water mark (the last stored `row_seq`), skipping replays.

        Any unseen or changed row at or below the mark raises `LateRowsError`; nothing is written.
        """
        df = missing_as_null(
            prices.select(ROW_SEQ, *BAR_KEY, F.col("close").cast("double"))
        )
        df = df.withColumn("digest", F.xxhash64(SERIES, F.isnull(DATE), DATE, "close"))
        metadata, tails = self._tails.note(), None
        if metadata:
            is_new = F.col(ROW_SEQ) > metadata["last_seq"]
            if not self._count_new_rows(df, metadata["last_seq"]):
                return
            fill_seed = create_single_row_df(
                prices.sparkSession, metadata["last_row"], df.schema
            )
            cleaned = clean_prices(fill_seed.unionByName(df.filter(is_new))).filter(
                is_new
            )
            tails = self._tails.read(self._tails.buckets_of(cleaned))
        else:
            cleaned = clean_prices(df)

        state_cols = F.col(ROW_SEQ).alias("last_seq"), to_json_text(
            F.struct("*")
        ).alias("last_row")
        new_state = cleaned.orderBy(F.desc(ROW_SEQ)).select(*state_cols).first()
        features, tails = extend_features(tails, cleaned)
        self._tails.upsert(
            tails, logged=features, note=new_state.asDict() if new_state else {}
        )

    def read(self) -> DataFrame:
        """Return all stored features, one row per input row."""
        return self._tails.read_log().select(ROW_SEQ, *BAR_KEY, *FEATURES)

    def _count_new_rows(self, df: DataFrame, last_seq: int) -> int:
        """Count the rows after `last_seq` and verify that all other rows match stored rows."""
        is_old = F.col(ROW_SEQ) <= last_seq
        old_seq = F.when(is_old, F.col(ROW_SEQ))
        new_count, min_old_seq, max_old_seq = df.agg(
            F.count_if(~is_old), F.min(old_seq), F.max(old_seq)
        ).first()
        if min_old_seq is not None:
            stored = self._tails.read_log().filter(
                F.col(ROW_SEQ).between(min_old_seq, max_old_seq)
            )
            late_rows = df.filter(is_old).join(stored, [ROW_SEQ, "digest"], "left_anti")
            count, first_seq = late_rows.agg(F.count("*"), F.min(ROW_SEQ)).first()
            if count:
                raise LateRowsError(
                    f"{self.folder} ends at {ROW_SEQ} {last_seq}, but lacks {count} of these rows"
                    f" before that, from {first_seq} on. Number them later, or run the full job."
                )
        return new_count


def get_latest_delivery_start(prices: DataFrame) -> int | None:
    """Return the lowest `row_seq` of the most recently loaded batch, or None for empty input."""
    batch_starts = prices.groupBy("loaded_at").agg(F.min(ROW_SEQ).alias("start"))
    return batch_starts.agg(F.max_by("start", "loaded_at")).first()[0]
