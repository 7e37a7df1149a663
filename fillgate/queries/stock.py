"""Queries for the stock ETL job, its individual steps and its variants."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.operators.fill import forward_fill
from fillgate.operators.joins import union_by_name
from fillgate.plans.daily import run_daily_jobs, read_reports
from fillgate.plans.publishing import CLEANED, ROW_SEQ, JobRun, run_job
from fillgate.plans.stock import (
    BAR_KEY,
    FEATURES,
    DEFAULT_FEATURE_SET,
    clean_prices,
    merge_stored_features,
    run_stock_job,
    build_stock_tables,
    with_features,
)
from fillgate.plans.triage import validate_by_series, quarantine_rows
from fillgate.sources.csv_tables import write_csv
from fillgate.sources.outputs import OutputFolder
from fillgate.sources.tables import load_table, store_table, table_path
from fillgate.workspace import scratch_folder

# Up to six tables repeat each row's series and date, so uncompressed output far exceeds the input.
COMPRESSION = "gzip"


def stock_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock job on the official prices and return the published features.

    The result is empty if validation fails.
    """
    source = table_path(data_dir, "official_prices")
    return _run_job(spark, source, scratch_folder(spark, "stock")).final_table()


def stock_etl_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock job on the raw feed and return per-rule results. Validation usually fails."""
    source = table_path(data_dir, "index_prices")
    return (
        _run_job(spark, source, scratch_folder(spark, "stock"))
        .rule_results()
        .drop("rule")
    )


def stock_etl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock job three times in one folder and list the outputs after each run.

    The first two runs read the official prices and the third reads the raw feed.
    """
    folder = scratch_folder(spark, "stock")

    def run_and_list_outputs(run_no: int, table: str) -> DataFrame:
        run = _run_job(spark, table_path(data_dir, table), folder)
        return run.inventory().select(F.lit(run_no).alias("run_no"), "*")

    sources = ("official_prices", "official_prices", "index_prices")
    return union_by_name(
        run_and_list_outputs(run_no, table)
        for run_no, table in enumerate(sources, start=1)
    )


def stock_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure while writing the volatility table and summarize the outputs after retry.

    Returns each output's row count, non-null feature value count and the attempt that completed it.
    """
    tables = build_stock_tables(load_table(spark, data_dir, "official_prices"))
    failing_outputs = _FailingOutputFolder(spark, scratch_folder(spark, "stock"))
    outputs = run_job(lambda: tables, failing_outputs, concurrent=False).outputs

    def summarize_output(name: str, attempt: int) -> DataFrame:
        output_df = outputs.read(name)
        value_counts = (
            F.count(feature) for feature in FEATURES if feature in output_df.columns
        )
        return output_df.agg(
            F.lit(name).alias("output_name"),
            F.lit(attempt).alias("attempt"),
            F.count("*").alias("row_count"),
            sum(value_counts, F.lit(0).cast("long")).alias("value_count"),
        )

    return union_by_name(
        summarize_output(name, attempt) for name, attempt in outputs.finished().items()
    )


def daily_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily jobs, as the CLI does, and return their report lines."""
    folder = scratch_folder(spark, "daily")
    return read_reports(
        run_daily_jobs(spark, data_dir, folder, compression=COMPRESSION)
    )


def stock_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the feed in row order and write the cleaned table."""
    cleaned = forward_fill(load_table(spark, data_dir, "index_prices"), ROW_SEQ)
    return store_table(cleaned, scratch_folder(spark, "stock"), CLEANED)


def stock_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one-period returns for each series in the cleaned feed."""
    return _store_feature_table(spark, data_dir, "daily_returns")


def stock_weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five-period returns for each series in the cleaned feed."""
    return _store_feature_table(spark, data_dir, "weekly_returns")


def stock_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rolling volatility over 7 and 30 daily returns for the cleaned feed."""
    return _store_feature_table(spark, data_dir, "volatility")


def stock_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 7- and 30-bar moving averages of closing prices for the cleaned feed."""
    return _store_feature_table(spark, data_dir, "moving_averages")


def stock_feature_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four feature tables and join them on series and date, excluding duplicate keys."""
    features = _build_feed_features(spark, data_dir).select(*BAR_KEY, *FEATURES)
    return merge_stored_features(features, scratch_folder(spark, "stock")).merged


def stock_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return features for valid feed rows and the quarantine reason for invalid ones."""
    prices = load_table(spark, data_dir, "index_prices")
    tables = quarantine_rows(prices, scratch_folder(spark, "stock"))
    return union_by_name(tables.values()).select(ROW_SEQ, "reason", *FEATURES)


def stock_gate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed's valid series and return violation counts and publish status per series."""
    prices = load_table(spark, data_dir, "index_prices")
    validation_results = validate_by_series(prices, scratch_folder(spark, "stock"))[
        "verdicts"
    ]
    return validation_results.drop("report").withColumnRenamed("passed", "published")


def _run_job(spark: SparkSession, source: str, destination: str) -> JobRun:
    return run_stock_job(spark, source, destination, compression=COMPRESSION)


def _build_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    closes = load_table(spark, data_dir, "index_prices").select(
        ROW_SEQ, *BAR_KEY, "close"
    )
    return with_features(clean_prices(closes))


def _store_feature_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = _build_feed_features(spark, data_dir).select(
        ROW_SEQ, *BAR_KEY, *DEFAULT_FEATURE_SET.tables[name]
    )
    return store_table(table, scratch_folder(spark, "stock"), name)


class _FailingOutputFolder(OutputFolder):
    """Output folder that simulates a failure after a partial write of the volatility table."""

    def write_table(
        self, name: str, rows: DataFrame, headers: Mapping[str, str]
    ) -> None:
        if name == "volatility":
            write_csv(
                rows.filter(F.col("volatility_30").isNull()), self.staging_path(name)
            )
            raise InterruptedError("The recovery drill cut this attempt off.")
        super().write_table(name, rows, headers)
