"""Batch and streaming queries that incrementally update stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.values import is_true
from fillgate.plans.corrections import BarTable, FeatureTable
from fillgate.plans.incremental import FeatureLog, get_latest_delivery_start
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.revisions import CountryTable
from fillgate.plans.versions import VersionHistory, diff_features
from fillgate.sources.tables import load_table, store_table
from fillgate.streaming.file_gate import FileValidationStream
from fillgate.streaming.prices import (
    CorrectionStream,
    DailyBarStream,
    FeatureStream,
    ValidationStream,
)
from fillgate.streaming.regions import RegionTotalsStream
from fillgate.streaming.replay import replay_files, replay_rows
from fillgate.workspace import scratch_folder


def stock_features_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for the feed's history, then append features for the latest delivery."""
    prices = load_table(spark, data_dir, "index_prices")
    is_appended = is_true(F.col(ROW_SEQ) >= get_latest_delivery_start(prices))
    features = FeatureLog(spark, scratch_folder(spark, "features"))
    features.append(prices.filter(~is_appended))
    features.append(prices.filter(is_appended))
    return features.read().withColumn("appended", is_appended)


def price_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the official bars, upsert all corrections and return the updated table."""
    prices = load_table(spark, data_dir, "official_prices")
    corrections = load_table(spark, data_dir, "price_corrections")
    bars = BarTable(spark, scratch_folder(spark, "bars"))
    bars.load(prices)
    bars.correct(corrections)
    return bars.read()


def stock_features_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features for the official bars, recompute corrected series and return the table."""
    corrections = load_table(spark, data_dir, "price_corrections")
    folder = scratch_folder(spark, "corrections")
    bars = BarTable(spark, f"{folder}/bars")
    features = FeatureTable(spark, f"{folder}/features")
    bars.load(load_table(spark, data_dir, "official_prices"))
    features.load(bars.read())
    bars.correct(corrections)
    features.restate(bars.read(), corrections)
    return features.read()


def price_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each official bar with its validity interval."""
    history = VersionHistory(spark, scratch_folder(spark, "versions"))
    history.load(load_table(spark, data_dir, "official_prices"))
    history.correct(load_table(spark, data_dir, "price_corrections"))
    return history.read()


def stock_features_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored feature values that change when the corrections are applied."""
    corrections = load_table(spark, data_dir, "price_corrections")
    folder = scratch_folder(spark, "corrections")
    bars = BarTable(spark, f"{folder}/bars")
    features = FeatureTable(spark, f"{folder}/features")
    bars.load(load_table(spark, data_dir, "official_prices"))
    features.load(bars.read())
    before = features.read()
    bars.correct(corrections)
    features.restate(bars.read(), corrections)
    return store_table(diff_features(before, features.read()), folder, "differences")


def country_revisions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country table, upsert all revisions and return the updated table."""
    countries = load_table(spark, data_dir, "country_stats")
    revisions = load_table(spark, data_dir, "country_revisions")
    table = CountryTable(spark, scratch_folder(spark, "countries"))
    table.load(countries)
    table.revise(revisions)
    return table.read()


def stream_stock_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in row order and return the incrementally appended features."""
    job = FeatureStream(spark, scratch_folder(spark, "stream"))
    return replay_rows(job, load_table(spark, data_dir, "index_prices"), order=ROW_SEQ)


def stream_stock_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return the final rule violation counts per series."""
    job = ValidationStream(spark, scratch_folder(spark, "stream"))
    return replay_rows(job, load_table(spark, data_dir, "index_prices"))


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the final aggregated bar per series and day."""
    job = DailyBarStream(spark, scratch_folder(spark, "stream"))
    return replay_rows(job, load_table(spark, data_dir, "index_prices"))


def stream_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed corrections into the stored official bars and return the final table."""
    job = CorrectionStream(spark, scratch_folder(spark, "stream"))
    job.bars.load(load_table(spark, data_dir, "official_prices"))
    return replay_rows(job, load_table(spark, data_dir, "price_corrections"))


def stream_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the country filings and return the final summary per year and region."""
    job = RegionTotalsStream(spark, scratch_folder(spark, "stream"))
    return replay_rows(job, load_table(spark, data_dir, "country_revisions"))


def stream_csv_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay price files into a watched folder and return counts and validation status per file."""
    job = FileValidationStream(spark, scratch_folder(spark, "stream"))
    return replay_files(job, load_table(spark, data_dir, "price_csv_lines"))
