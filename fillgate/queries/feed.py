"""Data quality audits and repairs of the raw price feed, in source row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.analytics import feed, series
from fillgate.analytics.profiles import profile_columns
from fillgate.operators.fill import backward_fill
from fillgate.operators.joins import union_by_name
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, BAR_VALUES
from fillgate.sources.tables import load_table

PROFILED_TABLES = ("index_prices", "official_prices", "country_stats")


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the input tables for missing, negative, zero and infinite values."""

    def profile_table(table: str) -> DataFrame:
        df = load_table(spark, data_dir, table).drop(ROW_SEQ, feed.DELIVERY)
        return profile_columns(df, df.columns).select(
            F.lit(table).alias("table_name"), "*"
        )

    return union_by_name(map(profile_table, PROFILED_TABLES))


def series_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing prices and volume within each series."""
    return series.fill_missing_by_series(_load_feed(spark, data_dir))


def price_backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values in each column across the whole feed."""
    return backward_fill(
        _load_feed(spark, data_dir).select(ROW_SEQ, *BAR_KEY, *BAR_VALUES), ROW_SEQ
    )


def series_return_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's return, capped at the 99th percentile of its series."""
    return series.capped_returns(_load_feed(spark, data_dir))


def return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose absolute return exceeds four times their series' trailing volatility."""
    return series.detect_spikes(_load_feed(spark, data_dir))


def renamed_series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's return, treating a renamed index as one continuous series."""
    listings = load_table(spark, data_dir, "index_listings")
    return series.returns_across_renames(_load_feed(spark, data_dir), listings)


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys caused by resent rows, conflicting rows or forward filling."""
    return feed.repeated_keys(_load_feed(spark, data_dir))


def delivery_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, negative-price, duplicate and out-of-order rows per delivery."""
    return feed.delivery_trend(_load_feed(spark, data_dir))


def fill_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that the stock job forward-fills from a different series."""
    return feed.leaked_fills(_load_feed(spark, data_dir))


def close_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive missing closes, where forward filling propagates a stale price."""
    return feed.missing_close_runs(_load_feed(spark, data_dir))


def price_exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 1st, 50th and 99th percentiles of each numeric column."""
    return feed.value_quantiles(_load_feed(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles per delivery and overall (null `loaded_at`)."""
    prices = _load_feed(spark, data_dir)
    estimates = (
        feed.value_quantiles(prices, group_by, approximate=True)
        for group_by in ([feed.DELIVERY], [])
    )
    return union_by_name(estimates).withColumnRenamed("quantile_value", "estimate")


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct series and bars, cumulatively by delivery."""
    return feed.cumulative_distinct_keys(_load_feed(spark, data_dir))


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "index_prices")
