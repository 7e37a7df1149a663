"""Market statistics computed from the feed's daily closing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillgate.analytics import markets
from fillgate.sources.tables import load_table

COMPOSITE_INDEX = "Quorvane Composite"


def stock_features_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six stock features in date order, using one bar per series per day."""
    return markets.features_by_day(_load_daily_closes(spark, data_dir))


def calendar_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each listed series' close across its market's trading days."""
    calendar = load_table(spark, data_dir, "market_calendar")
    return markets.fill_trading_days(
        _load_daily_closes(spark, data_dir), _load_listings(spark, data_dir), calendar
    )


def calendar_week_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean close, last close and return per calendar week."""
    return markets.weekly_closes(_load_daily_closes(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' date range, return, volatility and maximum drawdown."""
    return markets.summarize_series(_load_daily_closes(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a series' 7-day and 30-day moving averages cross."""
    return markets.average_crossovers(_load_daily_closes(spark, data_dir))


def most_volatile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten series by 30-day volatility for each day."""
    return markets.most_volatile(_load_daily_closes(spark, data_dir))


def benchmark_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily excess return and 30-day beta against the composite index."""
    return markets.beta_to(_load_daily_closes(spark, data_dir), COMPOSITE_INDEX)


def market_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' daily share of its market's trading volume."""
    prices = load_table(spark, data_dir, "index_prices")
    return markets.volume_shares(prices, _load_listings(spark, data_dir))


def region_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily market return, weighting countries by GDP."""
    countries = load_table(spark, data_dir, "country_stats")
    return markets.regional_returns(
        _load_daily_closes(spark, data_dir), _load_listings(spark, data_dir), countries
    )


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return correlations for same-country series pairs with at least 30 shared days."""
    closes = _load_daily_closes(spark, data_dir)
    listings = _load_listings(spark, data_dir)
    return markets.correlations_within_countries(closes, listings)


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into connected components linked by highly correlated returns."""
    return markets.comoving_groups(
        _load_daily_closes(spark, data_dir), _load_listings(spark, data_dir)
    )


def _load_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return markets.daily_closes(load_table(spark, data_dir, "index_prices"))


def _load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "index_listings")
