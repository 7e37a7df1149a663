"""Queries that train each model and score its input table."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from fillgate.analytics.markets import daily_closes
from fillgate.models.anomalies import score_bars
from fillgate.models.imputation import impute_gdp, impute_income_group
from fillgate.models.peers import peer_clusters
from fillgate.models.volatility import forecast_volatility
from fillgate.sources.tables import load_table

FORECAST_START = datetime.date(2024, 10, 1)


def gdp_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's GDP from its other features and impute missing values."""
    return impute_gdp(load_table(spark, data_dir, "country_stats"))


def income_group_model_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's income group and impute missing values."""
    return impute_income_group(load_table(spark, data_dir, "country_stats"))


def country_peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into eight peer groups by income, density and size."""
    return peer_clusters(load_table(spark, data_dir, "country_stats"))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and realized volatility for each official series from Q4 2024 onward."""
    closes = daily_closes(load_table(spark, data_dir, "official_prices"))
    return forecast_volatility(closes, FORECAST_START)


def price_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and type for each bar in the feed, relative to its series."""
    return score_bars(load_table(spark, data_dir, "index_prices"))
