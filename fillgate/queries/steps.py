"""Queries that apply a single operator to a whole table, to inspect job steps in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.aggregates import any_match, mean, row_count, total
from fillgate.functions.values import (
    any_missing,
    any_negative,
    is_true,
    missing_as_null,
)
from fillgate.operators.columns import (
    drop_missing,
    group_share,
    project,
    require_columns,
    summarize,
    with_ratio,
)
from fillgate.operators.fill import backward_fill, forward_fill
from fillgate.operators.joins import union_by_name
from fillgate.operators.quality import (
    Rule,
    RuleSuite,
    no_high_outliers,
    no_missing,
    non_negative,
    rule_results,
    unique_key,
    validate,
)
from fillgate.operators.quantiles import (
    cap_at_quantile,
    impute_median,
    median,
    quantile,
)
from fillgate.operators.rolling import pct_change, rolling_mean, rolling_std
from fillgate.plans.country import (
    DENSITY,
    MEASURES,
    OUTLIER_QUANTILE,
    PER_CAPITA,
    REGION,
    country_rules,
    run_country_job,
    summarize_countries,
    with_ratios,
    with_regional_share,
)
from fillgate.plans.incremental import FeatureLog, get_latest_delivery_start
from fillgate.plans.publishing import ROW_SEQ, JobTables, publish
from fillgate.plans.stock import (
    BAR_KEY,
    DUPLICATE_MESSAGE,
    FEATURES,
    LONG,
    PRICES,
    SERIES,
    SHORT,
    STOCK_HEADERS,
    STOCK_RULES,
    WEEK,
    clean_prices,
    merge_stored_features,
    with_features,
)
from fillgate.sources.csv_tables import read_written_csv, write_csv
from fillgate.sources.outputs import OutputFolder
from fillgate.sources.tables import load_table, table_path
from fillgate.workspace import ensure_checkpointed, scratch_folder


def exported_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the official prices to CSV in row order and read them back."""
    folder = scratch_folder(spark, "export")
    return read_written_csv(
        spark,
        folder,
        write_csv(_load_official_prices(spark, data_dir), folder, ROW_SEQ),
    )


def written_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stock validation report for the raw feed and return its lines."""
    outputs = OutputFolder(spark, scratch_folder(spark, "report"))
    outputs.write_report(
        validate(_load_feed(spark, data_dir), STOCK_RULES).first().report
    )
    return outputs.read_report()


def closes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sequence number, key and closing price of each official bar."""
    return project(_load_official_prices(spark, data_dir), [ROW_SEQ, *BAR_KEY, "close"])


def required_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the country table has the three measure columns and select them."""
    return require_columns(_load_countries(spark, data_dir), MEASURES).select(
        ROW_SEQ, *MEASURES
    )


def optional_regional_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the regional GDP share to the country table if it has a region column."""
    return with_regional_share(_load_countries(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop countries that are missing any of the three measures."""
    return drop_missing(_load_countries(spark, data_dir), MEASURES)


def gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP per capita for each country."""
    countries = _load_countries(spark, data_dir).select(ROW_SEQ, "gdp", "population")
    return with_ratio(countries, "gdp", "population", PER_CAPITA)


def population_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population density for each country."""
    countries = _load_countries(spark, data_dir).select(
        ROW_SEQ, "population", "surface_area"
    )
    return with_ratio(countries, "population", "surface_area", DENSITY)


def countries_filled_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values in the country table."""
    return forward_fill(_load_countries(spark, data_dir), ROW_SEQ)


def countries_filled_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill missing values in the country table."""
    return backward_fill(_load_countries(spark, data_dir), ROW_SEQ)


def measures_with_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each measure with the column median."""
    return impute_median(required_measures(spark, data_dir), MEASURES)


def capped_gdp_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each country's GDP per capita at the 99th percentile."""
    return cap_at_quantile(
        gdp_per_capita(spark, data_dir), PER_CAPITA, OUTLIER_QUANTILE
    )


def merged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four feature tables for the official prices on series and date.

    Duplicate keys are quarantined and returned with null features and their row count in `copies`.
    """
    features = with_features(clean_prices(closes_only(spark, data_dir))).select(
        *BAR_KEY, *FEATURES
    )
    merged, quarantined = merge_stored_features(
        features, scratch_folder(spark, "stock")
    )
    return union_by_name([merged.withColumn("copies", F.lit(1)), quarantined])


def country_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the country table."""
    return summarize(_load_countries(spark, data_dir), {"total_countries": row_count()})


def mean_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted means of GDP per capita and population density."""
    metrics = {f"avg_{name}": mean(name) for name in (PER_CAPITA, DENSITY)}
    return summarize(with_ratios(_load_countries(spark, data_dir)), metrics)


def measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each measure across all countries."""
    metrics = {f"total_{name}": total(name) for name in MEASURES}
    return summarize(_load_countries(spark, data_dir), metrics)


def measure_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each measure."""
    return median(_load_countries(spark, data_dir), MEASURES)


def outlier_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of GDP per capita."""
    return quantile(gdp_per_capita(spark, data_dir), [PER_CAPITA], OUTLIER_QUANTILE)


def feed_fault_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each feed delivery contains missing values or negative prices."""
    feed = _load_feed(spark, data_dir)
    flags = {
        "has_missing": any_match(any_missing(feed)),
        "has_negative": any_match(any_negative(PRICES)),
    }
    return summarize(feed, flags, ["loaded_at"])


def raw_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary metrics for the country table before cleaning."""
    return summarize_countries(with_ratios(_load_countries(spark, data_dir)))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-period return for each official bar."""
    return pct_change(
        closes_only(spark, data_dir), "close", [SERIES], ROW_SEQ, 1, "daily_return"
    )


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-period return for each official bar."""
    closes = closes_only(spark, data_dir)
    return pct_change(closes, "close", [SERIES], ROW_SEQ, WEEK, "weekly_return")


def short_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over 7 daily returns for each official bar."""
    returns = ensure_checkpointed(daily_returns(spark, data_dir))
    return rolling_std(
        returns, "daily_return", [SERIES], ROW_SEQ, SHORT, "volatility_7"
    )


def long_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over 30 daily returns for each official bar."""
    returns = ensure_checkpointed(daily_returns(spark, data_dir))
    return rolling_std(
        returns, "daily_return", [SERIES], ROW_SEQ, LONG, "volatility_30"
    )


def short_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-bar moving average of official closes, null if any of the 7 is missing."""
    closes = closes_only(spark, data_dir)
    return rolling_mean(closes, "close", [SERIES], ROW_SEQ, SHORT, "moving_avg_7")


def long_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar moving average of official closes, null if any of the 30 is missing."""
    closes = closes_only(spark, data_dir)
    return rolling_mean(closes, "close", [SERIES], ROW_SEQ, LONG, "moving_avg_30")


def regional_gdp_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's share of regional GDP."""
    countries = _load_countries(spark, data_dir).select(ROW_SEQ, REGION, "gdp")
    return group_share(countries, "gdp", [REGION], "regional_gdp_ratio")


def missing_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw feed for missing values."""
    return _evaluate_rules(_load_feed(spark, data_dir), no_missing())


def negative_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each price column of the raw feed for negative values."""
    return _evaluate_rules(
        _load_feed(spark, data_dir),
        *(non_negative(p, STOCK_HEADERS[p]) for p in PRICES),
    )


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the raw feed for duplicate bar keys."""
    return _evaluate_rules(
        _load_feed(spark, data_dir), unique_key(BAR_KEY, DUPLICATE_MESSAGE)
    )


def outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check GDP per capita for high outliers before cleaning."""
    rule = no_high_outliers(PER_CAPITA, OUTLIER_QUANTILE, "GDP per capita")
    return _evaluate_rules(gdp_per_capita(spark, data_dir), rule)


def official_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stock validation rules on the official prices before forward-filling."""
    return _evaluate_rules(_load_official_prices(spark, data_dir), *STOCK_RULES.rules)


def gated_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the measures of complete rows, or return no rows if any is negative."""
    measures = drop_missing(required_measures(spark, data_dir), MEASURES)
    suite = country_rules("repair")
    tables = JobTables({}, "measures", measures, suite, validate(measures, suite))
    return publish(
        tables, OutputFolder(spark, scratch_folder(spark, "gate"))
    ).final_table()


def refreshed_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair and then the strict country job in one folder and list the outputs."""
    source = table_path(data_dir, "country_stats")
    folder = scratch_folder(spark, "country")
    run_country_job(spark, source, folder, policy="repair")
    return run_country_job(spark, source, folder, policy="strict").inventory()


def newest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the latest official delivery using only the trailing history rows."""
    prices = _load_official_prices(spark, data_dir)
    is_latest = is_true(F.col(ROW_SEQ) >= get_latest_delivery_start(prices))
    features = FeatureLog(spark, scratch_folder(spark, "features"))
    features.append(prices.filter(~is_latest))
    features.append(prices.filter(is_latest))
    return features.read().filter(is_latest)


def _load_official_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_as_null(load_table(spark, data_dir, "official_prices"))


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "index_prices")


def _load_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_as_null(load_table(spark, data_dir, "country_stats"))


def _evaluate_rules(df: DataFrame, *rules: Rule) -> DataFrame:
    suite = RuleSuite(rules)
    return rule_results(validate(df, suite), suite).drop("rule", "passed")
