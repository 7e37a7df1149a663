"""Check every query with an exact result against its DuckDB reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fillgate.queries import (
    countries,
    countries_sql,
    csv_files,
    csv_files_sql,
    feed,
    feed_sql,
    markets,
    markets_sql,
    steps,
    steps_sql,
    stock,
    stock_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_matches_sql

JOBS_AND_REPORTS = {
    stock.stock_etl: stock_sql.PUBLISHED_FEATURES,
    stock.stock_etl_raw_feed: stock_sql.FEED_RULE_RESULTS,
    stock.stock_etl_refresh: stock_sql.OUTPUTS_AFTER_EACH_RUN,
    stock.stock_etl_restart: stock_sql.OUTPUTS_AFTER_RESTART,
    stock.daily_run_reports: stock_sql.DAILY_REPORT_LINES,
    stock.stock_cleaned: stock_sql.CLEANED_FEED,
    stock.stock_daily_returns: stock_sql.DAILY_RETURNS,
    stock.stock_weekly_returns: stock_sql.WEEKLY_RETURNS,
    stock.stock_volatility: stock_sql.VOLATILITY,
    stock.stock_moving_averages: stock_sql.MOVING_AVERAGES,
    stock.stock_feature_merge: stock_sql.MERGED_FEATURES,
    stock.stock_quarantine: stock_sql.QUARANTINE_REASONS_AND_FEATURES,
    stock.stock_gate_by_series: stock_sql.SERIES_VALIDATION_RESULTS,
    countries.country_etl_strict: countries_sql.STRICT_RULE_RESULTS,
    countries.country_etl_repair: countries_sql.PUBLISHED_SUMMARY,
    countries.country_etl_refresh: countries_sql.SUMMARY_AFTER_EACH_EDITION,
    countries.country_cleaned_strict: countries_sql.CLEANED_STRICT,
    countries.country_cleaned_repair: countries_sql.REPAIRED,
    countries.country_repair_audit: countries_sql.REPAIR_AUDIT,
    countries.country_policy_comparison: countries_sql.POLICY_SUMMARIES,
    countries.country_high_outliers: countries_sql.HIGH_OUTLIERS,
    countries.iterative_outlier_trim: countries_sql.TRIMMED_OUTLIERS,
    countries.regional_median_impute: countries_sql.IMPUTED_BY_REGION,
    countries.region_summary: countries_sql.REGION_SUMMARIES,
    countries.country_growth: countries_sql.YEARLY_GROWTH,
    csv_files.price_csv_scan: csv_files_sql.SCANNED_PRICES,
    csv_files.country_csv_scan: csv_files_sql.SCANNED_COUNTRIES,
    csv_files.csv_header_check: csv_files_sql.HEADER_CHECKS,
    csv_files.csv_type_inference: csv_files_sql.COLUMN_TYPES,
    csv_files.country_csv_export: csv_files_sql.EXPORTED_COUNTRIES,
    csv_files.stock_etl_from_csv: csv_files_sql.FEATURES_OF_PASSING_FILES,
    csv_files.country_etl_strict_from_csv: csv_files_sql.STRICT_FILE_RESULTS,
    csv_files.country_etl_repair_from_csv: csv_files_sql.REPAIR_FILE_RESULTS,
    csv_files.country_files_cleaned_csv: csv_files_sql.CLEANED_COUNTRY_FILES,
    csv_files.landed_file_refusal: csv_files_sql.FILE_OUTCOMES,
    updates.price_version_history: updates_sql.BAR_VERSIONS,
    updates.stock_features_diff: updates_sql.FEATURE_DIFFERENCES,
    updates.stock_features_append: updates_sql.APPENDED_FEATURES,
    updates.price_corrections_upsert: updates_sql.CORRECTED_BARS,
    updates.stock_features_restate: updates_sql.RESTATED_FEATURES,
    updates.country_revisions_upsert: updates_sql.REVISED_COUNTRIES,
    updates.stream_stock_features: updates_sql.FEED_FEATURES,
    updates.stream_stock_validation: updates_sql.VIOLATIONS_PER_SERIES,
    updates.stream_daily_bars: updates_sql.DAILY_BARS,
    updates.stream_corrections_upsert: updates_sql.CORRECTED_BARS,
    updates.stream_region_totals: updates_sql.REGION_TOTALS,
    updates.stream_csv_gate: csv_files_sql.PRICE_FILE_VERDICTS,
    feed.column_quality_profile: feed_sql.COLUMN_PROFILES,
    feed.series_forward_fill: feed_sql.FILLED_WITHIN_SERIES,
    feed.price_backward_fill: feed_sql.FILLED_BACKWARD,
    feed.series_return_cap: feed_sql.CAPPED_RETURNS,
    feed.return_spikes: feed_sql.SPIKES,
    feed.renamed_series_returns: feed_sql.RETURNS_ACROSS_RENAMES,
    feed.duplicate_price_keys: feed_sql.DUPLICATE_KEYS,
    feed.delivery_quality_trend: feed_sql.DELIVERY_TREND,
    feed.fill_leak_audit: feed_sql.LEAKED_FILLS,
    feed.close_gap_runs: feed_sql.MISSING_CLOSE_RUNS,
    feed.price_exact_quantiles: feed_sql.VALUE_QUANTILES,
    markets.stock_features_by_date: markets_sql.FEATURES_BY_DAY,
    markets.calendar_gap_fill: markets_sql.CLOSES_ON_ALL_SESSIONS,
    markets.calendar_week_returns: markets_sql.WEEKLY_CLOSES,
    markets.series_summary: markets_sql.SERIES_SUMMARIES,
    markets.moving_average_crossovers: markets_sql.CROSSOVERS,
    markets.most_volatile_series: markets_sql.MOST_VOLATILE,
    markets.benchmark_beta: markets_sql.BETAS,
    markets.market_volume_share: markets_sql.VOLUME_SHARES,
    markets.region_market_summary: markets_sql.REGIONAL_RETURNS,
    markets.return_correlations: markets_sql.CORRELATIONS,
    markets.comovement_groups: markets_sql.COMOVING_GROUPS,
}

SINGLE_STEPS = {
    steps.exported_prices: steps_sql.EXPORTED_PRICES,
    steps.written_report: steps_sql.REPORT_LINES,
    steps.closes_only: steps_sql.CLOSES,
    steps.required_measures: steps_sql.MEASURES_ONLY,
    steps.optional_regional_share: steps_sql.COUNTRIES_WITH_SHARE,
    steps.complete_rows: steps_sql.COMPLETE_ROWS,
    steps.gdp_per_capita: steps_sql.GDP_PER_CAPITA,
    steps.population_density: steps_sql.POPULATION_DENSITY,
    steps.countries_filled_forward: steps_sql.FILLED_FORWARD,
    steps.countries_filled_backward: steps_sql.FILLED_BACKWARD,
    steps.measures_with_medians: steps_sql.MEASURES_WITH_MEDIANS,
    steps.capped_gdp_per_capita: steps_sql.CAPPED_GDP_PER_CAPITA,
    steps.merged_features: steps_sql.MERGED_FEATURES,
    steps.country_count: steps_sql.COUNTRY_COUNT,
    steps.mean_ratios: steps_sql.MEAN_RATIOS,
    steps.measure_totals: steps_sql.MEASURE_TOTALS,
    steps.measure_medians: steps_sql.MEASURE_MEDIANS,
    steps.outlier_limit: steps_sql.OUTLIER_THRESHOLD,
    steps.feed_fault_flags: steps_sql.VIOLATION_FLAGS,
    steps.raw_country_summary: steps_sql.RAW_SUMMARY,
    steps.daily_returns: steps_sql.DAILY_RETURNS,
    steps.weekly_returns: steps_sql.WEEKLY_RETURNS,
    steps.short_volatility: steps_sql.SHORT_VOLATILITY,
    steps.long_volatility: steps_sql.LONG_VOLATILITY,
    steps.short_moving_average: steps_sql.SHORT_MOVING_AVERAGE,
    steps.long_moving_average: steps_sql.LONG_MOVING_AVERAGE,
    steps.regional_gdp_shares: steps_sql.REGIONAL_SHARES,
    steps.missing_value_check: steps_sql.MISSING_VALUE_CHECK,
    steps.negative_price_check: steps_sql.NEGATIVE_PRICE_CHECK,
    steps.duplicate_key_check: steps_sql.DUPLICATE_KEY_CHECK,
    steps.outlier_check: steps_sql.OUTLIER_CHECK,
    steps.official_price_report: steps_sql.OFFICIAL_PRICE_REPORT,
    steps.gated_measures: steps_sql.VALIDATED_MEASURES,
    steps.refreshed_outputs: steps_sql.REFRESHED_OUTPUTS,
    steps.newest_features: steps_sql.LATEST_FEATURES,
}

ALL_QUERIES = JOBS_AND_REPORTS | SINGLE_STEPS

# Queries that take a separate code path for empty input.
EMPTY_TABLE_QUERIES = (
    stock.stock_etl_raw_feed,
    countries.country_etl_strict,
    countries.country_etl_repair,
    countries.country_etl_refresh,
    countries.country_repair_audit,
    countries.iterative_outlier_trim,
    csv_files.price_csv_scan,
    csv_files.country_csv_export,
    csv_files.landed_file_refusal,
    updates.stock_features_append,
    updates.stream_csv_gate,
    updates.stream_daily_bars,
    feed.price_exact_quantiles,
    feed.renamed_series_returns,
    markets.comovement_groups,
)

CASES = [
    *((query, "small_dir") for query in JOBS_AND_REPORTS),
    *((query, "awkward_dir") for query in ALL_QUERIES),
    *((query, "empty_dir") for query in EMPTY_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases four at a time, since one small query leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), ALL_QUERIES[query], data_dir)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (query, data_fixture): pool.submit(
            compare, query, request.getfixturevalue(data_fixture)
        )
        for query, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "tables"), CASES)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
