"""DuckDB reference queries for `fillgate.queries.steps`."""

from __future__ import annotations

from collections.abc import Sequence

from fillgate.queries.countries_sql import REPAIR_RULE_RESULTS, STRICT_RULE_RESULTS
from fillgate.queries.shared_sql import (
    ANY_NEGATIVE_PRICE,
    BAR_COLUMNS,
    COUNTRIES,
    COUNTRY_DETAILS,
    FEATURES,
    FEED,
    IS_COMPLETE,
    MEASURES,
    OFFICIAL,
    OUTLIER_RULE,
    STOCK_RULES,
    SUMMARY,
    any_null,
    cap_gdp_per_capita,
    nan_to_null,
    fill_nulls,
    quantile,
    ratio,
    report_lines,
    rolling,
    rule_results,
    with_features,
    impute_medians,
    with_p99,
    with_ratios,
    with_share,
)

_SERIES_WINDOW = "PARTITION BY index_name ORDER BY row_seq"
_RATIOS = with_ratios(COUNTRIES)
_OFFICIAL_FEATURES = with_features(fill_nulls(OFFICIAL))

EXPORTED_PRICES = f"SELECT * EXCLUDE (row_seq) FROM {OFFICIAL}"
REPORT_LINES = f"""
SELECT line_no, line_text
FROM {report_lines(rule_results(FEED, STOCK_RULES), "Validation passed.")}"""
CLOSES = f"SELECT row_seq, index_name, trade_date, close FROM {OFFICIAL}"
MEASURES_ONLY = f"SELECT row_seq, population, gdp, surface_area FROM {COUNTRIES}"
COUNTRIES_WITH_SHARE = f"SELECT * FROM {with_share(COUNTRIES)}"
COMPLETE_ROWS = f"SELECT * FROM {COUNTRIES} WHERE {IS_COMPLETE}"
GDP_PER_CAPITA = f"SELECT row_seq, gdp, population, gdp_per_capita FROM {_RATIOS}"
POPULATION_DENSITY = (
    f"SELECT row_seq, population, surface_area, population_density FROM {_RATIOS}"
)
FILLED_FORWARD = f"SELECT * FROM {fill_nulls(COUNTRIES, COUNTRY_DETAILS + MEASURES)}"
FILLED_BACKWARD = f"""
SELECT * FROM {fill_nulls(COUNTRIES, COUNTRY_DETAILS + MEASURES, "ORDER BY row_seq DESC")}"""
MEASURES_WITH_MEDIANS = f"SELECT * FROM {impute_medians(f'({MEASURES_ONLY})')}"
CAPPED_GDP_PER_CAPITA = f"SELECT * FROM {cap_gdp_per_capita(f'({GDP_PER_CAPITA})')}"
REGIONAL_SHARES = (
    f"SELECT row_seq, region, gdp, regional_gdp_ratio FROM {with_share(COUNTRIES)}"
)

MERGED_FEATURES = f"""
(SELECT index_name, trade_date, {FEATURES}, 1 AS copies FROM {_OFFICIAL_FEATURES}
 QUALIFY count(*) OVER (PARTITION BY index_name, trade_date) = 1)
UNION ALL BY NAME
SELECT index_name, trade_date, count(*) AS copies FROM {fill_nulls(OFFICIAL)}
GROUP BY index_name, trade_date HAVING copies > 1"""

RAW_SUMMARY = f"SELECT {SUMMARY} FROM {_RATIOS}"
COUNTRY_COUNT = "SELECT count(*) AS total_countries FROM country_stats"
MEAN_RATIOS = f"SELECT avg_gdp_per_capita, avg_population_density FROM ({RAW_SUMMARY})"
_TOTALS = ", ".join(
    f"{nan_to_null(f'coalesce(sum({m}::DOUBLE), 0)')} AS total_{m}" for m in MEASURES
)
MEASURE_TOTALS = f"SELECT {_TOTALS} FROM {COUNTRIES}"
_MEDIANS = ", ".join(f"{quantile(name, 0.5)} AS {name}" for name in MEASURES)
MEASURE_MEDIANS = f"SELECT {_MEDIANS} FROM {COUNTRIES}"
OUTLIER_THRESHOLD = (
    f"SELECT {quantile('gdp_per_capita', 0.99)} AS gdp_per_capita FROM {_RATIOS}"
)

VIOLATION_FLAGS = f"""
SELECT loaded_at, bool_or({any_null(BAR_COLUMNS)}) AS has_missing,
    bool_or({ANY_NEGATIVE_PRICE}) AS has_negative
FROM {FEED} GROUP BY loaded_at"""


def _with_series_window(table: str, expr: str, output_col: str) -> str:
    return f"""SELECT *, if(index_name IS NULL, NULL, {expr}) AS {output_col}
        FROM ({table}) WINDOW w AS ({_SERIES_WINDOW})"""


def _returns_sql(periods: int, output_col: str) -> str:
    filled = _with_series_window(
        CLOSES, "last_value(close IGNORE NULLS) OVER w", "known"
    )
    return_expr = ratio("known", f"lag(known, {periods}) OVER w") + " - 1"
    return f"SELECT * EXCLUDE (known) FROM ({_with_series_window(filled, return_expr, output_col)})"


def _validation_sql(table: str, rules: Sequence[tuple[str, str]]) -> str:
    return f"SELECT * EXCLUDE (published) FROM {rule_results(table, rules)}"


DAILY_RETURNS = _returns_sql(1, "daily_return")
WEEKLY_RETURNS = _returns_sql(5, "weekly_return")
SHORT_VOLATILITY = _with_series_window(
    DAILY_RETURNS, rolling("stddev_samp", "daily_return", 7), "volatility_7"
)
LONG_VOLATILITY = _with_series_window(
    DAILY_RETURNS, rolling("stddev_samp", "daily_return", 30), "volatility_30"
)
SHORT_MOVING_AVERAGE = _with_series_window(
    CLOSES, rolling("avg", "close", 7), "moving_avg_7"
)
LONG_MOVING_AVERAGE = _with_series_window(
    CLOSES, rolling("avg", "close", 30), "moving_avg_30"
)

MISSING_VALUE_CHECK = _validation_sql(FEED, STOCK_RULES[:1])
NEGATIVE_PRICE_CHECK = _validation_sql(FEED, STOCK_RULES[1:5])
DUPLICATE_KEY_CHECK = _validation_sql(FEED, STOCK_RULES[5:])
OUTLIER_CHECK = _validation_sql(with_p99(_RATIOS), [OUTLIER_RULE])
OFFICIAL_PRICE_REPORT = _validation_sql(OFFICIAL, STOCK_RULES)

VALIDATED_MEASURES = f"""
SELECT * FROM ({MEASURES_ONLY}) WHERE {IS_COMPLETE}
QUALIFY min(least(population, gdp, surface_area)) OVER () >= 0"""

REFRESHED_OUTPUTS = f"""
WITH strict_run AS ({STRICT_RULE_RESULTS}), repair_run AS ({REPAIR_RULE_RESULTS})
SELECT 'cleaned' AS output_name, true AS written, count(*) AS row_count FROM ({COMPLETE_ROWS})
UNION ALL SELECT 'report', true, greatest(count(message), 1) FROM strict_run
UNION ALL SELECT 'summary', bool_and(published),
    if(bool_and(published) OR (SELECT bool_and(published) FROM repair_run), 1, NULL)
FROM strict_run
UNION ALL SELECT 'medians', false,
    {" + ".join(f"(count({name}) BETWEEN 1 AND count(*) - 1)::INT" for name in MEASURES)}
FROM {COUNTRIES}"""

LATEST_FEATURES = f"""
SELECT row_seq, index_name, trade_date, {FEATURES} FROM {_OFFICIAL_FEATURES}
WHERE row_seq >= (SELECT min(row_seq) FROM official_prices
                  WHERE loaded_at = (SELECT max(loaded_at) FROM official_prices))"""
