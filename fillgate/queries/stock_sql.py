"""DuckDB reference queries for `fillgate.queries.stock`."""

from fillgate.queries.countries_sql import REPAIR_RULE_RESULTS, STRICT_RULE_RESULTS
from fillgate.queries.shared_sql import (
    ANY_NEGATIVE_PRICE,
    BAR_COLUMNS,
    FEATURES,
    FEED,
    OFFICIAL,
    STOCK_RULES,
    any_null,
    fill_nulls,
    report_lines,
    rule_results,
    with_features,
)

_FEED_FEATURES = with_features(fill_nulls(FEED))
_OFFICIAL_FEATURES = with_features(fill_nulls(OFFICIAL))
_FEED_RESULTS = rule_results(fill_nulls(FEED), STOCK_RULES)
_OFFICIAL_RESULTS = rule_results(fill_nulls(OFFICIAL), STOCK_RULES)
_ID_COLUMNS = "row_seq, index_name, trade_date"
_OUTCOME_AGGREGATES = (
    "bool_and(published) AS passed, greatest(count(message), 1) AS report_rows"
)

PUBLISHED_FEATURES = f"""
SELECT index_name, trade_date, {FEATURES} FROM {_OFFICIAL_FEATURES}
WHERE (SELECT bool_and(published) FROM {_OFFICIAL_RESULTS})"""

FEED_RULE_RESULTS = f"SELECT * FROM {_FEED_RESULTS}"

OUTPUTS_AFTER_EACH_RUN = f"""
WITH official AS (
    SELECT (SELECT count(*) FROM official_prices) AS input_rows, {_OUTCOME_AGGREGATES}
    FROM {_OFFICIAL_RESULTS}),
feed AS (SELECT (SELECT count(*) FROM index_prices), {_OUTCOME_AGGREGATES} FROM {_FEED_RESULTS}),
runs AS (
    SELECT *, last_value(if(passed, input_rows, NULL) IGNORE NULLS) OVER (ORDER BY run_no) AS kept
    FROM (SELECT 1 AS run_no, * FROM official UNION ALL SELECT 2, * FROM official
          UNION ALL SELECT 3, * FROM feed))
SELECT run_no, output_name, output_name <> 'features' OR passed AS written,
    CASE output_name WHEN 'report' THEN report_rows WHEN 'features' THEN kept ELSE input_rows END
        AS row_count
FROM (SELECT *, unnest(['cleaned', 'daily_returns', 'weekly_returns', 'volatility',
                        'moving_averages', 'report', 'features']) AS output_name FROM runs)"""

OUTPUTS_AFTER_RESTART = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(daily_return) AS daily, count(weekly_return) AS weekly,
        count(volatility_7) + count(volatility_30) AS volatility,
        count(moving_avg_7) + count(moving_avg_30) AS averages
    FROM {_OFFICIAL_FEATURES}),
outcome AS (SELECT {_OUTCOME_AGGREGATES} FROM {_OFFICIAL_RESULTS})
SELECT 'cleaned' AS output_name, 1 AS attempt, n AS row_count, 0::BIGINT AS value_count FROM sizes
UNION ALL SELECT 'daily_returns', 1, n, daily FROM sizes
UNION ALL SELECT 'weekly_returns', 1, n, weekly FROM sizes
UNION ALL SELECT 'volatility', 2, n, volatility FROM sizes
UNION ALL SELECT 'moving_averages', 2, n, averages FROM sizes
UNION ALL SELECT 'report', 2, report_rows, 0 FROM outcome
UNION ALL SELECT 'features', 2, n, daily + weekly + volatility + averages FROM sizes
    WHERE (SELECT passed FROM outcome)"""

DAILY_REPORT_LINES = " UNION ALL ".join(
    f"SELECT '{job}' AS job_name, * FROM {report_lines(results, success_message)}"
    for job, results, success_message in (
        ("stock_etl", _OFFICIAL_RESULTS, "Validation passed."),
        ("stock_etl_raw_feed", _FEED_RESULTS, "Validation passed."),
        (
            "country_etl_strict",
            f"({STRICT_RULE_RESULTS})",
            "Validation passed. No errors found.",
        ),
        (
            "country_etl_repair",
            f"({REPAIR_RULE_RESULTS})",
            "Validation passed. No errors found.",
        ),
    )
)

CLEANED_FEED = f"SELECT * FROM {fill_nulls(FEED)}"
DAILY_RETURNS = f"SELECT {_ID_COLUMNS}, daily_return FROM {_FEED_FEATURES}"
WEEKLY_RETURNS = f"SELECT {_ID_COLUMNS}, weekly_return FROM {_FEED_FEATURES}"
VOLATILITY = f"SELECT {_ID_COLUMNS}, volatility_7, volatility_30 FROM {_FEED_FEATURES}"
MOVING_AVERAGES = (
    f"SELECT {_ID_COLUMNS}, moving_avg_7, moving_avg_30 FROM {_FEED_FEATURES}"
)

MERGED_FEATURES = f"""
SELECT index_name, trade_date, {FEATURES} FROM {_FEED_FEATURES}
QUALIFY count(*) OVER (PARTITION BY index_name, trade_date) = 1"""

QUARANTINE_REASONS_AND_FEATURES = f"""
WITH faults AS (
    SELECT *, CASE WHEN {any_null(BAR_COLUMNS)} THEN 'missing'
                   WHEN {ANY_NEGATIVE_PRICE} THEN 'negative' END AS fault
    FROM {fill_nulls(FEED)}),
sorted_out AS (
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER (
        PARTITION BY index_name, trade_date, fault ORDER BY row_seq) > 1 THEN 'duplicate' END
    ) AS reason
    FROM faults)
SELECT row_seq, reason, {FEATURES} FROM {with_features("(FROM sorted_out WHERE reason IS NULL)")}
UNION ALL BY NAME SELECT row_seq, reason FROM sorted_out WHERE reason IS NOT NULL"""

SERIES_VALIDATION_RESULTS = f"""
SELECT index_name, count(*) AS row_count,
    count(*) FILTER ({any_null(BAR_COLUMNS)}) AS missing_rows,
    count(*) FILTER ({ANY_NEGATIVE_PRICE}) AS negative_rows,
    count(*) - count(DISTINCT [trade_date]) AS duplicate_rows,
    missing_rows + negative_rows + duplicate_rows = 0 AS published
FROM {fill_nulls(FEED, over="PARTITION BY index_name ORDER BY row_seq")} GROUP BY index_name"""
