"""DuckDB SQL equivalents of the exact (non-approximate) queries in `fillgate.queries.feed`."""

from __future__ import annotations

from fillgate.queries.shared_sql import (
    ANY_NEGATIVE_PRICE,
    BAR_COLUMNS,
    FEED,
    TRADE_DAY,
    any_null,
    nan_to_null,
    fill_nulls,
    quantile,
    ratio,
    rolling,
)

_KEYS, _VALUES = BAR_COLUMNS[:2], BAR_COLUMNS[2:]
_SERIES_WINDOW = "PARTITION BY index_name ORDER BY row_seq"
_VALID_PRICES = (
    "(FROM index_prices WHERE index_name IS NOT NULL AND isfinite(close) AND close > 0)"
)


def _profile(
    table: str, texts: tuple[str, ...], numeric_columns: tuple[str, ...]
) -> str:
    select_template = (
        "SELECT '{}' AS table_name, '{}' AS column_name, count(*) AS row_count"
    )
    numeric_queries = (
        f"""{select_template.format(table, name)}, count(*) - count(v) AS missing_count,
            count(*) FILTER (v < 0) AS negative_count, count(*) FILTER (v = 0) AS zero_count,
            count(*) FILTER (isinf(v)) AS infinite_count, min(v) FILTER (isfinite(v)) AS min_value,
            max(v) FILTER (isfinite(v)) AS max_value, avg(v) FILTER (isfinite(v)) AS mean_value
        FROM (SELECT {nan_to_null(f"{name}::DOUBLE")} AS v FROM {table})"""
        for name in numeric_columns
    )
    text_queries = (
        f"{select_template.format(table, name)}, count(*) - count({name}) AS missing_count FROM {table}"
        for name in texts
    )
    return " UNION ALL BY NAME ".join([*numeric_queries, *text_queries])


COLUMN_PROFILES = " UNION ALL BY NAME ".join(
    [
        _profile("index_prices", _KEYS, _VALUES),
        _profile("official_prices", _KEYS, _VALUES),
        _profile(
            "country_stats",
            ("country_name", "region", "income_group", "source_note"),
            ("country_id", "population", "gdp", "surface_area", "urban_pct"),
        ),
    ]
)

_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in _VALUES)
_WITH_NULL_COUNT = f"""(
    SELECT *, {_NULL_COUNT} AS gaps, if(index_name IS NULL, row_seq, NULL) AS own FROM {FEED})"""
FILLED_WITHIN_SERIES = f"""
SELECT row_seq, {", ".join(BAR_COLUMNS)}, gaps - ({_NULL_COUNT}) AS filled_cells
FROM {fill_nulls(_WITH_NULL_COUNT, _VALUES, "PARTITION BY index_name, own ORDER BY row_seq")}"""

FILLED_BACKWARD = f"SELECT * EXCLUDE (loaded_at) FROM {fill_nulls(FEED, over='ORDER BY row_seq DESC')}"

CAPPED_RETURNS = f"""
WITH returns AS (
    SELECT row_seq, index_name,
        {ratio("close", f"lag(close) OVER ({_SERIES_WINDOW})")} - 1 AS daily_return,
        if(isfinite(daily_return), daily_return, NULL) AS usable
    FROM {fill_nulls(FEED, ["close"], _SERIES_WINDOW)} WHERE index_name IS NOT NULL)
SELECT *, if(daily_return > return_cap, return_cap, daily_return) AS capped_return
FROM (SELECT * EXCLUDE (usable), {quantile("usable", 0.99, "PARTITION BY index_name")} AS return_cap
      FROM returns)"""

SPIKES = f"""
WITH returns AS (
    SELECT *, close / lag(close) OVER ({_SERIES_WINDOW}) - 1 AS daily_return FROM {_VALID_PRICES}),
measured AS (
    SELECT *, {rolling("stddev_samp", "daily_return", 30)} AS volatility
    FROM returns WINDOW w AS ({_SERIES_WINDOW}))
SELECT row_seq, index_name, trade_date, daily_return,
    lag(volatility) OVER ({_SERIES_WINDOW}) AS prior_volatility,
    daily_return / prior_volatility AS score
FROM measured QUALIFY prior_volatility > 1e-9 AND abs(score) > 4"""

RETURNS_ACROSS_RENAMES = f"""
WITH RECURSIVE walks AS (
    SELECT index_name, [index_name] AS passed, renamed_to AS reached
    FROM index_listings WHERE renamed_to IS NOT NULL
    UNION ALL
    SELECT w.index_name, list_append(passed, reached), l.renamed_to
    FROM walks w JOIN index_listings l ON l.index_name = reached
    WHERE l.renamed_to IS NOT NULL AND NOT list_contains(passed, reached)),
ends AS (
    SELECT index_name,
        if(list_contains(passed, reached),
           list_min(passed[list_position(passed, reached):]), reached)
            AS last_name
    FROM walks QUALIFY len(passed) = max(len(passed)) OVER (PARTITION BY index_name))
SELECT row_seq, index_name, coalesce(last_name, index_name) AS current_name, trade_date,
    close / lag(close) OVER (PARTITION BY current_name ORDER BY row_seq) - 1 AS daily_return
FROM {_VALID_PRICES} LEFT JOIN ends USING (index_name)"""

_WITH_RAW_KEY = f"(SELECT *, [index_name, trade_date] AS raw_key FROM {FEED})"
DUPLICATE_KEYS = f"""
SELECT index_name, trade_date, count(*) AS copies,
    count(*) FILTER (raw_key IS DISTINCT FROM [index_name, trade_date]) AS filled_copies,
    count(DISTINCT (open, high, low, close, volume, 1)) AS versions,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM {fill_nulls(_WITH_RAW_KEY, _KEYS)} GROUP BY index_name, trade_date HAVING count(*) > 1"""

DELIVERY_TREND = f"""
SELECT loaded_at, count(*) AS row_count, count(DISTINCT index_name) AS series_count,
    count(*) FILTER ({any_null(BAR_COLUMNS)}) AS missing_rows,
    count(*) FILTER ({ANY_NEGATIVE_PRICE}) AS negative_rows,
    count(*) FILTER (copy_no > 1 AND NOT {any_null(_KEYS)}) AS repeated_rows,
    count(*) FILTER (trade_day < reached AND index_name IS NOT NULL) AS out_of_order_rows
FROM (
    SELECT *, {TRADE_DAY} AS trade_day, max(trade_day) OVER ({_SERIES_WINDOW}) AS reached,
        row_number() OVER (PARTITION BY index_name, trade_date ORDER BY row_seq) AS copy_no
    FROM {FEED})
GROUP BY loaded_at"""

LEAKED_FILLS = " UNION ALL ".join(
    f"""
    SELECT c.row_seq, '{price_column}' AS column_name, c.index_name, donor_row_seq,
        d.index_name AS donor_index_name, d.{price_column} AS leaked_value, own_value
    FROM (
        SELECT *,
            max(row_seq) FILTER ({price_column} IS NOT NULL) OVER (ORDER BY row_seq) AS donor_row_seq,
            last_value({price_column} IGNORE NULLS) OVER ({_SERIES_WINDOW}) AS own_value
        FROM {FEED}) c
    JOIN index_prices d ON d.row_seq = donor_row_seq
    WHERE c.{price_column} IS NULL AND c.index_name <> d.index_name"""
    for price_column in ("open", "high", "low", "close")
)

MISSING_CLOSE_RUNS = f"""
SELECT index_name, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
    count(*) AS run_length, max(previous) AS close_before, max(next) AS close_after
FROM (
    SELECT *, count(close) OVER w AS run_no,
        lag(close) OVER w AS previous, lead(close) OVER w AS next
    FROM {FEED} WHERE index_name IS NOT NULL WINDOW w AS ({_SERIES_WINDOW}))
WHERE close IS NULL GROUP BY index_name, run_no"""

VALUE_QUANTILES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {percentile} AS pct, count(*) AS value_count,
        quantile_cont({name}::DOUBLE, {percentile} / 100) AS quantile_value
    FROM index_prices WHERE isfinite({name}::DOUBLE)"""
    for name in _VALUES
    for percentile in (1, 50, 99)
)
