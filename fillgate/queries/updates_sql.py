"""DuckDB SQL equivalents of `fillgate.queries.updates`, each written as a full recompute."""

from fillgate.queries.shared_sql import (
    BAR_COLUMNS,
    CORRECTIONS,
    COUNTRIES,
    FEATURES,
    FEED,
    IS_COMPLETE,
    MEASURES,
    OFFICIAL,
    REVISIONS,
    LATEST_FILINGS,
    SUMMARY,
    TRADE_DAY,
    any_null,
    fill_nulls,
    with_features,
    with_ratios,
    with_share,
)

_SERIES_DATE_WINDOW = "PARTITION BY index_name ORDER BY trade_date"
_COUNTRY_VALUE_COLUMNS = ("region", *MEASURES)

FEED_FEATURES = f"""
SELECT row_seq, index_name, trade_date, {FEATURES} FROM {with_features(fill_nulls(FEED))}"""

APPENDED_FEATURES = f"""
SELECT *, row_seq >= (SELECT min(row_seq) FROM index_prices
                      WHERE loaded_at = (SELECT max(loaded_at) FROM index_prices)) AS appended
FROM ({FEED_FEATURES})"""

CORRECTED_BARS = f"""
SELECT {", ".join(BAR_COLUMNS)}, correction_id
FROM (FROM {OFFICIAL} UNION ALL BY NAME FROM {CORRECTIONS})
WHERE index_name IS NOT NULL AND trade_date IS NOT NULL
QUALIFY is_delete IS NOT TRUE AND row_number() OVER (
    PARTITION BY index_name, trade_date
    ORDER BY issued_at DESC NULLS LAST, correction_id DESC, row_seq DESC) = 1"""

RESTATED_FEATURES = f"""
SELECT index_name, trade_date, {FEATURES}, EXISTS (
    FROM price_corrections c WHERE c.index_name = f.index_name AND c.trade_date IS NOT NULL
) AS restated
FROM {with_features(fill_nulls(f"({CORRECTED_BARS})", ["close"], _SERIES_DATE_WINDOW), _SERIES_DATE_WINDOW)} f"""

_LATEST_VALUES = ", ".join(
    f"last({n} ORDER BY report_year, issued_at, revision_id) FILTER ({n} IS NOT NULL) AS {n}"
    for n in _COUNTRY_VALUE_COLUMNS
)
_MERGED_COUNTRIES = f"""(
    SELECT country_id, {", ".join(f"coalesce(r.{n}, s.{n}) AS {n}" for n in _COUNTRY_VALUE_COLUMNS)},
        CASE WHEN row_seq IS NULL THEN 'inserted'
             WHEN {" OR ".join(f"coalesce(r.{n}, s.{n}) IS DISTINCT FROM s.{n}" for n in _COUNTRY_VALUE_COLUMNS)}
             THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM (FROM {COUNTRIES} WHERE country_id IS NOT NULL
          QUALIFY row_seq = max(row_seq) OVER (PARTITION BY country_id)) s
    FULL JOIN (SELECT country_id, {_LATEST_VALUES} FROM {REVISIONS}
               WHERE country_id IS NOT NULL AND report_year IS NOT NULL GROUP BY country_id) r
    USING (country_id))"""
REVISED_COUNTRIES = f"""
SELECT * EXCLUDE (change_kind), change_kind FROM {with_share(with_ratios(_MERGED_COUNTRIES))}"""

VIOLATIONS_PER_SERIES = f"""
SELECT index_name, count(*) AS row_count, count(*) FILTER ({any_null(BAR_COLUMNS)}) AS missing_rows,
    count(*) FILTER (open < 0) AS negative_open, count(*) FILTER (high < 0) AS negative_high,
    count(*) FILTER (low < 0) AS negative_low, count(*) FILTER (close < 0) AS negative_close,
    count(*) - count(DISTINCT [trade_date]) AS duplicate_rows,
    missing_rows + negative_open + negative_high + negative_low + negative_close
        + duplicate_rows > 0 AS failed
FROM {FEED} GROUP BY index_name"""

DAILY_BARS = f"""
SELECT index_name, trade_day, arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, trade_date) AS close, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS bar_count
FROM (
    SELECT *, {TRADE_DAY} AS trade_day FROM index_prices
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND least(open, high, low, close) >= 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY index_name, trade_date))
WHERE index_name IS NOT NULL AND trade_day IS NOT NULL GROUP BY index_name, trade_day"""

REGION_TOTALS = f"""
SELECT report_year, region, {SUMMARY} FROM {with_ratios(LATEST_FILINGS)}
WHERE {IS_COMPLETE} GROUP BY report_year, region"""

_BAR_VALUE_COLUMNS = BAR_COLUMNS[2:]
_LATEST_OFFICIAL_BARS = f"""(
    FROM {OFFICIAL} WHERE index_name IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY index_name, trade_date))"""
_BAR_VERSION_WINDOW = """WINDOW w AS (
    PARTITION BY index_name, trade_date ORDER BY issued_at NULLS FIRST, correction_id)"""

BAR_VERSIONS = f"""
WITH events AS (
    SELECT * REPLACE ({", ".join(f"if(is_delete, NULL, {n}) AS {n}" for n in _BAR_VALUE_COLUMNS)}),
        if(is_delete, NULL, row({", ".join(_BAR_VALUE_COLUMNS)})) AS state
    FROM (FROM {_LATEST_OFFICIAL_BARS} UNION ALL BY NAME SELECT DISTINCT * FROM {CORRECTIONS})
    WHERE index_name IS NOT NULL AND trade_date IS NOT NULL),
changes AS (
    SELECT *, greatest(issued_at, max(loaded_at) OVER w) AS valid_from FROM events {_BAR_VERSION_WINDOW}
    QUALIFY state IS DISTINCT FROM lag(state) OVER w)
SELECT index_name, trade_date, row_number() OVER w AS version_no, {", ".join(_BAR_VALUE_COLUMNS)},
    coalesce(is_delete, false) AS withdrawn, correction_id, valid_from,
    lead(valid_from) OVER w AS valid_to
FROM changes {_BAR_VERSION_WINDOW}"""


def _unpivot_features(bars: str) -> str:
    features = with_features(
        fill_nulls(bars, ["close"], _SERIES_DATE_WINDOW), _SERIES_DATE_WINDOW
    )
    return f"""(SELECT index_name, trade_date, unnest({FEATURES.split(", ")}) AS feature_name,
        unnest([{FEATURES}]) AS figure, true AS present FROM {features})"""


FEATURE_DIFFERENCES = f"""
SELECT index_name, trade_date, feature_name,
    CASE WHEN a.present IS NULL THEN 'added' WHEN b.present IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    a.figure AS old_value, b.figure AS new_value
FROM {_unpivot_features(_LATEST_OFFICIAL_BARS)} a
FULL JOIN {_unpivot_features(f"({CORRECTED_BARS})")} b USING (index_name, trade_date, feature_name)
WHERE change_kind <> 'changed' OR CASE WHEN isfinite(a.figure) AND isfinite(b.figure)
    THEN abs(a.figure - b.figure) > 1e-6 * greatest(1, abs(a.figure))
    ELSE a.figure IS DISTINCT FROM b.figure END"""
