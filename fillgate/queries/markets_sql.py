"""DuckDB SQL equivalents of the queries in `fillgate.queries.markets`."""

from fillgate.queries.shared_sql import FEATURES, TRADE_DAY, ratio, with_features

_BY_DAY = "PARTITION BY index_name ORDER BY trade_day"

_CLOSES = f"""(
    SELECT index_name, {TRADE_DAY} AS trade_day, close FROM index_prices
    WHERE index_name IS NOT NULL AND trade_day IS NOT NULL AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (
        PARTITION BY index_name, trade_day ORDER BY trade_date DESC, row_seq DESC) = 1)"""
_FEATURES = with_features(_CLOSES, _BY_DAY)
_RETURNS = f"""(
    SELECT *, close / lag(close) OVER ({_BY_DAY}) - 1 AS r FROM {_CLOSES} QUALIFY r IS NOT NULL)"""

FEATURES_BY_DAY = f"SELECT index_name, trade_day, close, {FEATURES} FROM {_FEATURES}"

CLOSES_ON_ALL_SESSIONS = f"""
WITH closes AS {_CLOSES},
sessions AS (
    SELECT DISTINCT index_name, session_date
    FROM (SELECT index_name, min(trade_day) AS first_day, max(trade_day) AS last_day
          FROM closes GROUP BY index_name)
    JOIN index_listings USING (index_name) JOIN market_calendar USING (market_code)
    WHERE session_date BETWEEN first_day AND last_day)
SELECT s.index_name, session_date, trade_day AS source_day, close,
    trade_day <> session_date AS is_filled
FROM sessions s ASOF JOIN closes c ON s.index_name = c.index_name AND session_date >= trade_day"""

WEEKLY_CLOSES = f"""
WITH weekly AS (
    SELECT index_name, date_trunc('week', trade_day)::DATE AS week_start,
        count(*)::INT AS day_count, avg(close) AS mean_close,
        arg_max(close, trade_day) AS week_close
    FROM {_CLOSES} GROUP BY ALL)
SELECT w.*, w.week_close / p.week_close - 1 AS week_return
FROM weekly w
LEFT JOIN weekly p ON p.index_name = w.index_name AND p.week_start = w.week_start - 7"""

SERIES_SUMMARIES = f"""
SELECT index_name, min(trade_day) AS first_day, max(trade_day) AS last_day, count(*) AS day_count,
    arg_max(close, trade_day) AS last_close,
    last_close / arg_min(close, trade_day) - 1 AS total_return,
    avg(r) AS mean_return, stddev_samp(r) AS volatility, max(1 - close / peak) AS max_drawdown
FROM (SELECT *, close / lag(close) OVER w - 1 AS r, max(close) OVER w AS peak
      FROM {_CLOSES} WINDOW w AS ({_BY_DAY}))
GROUP BY index_name"""

CROSSOVERS = f"""
SELECT index_name, trade_day, side, moving_avg_7, moving_avg_30
FROM (SELECT *, moving_avg_7 / moving_avg_30 - 1 AS gap,
          CASE WHEN gap > 1e-9 THEN 'above' WHEN gap < -1e-9 THEN 'below' END AS side
      FROM {_FEATURES})
QUALIFY side <> lag(side IGNORE NULLS) OVER ({_BY_DAY})"""

MOST_VOLATILE = f"""
SELECT trade_day,
    (row_number() OVER (PARTITION BY trade_day ORDER BY volatility_30 DESC, index_name))::INT
        AS place,
    index_name, volatility_30
FROM {_FEATURES} WHERE volatility_30 IS NOT NULL QUALIFY place <= 10"""

BETAS = f"""
WITH returns AS {_RETURNS}
SELECT index_name, trade_day, r - market AS excess_return,
    CASE WHEN count(*) OVER w = 30 AND var_samp(market) OVER w >= 1e-18
        THEN covar_samp(r, market) OVER w / var_samp(market) OVER w END AS beta_30
FROM returns
JOIN (SELECT trade_day, r AS market FROM returns WHERE index_name = 'Quorvane Composite')
    USING (trade_day)
WHERE index_name <> 'Quorvane Composite' WINDOW w AS ({_BY_DAY} ROWS 29 PRECEDING)"""

VOLUME_SHARES = f"""
WITH bars AS (
    SELECT index_name, {TRADE_DAY} AS trade_day, volume FROM index_prices
    WHERE index_name IS NOT NULL AND trade_day IS NOT NULL AND volume >= 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY index_name, trade_date))
SELECT index_name, trade_day, market_code, day_volume, if(market_code IS NULL, NULL,
    {ratio("day_volume", "sum(day_volume) OVER (PARTITION BY market_code, trade_day)")}
) AS volume_share
FROM (SELECT index_name, trade_day, sum(volume)::BIGINT AS day_volume FROM bars GROUP BY ALL)
LEFT JOIN index_listings USING (index_name)"""

REGIONAL_RETURNS = f"""
SELECT region, trade_day, count(*) AS country_count, sum(n)::BIGINT AS series_count,
    sum(gdp) AS covered_gdp, sum(gdp * r) / sum(gdp) AS weighted_return
FROM (SELECT country_id, trade_day, avg(r) AS r, count(*) AS n
      FROM {_RETURNS} JOIN index_listings USING (index_name) GROUP BY ALL)
JOIN (FROM country_stats QUALIFY row_seq = max(row_seq) OVER (PARTITION BY country_id))
    USING (country_id)
WHERE region IS NOT NULL AND isfinite(gdp) AND gdp > 0 GROUP BY region, trade_day"""

CORRELATIONS = f"""
WITH listed AS (SELECT * FROM {_RETURNS} JOIN index_listings USING (index_name))
SELECT a.index_name AS name_a, b.index_name AS name_b, country_id, count(*) AS shared_days,
    if(least(stddev_samp(a.r), stddev_samp(b.r)) >= 1e-9, corr(a.r, b.r), NULL) AS correlation
FROM listed a JOIN listed b USING (country_id, trade_day)
WHERE a.index_name < b.index_name GROUP BY ALL HAVING count(*) >= 30"""

COMOVING_GROUPS = f"""
WITH RECURSIVE strong AS MATERIALIZED (FROM ({CORRELATIONS}) WHERE correlation >= 0.7),
links AS (SELECT name_a, name_b FROM strong UNION ALL SELECT name_b, name_a FROM strong),
reach AS (
    SELECT DISTINCT index_name, index_name AS other FROM {_CLOSES}
    UNION SELECT index_name, name_b FROM reach JOIN links ON name_a = other)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size
FROM (SELECT index_name, min(other) AS group_name FROM reach GROUP BY index_name)"""
