"""DuckDB SQL fragments shared by the `*_sql` modules.

These reference implementations are deliberately simple, using whole-table windows and built-in
quantiles, and share no logic with the Spark code they verify.
"""

from __future__ import annotations

from collections.abc import Sequence

FEATURES = "daily_return, weekly_return, volatility_7, volatility_30, moving_avg_7, moving_avg_30"
BAR_COLUMNS = ("index_name", "trade_date", "open", "high", "low", "close", "volume")
COUNTRY_DETAILS = (
    "country_id",
    "country_name",
    "region",
    "urban_pct",
    "income_group",
    "source_note",
)
MEASURES = ("population", "gdp", "surface_area")
RATIOS = ("gdp_per_capita", "population_density", "regional_gdp_ratio")

ANY_NEGATIVE_PRICE = "coalesce(least(open, high, low, close) < 0, false)"
IS_COMPLETE = "population IS NOT NULL AND gdp IS NOT NULL AND surface_area IS NOT NULL"
TRADE_DAY = r"""CASE WHEN regexp_matches(trade_date, '^\d{4}-\d{2}-\d{2}') AND trade_date >= '0001'
    THEN try_cast(left(trade_date, 10) AS DATE) END"""


def nan_to_null(expr: str) -> str:
    """Build an expression that converts NaN to null."""
    return f"if(isnan({expr}), NULL, {expr})"


def ratio(numerator: str, denominator: str) -> str:
    """Build an IEEE division expression that returns null instead of NaN."""
    return nan_to_null(f"({numerator})::DOUBLE / (({denominator})::DOUBLE + 0.0)")


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching `condition`."""
    return f"count(*) FILTER ({condition})"


def any_null(columns: Sequence[str]) -> str:
    """Build a predicate that is true if any of `columns` is null."""
    return "(" + " OR ".join(f"{name} IS NULL" for name in columns) + ")"


def with_nan_as_null(table: str, *columns: str) -> str:
    """Build a subquery that replaces NaN with null in `columns`."""
    replacements = ", ".join(f"{nan_to_null(name)} AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


FEED = with_nan_as_null("index_prices", "open", "high", "low", "close")
OFFICIAL = with_nan_as_null("official_prices", "open", "high", "low", "close")
CORRECTIONS = with_nan_as_null("price_corrections", "open", "high", "low", "close")
COUNTRIES = with_nan_as_null("country_stats", "gdp", "surface_area", "urban_pct")
REVISIONS = with_nan_as_null("country_revisions", "gdp", "surface_area")

LATEST_FILINGS = f"""(
    SELECT * FROM {REVISIONS} WHERE country_id IS NOT NULL AND report_year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_id, report_year ORDER BY issued_at DESC, revision_id DESC) = 1)"""

SUMMARY = f"""count(*) AS total_countries,
    {nan_to_null("avg(gdp_per_capita)")} AS avg_gdp_per_capita,
    {nan_to_null("avg(population_density)")} AS avg_population_density,
    {nan_to_null("coalesce(sum(gdp), 0)")} AS total_gdp,
    {nan_to_null("coalesce(sum(population::DOUBLE), 0)")} AS total_population"""


def fill_nulls(
    table: str, columns: Sequence[str] = BAR_COLUMNS, over: str = "ORDER BY row_seq"
) -> str:
    """Build a subquery that fills nulls with the last non-null value in window order."""
    fill_exprs = ", ".join(
        f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in columns
    )
    return f"""(SELECT * REPLACE ({fill_exprs}) FROM {table}
        WINDOW w AS ({over} ROWS UNBOUNDED PRECEDING))"""


def rolling(aggregate: str, expr: str, length: int) -> str:
    """Build a rolling aggregate over window `w`, null unless it has `length` finite values."""
    values = (
        f"list({expr}) FILTER (isfinite({expr})) OVER (w ROWS {length - 1} PRECEDING)"
    )
    return f"CASE WHEN len({values}) = {length} THEN list_aggregate({values}, '{aggregate}') END"


def with_features(
    table: str, over: str = "PARTITION BY index_name ORDER BY row_seq"
) -> str:
    """Build a subquery that adds the six features derived from closing prices."""
    return f"""(
    SELECT *,
        {rolling("stddev_samp", "daily_return", 7)} AS volatility_7,
        {rolling("stddev_samp", "daily_return", 30)} AS volatility_30,
        {rolling("avg", "own_close", 7)} AS moving_avg_7,
        {rolling("avg", "own_close", 30)} AS moving_avg_30
    FROM (
        SELECT *,
            {ratio("own_close", "lag(own_close) OVER w")} - 1 AS daily_return,
            {ratio("own_close", "lag(own_close, 5) OVER w")} - 1 AS weekly_return
        FROM (SELECT *, CASE WHEN index_name IS NOT NULL THEN close END AS own_close FROM {table})
        WINDOW w AS ({over}))
    WINDOW w AS ({over}))"""


def rule_results(table: str, rules: Sequence[tuple[str, str]]) -> str:
    """Build a subquery with one row per rule, given (violation count aggregate, message) pairs."""
    counts_sql = " UNION ALL ".join(
        f"SELECT {rule_no} AS rule_no, {violations} AS violations, '{message}' AS text FROM checked"
        for rule_no, (violations, message) in enumerate(rules, start=1)
    )
    return f"""(
    WITH checked AS MATERIALIZED {table}
    SELECT rule_no, violations, violations > 0 AS failed,
        CASE WHEN violations > 0 THEN text END AS message, max(violations) OVER () = 0 AS published
    FROM ({counts_sql}))"""


def report_lines(results: str, success_message: str) -> str:
    """Build a subquery that formats the output of `rule_results` as report lines."""
    return f"""(
    SELECT (row_number() OVER (ORDER BY rule_no))::INT AS line_no,
        coalesce(message, '{success_message}') AS line_text, published
    FROM {results} WHERE failed OR (published AND rule_no = 1))"""


def missing_rule(columns: Sequence[str]) -> tuple[str, str]:
    """Build a missing-value rule for `rule_results`."""
    return count_where(any_null(columns)), "Error: Missing values detected."


def negative_rule(label: str) -> tuple[str, str]:
    """Build a negative-value rule on column `label` for `rule_results`."""
    return (
        count_where(f"{label} < 0"),
        f"Error: Negative values found in {label} column.",
    )


STOCK_RULES = (
    missing_rule(BAR_COLUMNS),
    *map(negative_rule, ("Open", "High", "Low", "Close")),
    (
        "count(*) - count(DISTINCT [index_name, trade_date])",
        "Error: Duplicate dates detected in Index Name and Date combination.",
    ),
)
OUTLIER_RULE = (
    count_where("gdp_per_capita > p99"),
    "Warning: High outliers detected in GDP per capita.",
)


def quantile(expr: str, q: float, over: str | None = None) -> str:
    """Build an interpolated quantile as an aggregate or window expression.

    The built-in quantile returns NaN when interpolating with an infinite value, whereas the
    expected result is that infinity.
    """
    window = "" if over is None else f" OVER ({over})"
    position = f"({q}::DOUBLE * (count({expr}){window} - 1))"
    is_neg_inf = (
        f"""floor({position}) < {count_where(f"{expr} = '-inf'::DOUBLE")}{window}"""
    )
    is_pos_inf = (
        f"""ceil({position}) >= {count_where(f"{expr} < 'inf'::DOUBLE")}{window}"""
    )
    return f"""CASE WHEN count({expr}){window} = 0 OR ({is_neg_inf} AND {is_pos_inf}) THEN NULL
        WHEN {is_neg_inf} THEN '-inf'::DOUBLE WHEN {is_pos_inf} THEN 'inf'::DOUBLE
        ELSE quantile_cont(greatest(least({expr}::DOUBLE, 1e307), -1e307), {q}::DOUBLE)
            FILTER ({expr} IS NOT NULL){window} END"""


def with_ratios(table: str) -> str:
    """Build a subquery that adds GDP per capita and population density."""
    return f"""(SELECT *, {ratio("gdp", "population")} AS gdp_per_capita,
        {ratio("population", "surface_area")} AS population_density FROM {table})"""


def with_share(table: str, partition_by: str = "region") -> str:
    """Build a subquery that adds each country's share of regional GDP."""
    share = ratio("gdp", f"sum(gdp) OVER (PARTITION BY {partition_by})")
    return f"""(SELECT *, CASE WHEN region IS NOT NULL THEN {share} END AS regional_gdp_ratio
        FROM {table})"""


def with_p99(table: str, over: str = "") -> str:
    """Build a subquery that adds the 99th percentile of GDP per capita."""
    return f"(SELECT *, {quantile('gdp_per_capita', 0.99, over)} AS p99 FROM {table})"


def cap_gdp_per_capita(table: str, over: str = "") -> str:
    """Build a subquery that caps GDP per capita at its 99th percentile."""
    return f"""(SELECT * EXCLUDE (p99)
        REPLACE (if(gdp_per_capita > p99, p99, gdp_per_capita) AS gdp_per_capita)
        FROM {with_p99(table, over)})"""


def impute_medians(table: str, over: str = "") -> str:
    """Build a subquery that imputes nulls in each measure with the column median."""
    imputed = ", ".join(
        f"coalesce({m}, {quantile(m, 0.5, over)}) AS {m}" for m in MEASURES
    )
    return f"(SELECT * REPLACE ({imputed}) FROM {table})"


def repair_countries(
    table: str,
    detail_cols: Sequence[str],
    order_by: str = "row_seq",
    group_by: str = "",
) -> str:
    """Build a subquery that applies the country repair policy within each `group_by` group."""
    partition = f"PARTITION BY {group_by}" if group_by else ""
    forward_filled = fill_nulls(table, detail_cols, f"{partition} ORDER BY {order_by}")
    filled = fill_nulls(
        forward_filled, detail_cols, f"{partition} ORDER BY {order_by} DESC"
    )
    repaired = cap_gdp_per_capita(
        with_ratios(impute_medians(filled, partition)), partition
    )
    return with_share(repaired, f"{group_by}, region" if group_by else "region")


COMPLETE_COUNTRIES = with_ratios(f"(SELECT * FROM {COUNTRIES} WHERE {IS_COMPLETE})")
