"""DuckDB SQL equivalents of the queries in `fillgate.queries.countries`."""

from fillgate.queries.shared_sql import (
    COMPLETE_COUNTRIES,
    COUNTRIES,
    COUNTRY_DETAILS,
    MEASURES,
    OUTLIER_RULE,
    RATIOS,
    LATEST_FILINGS,
    SUMMARY,
    any_null,
    fill_nulls,
    missing_rule,
    negative_rule,
    quantile,
    ratio,
    repair_countries,
    rule_results,
    impute_medians,
    with_p99,
    with_ratios,
    with_share,
)

_STRICT = with_share(COMPLETE_COUNTRIES)
_REPAIRED = repair_countries(COUNTRIES, COUNTRY_DETAILS)
_RULES = (
    missing_rule([*COUNTRY_DETAILS, *MEASURES, *RATIOS]),
    *map(negative_rule, MEASURES),
)

CLEANED_STRICT = f"SELECT * FROM {_STRICT}"
REPAIRED = f"SELECT * FROM {_REPAIRED}"
STRICT_RULE_RESULTS = (
    f"SELECT * FROM {rule_results(with_p99(_STRICT), [*_RULES, OUTLIER_RULE])}"
)
REPAIR_RULE_RESULTS = f"SELECT * FROM {rule_results(_REPAIRED, _RULES)}"

PUBLISHED_SUMMARY = f"""
SELECT * FROM (SELECT {SUMMARY} FROM {_REPAIRED})
WHERE (SELECT bool_and(published) FROM ({REPAIR_RULE_RESULTS}))"""

SUMMARY_AFTER_EACH_EDITION = f"""
WITH editions AS (
    SELECT report_year, {SUMMARY}, NOT bool_or(
        {any_null(["region", *MEASURES, *RATIOS])}
        OR least(population, gdp, surface_area) < 0) AS passed
    FROM {repair_countries(LATEST_FILINGS, ["region"], "country_id", "report_year")}
    GROUP BY report_year),
runs AS (
    SELECT report_year, total_countries AS row_count, passed,
        max(report_year) FILTER (passed) OVER (ORDER BY report_year) AS summary_year
    FROM editions)
SELECT runs.*, editions.* EXCLUDE (report_year, passed)
FROM runs LEFT JOIN editions ON editions.report_year = summary_year"""

_MEDIAN_REPAIRS = " UNION ALL ".join(
    f"""SELECT '{name}', 'median', if(count({name}) > 0, count(*) - count({name}), 0),
        {quantile(name, 0.5)} FROM {COUNTRIES}""" for name in MEASURES
)
_NEIGHBOUR_REPAIRS = " UNION ALL ".join(
    f"""SELECT '{name}', '{fill_direction}', count(*) FILTER ({name} IS NULL AND {condition}), NULL
        FROM (SELECT {name}, count({name}) OVER (ORDER BY row_seq) AS earlier,
                  count({name}) OVER () AS overall FROM {COUNTRIES})"""
    for name in COUNTRY_DETAILS
    for fill_direction, condition in (
        ("forward", "earlier > 0"),
        ("backward", "earlier = 0 AND overall > 0"),
    )
)
REPAIR_AUDIT = f"""
SELECT 'gdp_per_capita' AS column_name, 'cap' AS repair,
    count(*) FILTER (gdp_per_capita > p99) AS cell_count, max(p99) AS value_used
FROM {with_p99(with_ratios(impute_medians(COUNTRIES)))}
UNION ALL {_MEDIAN_REPAIRS} UNION ALL {_NEIGHBOUR_REPAIRS}"""

POLICY_SUMMARIES = f"""
SELECT 'strict' AS policy, {SUMMARY} FROM {_STRICT}
UNION ALL SELECT 'repair', {SUMMARY} FROM {_REPAIRED}"""

HIGH_OUTLIERS = f"""
SELECT *, coalesce(gdp_per_capita > overall_p99, false) AS above_overall,
    coalesce(gdp_per_capita > region_p99, false) AS above_region
FROM (
    SELECT row_seq, country_name, region, gdp_per_capita,
        {quantile("gdp_per_capita", 0.99, "")} AS overall_p99,
        if(region IS NULL, NULL, {quantile("gdp_per_capita", 0.99, "PARTITION BY region")})
            AS region_p99
    FROM {COMPLETE_COUNTRIES})
WHERE above_overall OR above_region"""

TRIMMED_OUTLIERS = """
WITH RECURSIVE remaining AS (
    SELECT row_seq, region, gdp / population AS gdp_per_capita, 1 AS trim_no
    FROM country_stats WHERE population > 0 AND isfinite(gdp)
    UNION ALL
    SELECT row_seq, region, gdp_per_capita, trim_no + 1
    FROM (
        SELECT *, max(gdp_per_capita) OVER w AS top, min(gdp_per_capita) OVER w AS bottom,
            avg(gdp_per_capita) OVER w + 3 * stddev_samp(gdp_per_capita) OVER w AS bound
        FROM remaining WINDOW w AS (PARTITION BY region))
    WHERE top > bound AND top > bottom AND gdp_per_capita <= bound)
SELECT row_seq, region, gdp_per_capita,
    nullif(max(trim_no), max(max(trim_no)) OVER (PARTITION BY region)) AS removed_round
FROM remaining GROUP BY row_seq, region, gdp_per_capita"""

_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in MEASURES)
_BY_REGION = ", ".join(
    f"""coalesce({name}, if(region IS NULL, NULL, {quantile(name, 0.5, "PARTITION BY region")}),
        {quantile(name, 0.5, "")}) AS {name}"""
    for name in MEASURES
)
IMPUTED_BY_REGION = f"""
SELECT * EXCLUDE (gaps), gaps - ({_NULL_COUNT}) AS imputed_cells
FROM (SELECT row_seq, region, {_NULL_COUNT} AS gaps, {_BY_REGION} FROM {COUNTRIES})"""

REGION_SUMMARIES = f"""
SELECT region, {SUMMARY}, {quantile("gdp_per_capita", 0.5)} AS median_gdp_per_capita,
    {ratio("sum(gdp)", "sum(sum(gdp)) OVER ()")} AS gdp_share
FROM {COMPLETE_COUNTRIES} GROUP BY region"""

_BY_YEAR = "PARTITION BY country_id ORDER BY report_year"
YEARLY_GROWTH = f"""
SELECT country_id, report_year, report_year - lag(report_year) OVER w AS years_apart,
    gdp_per_capita,
    {ratio("gdp", "lag(gdp) OVER w")} - 1 AS gdp_growth,
    {ratio("population", "lag(population) OVER w")} - 1 AS population_growth,
    {ratio("gdp_per_capita", "lag(gdp_per_capita) OVER w")} - 1 AS per_capita_growth
FROM {with_ratios(fill_nulls(LATEST_FILINGS, ["gdp", "population"], _BY_YEAR))}
WINDOW w AS ({_BY_YEAR})"""
