"""The country job under both policies, and statistics on countries and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fillgate.analytics import countries
from fillgate.plans.country import Policy, clean_strict, repair, run_country_job
from fillgate.plans.publishing import CLEANED, JobRun
from fillgate.plans.revisions import refresh_editions
from fillgate.sources.tables import load_table, store_table, table_path
from fillgate.workspace import scratch_folder


def country_etl_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict job, which usually fails its outlier rule, and return each rule's result."""
    return _run_job(spark, data_dir, "strict").rule_results().drop("rule")


def country_etl_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job and return the published summary, or no rows if validation fails."""
    return _run_job(spark, data_dir, "repair").final_table()


def country_etl_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job on each year's filings and return the summary stored after each run."""
    revisions = load_table(spark, data_dir, "country_revisions")
    return refresh_editions(revisions, scratch_folder(spark, "country"))


def country_cleaned_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rows that have all three measures, with their ratios."""
    cleaned = clean_strict(_load_country_stats(spark, data_dir))
    return store_table(cleaned, scratch_folder(spark, "country"), CLEANED)


def country_cleaned_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all rows with missing values imputed, ratios added and GDP per capita capped."""
    cleaned = repair(_load_country_stats(spark, data_dir)).cleaned
    return store_table(cleaned, scratch_folder(spark, "country"), CLEANED)


def country_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values the repair changes per column, and the replacement values used."""
    return countries.audit_repair(_load_country_stats(spark, data_dir))


def country_repair_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures and ratios after a repair using approximate quantiles."""
    return countries.repair_approximately(_load_country_stats(spark, data_dir))


def country_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summaries for both policies, regardless of validation results."""
    return countries.compare_policies(_load_country_stats(spark, data_dir))


def country_high_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries above the global or regional 99th percentile of GDP per capita."""
    return countries.high_outliers(_load_country_stats(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim 3-sigma outliers per region until convergence, reporting when each row was removed."""
    return countries.trimmed_outliers(_load_country_stats(spark, data_dir))


def regional_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the regional median, falling back to the global median."""
    return countries.impute_by_region(_load_country_stats(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country summary per region, with median income and share of total GDP."""
    return countries.summarize_regions(_load_country_stats(spark, data_dir))


def country_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's growth in GDP, population and GDP per capita between reported years."""
    return countries.yearly_growth(load_table(spark, data_dir, "country_revisions"))


def _load_country_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "country_stats")


def _run_job(spark: SparkSession, data_dir: str, policy: Policy) -> JobRun:
    source = table_path(data_dir, "country_stats")
    return run_country_job(
        spark, source, scratch_folder(spark, "country"), policy=policy
    )
