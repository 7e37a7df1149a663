"""Country job: clean, derive ratios, validate, and publish a one-row summary if validation passes.

The *strict* policy drops incomplete rows and also fails on high outliers. The *repair* policy
keeps every row, imputes missing values and caps outliers instead. Where a function takes `by`, it
lists the columns that identify the source file, and each file is processed independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.aggregates import mean, row_count, total
from fillgate.functions.literals import materialize_single_row
from fillgate.functions.values import is_missing, missing_as_null
from fillgate.operators.columns import (
    drop_missing,
    group_share,
    apply_if_present,
    project,
    require_columns,
    summarize,
    with_ratio,
)
from fillgate.operators.fill import forward_backward_fill, fill_from_defaults
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import in_order
from fillgate.operators.quality import (
    RuleSuite,
    no_high_outliers,
    no_missing,
    non_negative,
    validate,
)
from fillgate.operators.quantiles import cap_at_limits, quantile
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import (
    CLEANED,
    ROW_SEQ,
    JobRun,
    JobTables,
    read_source,
    run_job,
)
from fillgate.session import run_concurrently
from fillgate.sources.outputs import OutputFolder
from fillgate.workspace import ensure_checkpointed, materialize

Policy = Literal["strict", "repair"]
POLICIES = get_args(Policy)

REGION = "region"
MEASURES = ("population", "gdp", "surface_area")
PER_CAPITA = "gdp_per_capita"
DENSITY = "population_density"
REGIONAL_SHARE = "regional_gdp_ratio"
OUTLIER_QUANTILE = 0.99

# Column headers for the published summary.
SUMMARY_HEADERS = {
    "total_countries": "Total Countries",
    "avg_gdp_per_capita": "Average GDP per Capita",
    "avg_population_density": "Average Population Density",
    "total_gdp": "Total GDP",
    "total_population": "Total Population",
}

# Report line written when validation passes.
PASS_LINE = "Validation passed. No errors found."


class RepairResult(NamedTuple):
    """Repaired rows, imputed medians with their fill counts, and the segments used for filling."""

    cleaned: DataFrame
    medians: DataFrame
    segments: Segments


def country_rules(
    policy: Policy, outlier_quantile: float = OUTLIER_QUANTILE
) -> RuleSuite:
    """Build a policy's rules. Repair omits the outlier rule, as capped values would still fail."""
    if policy not in POLICIES:
        raise ValueError(f"The policy is one of {POLICIES}, not {policy!r}.")
    rules = (no_missing(), *map(non_negative, MEASURES))
    if policy == "strict":
        rules += (no_high_outliers(PER_CAPITA, outlier_quantile, "GDP per capita"),)
    return RuleSuite(rules, PASS_LINE)


def with_ratios(countries: DataFrame) -> DataFrame:
    """Add GDP per capita and population density, without any unit scaling."""
    per_capita = with_ratio(countries, "gdp", "population", PER_CAPITA)
    return with_ratio(per_capita, "population", "surface_area", DENSITY)


def with_regional_share(countries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each country's share of its region's GDP, if the region column is present."""
    return apply_if_present(
        countries,
        REGION,
        lambda df: group_share(df, "gdp", [*by, REGION], REGIONAL_SHARE),
    )


def get_complete_countries(countries: DataFrame) -> DataFrame:
    """Return the rows that have all three measures, with ratio columns added."""
    complete = drop_missing(require_columns(countries, MEASURES), MEASURES)
    return with_ratios(missing_as_null(complete))


def clean_strict(countries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop incomplete rows and add the ratios. Regional shares exclude the dropped rows."""
    return with_regional_share(get_complete_countries(countries), by)


def repair(
    countries: DataFrame,
    order: str = ROW_SEQ,
    by: Sequence[str] = (),
    outlier_quantile: float = OUTLIER_QUANTILE,
) -> RepairResult:
    """Impute measures with their medians, forward/backward fill other columns, and add the ratios.

    Only GDP per capita is capped; GDP itself, and therefore the regional share, is not.
    """
    n_rows = require_columns(countries, [*MEASURES, order]).count()
    segments = Segments.plan(countries, by, order, n_rows)
    persist = ensure_checkpointed if by else materialize_single_row

    def compute_statistics() -> tuple[DataFrame, DataFrame, DataFrame]:
        measures = materialize(project(countries, [*by, *MEASURES]), "measures")
        medians = persist(quantile(measures, MEASURES, 0.5, by, row_count=n_rows))
        ratios = with_ratios(fill_from_defaults(measures, medians, by))
        caps = persist(
            quantile(ratios, [PER_CAPITA], outlier_quantile, by, row_count=n_rows)
        )
        return measures, medians, caps

    def fill_other_columns() -> DataFrame:
        fill_cols = [name for name in countries.columns if name not in MEASURES]
        return materialize(
            forward_backward_fill(countries, order, fill_cols, by, segments=segments)
        )

    # Run concurrently: the statistics read only the measures, which the fill does not modify.
    steps = [compute_statistics, fill_other_columns]
    (measures, medians, caps), filled = run_concurrently(countries.sparkSession, steps)
    capped = cap_at_limits(
        with_ratios(fill_from_defaults(filled, medians, by)), PER_CAPITA, caps, by
    )
    return RepairResult(
        with_regional_share(capped, by),
        _summarize_median_imputation(measures, medians, by),
        segments,
    )


def summary_metrics() -> dict[str, Column]:
    """Return aggregates for the row count, unweighted mean ratios, and total GDP and population."""
    return {
        "total_countries": row_count(),
        "avg_gdp_per_capita": mean(PER_CAPITA),
        "avg_population_density": mean(DENSITY),
        "total_gdp": total("gdp"),
        "total_population": total("population"),
    }


def summarize_countries(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `summary_metrics` for the whole table, or for each `by` group."""
    return summarize(cleaned, summary_metrics(), by)


def build_country_tables(
    countries: DataFrame,
    policy: Policy,
    order: str = ROW_SEQ,
    outlier_quantile: float = OUTLIER_QUANTILE,
) -> JobTables:
    """Build the job's tables for a policy. Validation and the summary are computed in one pass."""
    suite = country_rules(policy, outlier_quantile)
    require_columns(countries, [*MEASURES, order])
    if policy == "strict":
        cleaned = materialize(clean_strict(countries), CLEANED)
        ungated = {CLEANED: cleaned.orderBy(order).drop(order)}
    else:
        cleaned, medians, segments = repair(
            countries, order, outlier_quantile=outlier_quantile
        )
        ungated = {CLEANED: in_order(cleaned, segments).drop(order), "medians": medians}
    validation_result = materialize_single_row(
        validate(cleaned, suite, metrics=summary_metrics())
    )
    return JobTables(
        ungated=ungated,
        final_name="summary",
        final=validation_result.select(*SUMMARY_HEADERS),
        suite=suite,
        verdict=validation_result.drop(*SUMMARY_HEADERS),
        headers=SUMMARY_HEADERS,
    )


def run_country_job(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    policy: Policy,
    outlier_quantile: float = OUTLIER_QUANTILE,
    compression: str = "none",
    run_id: str | None = None,
    retries: int = 1,
) -> JobRun:
    """Run the job on a CSV or Parquet `source` and write to the `destination` folder.

    A malformed CSV file or a missing column raises an error before anything is written. If
    `compression` is "gzip", the tables are published as `.csv.gz` files.
    """

    def build_tables() -> JobTables:
        countries = read_source(spark, source, numeric=MEASURES)
        return build_country_tables(countries, policy, ROW_SEQ, outlier_quantile)

    return run_job(
        build_tables,
        OutputFolder(spark, destination, run_id, compression),
        retries=retries,
    )


def _summarize_median_imputation(
    countries: DataFrame, medians: DataFrame, by: Sequence[str]
) -> DataFrame:
    missing_counts = {
        f"{name}_gaps": F.count_if(is_missing(countries, name)) for name in MEASURES
    }
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("median"),
            F.col(f"{name}_gaps").alias("filled_cells"),
        )
        for name in MEASURES
    ]
    per_file = join_lookup(
        summarize(countries, missing_counts, by), medians, by, nulls_match=True
    )
    unpivoted = per_file.select(*by, F.inline(F.array(*entries)))
    return unpivoted.filter(F.col("median").isNotNull() & (F.col("filled_cells") > 0))
