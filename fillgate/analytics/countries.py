"""Country statistics and reports on the effects of the two cleaning policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.aggregates import total
from fillgate.functions.values import (
    all_present,
    cap,
    column,
    count_true,
    divide,
    is_finite,
    is_missing,
    is_true,
    missing_as_null,
)
from fillgate.functions.windows import change, cumulative_frame
from fillgate.operators.columns import require_columns, with_ratio
from fillgate.operators.fill import fill_from_defaults
from fillgate.operators.joins import join_lookup, equi_join, union_by_name
from fillgate.operators.quantiles import (
    cap_at_quantile,
    impute_median,
    median,
    quantile,
    with_quantile,
)
from fillgate.operators.segments import ordered_window
from fillgate.operators.trimming import trim_high_outliers
from fillgate.plans.country import (
    DENSITY,
    MEASURES,
    OUTLIER_QUANTILE,
    PER_CAPITA,
    REGION,
    get_complete_countries,
    summarize_countries,
    with_ratios,
)
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.revisions import COUNTRY, YEAR, get_latest_filings
from fillgate.session import run_concurrently
from fillgate.workspace import ensure_checkpointed


def compare_policies(countries: DataFrame) -> DataFrame:
    """Return the summary each policy would publish, regardless of the validation result."""
    imputed_df = with_ratios(impute_median(countries, MEASURES))
    cleaned_by_policy = {
        "strict": get_complete_countries(countries),
        "repair": cap_at_quantile(imputed_df, PER_CAPITA, OUTLIER_QUANTILE),
    }
    return union_by_name(
        summarize_countries(df).select(F.lit(policy).alias("policy"), "*")
        for policy, df in cleaned_by_policy.items()
    )


def audit_repair(countries: DataFrame) -> DataFrame:
    """Summarize the repair policy's changes, with one row per column and repair type.

    A missing value is forward-filled if and only if it follows the column's first non-null value,
    so no sort is needed.
    """
    df = missing_as_null(require_columns(countries, MEASURES))
    fill_cols = [name for name in df.columns if name not in (ROW_SEQ, *MEASURES)]
    seq = F.col(ROW_SEQ)
    first_seqs = F.array(
        *(F.min(F.when(column(name).isNotNull(), seq)) for name in fill_cols)
    )
    df = join_lookup(
        df, median(df, MEASURES).select(F.struct(*MEASURES).alias("_median")), []
    )
    df = join_lookup(df, df.agg(first_seqs.cast("array<long>").alias("_first_seq")), [])
    imputed_exprs = {name: F.coalesce(name, f"_median.{name}") for name in MEASURES}
    df = df.withColumn(
        "_ratio", divide(imputed_exprs["gdp"], imputed_exprs["population"])
    )
    df = with_quantile(df, "_ratio", OUTLIER_QUANTILE, "_cap")

    def build_entry(
        name: str, repair_type: str, is_changed: Column, value_col: str | None = None
    ) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(repair_type).alias("repair"),
            F.count_if(is_changed).alias("cell_count"),
            (F.max(value_col) if value_col else F.lit(None).cast("double")).alias(
                "value_used"
            ),
        )

    entries = [
        build_entry(
            name,
            "median",
            F.col(name).isNull() & imputed_exprs[name].isNotNull(),
            f"_median.{name}",
        )
        for name in MEASURES
    ]
    for i, name in enumerate(fill_cols):
        is_null = column(name).isNull()
        first_seq = F.col("_first_seq")[i]
        entries.append(build_entry(name, "forward", is_null & (seq > first_seq)))
        entries.append(build_entry(name, "backward", is_null & (seq < first_seq)))
    entries.append(
        build_entry(PER_CAPITA, "cap", F.col("_ratio") > F.col("_cap"), "_cap")
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def repair_approximately(countries: DataFrame) -> DataFrame:
    """Impute and cap using approximate quantiles, which each take one pass and shuffle no rows."""
    imputed_df = impute_median(
        _with_missing_count(countries), MEASURES, approximate=True
    )
    df = with_quantile(
        with_ratios(imputed_df),
        PER_CAPITA,
        OUTLIER_QUANTILE,
        "cap_value",
        approximate=True,
    )
    return df.select(
        ROW_SEQ,
        _imputed_cells(df),
        *MEASURES,
        DENSITY,
        "cap_value",
        cap(PER_CAPITA, "cap_value").alias(PER_CAPITA),
    )


def impute_by_region(countries: DataFrame) -> DataFrame:
    """Impute missing measures with the regional median, falling back to the overall median."""
    regional_df, overall_df = _regional_and_overall(countries, MEASURES, 0.5)
    df = fill_from_defaults(
        fill_from_defaults(_with_missing_count(countries), regional_df, [REGION]),
        overall_df,
    )
    return df.select(ROW_SEQ, REGION, *MEASURES, _imputed_cells(df))


def high_outliers(countries: DataFrame, q: float = OUTLIER_QUANTILE) -> DataFrame:
    """Return complete rows whose GDP per capita exceeds the overall or regional `q` quantile."""
    df = get_complete_countries(countries).select(
        ROW_SEQ, "country_name", REGION, PER_CAPITA
    )
    regional_df, overall_df = _regional_and_overall(df, [PER_CAPITA], q)
    df = join_lookup(df, overall_df.toDF("overall_p99"), [])
    df = join_lookup(
        df, regional_df.withColumnRenamed(PER_CAPITA, "region_p99"), [REGION]
    )
    flags = {
        "above_overall": is_true(F.col(PER_CAPITA) > F.col("overall_p99")),
        "above_region": is_true(F.col(PER_CAPITA) > F.col("region_p99")),
    }
    return df.withColumns(flags).filter(F.col("above_overall") | F.col("above_region"))


def trimmed_outliers(countries: DataFrame) -> DataFrame:
    """Iteratively trim high GDP per capita outliers by region, recording each row's removal round."""
    valid_df = countries.filter((F.col("population") > 0) & is_finite("gdp"))
    ratios = with_ratio(valid_df, "gdp", "population", PER_CAPITA).select(
        ROW_SEQ, REGION, PER_CAPITA
    )
    return trim_high_outliers(ratios, PER_CAPITA, [REGION], "removed_round")


def summarize_regions(countries: DataFrame) -> DataFrame:
    """Summarize complete rows by region, including median GDP per capita and share of total GDP."""
    df = get_complete_countries(countries)
    medians = median(df, [PER_CAPITA], [REGION]).toDF(REGION, "median_gdp_per_capita")
    regions = equi_join(
        summarize_countries(df, [REGION]), medians, [REGION], "left", nulls_match=True
    )
    regions = join_lookup(regions, df.agg(total("gdp").alias("overall_gdp")), [])
    return with_ratio(regions, "total_gdp", "overall_gdp", "gdp_share").drop(
        "overall_gdp"
    )


def yearly_growth(revisions: DataFrame) -> DataFrame:
    """Compute each country's growth between successive reported years from its latest filings."""
    year_window = ordered_window([COUNTRY], YEAR)
    fill_exprs = {
        name: F.last(name, ignorenulls=True).over(cumulative_frame(year_window))
        for name in ("gdp", "population")
    }
    filled_df = get_latest_filings(revisions).withColumns(fill_exprs)
    return with_ratio(filled_df, "gdp", "population", PER_CAPITA).select(
        COUNTRY,
        YEAR,
        (F.col(YEAR) - F.lag(YEAR).over(year_window)).alias("years_apart"),
        PER_CAPITA,
        change("gdp", year_window).alias("gdp_growth"),
        change("population", year_window).alias("population_growth"),
        change(PER_CAPITA, year_window).alias("per_capita_growth"),
    )


def _regional_and_overall(
    df: DataFrame, columns: Sequence[str], q: float
) -> list[DataFrame]:
    """Compute the `q` quantile of `columns` per non-null region and across the whole table."""

    def compute_regional() -> DataFrame:
        return ensure_checkpointed(
            quantile(df.filter(all_present([REGION])), columns, q, [REGION])
        )

    def compute_overall() -> DataFrame:
        return ensure_checkpointed(quantile(df, columns, q))

    return run_concurrently(df.sparkSession, [compute_regional, compute_overall])


def _missing_count(countries: DataFrame) -> Column:
    return count_true(is_missing(countries, name) for name in MEASURES)


def _with_missing_count(countries: DataFrame) -> DataFrame:
    return require_columns(countries, MEASURES).withColumn(
        "_raw_gaps", _missing_count(countries)
    )


def _imputed_cells(imputed_df: DataFrame) -> Column:
    return (F.col("_raw_gaps") - _missing_count(imputed_df)).alias("imputed_cells")
