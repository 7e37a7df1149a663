"""Run the stock and country jobs on a batch of landed CSV files.

Each file is treated as an independent run, with its own imputation, statistics and validation
result. The batch is processed together using the file as a grouping key, and each output is one
table with a `file_name` column rather than one small file per input. Malformed lines are
quarantined here; see `fillgate.plans.intake` to reject the whole file instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.values import all_of, any_missing
from fillgate.operators.joins import join_lookup, union_by_name
from fillgate.operators.quality import RuleSuite, no_missing, validate
from fillgate.plans.country import (
    DENSITY,
    MEASURES,
    PER_CAPITA,
    POLICIES,
    REGION,
    REGIONAL_SHARE,
    Policy,
    clean_strict,
    country_rules,
    repair,
    summary_metrics,
)
from fillgate.plans.publishing import CLEANED
from fillgate.plans.stock import (
    BAR_KEY,
    FEATURES,
    PRICES,
    DEFAULT_FEATURE_SET,
    STOCK_HEADERS,
    STOCK_RULES,
    clean_prices,
    with_features,
)
from fillgate.session import run_concurrently
from fillgate.sources.csv_lines import (
    FILE,
    LINE_SEQ,
    CsvLayout,
    ParseResult,
    number_accepted_rows,
    read_lines,
    parse_lines,
    write_files,
)
from fillgate.sources.tables import store_table, store_tables
from fillgate.workspace import ensure_checkpointed, materialize

PRICE_LAYOUT = CsvLayout(
    text={name: STOCK_HEADERS[name] for name in BAR_KEY},
    numbers={name: STOCK_HEADERS[name] for name in PRICES},
)
COUNTRY_LAYOUT = CsvLayout(
    text={REGION: REGION}, numbers={name: name for name in MEASURES}, keep_others=True
)
CLEANED_COUNTRY_LAYOUT = replace(
    COUNTRY_LAYOUT,
    numbers={n: n for n in (*MEASURES, PER_CAPITA, DENSITY, REGIONAL_SHARE)},
)


class CleanedFiles(NamedTuple):
    """The `headers` of the valid country files, their cleaned `rows`, and any `medians` used."""

    headers: DataFrame
    rows: DataFrame
    medians: DataFrame | None


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows that belong to the listed files."""
    return join_lookup(df, files.select(FILE), [FILE], "left_semi")


def run_stock_files(lines: DataFrame, destination: str) -> dict[str, DataFrame]:
    """Run the stock job on every file and return the stored tables.

    `features` contains only the files that pass validation; the other tables contain all files.
    """
    parsed = parse_lines(lines, PRICE_LAYOUT)
    cleaned = clean_prices(parsed.accepted, LINE_SEQ, [FILE])
    key_cols = [FILE, *BAR_KEY]
    validation_df, features = run_concurrently(
        lines.sparkSession,
        [
            lambda: ensure_checkpointed(
                validate(cleaned, STOCK_RULES, [FILE], groups=parsed.headers)
            ),
            lambda: materialize(
                with_features(cleaned, LINE_SEQ, [FILE]).select(*key_cols, *FEATURES)
            ),
        ],
    )
    tables = {
        "rejected_lines": parsed.rejected,
        CLEANED: cleaned,
        **DEFAULT_FEATURE_SET.split(features, key_cols),
        "reports": validation_df,
        "features": filter_by_files(features, validation_df.filter("passed")),
    }
    return store_tables(tables, destination)


def run_country_files(lines: DataFrame, destination: str, policy: Policy) -> DataFrame:
    """Run the country job on every file, and return each file's status, report and summary.

    Besides the tables, each file's cleaned rows are written as CSV under `cleaned_csv`. A file that
    lacks a required column gets the status 'missing_columns' and is excluded from all outputs.
    """
    parsed = parse_lines(lines, COUNTRY_LAYOUT)
    cleaned = clean_country_files(parsed, policy)
    validation_df, summaries = validate_country_files(cleaned, policy)
    tables = {
        "rejected_lines": filter_by_files(parsed.rejected, cleaned.headers),
        CLEANED: cleaned.rows.drop("has_region"),
        "reports": validation_df,
        "summaries": summaries,
    }
    if cleaned.medians is not None:
        tables["medians"] = cleaned.medians
    stored = store_tables(tables, destination)
    write_country_files(cleaned, f"{destination}/cleaned_csv")

    status = F.when(F.col("passed"), "passed").otherwise("failed").alias("status")
    processed_files = (
        stored["reports"]
        .select(FILE, status, "report")
        .join(stored["summaries"], FILE, "left")
    )
    rejected_files = parsed.headers.filter(~has_columns(MEASURES))
    return union_by_name(
        [
            processed_files,
            rejected_files.select(FILE, F.lit("missing_columns").alias("status")),
        ]
    )


def export_country_files(lines: DataFrame, destination: str) -> DataFrame:
    """Write every valid file as cleaned CSV under each policy, and return the rows read back."""
    spark = lines.sparkSession
    parsed = parse_lines(lines, COUNTRY_LAYOUT)
    valid_files = parsed.headers.filter(has_columns(MEASURES))
    store_table(
        filter_by_files(parsed.rejected, valid_files), destination, "rejected_lines"
    )

    def export_and_read(policy: Policy) -> DataFrame:
        write_country_files(
            clean_country_files(parsed, policy), f"{destination}/{policy}"
        )
        df = read_country_files(spark, f"{destination}/{policy}")
        return df.select(FILE, F.lit(policy).alias("policy"), *df.columns[1:])

    return union_by_name(
        run_concurrently(
            spark, [partial(export_and_read, policy) for policy in POLICIES]
        )
    )


def clean_country_files(parsed: ParseResult, policy: Policy) -> CleanedFiles:
    """Clean each file that has all three measure columns, including any extra columns."""
    valid_files = parsed.headers.filter(has_columns(MEASURES))
    has_region = has_columns([REGION]).alias("has_region")
    df = join_lookup(
        parsed.accepted, valid_files.select(FILE, has_region), [FILE], "inner"
    )
    if policy == "strict":
        return CleanedFiles(
            valid_files, materialize(clean_strict(df, [FILE]), CLEANED), None
        )
    expanded, collapse_other_values = expand_other_values(df)
    repaired, medians, _ = repair(expanded, LINE_SEQ, [FILE])
    return CleanedFiles(
        valid_files, materialize(collapse_other_values(repaired), CLEANED), medians
    )


def validate_country_files(
    cleaned: CleanedFiles, policy: Policy
) -> tuple[DataFrame, DataFrame]:
    """Return each file's validation result and the summaries of the files that pass."""

    def has_missing_value(df: DataFrame) -> Column:
        missing_region_data = F.col("has_region") & any_missing(
            df, [REGION, REGIONAL_SHARE]
        )
        return any_missing(df, [*MEASURES, PER_CAPITA, DENSITY]) | missing_region_data

    suite = extend_missing_value_rule(country_rules(policy), has_missing_value)
    metrics = summary_metrics()
    validation_df = ensure_checkpointed(
        validate(cleaned.rows, suite, [FILE], cleaned.headers, metrics)
    )
    totals = {
        name: F.when(F.col("row_count") == 0, 0).otherwise(F.col(name))
        for name in ("total_countries", "total_gdp", "total_population")
    }
    summaries = (
        validation_df.filter("passed").withColumns(totals).select(FILE, *metrics)
    )
    return validation_df.drop(*metrics), summaries


def write_country_files(cleaned: CleanedFiles, folder: str) -> None:
    """Overwrite each file's cleaned CSV, appending any ratio columns it does not already have."""
    share_col = F.when(has_columns([REGION]), REGIONAL_SHARE)
    ratio_cols = F.array_compact(F.array(F.lit(PER_CAPITA), F.lit(DENSITY), share_col))
    header = F.concat("header", F.array_except(ratio_cols, "header"))
    headers = cleaned.headers.withColumn("header", header)
    write_files(cleaned.rows, headers, CLEANED_COUNTRY_LAYOUT, folder)


def read_country_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_country_files`, adding row numbers and each file's `header`."""
    parsed = parse_lines(read_lines(spark, folder), CLEANED_COUNTRY_LAYOUT)
    df = join_lookup(
        number_accepted_rows(parsed), parsed.headers.select(FILE, "header"), [FILE]
    )
    return df.select(
        FILE, "row_no", "header", *CLEANED_COUNTRY_LAYOUT.fields, "other_values"
    )


def has_columns(fields: Sequence[str]) -> Column:
    """Check whether a file's header contains an exact match for each of `fields`."""
    return all_of(F.array_contains("header", field) for field in fields)


def expand_other_values(
    source_df: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Expand `other_values` into columns for imputation; also return the inverse transform."""
    max_extra_cols = source_df.agg(F.max(F.size("other_names"))).first()[0] or 0
    extra_cols = {
        f"other_{index}": F.get("other_values", index)
        for index in range(max_extra_cols)
    }
    values_array = F.slice(
        F.array(*extra_cols).cast("array<string>"), 1, F.size("other_names")
    )

    def collapse_other_values(df: DataFrame) -> DataFrame:
        return df.withColumn("other_values", values_array).drop(*extra_cols)

    return source_df.withColumns(extra_cols).drop("other_values"), collapse_other_values


def extend_missing_value_rule(
    suite: RuleSuite, has_missing_value: Callable[[DataFrame], Column]
) -> RuleSuite:
    """Return a copy of `suite` whose missing-value rule also checks each file's extra columns."""
    extended_rule = replace(
        no_missing(),
        condition=lambda df: has_missing_value(df) | F.exists("other_values", F.isnull),
    )
    return replace(
        suite,
        rules=tuple(
            extended_rule if r.name == extended_rule.name else r for r in suite.rules
        ),
    )
