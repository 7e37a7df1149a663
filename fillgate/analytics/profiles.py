"""Column profiling for input tables and landed CSV files, before any job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fillgate.functions.csv_text import (
    COLUMN_TYPES,
    FRACTIONAL,
    TEXT,
    cell_text,
    type_rank,
)
from fillgate.functions.values import column, finite, is_finite, is_missing, nan_to_null
from fillgate.sources.csv_lines import FILE, get_data_lines, read_headers
from fillgate.workspace import ensure_checkpointed


def profile_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Count missing, negative, zero and infinite values in a single pass, one row per column.

    Min, max and mean cover finite values only. Non-numeric columns get only row and missing counts.
    """
    profiles = df.agg(
        F.array(*(_profile(df, name) for name in names)).alias("profiles")
    )
    return profiles.select(F.inline("profiles"))


def check_headers(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report each file's available columns, missing required columns and malformed line count."""
    headers = ensure_checkpointed(read_headers(lines))
    line_counts = (
        get_data_lines(lines, headers)
        .groupBy(FILE)
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if("malformed").alias("malformed_lines"),
        )
    )
    missing_cols = F.array_except(F.lit(list(required)), "header")
    return headers.join(line_counts, FILE, "left").select(
        FILE,
        F.col("header").alias("available_columns"),
        missing_cols.alias("absent_columns"),
        (F.size(missing_cols) == 0).alias("accepted"),
        F.array_contains("header", "region").alias("has_region"),
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("malformed_lines", F.lit(0)).alias("malformed_lines"),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer column types from all well-formed lines, returning one row per file and column.

    As in pandas, an integer column with a missing value is promoted to double, and the columns of a
    file with no data are inferred as text.
    """
    headers = ensure_checkpointed(read_headers(lines))
    records = get_data_lines(lines, headers).select(
        FILE, "fields", F.when(~F.col("malformed"), F.col("header")).alias("header")
    )
    cells = records.select(
        FILE, "fields", F.posexplode_outer("header").alias("place", "name")
    )
    cell_values = cells.select(
        FILE, "place", cell_text(F.get("fields", F.col("place"))).alias("text")
    )
    column_stats = cell_values.groupBy(FILE, "place").agg(
        F.max(F.coalesce(type_rank(F.col("text")), F.lit(FRACTIONAL))).alias("rank"),
        F.count_if(F.col("text").isNull()).alias("missing_count"),
    )
    columns = headers.select(FILE, F.posexplode("header").alias("place", "column_name"))
    return columns.join(column_stats, [FILE, "place"], "left").select(
        FILE,
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.get(F.lit(list(COLUMN_TYPES)), F.coalesce("rank", F.lit(TEXT))).alias(
            "inferred_type"
        ),
        F.coalesce("missing_count", F.lit(0)).alias("missing_count"),
    )


def _profile(df: DataFrame, name: str) -> Column:
    is_numeric = isinstance(df.schema[name].dataType, NumericType)
    value = nan_to_null((column(name) if is_numeric else F.lit(None)).cast("double"))
    finite_value = finite(value)

    def count_if_numeric(condition: Column) -> Column:
        return F.count_if(condition) if is_numeric else F.lit(None).cast("long")

    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(is_missing(df, name)).alias("missing_count"),
        count_if_numeric(value < 0).alias("negative_count"),
        count_if_numeric(value == 0).alias("zero_count"),
        count_if_numeric(~is_finite(value)).alias("infinite_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.avg(finite_value).alias("mean_value"),
    )
