"""Column validation, selection and derivation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from fillgate.functions.aggregates import total
from fillgate.functions.values import any_missing, column, divide
from fillgate.operators.joins import join_lookup


class MissingColumnsError(KeyError):
    """Raised when a DataFrame is missing required columns. Not retryable."""

    def __init__(self, missing: Sequence[str], available: Sequence[str]) -> None:
        super().__init__(list(missing), list(available))
        self.absent, self.available = self.args

    def __str__(self) -> str:
        return f"Required columns {self.absent} are absent. Available columns: {self.available}"


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Check that the named columns exist (case-sensitive) and return `df`. Runs no Spark job."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing, df.columns)
    return df


def project(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return require_columns(df, names).select(*map(column, names))


def apply_if_present(
    df: DataFrame, name: str, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `func` only if `df` has the optional column `name`."""
    return df.transform(func) if name in df.columns else df


def drop_missing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the named columns."""
    return df.filter(~any_missing(df, names))


def with_ratio(
    df: DataFrame, numerator: str, denominator: str, output_col: str
) -> DataFrame:
    """Add `output_col` as the ratio of `numerator` to `denominator`."""
    return df.withColumn(output_col, divide(numerator, denominator))


def group_share(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each value's share of its group total, or null for rows with a null group key.

    Totals are aggregated and joined back, since a window would put a whole group in one task.
    """
    totals = summarize(df, {"_group_total": total(value_col)}, group_cols)
    return with_ratio(
        join_lookup(df, totals, group_cols), value_col, "_group_total", output_col
    ).drop("_group_total")


def summarize(
    df: DataFrame, metrics: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute named aggregates in one pass, per group or globally if `group_cols` is empty."""
    return df.groupBy(*map(column, group_cols)).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
