"""Forward fill and backward fill for missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import column, missing_as_null
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import running_last, with_running_aggregates
from fillgate.operators.segments import Segments


def forward_fill(
    df: DataFrame,
    order: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    *,
    segments: Segments | None = None,
) -> DataFrame:
    """Fill missing values with the previous non-missing value; leading ones become null.

    By default, all columns are filled and the whole DataFrame is treated as one sequence. The
    output is then already ordered and can be written without another sort. With `by`, each group
    is filled independently. Pass `segments` to reuse a plan for the same grouping and order.
    """
    segments = segments or Segments.plan(df, by, order)
    return _fill(
        df, segments, _get_fill_columns(df, order, columns, by), descending=False
    )


def backward_fill(
    df: DataFrame,
    order: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fill missing values with the next non-missing value; trailing ones become null."""
    segments = Segments.plan(df, by, order)
    return _fill(
        df, segments, _get_fill_columns(df, order, columns, by), descending=True
    )


def forward_backward_fill(
    df: DataFrame,
    order: str,
    columns: Sequence[str] | None = None,
    by: Sequence[str] = (),
    *,
    segments: Segments | None = None,
) -> DataFrame:
    """Forward fill, then backward fill. Nulls remain only where a group has no value in a column."""
    columns = _get_fill_columns(df, order, columns, by)
    if not columns:
        return df
    df = missing_as_null(df, columns)
    # Only leading nulls remain after a forward fill. Filling them with the first non-null value
    # avoids a second sort.
    first_values_df = df.groupBy(*map(column, by)).agg(
        *(
            F.min_by(
                column(name), F.when(column(name).isNotNull(), column(order))
            ).alias(name)
            for name in columns
        )
    )
    return fill_from_defaults(
        forward_fill(df, order, columns, by, segments=segments), first_values_df, by
    )


def fill_from_defaults(
    df: DataFrame, defaults_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Fill missing values from the matching columns of `defaults_df`, which has one row per group."""
    columns = [name for name in defaults_df.columns if name not in by]
    aliases = {name: f"_default_{i}" for i, name in enumerate(columns)}
    joined_df = join_lookup(
        missing_as_null(df, columns),
        defaults_df.withColumnsRenamed(aliases),
        by,
        nulls_match=True,
    )
    fill_exprs = {
        name: F.coalesce(column(name), alias) for name, alias in aliases.items()
    }
    return joined_df.withColumns(fill_exprs).drop(*aliases.values())


def _get_fill_columns(
    df: DataFrame, order: str, columns: Sequence[str] | None, by: Sequence[str]
) -> list[str]:
    candidates = df.columns if columns is None else columns
    return [name for name in candidates if name not in (order, *by)]


def _fill(
    df: DataFrame, segments: Segments, columns: Sequence[str], descending: bool
) -> DataFrame:
    aggregates = {name: running_last(name) for name in columns}
    return with_running_aggregates(
        missing_as_null(df, columns), segments, aggregates, descending=descending
    )
