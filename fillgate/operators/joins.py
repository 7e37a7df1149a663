"""Joins and per-key aggregations that handle data skew."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fillgate.functions.literals import literal_from_json, to_json_text
from fillgate.functions.values import all_of, any_of, column
from fillgate.operators.segments import Segments
from fillgate.workspace import ensure_checkpointed, materialize

# Adjacent rows are often similar, so they compress much better when shuffled together.
BLOCK_ROWS = 4096

_SALT, _PARTITION = "_salt", "_partition"
_WORD_BYTES = 8


def equi_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on equal keys, keeping the left side's key columns and column order."""
    if not on:
        raise ValueError("A join needs at least one key column.")
    aliases = {name: f"_right_key_{i}" for i, name in enumerate(on)}
    key_pairs = [(column(name), column(alias)) for name, alias in aliases.items()]
    condition = all_of(a.eqNullSafe(b) if nulls_match else a == b for a, b in key_pairs)
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a lookup table with one row per key onto `df`, handling skewed join keys.

    The lookup is checkpointed and its size estimated. If it fits the session's broadcast threshold,
    it is broadcast and `df` is not shuffled. Otherwise, the hot keys in `df` are salted. With no
    join keys, the lookup must be a single row, whose values are added as literal columns.

    `how` is "left", "inner", "left_semi" or "left_anti".
    """
    if not on:
        return _with_literal_columns(df, lookup_df)
    lookup_df = ensure_checkpointed(lookup_df)
    if _fits_broadcast_threshold(lookup_df):
        return equi_join(df, F.broadcast(lookup_df), on, how, nulls_match=nulls_match)
    return _salted_join(df, lookup_df, on, how, nulls_match)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the greatest `order_by` values.

    Rows are partially aggregated before the shuffle.
    """
    value_cols = [column(name) for name in df.columns if name not in key]
    latest_record = F.max_by(F.struct(*value_cols), F.struct(*map(column, order_by)))
    latest_df = df.groupBy(*map(column, key)).agg(latest_record.alias("_winner"))
    return latest_df.select(*map(column, key), "_winner.*").select(
        *map(column, df.columns)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_by_row_number(dfs: Sequence[DataFrame], row_number_col: str) -> DataFrame:
    """Inner-join DataFrames on a row number, co-partitioning them in blocks of consecutive rows."""
    num_partitions = int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(
        F.floor(column(row_number_col) / BLOCK_ROWS), num_partitions
    ).cast("int")
    labeled_dfs = (df.withColumn(_PARTITION, partition_id) for df in dfs)
    partitioned_dfs = (
        df.repartitionById(num_partitions, _PARTITION) for df in labeled_dfs
    )
    return reduce(
        lambda acc, df: acc.join(df, [row_number_col, _PARTITION]), partitioned_dfs
    ).drop(_PARTITION)


class MergeResult(NamedTuple):
    """The merged rows and the excluded duplicate keys, with their maximum count per input (`copies`)."""

    merged: DataFrame
    repeated_keys: DataFrame


def merge_features(
    base_df: DataFrame, feature_dfs: Sequence[DataFrame], on: Sequence[str]
) -> MergeResult:
    """Left-join feature tables onto `base_df` using null-safe key equality.

    Keys duplicated in any input would fan out in a chain of joins, so they are excluded and
    returned separately. All inputs are unioned and aggregated by key in a single shuffle, which
    also detects the duplicates.
    """
    dfs = [base_df, *feature_dfs]
    feature_cols = [name for df in dfs for name in df.columns if name not in on]
    if len(set(feature_cols)) < len(feature_cols):
        raise ValueError(
            f"Feature names must differ between the tables: {feature_cols}"
        )

    count_cols = [f"_rows_in_{i}" for i in range(len(dfs))]
    unioned_df = union_by_name(
        df.withColumn(name, F.lit(1)) for name, df in zip(count_cols, dfs)
    )
    per_key_df = unioned_df.groupBy(*map(column, on)).agg(
        *(F.count(name).alias(name) for name in count_cols),
        *(F.first(column(name), ignorenulls=True).alias(name) for name in feature_cols),
    )
    per_key_df = materialize(per_key_df.filter(F.col(count_cols[0]) > 0), "merged")
    is_duplicate = any_of(F.col(name) > 1 for name in count_cols)
    max_count = F.array_max(F.array(*count_cols)).alias("copies")
    return MergeResult(
        merged=per_key_df.filter(~is_duplicate).drop(*count_cols),
        repeated_keys=per_key_df.filter(is_duplicate).select(
            *map(column, on), max_count
        ),
    )


def _with_literal_columns(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    (json_text,) = single_row_df.select(to_json_text(F.struct("*"))).first() or ("{}",)
    record = literal_from_json(json_text, single_row_df.schema)
    return df.withColumns({name: record[name] for name in single_row_df.columns})


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Salt hot keys to spread them across partitions, replicating their lookup rows for each salt."""
    is_hot = Segments.plan(df, on, on[0]).is_hot()
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashable_cols = (
        column(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant", dtype)
    )
    row_salt = F.when(is_hot, F.pmod(F.hash(*hashable_cols), num_salts)).otherwise(0)
    lookup_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return equi_join(
        df.withColumn(_SALT, row_salt),
        lookup_df.withColumn(_SALT, F.explode(lookup_salts)).hint("merge"),
        [*on, _SALT],
        how,
        nulls_match=nulls_match,
    ).drop(_SALT)


def _fits_broadcast_threshold(df: DataFrame) -> bool:
    threshold_bytes = _parse_byte_size(
        df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    if threshold_bytes < 0:
        return False
    row_bytes = sum(map(_estimate_field_bytes, df.schema.fields), F.lit(_WORD_BYTES))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold_bytes


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return F.lit(_WORD_BYTES)
    return (
        F.coalesce(F.octet_length(column(field.name).cast("string")), F.lit(0))
        + _WORD_BYTES
    )


def _parse_byte_size(setting: str) -> int:
    """Parse a size setting such as '10485760b', '64m' or '-1' into bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)
