"""DataFrame transformations shared by several corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgate.operators.columns import require_columns
from fillgate.workspace import materialize

# Per-document results use a composite key of integer id and text hash, so they join back to the
# correct row even when ids are duplicated or null.
KEY = ["doc", "version"]
MAX_ID = 2**63 - 1

# A key is considered hot once it reaches about a quarter of a shuffle partition's rows, so there
# are at most four hot keys per partition.
SAMPLES_PER_PARTITION, HOT_SAMPLES = 32, 8

# Bitmap sizing for `split_by_key_membership`: bits per key and maximum number of 64-bit words.
BITS_PER_KEY = 32
MAX_BITMAP_WORDS = 1 << 22

# Repartitioning is only worth the rewrite if it increases parallelism by at least this factor.
MIN_REPARTITION_GAIN = 4


class AliasedTable:
    """An input DataFrame with positional column aliases that avoid internal name collisions."""

    def __init__(self, df: DataFrame, *required: str) -> None:
        self._names = require_columns(df, required).columns
        self._aliases = [f"_input_{index}" for index in range(len(self._names))]
        self.rows = df.toDF(*self._aliases)

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias(name))

    def __contains__(self, name: str) -> bool:
        return name in self._names

    def alias(self, name: str) -> str:
        """Return the alias of an input column in `rows`."""
        return self._aliases[self._names.index(name)]

    def keyed(self, id_col: str, text_col: str) -> DataFrame:
        """Return the rows with the `KEY` columns added. Null ids map to `MAX_ID` to sort last."""
        doc_id = F.coalesce(self[id_col].cast("long"), F.lit(MAX_ID))
        return self.rows.withColumns(
            {"doc": doc_id, "version": F.xxhash64(self[text_col])}
        )

    def restore(
        self,
        df: DataFrame,
        result_cols: Mapping[str, Column],
        without: Collection[str] = (),
    ) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns.

        A result column replaces an input column with the same name (case-insensitive).
        """
        remaining_cols = {
            name.lower(): column.alias(name) for name, column in result_cols.items()
        }
        restored_cols = [
            remaining_cols.pop(name.lower(), F.col(alias).alias(name))
            for name, alias in zip(self._names, self._aliases)
            if name not in without
        ]
        return df.select(*restored_cols, *remaining_cols.values())


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map each name to its column reference, for use as result columns."""
    return {name: F.col(name) for name in names}


def original_id(doc: Column) -> Column:
    """Convert the `doc` key column back to the original id, mapping `MAX_ID` to null."""
    return F.nullif(doc, F.lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` or its nested lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns that downstream filters can read without recomputation."""
    return df.select("*", F.inline(F.array(struct_col)))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a materialized table if needed so expensive work can use the available cores.

    Spark cannot split a Parquet row group, so a table with too few is rewritten as one file per
    core. A table with enough row groups, as any large table has, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.select(F.spark_partition_id()).distinct().count()
    if 0 < num_partitions * MIN_REPARTITION_GAIN <= num_cores:
        return materialize(df.repartition(num_cores), "spread")
    return df


def filter_duplicate_keys(
    rows: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Return the rows whose key occurs more than once.

    Hot keys found by sampling are already known to be duplicates, so they bypass the shuffle that
    counts the remaining keys.
    """
    row_count = rows.count() if row_count is None else row_count
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_df = rows.sample(
        min(SAMPLES_PER_PARTITION * num_partitions / max(row_count, 1), 1.0), seed=0
    )
    hot_keys_df = sample_df.groupBy(key).count().filter(F.col("count") >= HOT_SAMPLES)
    is_hot = F.col(key).isin([row[key] for row in hot_keys_df.collect()])
    counted_df = rows.filter(~is_hot).withColumn(
        "_rows", F.count("*").over(Window.partitionBy(key))
    )
    return (
        counted_df.filter(F.col("_rows") > 1)
        .drop("_rows")
        .unionByName(rows.filter(is_hot))
    )


def split_by_key_membership(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split wide rows into possible matches and definite non-matches against a materialized table.

    Only the possible matches need to be shuffled for a join. Membership is tested with a broadcast
    bitmap of join key hashes. Once its size is capped at `MAX_BITMAP_WORDS`, additional keys raise
    the false positive rate, which only causes more rows to be shuffled.
    """
    num_words = min(lookup_df.count() * BITS_PER_KEY // 64 + 1, MAX_BITMAP_WORDS)
    bit_index = F.pmod(F.xxhash64(*on), F.lit(num_words * 64))
    position_cols = {
        "_word": F.shiftright(bit_index, 6),
        "_bit": (bit_index % 64).cast("int"),
    }
    bitmap_df = (
        lookup_df.withColumns(position_cols)
        .groupBy("_word")
        .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    )
    joined_df = rows.withColumns(position_cols).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    is_set = F.bit_get(F.coalesce("_bits", F.lit(0)), F.col("_bit")) == 1
    return joined_df.filter(is_set).select(rows.columns), joined_df.filter(
        ~is_set
    ).select(rows.columns)
