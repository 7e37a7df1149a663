"""Recover the original row order of input files.

Spark reads files as splits and packs the splits into tasks in no particular order. A row's position
is determined by its file path, its split's offset, and its index within that split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import running_sum, with_running_aggregates
from fillgate.operators.segments import Segments
from fillgate.workspace import ensure_checkpointed, materialize

_SPLIT_COLUMN = "_split"

# A split larger than this multiple of the mean rows per core is a straggler in every later pass.
MAX_SHARES_PER_SPLIT = 2


def with_input_split(scan: DataFrame) -> DataFrame:
    """Tag each row of a batch or streaming file scan with its input split."""
    return scan.withColumn(
        _SPLIT_COLUMN, F.struct("_metadata.file_path", "_metadata.file_block_start")
    )


def number_in_file_order(
    df: DataFrame, output_col: str, *, snapshot: bool = True
) -> DataFrame:
    """Add 1-based row numbers to `with_input_split` output, by file path and position in the file.

    With `snapshot=True`, the scan is materialized. Otherwise the files must not change while the
    result is in use, and it is only materialized if the splits are skewed (e.g. a large gzip file).
    """
    df = df.withColumn("_read_id", F.monotonically_increasing_id())
    # Splits depend on the available executors, so pin them before the scan is read twice.
    df = materialize(df, "scan") if snapshot else _with_fixed_splits(df)
    splits = ensure_checkpointed(
        df.groupBy(_SPLIT_COLUMN).agg(
            F.count("*").alias("size"), F.max("_read_id").alias("last_id")
        )
    )
    if not snapshot and _is_skewed(splits):
        df = materialize(df, "scan")
    cumulative_counts = with_running_aggregates(
        splits, Segments.plan(splits, [], _SPLIT_COLUMN), {"end": running_sum("size")}
    )
    offsets = cumulative_counts.select(
        _SPLIT_COLUMN, (F.col("end") - F.col("last_id")).alias("_shift")
    )
    numbered = join_lookup(df, offsets, [_SPLIT_COLUMN]).withColumn(
        output_col, F.col("_read_id") + F.col("_shift")
    )
    return numbered.drop(_SPLIT_COLUMN, "_read_id", "_shift")


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's partitions by rebuilding it from its RDD. The data stays in the JVM."""
    spark, jdf = scan.sparkSession, scan._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def _is_skewed(splits: DataFrame) -> bool:
    rows_per_core = F.sum("size") / splits.sparkSession.sparkContext.defaultParallelism
    return bool(
        splits.agg(F.max("size") > MAX_SHARES_PER_SPLIT * rows_per_core).first()[0]
    )
