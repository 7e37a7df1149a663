"""Store intermediate results in the shared directory set by `spark.checkpoint.dir`.

Nothing is stored on executor-local disk, so losing an executor only loses its running tasks.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoints: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, initializing it if needed.

    `spark.checkpoint.dir` is optional only in local mode, which defaults to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fillgate-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Write `df` as Parquet under the checkpoint directory and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and predicate
    pushdown. Partition order is not preserved.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, prefix)
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    renamed_df.write.parquet(path, compression="zstd")
    materialized_df = read_materialized(spark, path, df.schema)
    _checkpoints.add(materialized_df)
    return materialized_df


def read_materialized(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a materialized table, or one of its files, and restore the original column names."""
    fields = [
        StructField(f"c{i}", f.dataType, metadata=f.metadata)
        for i, f in enumerate(schema)
    ]
    return spark.read.schema(StructType(fields)).parquet(path).toDF(*schema.names)


def ensure_checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to truncate its lineage, unless this module has already materialized it."""
    if df not in _checkpoints:
        shared_folder(df.sparkSession)
        df = df.checkpoint()
        _checkpoints.add(df)
    return df
