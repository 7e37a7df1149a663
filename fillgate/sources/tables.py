"""Read and write named Parquet tables in a directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fillgate.session import run_concurrently
from fillgate.sources.files import HadoopFiles


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` under `folder`."""
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, inferring its schema from the Parquet files."""
    return spark.read.parquet(table_path(folder, name))


def store_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table only after the new data is fully written, then read it back."""
    path = table_path(folder, name)
    with HadoopFiles(df.sparkSession).replacing(path) as write_path:
        df.write.parquet(write_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(store_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))
