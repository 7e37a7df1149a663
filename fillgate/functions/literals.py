"""Embed small query results of any type as literals in another query's plan.

Values are serialized as JSON to avoid Python's time zone and numeric type conversions. Catalyst
constant-folds them back into literals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_text(record: Column) -> Column:
    """Serialize a struct to the JSON format expected by `literal_from_json`."""
    return F.to_json(record, _FULL_PRECISION)


def literal_from_json(json_text: str, data_type: DataType) -> Column:
    """Build a struct or array literal from a JSON string."""
    return F.from_json(F.lit(json_text), data_type, _FULL_PRECISION)


def create_single_row_df(
    spark: SparkSession, json_text: str, schema: StructType
) -> DataFrame:
    """Create a single-row DataFrame of literals from a JSON string."""
    return (
        spark.sql("VALUES (0)")
        .select(literal_from_json(json_text, schema).alias("row"))
        .select("row.*")
    )


def materialize_single_row(df: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row DataFrame so later steps can read it without a Spark job."""
    (json_text,) = df.select(to_json_text(F.struct("*"))).first()
    return create_single_row_df(df.sparkSession, json_text, df.schema)
