"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fillgate.session import temporary_settings
from fillgate.sources.files import HadoopFiles


class StreamJob(ABC):
    """A restartable streaming job that stores its tables and checkpoint in one directory.

    Spark replays a micro-batch if the job stopped before finishing it, so `handle` must be
    idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        With a trigger `interval` such as "1 minute", the query runs until stopped. Otherwise it
        processes all available data and terminates.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self.handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        # A query copies the session config at startup, so the overrides can be temporary.
        with temporary_settings(stream_df.sparkSession, self.settings()):
            return writer.start()

    def settings(self) -> dict[str, str]:
        """Return Spark SQL config overrides that apply only to this job's query."""
        return {}

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def append_to(self, log_name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows to a log. A replayed batch overwrites its own partition."""
        with HadoopFiles(self.spark).replacing(
            f"{self.folder}/{log_name}/batch_id={batch_id}"
        ) as write_path:
            df.write.parquet(write_path)

    def read_log(self, log_name: str, schema: StructType | None = None) -> DataFrame:
        """Read all rows appended to a log."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(f"{self.folder}/{log_name}").drop("batch_id")
