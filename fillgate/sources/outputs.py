"""The output directory in which a job publishes its CSV tables and text report."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from fillgate.functions.aggregates import any_match
from fillgate.functions.values import any_of, column
from fillgate.sources.csv_tables import read_written_csv, write_csv
from fillgate.sources.files import STAGING, HadoopFiles

REPORT = "report"

_REPORT_FILE = "validation.txt"
_MARKER = "_FINISHED"
_LINE_BREAKS_KEY = "line_breaks"


class OutputFolder:
    """Manages a job's outputs, one subdirectory each, for a single attempt of a run.

    Each output is written under `_staging` and committed only after it has a marker identifying the
    run and attempt, so a failed write never corrupts published data. The previous version is
    archived under `_replaced`. Reopening the directory with the same `run_id` starts the next
    attempt, which can see the outputs already committed.

    Tables are written with the given `compression` and can be read regardless of their codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_id: str | None = None,
        compression: str = "none",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.compression = compression
        self.run_id = run_id or uuid.uuid4().hex
        self._files = HadoopFiles(spark)
        # Recover outputs that a previous attempt finished staging but did not commit.
        for name in self._files.names(f"{folder}/{STAGING}"):
            if self._files.read_marker(f"{self.staging_path(name)}/{_MARKER}"):
                self._put_in_place(name)
        self.attempt = max(self.finished().values(), default=0) + 1

    def path(self, name: str) -> str:
        """Return the published path of an output."""
        return f"{self.folder}/{name}"

    def staging_path(self, name: str) -> str:
        """Return the path an output is written to before it is committed."""
        return f"{self.folder}/{STAGING}/{name}"

    def stored(self) -> list[str]:
        """List the outputs committed by any run."""
        return list(self._markers())

    def finished(self) -> dict[str, int]:
        """Map each output committed by this run to the attempt that wrote it."""
        markers = self._markers().items()
        return {
            name: marker["attempt"]
            for name, marker in markers
            if marker["run_id"] == self.run_id
        }

    def write_table(self, name: str, df: DataFrame, headers: Mapping[str, str]) -> None:
        """Overwrite a table. `headers` maps column names to their published names.

        The marker records whether the data contains line breaks, so reads need not scan for them.
        """
        renamed = df.withColumnsRenamed(dict(headers))
        observation = Observation()
        observed = renamed.observe(
            observation, _has_line_breaks(renamed.schema).alias(_LINE_BREAKS_KEY)
        )
        schema = write_csv(
            observed, self.staging_path(name), compression=self.compression
        )
        self._finish(
            name, schema=schema.jsonValue(), columns=df.columns, **observation.get
        )

    def read_table(self, name: str, order: str | None = None) -> DataFrame:
        """Read a committed table, restoring its original column names and types.

        `order` names a prepended column of 1-based row numbers in file order.
        """
        marker = self._files.read_marker(self._marker_path(name))
        if marker is None:
            raise FileNotFoundError(f"{self.path(name)} is absent or unfinished.")
        schema = StructType.fromJson(marker["schema"])
        line_breaks = marker.get(_LINE_BREAKS_KEY)
        df = read_written_csv(
            self.spark, self.path(name), schema, order, line_breaks=line_breaks
        )
        original_cols = [
            column(header).alias(col_name)
            for header, col_name in zip(schema.names, marker["columns"])
        ]
        return (
            df.select(column(order), *original_cols)
            if order
            else df.select(*original_cols)
        )

    def write_report(self, text: str) -> None:
        """Overwrite the text report."""
        self._files.write_text(f"{self.staging_path(REPORT)}/{_REPORT_FILE}", text)
        self._finish(REPORT)

    def read_report(self) -> DataFrame:
        """Read the report as a DataFrame of `line_no` (1-based) and `line_text`."""
        text = self.spark.read.text(self.report_path, wholetext=True)
        lines = text.select(
            F.posexplode(F.split("value", "\n")).alias("line_no", "line_text")
        )
        return lines.withColumn("line_no", F.col("line_no") + 1)

    def read(self, name: str) -> DataFrame:
        """Read an output by name, returning a table's rows or the report's lines."""
        return self.read_report() if name == REPORT else self.read_table(name)

    @property
    def report_path(self) -> str:
        """The path of the report's text file."""
        return f"{self.path(REPORT)}/{_REPORT_FILE}"

    def _marker_path(self, name: str) -> str:
        return f"{self.path(name)}/{_MARKER}"

    def _markers(self) -> dict[str, dict[str, Any]]:
        names = self._files.names(self.folder)
        markers = {
            name: self._files.read_marker(self._marker_path(name)) for name in names
        }
        return {name: marker for name, marker in markers.items() if marker}

    def _finish(self, name: str, **metadata: Any) -> None:
        marker = {"run_id": self.run_id, "attempt": self.attempt, **metadata}
        self._files.write_marker(f"{self.staging_path(name)}/{_MARKER}", marker)
        self._put_in_place(name)

    def _put_in_place(self, name: str) -> None:
        self._files.replace(self.staging_path(name), self.path(name))


def _has_line_breaks(schema: StructType) -> Column:
    """Build an aggregate that is true if any cell or column name contains a line feed."""
    text_cols = [
        field.name
        for field in schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    has_multiline_cells = any_match(
        any_of(column(name).cast("string").contains("\n") for name in text_cols)
    )
    return has_multiline_cells | F.lit(any("\n" in name for name in schema.names))
