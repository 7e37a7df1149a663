"""Publish a job's outputs behind a quality gate, with idempotent writes that are safe to retry."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.literals import materialize_single_row
from fillgate.operators.joins import union_by_name
from fillgate.operators.quality import RuleSuite, rule_results
from fillgate.session import run_concurrently
from fillgate.sources.csv_records import scan_text
from fillgate.sources.csv_tables import read_csv
from fillgate.sources.files import HadoopFiles
from fillgate.sources.outputs import REPORT, OutputFolder
from fillgate.workspace import ensure_checkpointed, materialize

log = logging.getLogger(__name__)

ROW_SEQ = "row_seq"
CLEANED = "cleaned"
PARQUET_MAGIC = b"PAR1"


@dataclass(frozen=True)
class JobTables:
    """The output tables and validation result of a job.

    `ungated` tables are written regardless of `verdict`; `final` only if validation passes.
    `headers` maps column names to their published names.
    """

    ungated: Mapping[str, DataFrame]
    final_name: str
    final: DataFrame
    suite: RuleSuite
    verdict: DataFrame
    headers: Mapping[str, str] = field(default_factory=dict)

    @property
    def output_names(self) -> list[str]:
        """The output names, in write order."""
        return [*self.ungated, REPORT, self.final_name]


@dataclass(frozen=True)
class JobRun:
    """A completed run. A run that fails validation still completes, with `published` false."""

    tables: JobTables
    outputs: OutputFolder
    verdict: DataFrame
    published: bool

    def final_table(self) -> DataFrame:
        """Read the table this run published, or return an empty DataFrame if it published none."""
        if self.published:
            return self.outputs.read_table(self.tables.final_name)
        return self.tables.final.filter(F.lit(False))

    def rule_results(self) -> DataFrame:
        """Return one row per rule, with its violations and whether the run published."""
        results = rule_results(self.verdict, self.tables.suite)
        return results.withColumnRenamed("passed", "published")

    def inventory(self) -> DataFrame:
        """List each output, whether this run wrote it, and its current row count (null if absent).

        Outputs left in the folder by an earlier job are included.
        """
        stored = self.outputs.stored()
        written = self.outputs.finished()

        def summarize_output(name: str) -> DataFrame:
            if name in stored:
                count_df = self.outputs.read(name).agg(F.count("*").alias("row_count"))
            else:
                count_df = self.verdict.select(
                    F.lit(None).cast("long").alias("row_count")
                )
            metadata_cols = F.lit(name).alias("output_name"), F.lit(
                name in written
            ).alias("written")
            return count_df.select(*metadata_cols, "row_count")

        # Compute the counts eagerly because the next run overwrites the files.
        return ensure_checkpointed(
            union_by_name(
                map(
                    summarize_output,
                    dict.fromkeys([*self.tables.output_names, *stored]),
                )
            )
        )


def read_source(
    spark: SparkSession,
    source: str,
    headers: Mapping[str, str] | None = None,
    *,
    text: Sequence[str] = (),
    numeric: Sequence[str] = (),
    parse_once: bool = True,
) -> DataFrame:
    """Read Parquet (which must contain `row_seq`) or CSV, detecting the format from the content.

    Published column names in `headers` are mapped back to internal names. For CSV, `text` columns
    are always read as strings, and non-numeric values in `numeric` columns are rejected.
    `parse_once` materializes the parsed CSV; disable it if the job soon materializes the rows itself.
    """
    headers = headers or {}
    sample_file = scan_text(spark, source).select("_metadata.file_path").first()
    if sample_file and HadoopFiles(spark).starts_with(
        sample_file.file_path, PARQUET_MAGIC
    ):
        df = spark.read.parquet(source)
    else:
        parsed = read_csv(
            spark,
            source,
            order=ROW_SEQ,
            consecutive=False,
            types=dict.fromkeys(
                [*text, *(headers.get(name, name) for name in text)], "string"
            ),
            numeric=[headers.get(name, name) for name in numeric],
            snapshot=False,
        )
        df = materialize(parsed, "input") if parse_once else parsed
    header_to_name = {header: name for name, header in headers.items()}
    return df.toDF(*(header_to_name.get(header, header) for header in df.columns))


def publish(
    tables: JobTables, outputs: OutputFolder, *, concurrent: bool = True
) -> JobRun:
    """Overwrite the outputs that this run has not completed yet.

    If validation fails, the final table from an earlier run is kept and no exception is raised.
    """
    completed = outputs.finished()
    writes = [
        partial(outputs.write_table, name, df, tables.headers)
        for name, df in tables.ungated.items()
        if name not in completed
    ]
    actions = [*writes, partial(materialize_single_row, tables.verdict)]
    validation_df = (
        run_concurrently(outputs.spark, actions)
        if concurrent
        else [a() for a in actions]
    )[-1]

    result = validation_df.select("passed", "report").first()
    if REPORT not in completed:
        outputs.write_report(result.report)
    if not result.passed:
        log.info(
            "%s is not published:\n%s", outputs.path(tables.final_name), result.report
        )
    elif tables.final_name not in completed:
        outputs.write_table(tables.final_name, tables.final, tables.headers)
    return JobRun(tables, outputs, validation_df, result.passed)


def run_job(
    build_tables: Callable[[], JobTables],
    outputs: OutputFolder,
    *,
    retries: int = 1,
    concurrent: bool = True,
) -> JobRun:
    """Compute and publish a job. Retry on Spark or storage errors, skipping completed outputs.

    Input errors are raised immediately. A failed validation neither raises nor triggers a retry.
    """
    try:
        return publish(build_tables(), outputs, concurrent=concurrent)
    except (OSError, Py4JJavaError, PySparkException) as exc:
        if retries < 1 or isinstance(exc, AnalysisException):
            raise
        log.warning("Attempt %d at %s failed: %s", outputs.attempt, outputs.folder, exc)
    retry_outputs = OutputFolder(
        outputs.spark, outputs.folder, outputs.run_id, outputs.compression
    )
    return run_job(
        build_tables, retry_outputs, retries=retries - 1, concurrent=concurrent
    )
