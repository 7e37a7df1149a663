"""Streaming validation of incoming price files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.operators.quality import validate
from fillgate.plans.landed_files import PRICE_LAYOUT, filter_by_files
from fillgate.plans.stock import clean_prices
from fillgate.plans.triage import ROW_COUNT_RULES
from fillgate.session import run_concurrently
from fillgate.sources.csv_lines import FILE, LINE_SEQ, number_lines, parse_lines
from fillgate.streaming.job import StreamJob
from fillgate.workspace import ensure_checkpointed


class FileValidationStream(StreamJob):
    """Cleans and validates each file in a stream from `csv_lines.scan_files`.

    Writes four logs: `published` (cleaned rows from files that pass), `failed_files` (uncleaned
    rows from files that fail), `rejected_lines` (from all files) and `verdicts` (per-file results).
    """

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(number_lines(batch_df), PRICE_LAYOUT)
        cleaned = clean_prices(parsed.accepted, LINE_SEQ, [FILE])
        results = ensure_checkpointed(
            validate(cleaned, ROW_COUNT_RULES, [FILE], groups=parsed.headers)
        )
        rejected_counts = parsed.rejected.groupBy(FILE).count()
        logs = {
            "published": filter_by_files(cleaned, results.filter("passed")),
            "failed_files": filter_by_files(
                parsed.accepted, results.filter(~F.col("passed"))
            ),
            "rejected_lines": parsed.rejected,
            "verdicts": results.join(rejected_counts, FILE, "left").select(
                FILE,
                F.col("row_count").alias("accepted_rows"),
                F.coalesce("count", F.lit(0)).alias("rejected_lines"),
                *(rule.name for rule in ROW_COUNT_RULES.rules),
                F.col("passed").alias("published"),
            ),
        }
        appends = [
            partial(self.append_to, log_name, df, batch_id)
            for log_name, df in logs.items()
        ]
        run_concurrently(self.spark, appends)

    def read(self) -> DataFrame:
        return self.read_log("verdicts")
