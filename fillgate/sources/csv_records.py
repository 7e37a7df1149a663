"""Split CSV files into records, in parallel across input splits.

Files are always read line by line. A record continues onto the next line while the cumulative
quote count is odd, so a running count over the numbered lines identifies multiline records.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.csv_text import (
    has_odd_quotes,
    is_blank,
    split_fields,
    strip_trailing_cr,
)
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import running_sum, with_running_aggregates
from fillgate.operators.segments import Segments
from fillgate.sources.file_order import number_in_file_order, with_input_split
from fillgate.workspace import ensure_checkpointed, materialize

FILE = "file"
LINE = "line"
TEXT = "value"
IS_HEADER = "is_header"


class MalformedCsvError(ValueError):
    """Raised when a file cannot be parsed without losing or misaligning cells. Not retryable."""

    def __init__(self, file: str, line: int, problem: str) -> None:
        super().__init__(file, line, problem)
        self.file, self.line, self.problem = self.args

    def __str__(self) -> str:
        return f"{self.file}, line {self.line}: {self.problem}."


class CsvRecords(NamedTuple):
    """The records of all files, and the `LINE` and `TEXT` of each file's header."""

    rows: DataFrame
    headers: DataFrame


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as lines, splitting only on LF to preserve carriage returns."""
    return spark.read.text(path, lineSep="\n")


def has_multiline_records(lines: DataFrame, multiline_hint: bool | None = None) -> bool:
    """Return whether any record spans multiple lines.

    If the writer supplied a `multiline_hint`, it is returned without scanning the lines.
    """
    if multiline_hint is not None:
        return multiline_hint
    return not lines.filter(has_odd_quotes(F.col(TEXT))).isEmpty()


def read_records(
    spark: SparkSession, path: str, *, snapshot: bool = True
) -> CsvRecords:
    """Read each record's `FILE`, `TEXT` and starting `LINE`, numbered across files in name order.

    `IS_HEADER` flags the first non-blank record of each file. With `snapshot=False`, the files must
    not change while the result is in use.
    """
    scan = with_input_split(scan_text(spark, path)).withColumn(
        FILE, F.col("_metadata.file_path")
    )
    lines = number_in_file_order(scan, LINE, snapshot=snapshot)
    records = lines
    file_metadata = _collect_file_metadata(lines)
    if has_multiline_records(file_metadata.select(F.col("unpaired").alias(TEXT))):
        records = _merge_multiline_records(lines)
        file_metadata = _collect_file_metadata(records)
    df = join_lookup(records, file_metadata.select(FILE, "header_line"), [FILE])
    is_header = F.col(LINE).eqNullSafe(F.col("header_line")).alias(IS_HEADER)
    return CsvRecords(
        rows=df.select(
            FILE, LINE, strip_trailing_cr(F.col(TEXT)).alias(TEXT), is_header
        ),
        headers=file_metadata.select(
            F.col("header_line").alias(LINE), F.col("header").alias(TEXT)
        ),
    )


def first_fault(error: Column) -> Column:
    """Build an aggregate returning the first error and its location, or null if there is none."""
    return F.min(
        F.when(error.isNotNull(), F.struct(LINE, FILE, error.alias("problem")))
    )


def raise_malformed_csv(error: Row | None, records: DataFrame) -> None:
    """Raise the error found by `first_fault`, if any, with a file-relative line number."""
    if error:
        (first_line,) = (
            records.filter(F.col(FILE) == error[FILE]).agg(F.min(LINE)).first()
        )
        raise MalformedCsvError(
            unquote(error[FILE]), error[LINE] - first_line + 1, error.problem
        )


def _collect_file_metadata(records: DataFrame) -> DataFrame:
    """Return each file's `header`, `header_line` and one line with an `unpaired` quote, if any.

    All three are computed in a single pass.
    """
    text = strip_trailing_cr(F.col(TEXT))
    non_blank_line_no = F.when(~is_blank(text), F.col(LINE))
    file_metadata = records.groupBy(FILE).agg(
        F.min_by(text, non_blank_line_no).alias("header"),
        F.min(non_blank_line_no).alias("header_line"),
        F.min(F.when(has_odd_quotes(F.col(TEXT)), F.col(TEXT))).alias("unpaired"),
        # Spark uses sort-based aggregation for strings unless a collection aggregate is present.
        F.collect_set(F.lit(True)).alias("_gathered"),
    )
    return ensure_checkpointed(file_metadata).drop("_gathered")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each record's lines, validating first so a stray quote cannot merge unrelated lines."""
    quote_parity = has_odd_quotes(F.col(TEXT)).cast("long")
    running_aggs = {"toggled": running_sum(quote_parity)}
    lines_with_counts = materialize(
        with_running_aggregates(
            lines, Segments.plan(lines, [FILE], LINE), running_aggs
        ),
        "lines",
    )
    ends_in_quotes = F.col("toggled") % 2 == 1
    starts_in_quotes = (F.col("toggled") - quote_parity) % 2 == 1
    is_multiline = starts_in_quotes | ends_in_quotes
    lines_by_record = lines_with_counts.filter(is_multiline).groupBy(
        FILE, F.shiftright(F.col("toggled") + 1, 1)
    )

    quotes = [
        F.when(in_quotes, '"').otherwise("")
        for in_quotes in (starts_in_quotes, ends_in_quotes)
    ]
    balanced_line = F.concat(quotes[0], strip_trailing_cr(F.col(TEXT)), quotes[1])
    is_malformed = F.bool_or(split_fields(balanced_line).isNull()) | F.bool_and(
        ends_in_quotes
    )
    error = F.when(is_malformed, "a quote is misplaced or never closed").alias(
        "problem"
    )
    record_errors = lines_by_record.agg(F.min(LINE).alias(LINE), error)
    raise_malformed_csv(
        record_errors.agg(first_fault(F.col("problem"))).first()[0], lines
    )

    text = F.concat_ws("\n", F.sort_array(F.collect_list(F.struct(LINE, TEXT)))[TEXT])
    merged = lines_by_record.agg(F.min(LINE).alias(LINE), text.alias(TEXT)).select(
        lines.columns
    )
    return (
        lines_with_counts.filter(~is_multiline)
        .select(lines.columns)
        .unionByName(merged)
    )
