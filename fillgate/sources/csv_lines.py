"""Read and write landed CSV files that may have different headers and malformed lines.

Spark's CSV reader applies one schema to a whole directory. This module instead loads the files as
a DataFrame of lines (`file_name`, `line_seq`, `line_text`) and joins each file's header onto its
lines. All files are parsed in one job, and large files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.csv_text import (
    parse_number,
    cell_text,
    is_blank,
    join_fields,
    split_fields,
    strip_trailing_cr,
)
from fillgate.operators.joins import join_lookup, union_by_name
from fillgate.operators.ordered import with_row_number
from fillgate.sources.file_order import number_in_file_order, with_input_split
from fillgate.sources.files import HadoopFiles
from fillgate.sources.tables import store_table
from fillgate.workspace import ensure_checkpointed, materialize

FILE = "file_name"
LINE_SEQ = "line_seq"
LINE_TEXT = "line_text"

# A file may land as a directory `file=<URL-encoded name>/` of part files, read in name order.
_FILE_PARTITION_COLUMN = "file"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class CsvLayout:
    """The columns to extract from each file, as mappings from column name to header field."""

    text: Mapping[str, str]
    numbers: Mapping[str, str]
    keep_others: bool = False

    @property
    def fields(self) -> dict[str, str]:
        """The combined text and numeric column mappings."""
        return {**self.text, **self.numbers}


@dataclass(frozen=True)
class ParseResult:
    """The result of parsing files with a `CsvLayout`.

    `headers` has one row per file, including files with no data rows. `accepted` holds the typed
    rows with their `line_seq`. `rejected` holds the remaining data lines with a `reason` and the
    `column_name` of the leftmost invalid numeric cell, if any.
    """

    headers: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame, layout: CsvLayout) -> ParseResult:
    """Parse each file's data lines using that file's header.

    Absent columns and missing cells become null. A line is rejected if it is malformed or has a
    non-numeric value in a numeric column. With `keep_others`, columns outside the layout are
    returned in the arrays `other_names` and `other_values`.
    """
    headers = ensure_checkpointed(read_headers(lines))
    columns = layout.fields
    positions = F.array(
        *(F.array_position("header", field) - 1 for field in columns.values())
    )
    indexed_headers = headers.withColumn("places", positions.cast("array<int>"))
    cells = {name: _get_cell(F.col("places")[i]) for i, name in enumerate(columns)}
    if layout.keep_others:
        all_positions = F.transform("header", lambda _, place: place)
        indexed_headers = indexed_headers.withColumn(
            "other_places", F.array_except(all_positions, "places")
        )
        cells["other_names"] = F.transform(
            "other_places", lambda place: F.get("header", place)
        )
        cells["other_values"] = F.transform("other_places", _get_cell)

    numeric_cols = {name: parse_number(F.col(name)) for name in layout.numbers}
    invalid_positions = (
        F.when(
            F.col(name).isNotNull() & numeric_cols[name].isNull(), F.col("places")[i]
        )
        for i, name in enumerate(columns)
        if name in numeric_cols
    )
    first_invalid_field = F.get(
        "header", F.array_min(F.array(*invalid_positions).cast("array<int>"))
    )
    reason = F.when(F.col("malformed"), "malformed").when(
        F.isnotnull("column_name"), "not_a_number"
    )
    parsed = materialize(
        get_data_lines(lines, indexed_headers)
        .withColumns(cells)
        .withColumns({**numeric_cols, "column_name": first_invalid_field})
        .withColumns(
            {"reason": reason, LINE_TEXT: F.when(reason.isNotNull(), F.col(LINE_TEXT))}
        )
        .select(FILE, LINE_SEQ, *cells, LINE_TEXT, "reason", "column_name"),
        "cells",
    )
    is_accepted = F.col("reason").isNull()
    return ParseResult(
        headers=headers,
        accepted=parsed.filter(is_accepted).select(FILE, LINE_SEQ, *cells),
        rejected=parsed.filter(~is_accepted).select(
            FILE, LINE_SEQ, LINE_TEXT, "reason", "column_name"
        ),
    )


def number_accepted_rows(result: ParseResult) -> DataFrame:
    """Return the accepted rows, replacing `line_seq` with a 1-based `row_no` per file."""
    numbered = with_row_number(result.accepted, [FILE], LINE_SEQ, LINE_SEQ)
    return numbered.withColumnRenamed(LINE_SEQ, "row_no")


def load_files(
    spark: SparkSession, folder: str, layout: CsvLayout, destination: str
) -> DataFrame:
    """Parse a directory, write rejected lines to `quarantine` and return numbered accepted rows."""
    result = parse_lines(read_lines(spark, folder), layout)
    store_table(result.rejected, destination, "quarantine")
    return number_accepted_rows(result)


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `first_seq`, `header_seq` and `header` (empty if malformed or absent)."""
    non_blank_seq = F.when(~is_blank(F.col(LINE_TEXT)), F.col(LINE_SEQ))
    header_lines = lines.groupBy(FILE).agg(
        F.min(LINE_SEQ).alias("first_seq"),
        F.min(non_blank_seq).alias("header_seq"),
        F.min_by(LINE_TEXT, non_blank_seq).alias("header"),
    )
    return header_lines.withColumn(
        "header", F.coalesce(split_fields(F.col("header")), F.array())
    )


def get_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank lines after each header, with their `fields` and a `malformed` flag."""
    data_lines = join_lookup(
        lines.filter(~is_blank(F.col(LINE_TEXT))), headers, [FILE]
    ).filter(F.col(LINE_SEQ) > F.col("header_seq"))
    is_malformed = F.col("fields").isNull() | (F.size("fields") > F.size("header"))
    return data_lines.withColumn("fields", split_fields(F.col(LINE_TEXT))).withColumn(
        "malformed", is_malformed
    )


def land_files(lines: DataFrame, folder: str) -> None:
    """Write a DataFrame of lines as files. Large files are written in parts by several tasks.

    Existing files with the same names are archived once the write completes; others are untouched.
    """
    sorted_lines = lines.withColumn(_FILE_PARTITION_COLUMN, F.url_encode(FILE)).orderBy(
        _FILE_PARTITION_COLUMN, LINE_SEQ
    )
    with HadoopFiles(lines.sparkSession).adding_to(folder) as write_path:
        sorted_lines.select(_FILE_PARTITION_COLUMN, LINE_TEXT).write.partitionBy(
            _FILE_PARTITION_COLUMN
        ).text(write_path)


def write_files(
    rows: DataFrame, headers: DataFrame, layout: CsvLayout, folder: str
) -> None:
    """Write one CSV file per row of `headers`, containing its `header` and any data rows.

    This is the inverse of `parse_lines`: each layout column fills the first matching header field,
    and `other_values` fill the rest. The header has a null `line_seq`, so it sorts first.
    """
    header = F.col("header")

    def get_field_value(field: Column, place: Column) -> Column:
        value = F.lit(None).cast("string")
        if layout.keep_others:
            # Index from the end, since a name's first occurrence may not be in `other_names`.
            num_later_duplicates = F.size(
                F.filter(header, lambda other, i: (i > place) & (other == field))
            )
            matching_values = F.filter(
                "other_values", lambda _, i: F.col("other_names")[i] == field
            )
            value = F.try_element_at(matching_values, -num_later_duplicates - 1)
        for name, layout_field in layout.fields.items():
            is_first_match = (field == layout_field) & (
                F.array_position(header, layout_field) == place + 1
            )
            value = F.when(is_first_match, F.col(name).cast("string")).otherwise(value)
        return value

    data_lines = join_lookup(
        rows, headers.select(FILE, "header"), [FILE], "inner"
    ).select(
        FILE,
        LINE_SEQ,
        join_fields(F.transform(header, get_field_value)).alias(LINE_TEXT),
    )
    header_lines = headers.select(FILE, join_fields(header).alias(LINE_TEXT))
    land_files(materialize(union_by_name([data_lines, header_lines]), "lines"), folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a directory into a DataFrame of numbered lines."""
    return number_lines(scan_files(spark, folder))


def scan_files(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Scan a directory's lines in batch or streaming mode. Use `number_lines` to order them."""
    reader = spark.readStream if streaming else spark.read
    scan = with_input_split(
        reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    )
    root_uri = HadoopFiles(spark).uri(folder).rstrip("/") + "/"
    path = F.substr("_metadata.file_path", F.lit(len(root_uri) + 1))
    is_part_file = path.startswith(f"{_FILE_PARTITION_COLUMN}=")
    line = F.col("value")
    # Plain files may use CRLF line endings. In landed part files, a trailing CR is data.
    return scan.withColumns(
        {
            FILE: F.when(is_part_file, _decode_file_name(path)).otherwise(
                _unescape(path)
            ),
            LINE_TEXT: F.when(is_part_file, line).otherwise(strip_trailing_cr(line)),
        }
    ).drop("value")


def number_lines(scan: DataFrame) -> DataFrame:
    """Number the lines from `scan_files`, or one micro-batch of them, in file order."""
    return number_in_file_order(scan, LINE_SEQ).select(FILE, LINE_SEQ, LINE_TEXT)


def _get_cell(place: Column) -> Column:
    return cell_text(F.get("fields", place))


def _decode_file_name(path: Column) -> Column:
    """Decode a name escaped three times: by `land_files`, as a partition value, and as a URI."""
    name = F.substr(
        F.substring_index(path, "/", 1), F.lit(len(_FILE_PARTITION_COLUMN) + 2)
    )
    return F.when(name == _HIVE_DEFAULT_PARTITION, "").otherwise(
        F.url_decode(_unescape(_unescape(name)))
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
