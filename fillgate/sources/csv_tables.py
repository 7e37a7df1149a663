"""Read and write CSV tables: a file or a directory with a shared header, optionally compressed.

For directories in which each file has its own header, see `fillgate.sources.csv_lines`.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillgate.functions.csv_text import (
    COLUMN_TYPES,
    FRACTIONAL,
    MISSING_TOKENS,
    parse_number,
    cell_text,
    is_blank,
    split_fields,
    type_rank,
)
from fillgate.functions.values import column, missing_as_null
from fillgate.operators.ordered import with_row_number
from fillgate.sources.csv_records import (
    IS_HEADER,
    LINE,
    TEXT,
    first_fault,
    has_multiline_records,
    read_records,
    raise_malformed_csv,
    scan_text,
)
from fillgate.sources.file_order import number_in_file_order, with_input_split
from fillgate.sources.files import HadoopFiles

COMPRESSIONS = ("none", "gzip")

# On numeric data, these options are faster and produce smaller files than the gzip defaults.
_GZIP_OPTIONS = {"zlib.compress.level": "FOUR", "zlib.compress.strategy": "FILTERED"}
_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# By default Spark also reads a quoted empty field as null; overriding `nullValue` prevents that.
_READ_BACK_OPTIONS = {**_WRITE_OPTIONS, "nullValue": "\0"}


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    order: str | None = None,
    consecutive: bool = True,
    types: Mapping[str, str] | None = None,
    numeric: Collection[str] = (),
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    snapshot: bool = True,
) -> DataFrame:
    """Read CSV with a header, converting `missing_tokens` to null and skipping blank lines.

    Columns not declared in `types` are inferred as the narrowest of bigint, double and string that
    fits all values; dates remain strings. For duplicate column names, the first keeps its name and
    the rest get the suffixes `.1`, `.2` and so on. `order` names a prepended column of 1-based row
    numbers in file order. With `consecutive=False`, the numbering may have gaps, which avoids a
    shuffle. Callers that materialize the result themselves can pass `snapshot=False`.

    Raises `MalformedCsvError` for the first record with invalid quoting, more fields than the
    header, a header that differs from the first file's, a value that does not match its declared
    type, or a non-numeric value in a `numeric` column.
    """
    records, headers = read_records(spark, path, snapshot=snapshot)
    parsed = records.filter(~is_blank(F.col(TEXT))).withColumn(
        "fields", split_fields(F.col(TEXT))
    )
    header = headers.agg(F.min_by(split_fields(F.col(TEXT)), LINE)).first()[0] or []
    column_types = dict(types or {})
    required_types = dict.fromkeys(numeric, "double") | column_types
    names = _deduplicate_column_names(header, required_types)
    if order and order.lower() in map(str.lower, names):
        raise ValueError(f"{path} already has a column named {order}.")

    cells = {name: F.col(f"cell_{i}") for i, name in enumerate(names)}
    cell_exprs = (
        cell_text(F.get("fields", i), missing_tokens) for i in range(len(names))
    )
    parsed = parsed.select(
        "*", *(expr.alias(f"cell_{i}") for i, expr in enumerate(cell_exprs))
    )
    is_data = ~F.col(IS_HEADER)
    error = _record_structure_error(header)
    for name in filter(required_types.__contains__, names):
        is_invalid = (
            is_data
            & cells[name].isNotNull()
            & _cast_cell(cells[name], required_types[name]).isNull()
        )
        error = error.when(
            is_invalid, f"the cell in column {name!r} is no {required_types[name]}"
        )
    columns_to_infer = [name for name in names if name not in column_types]
    rank_aggs = (
        F.max(F.when(is_data, type_rank(cells[name]))) for name in columns_to_infer
    )
    first_error, *max_ranks = parsed.agg(first_fault(error), *rank_aggs).first()
    raise_malformed_csv(first_error, records)

    for name, rank in zip(columns_to_infer, max_ranks):
        column_types[name] = COLUMN_TYPES[FRACTIONAL if rank is None else rank]
    typed_cols = [cells[name].cast(column_types[name]).alias(name) for name in names]
    if not order:
        return parsed.filter(is_data).select(*typed_cols)
    df = parsed.filter(is_data).select((F.col(LINE) - 1).alias(order), *typed_cols)
    return with_row_number(df, [], order, order) if consecutive else df


def write_csv(
    df: DataFrame, path: str, order: str | None = None, *, compression: str = "none"
) -> StructType:
    """Overwrite a directory with CSV files, each with a header, and return the written schema.

    Missing values become empty fields. With `order`, rows are sorted by that column across the
    files in name order, and the column is dropped. A failed write leaves existing data unchanged.
    With `compression="gzip"`, the same content is written as `.csv.gz` files.
    """
    output_df = missing_as_null(df.orderBy(column(order)).drop(order) if order else df)
    with HadoopFiles(df.sparkSession).replacing(path) as write_path:
        writer = output_df.write.options(**_WRITE_OPTIONS, **_GZIP_OPTIONS)
        writer.csv(write_path, header=True, compression=compression)
    return output_df.schema


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    order: str | None = None,
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read the output of `write_csv` losslessly, preserving strings such as '' and 'NA'.

    `order` names an appended column of 1-based row numbers in file order. Passing `line_breaks`
    (whether any cell or header contains a line break) avoids an extra scan of the files.
    """
    if not has_multiline_records(scan_text(spark, path), line_breaks):
        df = spark.read.options(**_READ_BACK_OPTIONS).csv(path, schema, header=True)
        return (
            number_in_file_order(with_input_split(df), order, snapshot=False)
            if order
            else df
        )

    record = F.from_csv(TEXT, schema.toNullable().toDDL(), _READ_BACK_OPTIONS).alias(
        "record"
    )
    df = read_records(spark, path).rows.filter(~F.col(IS_HEADER)).select(LINE, record)
    if not order:
        return df.select("record.*")
    return with_row_number(df, [], LINE, LINE).select(
        "record.*", F.col(LINE).alias(order)
    )


def _deduplicate_column_names(
    header: Sequence[str], preferred: Collection[str]
) -> list[str]:
    """Make column names unique case-insensitively, assigning `preferred` names first."""
    names, seen = list(header), set()
    for i in sorted(range(len(header)), key=lambda i: header[i] not in preferred):
        base_name = header[i] or f"Unnamed: {i}"
        candidates = (
            f"{base_name}.{suffix}" if suffix else base_name for suffix in count()
        )
        names[i] = next(name for name in candidates if name.lower() not in seen)
        seen.add(names[i].lower())
    return names


def _record_structure_error(header: Sequence[str]) -> Column:
    fields = F.col("fields")
    expected_header = F.lit(list(header)).cast("array<string>")
    return (
        F.when(fields.isNull(), "a quote is misplaced")
        .when(
            F.col(IS_HEADER) & (fields != expected_header),
            "the header is not the first file's",
        )
        .when(F.size(fields) > len(header), "there are more fields than in the header")
    )


def _cast_cell(cell: Column, type_name: str) -> Column:
    return parse_number(cell) if type_name == "double" else cell.try_cast(type_name)
