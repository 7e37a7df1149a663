"""Column expressions for parsing and formatting CSV lines and cells.

Fields are comma-delimited. A field either contains no double quotes, or is enclosed in double
quotes with embedded quotes doubled. Spaces and backslashes have no special meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings parsed as missing values; matches the pandas defaults.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Column types from narrowest to widest. `type_rank` returns an index into this tuple.
COLUMN_TYPES = ("bigint", "double", "string")
WHOLE, FRACTIONAL, TEXT = range(len(COLUMN_TYPES))

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"\A *+[+-]?(?:{_DECIMAL}|(?i:inf|infinity)) *+\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def strip_trailing_cr(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd quote count: a multiline field opens or closes, or a quote is unmatched."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def join_fields(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record, writing nulls as empty fields."""

    def quote_if_needed(cell: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(cell.rlike('[",\r\n]'), quoted).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(raw_fields, _unquote)
    )


def cell_text(field: Column, missing_tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return a field's text, or null if it is a missing-value token."""
    return F.when(~field.isin(*missing_tokens), field)


def parse_number(text: Column) -> Column:
    """Parse a cell as a double, or return null if it is not numeric."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def type_rank(text: Column) -> Column:
    """Infer a cell's narrowest type as an index into `COLUMN_TYPES`; null for a missing cell."""
    return (
        F.when(text.rlike(_INTEGER) & text.try_cast("bigint").isNotNull(), WHOLE)
        .when(text.rlike(_NUMBER), FRACTIONAL)
        .when(text.isNotNull(), TEXT)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
