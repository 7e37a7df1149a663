"""Ingest landed files, accepting or rejecting each file as a whole.

A file with a malformed line, an invalid number or a missing column is rejected with a message that
locates the error. Every other file gets its own CSV outputs under `<output>/file=<name>/`. A run
overwrites only the outputs it produces, so a rejected or failing file keeps its last good outputs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import any_missing
from fillgate.operators.quality import validate
from fillgate.plans.country import MEASURES, SUMMARY_HEADERS, Policy
from fillgate.plans.landed_files import (
    COUNTRY_LAYOUT,
    PRICE_LAYOUT,
    validate_country_files,
    clean_country_files,
    extend_missing_value_rule,
    filter_by_files,
    expand_other_values,
    write_country_files,
)
from fillgate.plans.publishing import CLEANED
from fillgate.plans.stock import (
    BAR_KEY,
    FEATURES,
    DEFAULT_FEATURE_SET,
    STOCK_HEADERS,
    STOCK_RULES,
    clean_prices,
    with_features,
)
from fillgate.session import run_concurrently
from fillgate.sources.csv_lines import (
    FILE,
    LINE_SEQ,
    LINE_TEXT,
    CsvLayout,
    ParseResult,
    land_files,
    scan_files,
    parse_lines,
    write_files,
)
from fillgate.sources.outputs import REPORT
from fillgate.sources.tables import store_table
from fillgate.workspace import ensure_checkpointed


def ingest_price_files(lines: DataFrame, destination: str) -> DataFrame:
    """Run the stock job on each well-formed file in the output of `csv_lines.read_lines`.

    Returns each file's stored outcome: its `status`, first errors, `cleaned_rows` and `refusal`.
    """
    layout = replace(PRICE_LAYOUT, keep_others=True)
    diagnostics, parsed = _inspect_files(
        parse_lines(lines, layout), list(layout.fields.values())
    )
    expanded, repack = expand_other_values(parsed.accepted)
    cleaned = repack(clean_prices(expanded, LINE_SEQ, [FILE]))
    suite = extend_missing_value_rule(
        STOCK_RULES, partial(any_missing, names=list(layout.fields))
    )
    verdicts = ensure_checkpointed(validate(cleaned, suite, [FILE], parsed.headers))

    def write_features() -> None:
        headers = STOCK_HEADERS | DEFAULT_FEATURE_SET.headers
        fields = {name: headers.get(name, name) for name in (*BAR_KEY, *FEATURES)}
        features = with_features(
            cleaned.select(FILE, LINE_SEQ, *BAR_KEY, "close"), LINE_SEQ, [FILE]
        )
        _write_valid_files(features, verdicts, fields, f"{destination}/features")

    write_cleaned = partial(
        write_files, cleaned, parsed.headers, layout, f"{destination}/{CLEANED}"
    )
    run_concurrently(lines.sparkSession, [write_cleaned, write_features])
    return _write_outcomes(diagnostics, verdicts, destination)


def ingest_country_files(
    lines: DataFrame, destination: str, policy: Policy = "repair"
) -> DataFrame:
    """Run the country job on each well-formed file. Returns outcomes like `ingest_price_files`."""
    diagnostics, parsed = _inspect_files(parse_lines(lines, COUNTRY_LAYOUT), MEASURES)
    cleaned = clean_country_files(parsed, policy)
    verdicts, summaries = validate_country_files(cleaned, policy)
    summaries = summaries.withColumn(LINE_SEQ, F.lit(1))
    writes = [
        partial(write_country_files, cleaned, f"{destination}/{CLEANED}"),
        partial(
            _write_valid_files,
            summaries,
            verdicts,
            SUMMARY_HEADERS,
            f"{destination}/summary",
        ),
    ]
    run_concurrently(lines.sparkSession, writes)
    return _write_outcomes(diagnostics, verdicts, destination)


def _inspect_files(
    parsed: ParseResult, required: Sequence[str]
) -> tuple[DataFrame, ParseResult]:
    """Return each file's first errors and `refusal`, and the parse result for error-free files."""
    is_malformed = F.col("reason") == "malformed"
    first_errors = parsed.rejected.groupBy(FILE).agg(
        F.min(F.when(is_malformed, F.col(LINE_SEQ))).alias("malformed"),
        F.min(F.when(~is_malformed, F.struct(LINE_SEQ, "column_name"))).alias(
            "bad_number"
        ),
    )
    malformed_header_seq = F.when(F.size("header") == 0, F.col("header_seq"))
    line_offset = F.col("first_seq") - 1
    error_locations = parsed.headers.join(first_errors, FILE, "left").withColumns(
        {
            "malformed_line": F.coalesce(malformed_header_seq, "malformed")
            - line_offset,
            "bad_number_line": F.col("bad_number")[LINE_SEQ] - line_offset,
            "bad_number_column": F.col("bad_number.column_name"),
        }
    )
    missing_cols = F.array_join(F.array_except(F.lit(list(required)), "header"), ", ")
    malformed_msg = F.format_string("line %d is malformed", "malformed_line")
    bad_number_msg = F.format_string(
        "line %d has no number in %s", "bad_number_line", "bad_number_column"
    )
    error_msg = (
        F.when(F.isnotnull("malformed_line"), malformed_msg)
        .when(F.isnotnull("bad_number_line"), bad_number_msg)
        .when(missing_cols != "", F.concat(F.lit("the header lacks "), missing_cols))
    )
    diagnostics = ensure_checkpointed(
        error_locations.withColumn("refusal", F.concat(FILE, F.lit(": "), error_msg))
    )
    accepted_files = diagnostics.filter(F.isnull("refusal")).select(
        parsed.headers.columns
    )
    return diagnostics, ParseResult(
        accepted_files,
        filter_by_files(parsed.accepted, accepted_files),
        parsed.rejected.filter(F.lit(False)),
    )


def _write_valid_files(
    rows: DataFrame, verdicts: DataFrame, fields: Mapping[str, str], folder: str
) -> None:
    headers = verdicts.filter("passed").select(
        FILE, F.lit(list(fields.values())).alias("header")
    )
    write_files(rows, headers, CsvLayout(fields, {}), folder)


def _write_outcomes(
    diagnostics: DataFrame, verdicts: DataFrame, destination: str
) -> DataFrame:
    """Write the reports, then store each file's outcome with the row count of its cleaned CSV."""
    report_lines = F.posexplode(F.split("report", "\n")).alias(LINE_SEQ, LINE_TEXT)
    land_files(verdicts.select(FILE, report_lines), f"{destination}/{REPORT}")
    line_counts = (
        scan_files(diagnostics.sparkSession, f"{destination}/{CLEANED}")
        .groupBy(FILE)
        .count()
    )
    processed_files = verdicts.join(line_counts, FILE).select(
        FILE, "passed", (F.col("count") - 1).alias("cleaned_rows")
    )
    status = (
        F.when(F.col("passed"), "passed")
        .when(~F.col("passed"), "failed")
        .otherwise("refused")
    )
    error_cols = "malformed_line", "bad_number_line", "bad_number_column"
    outcomes = diagnostics.join(processed_files, FILE, "left").select(
        FILE, status.alias("status"), *error_cols, "cleaned_rows", "refusal"
    )
    return store_table(outcomes, destination, "outcomes")
