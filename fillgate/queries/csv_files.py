"""Queries that read, validate and write CSV files and run the ETL jobs on landed files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.analytics.profiles import check_headers, infer_column_types
from fillgate.operators.joins import union_by_name
from fillgate.plans.country import MEASURES
from fillgate.plans.intake import ingest_country_files, ingest_price_files
from fillgate.plans.landed_files import (
    COUNTRY_LAYOUT,
    PRICE_LAYOUT,
    export_country_files,
    run_country_files,
    run_stock_files,
)
from fillgate.plans.publishing import ROW_SEQ
from fillgate.session import run_concurrently
from fillgate.sources.csv_lines import CsvLayout, land_files, load_files, read_lines
from fillgate.sources.csv_tables import read_csv, write_csv
from fillgate.sources.tables import load_table
from fillgate.workspace import scratch_folder

REQUIRED_HEADERS = {
    "price_csv_lines": tuple(PRICE_LAYOUT.fields.values()),
    "country_csv_lines": MEASURES,
}


def price_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price files to a landing folder and read them back as typed, numbered rows."""
    return _write_and_scan(load_table(spark, data_dir, "price_csv_lines"), PRICE_LAYOUT)


def country_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country files to a landing folder and read them back, keeping extra columns."""
    return _write_and_scan(
        load_table(spark, data_dir, "country_csv_lines"), COUNTRY_LAYOUT
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's columns, missing required columns and malformed line count."""
    return _report_per_line_table(spark, data_dir, check_headers)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the missing values of each column in each landed file."""
    return _report_per_line_table(
        spark, data_dir, lambda lines, _: infer_column_types(lines)
    )


def country_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the country table as ordered CSV and read it back."""
    folder = scratch_folder(spark, "export")
    schema = write_csv(load_table(spark, data_dir, "country_stats"), folder, ROW_SEQ)
    types = {field.name: field.dataType.simpleString() for field in schema}
    return read_csv(spark, folder, order="row_no", types=types)


def stock_etl_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stock job on each price file and return features for files that pass validation."""
    lines = load_table(spark, data_dir, "price_csv_lines")
    return run_stock_files(lines, scratch_folder(spark, "stock-files"))["features"]


def country_etl_strict_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict job on each country file and return its status, report and summary."""
    lines = load_table(spark, data_dir, "country_csv_lines")
    return run_country_files(lines, scratch_folder(spark, "country-files"), "strict")


def country_etl_repair_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair job on each country file and return its status, report and summary."""
    lines = load_table(spark, data_dir, "country_csv_lines")
    return run_country_files(lines, scratch_folder(spark, "country-files"), "repair")


def country_files_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each country file as cleaned CSV under both policies and return the written rows."""
    lines = load_table(spark, data_dir, "country_csv_lines")
    return export_country_files(lines, scratch_folder(spark, "country-files"))


def landed_file_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest all files, rejecting malformed ones, and return each file's outcome."""

    def land_and_ingest(
        table: str, job: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        folder = scratch_folder(spark, "intake")
        land_files(load_table(spark, data_dir, table), f"{folder}/files")
        outcomes = job(read_lines(spark, f"{folder}/files"), f"{folder}/out")
        return outcomes.select(F.lit(table).alias("table_name"), "*").drop("refusal")

    jobs = {
        "price_csv_lines": ingest_price_files,
        "country_csv_lines": ingest_country_files,
    }
    return union_by_name(
        run_concurrently(
            spark, [partial(land_and_ingest, *args) for args in jobs.items()]
        )
    )


def _write_and_scan(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    spark = lines.sparkSession
    folder = scratch_folder(spark, "landing")
    land_files(lines, f"{folder}/files")
    return load_files(spark, f"{folder}/files", layout, folder)


def _report_per_line_table(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    return union_by_name(
        report_fn(load_table(spark, data_dir, table), required_columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, required_columns in REQUIRED_HEADERS.items()
    )
