"""Test how many times the jobs scan their data. All inputs, including edge cases, are synthetic."""

import gzip
import uuid
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from fillgate.operators.fill import backward_fill, forward_fill
from fillgate.operators.segments import Segments
from fillgate.plans.stock import PRICES, build_stock_tables
from fillgate.sources.csv_records import has_multiline_records, scan_text
from fillgate.sources.csv_tables import read_csv
from fillgate.sources.files import HadoopFiles
from fillgate.sources.outputs import OutputFolder
from tests.comparing import assert_rows_equal

ROW_COUNT = 2_000


def count_table_scans(spark, action):
    """Run `action` and return its input record count as full scans of a `ROW_COUNT`-row table."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "counting rows read")
    try:
        action()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        context.statusStore().lastStageAttempt,
        {n for job in jobs for n in job.stageIds},
    )
    return sum(stage.inputRecords() for stage in stages) // ROW_COUNT


def test_headers_and_multiline_records_are_detected_in_one_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("fillgate.sources.file_order.MAX_SHARES_PER_SPLIT", inf)
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(b"name,price\n" + b"a,1\n" * ROW_COUNT)
    )
    # Of the other two scans, one assigns line numbers and one validates fields and infers types.
    assert (
        count_table_scans(spark, lambda: read_csv(spark, str(tmp_path), snapshot=False))
        == 3
    )


@pytest.mark.parametrize("name", ["name", "na\nme"])
def test_header_detection_handles_empty_files_and_irregular_lines(
    spark, tmp_path, name
):
    header = f'"{name}",note\r\n'
    files = {
        "a": "",
        "b": " \r\n\n",
        "c": f"\r\n{header},\r\nx,1\r\nx,1\r\n{header}",
        "d": header,
    }
    for file, text in files.items():
        (tmp_path / f"{file}.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path), order="no", snapshot=False)
    assert df.columns == ["no", name, "note"]
    assert_rows_equal(
        df, [(1, None, None), (2, "x", "1"), (3, "x", "1"), (4, name, "note")]
    )


def test_blank_files_produce_empty_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n  \n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == [] and df.isEmpty()


def test_published_table_is_counted_in_one_scan(spark, tmp_path):
    outputs = OutputFolder(spark, str(tmp_path), compression="gzip")
    outputs.write_table(
        "notes", spark.range(ROW_COUNT).withColumn("note", F.lit('5" disk')), {}
    )
    assert count_table_scans(spark, lambda: outputs.read("notes").count()) == 1


@pytest.mark.parametrize(
    ("header", "notes"),
    [
        ("Note", [None, "", '"', "a\rb", "twice", "twice"]),
        ("Note", [None, "one", "two\nlines"]),
        ("No\nte", ["one"]),
        ("Note", []),
    ],
)
def test_edge_case_text_round_trips_with_or_without_line_break_metadata(
    spark, tmp_path, header, notes
):
    outputs = OutputFolder(spark, str(tmp_path))
    rows = [(note, None) for note in notes]
    df = spark.createDataFrame(rows, "note string, price double").repartition("note")
    outputs.write_table("notes", df, {"note": header})
    assert_rows_equal(outputs.read("notes"), rows)

    path = str(tmp_path / "notes" / "_FINISHED")
    marker = HadoopFiles(spark).read_marker(path)
    assert marker.pop("line_breaks") == has_multiline_records(
        scan_text(spark, outputs.path("notes"))
    )
    HadoopFiles(spark).write_marker(path, marker)
    assert_rows_equal(outputs.read("notes"), rows)


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_stock_job_counts_and_fills_prices_in_one_scan_each(
    spark, tmp_path, monkeypatch, kind
):
    monkeypatch.setattr("fillgate.sources.file_order.MAX_SHARES_PER_SPLIT", inf)
    path = str(tmp_path / "prices")
    seq = F.col("row_seq")
    keys = {"index_name": F.concat(F.lit("S"), seq % 100), "trade_date": seq}
    bars = (
        spark.range(ROW_COUNT)
        .toDF("row_seq")
        .withColumns(keys | dict.fromkeys(PRICES, F.lit(1.0)))
    )
    bars.write.save(path, kind, header=True)
    prices = (
        read_csv(spark, path, snapshot=False)
        if kind == "csv"
        else spark.read.parquet(path)
    )
    # The input is scanned three times (count, sample, fill) and the filled result four times
    # (sample, validate rows, validate keys, compute features).
    assert count_table_scans(spark, lambda: build_stock_tables(prices)) == 7


def test_global_fill_handles_null_and_duplicate_rows(spark):
    values = (
        [(None, nan)] * 9 + [("a", 1.0)] * 2 + [(None, None)] * 20 + [("", nan)] * 9
    )
    rows = [(n, *fields, None) for n, fields in enumerate(values)]
    df = spark.createDataFrame(
        rows * 2, "seq long, name string, price double, unused string"
    )
    assert Segments.plan(df, [], "seq").cuts

    forward = [(None, None)] * 9 + [("a", 1.0)] * 22 + [("", 1.0)] * 9
    backward = [("a", 1.0)] * 11 + [("", None)] * 29
    for fill, expected in ((forward_fill, forward), (backward_fill, backward)):
        assert_rows_equal(
            fill(df, "seq"),
            [(n, *fields, None) for n, fields in enumerate(expected)] * 2,
        )
        assert fill(df.limit(0), "seq").isEmpty()
