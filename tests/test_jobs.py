"""End-to-end tests of the stock and country jobs against hand-computed expected values."""

import csv
import gzip
from math import inf

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fillgate.cli import main
from fillgate.operators.columns import MissingColumnsError
from fillgate.plans.country import run_country_job
from fillgate.plans.publishing import publish, read_source, run_job
from fillgate.plans.stock import (
    STOCK_HEADERS,
    FeatureSet,
    merge_stored_features,
    run_stock_job,
    build_stock_tables,
)
from fillgate.plans.triage import validate_by_series
from fillgate.queries import stock as stock_queries
from fillgate.sources.csv_records import MalformedCsvError
from fillgate.sources.outputs import OutputFolder
from fillgate.sources.tables import load_table
from tests.comparing import assert_rows_equal

PRICE_HEADER = "Index Name,Date,Open,High,Low,Close\n"
CLOSES = [100, 110, 99, 99, 198, 99, 198, 99]
VALID_PRICES_CSV = PRICE_HEADER + "".join(
    f"A,d{9 - n},1,1,1,{c}\n" for n, c in enumerate(CLOSES)
)
INVALID_PRICES_CSV = (
    PRICE_HEADER + "A,d1,1,1,1,\nA,d2,1,1,1,10\nB,d1,1,1,1,NA\nB,,1,1,1,-5\n"
)
COUNTRIES_CSV = """region,population,gdp,surface_area
,10,100,5
East,20,400,10
East,,300,5
West,40,,8
,50,5000,25
"""


@pytest.fixture
def source(tmp_path):
    def write_csv(text):
        path = tmp_path / f"input-{len(list(tmp_path.iterdir()))}.csv"
        path.write_text(text)
        return str(path)

    return write_csv


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def read_stored_csv(folder):
    """Read the header and rows of a CSV output table without Spark."""
    parts = [
        list(csv.reader(p.read_text().splitlines()))
        for p in sorted(folder.glob("*.csv"))
    ]
    return parts[0][0], [row for part in parts for row in part[1:]]


def read_gzipped_csv(folder):
    """Read the header and rows of a gzipped CSV output table without Spark."""
    texts = [
        gzip.decompress(p.read_bytes()).decode()
        for p in sorted(folder.glob("*.csv.gz"))
    ]
    parts = [list(csv.reader(text.splitlines())) for text in texts]
    return parts[0][0], [row for part in parts for row in part[1:]]


def read_report(folder):
    return (folder / "report" / "validation.txt").read_text()


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_features_use_file_order_and_output_headers(spark, source, out):
    run = run_stock_job(spark, source(VALID_PRICES_CSV), str(out))
    columns = "trade_date", "daily_return", "weekly_return", F.round("volatility_7", 6)
    assert_rows_equal(
        run.final_table().select(*columns, "moving_avg_7", "moving_avg_30"),
        [
            ("d9", None, None, None, None, None),
            ("d8", 0.1, None, None, None, None),
            ("d7", -0.1, None, None, None, None),
            ("d6", 0.0, None, None, None, None),
            ("d5", 1.0, None, None, None, None),
            ("d4", -0.5, -0.01, None, None, None),
            ("d3", 1.0, 0.8, None, 129.0, None),
            ("d2", -0.5, 0.0, 0.629437, 902 / 7, None),
        ],
    )
    assert read_report(out) == "Validation passed."
    assert ",".join(read_stored_csv(out / "features")[0]) == (
        "Index Name,Date,daily_return,weekly_return,"
        "7_day_volatility,30_day_volatility,7_day_moving_avg,30_day_moving_avg"
    )


def test_headers_and_windows_are_configurable(spark, source, out):
    headers = STOCK_HEADERS | {"index_name": "Ticker"}
    prices_path = source(VALID_PRICES_CSV.replace("Index Name", "Ticker"))
    feature_set = FeatureSet(2, (3,))
    run = run_stock_job(
        spark, prices_path, str(out), feature_set=feature_set, headers=headers
    )
    assert read_stored_csv(out / "volatility")[0] == [
        "Ticker",
        "Date",
        "3_day_volatility",
    ]
    fourth_row = run.final_table().filter("trade_date = 'd6'")
    assert_rows_equal(fourth_row, [("A", "d6", 0.0, -0.1, 0.1, 308 / 3)])


def test_failed_validation_overwrites_all_outputs_except_features(spark, source, out):
    run_stock_job(spark, source(VALID_PRICES_CSV), str(out))
    feature_mtimes = get_file_mtimes(out / "features")
    run = run_stock_job(spark, source(INVALID_PRICES_CSV), str(out))

    assert not run.published and run.final_table().isEmpty()
    assert get_file_mtimes(out / "features") == feature_mtimes
    assert len(read_stored_csv(out / "volatility")[1]) == 4
    header, cleaned = read_stored_csv(out / "cleaned")
    assert header == PRICE_HEADER.strip().split(",")
    assert [(name, day, float(close or 0)) for name, day, *_, close in cleaned] == [
        ("A", "d1", 0),
        ("A", "d2", 10),
        ("B", "d1", 10),
        ("B", "d1", -5),
    ]
    assert read_report(out).split("\n") == [
        "Error: Missing values detected.",
        "Error: Negative values found in Close column.",
        "Error: Duplicate dates detected in Index Name and Date combination.",
    ]


def test_compressed_run_overwrites_uncompressed_tables_with_same_content(
    spark, source, out
):
    prices_path = source(VALID_PRICES_CSV)
    table_names = ("cleaned", *FeatureSet().tables, "features")
    main(["stock", prices_path, str(out)])
    uncompressed = [read_stored_csv(out / name) for name in table_names]
    main(["stock", prices_path, str(out), "--compression", "gzip"])
    assert [read_gzipped_csv(out / name) for name in table_names] == uncompressed
    assert not list(out.glob("*/*.csv"))
    assert OutputFolder(spark, str(out)).read_table("features").count() == len(CLOSES)


def test_retry_preserves_compression(spark, source, out):
    pending_errors = [OSError("storage fault")]

    def build_tables():
        if pending_errors:
            raise pending_errors.pop()
        return build_stock_tables(
            read_source(spark, source(VALID_PRICES_CSV), STOCK_HEADERS)
        )

    run_job(build_tables, OutputFolder(spark, str(out), compression="gzip"))
    assert len(read_gzipped_csv(out / "features")[1]) == len(CLOSES)


def test_refresh_writes_only_compressed_tables(
    spark, source, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(stock_queries, "scratch_folder", lambda spark, label: str(out))
    prices = read_source(spark, source(VALID_PRICES_CSV), STOCK_HEADERS)
    for name in ("official_prices", "index_prices"):
        prices.write.parquet(f"{tmp_path}/{name}.parquet")
    tables = stock_queries.stock_etl_refresh(spark, str(tmp_path)).filter(
        "output_name != 'report'"
    )
    assert_rows_equal(tables.select("written", "row_count"), [(True, len(CLOSES))] * 18)
    assert {path.suffix for path in out.rglob("part-*")} == {".gz"}


def test_constant_closes_have_exactly_zero_volatility(spark, source):
    text = PRICE_HEADER + "".join(f"A,{n},1,1,1,0.1\n" for n in range(1, 33))
    features = build_stock_tables(
        read_source(spark, source(text), STOCK_HEADERS)
    ).final.collect()
    assert sorted(row.trade_date for row in features if row.volatility_30 == 0) == [
        31,
        32,
    ]
    assert sorted(row.trade_date for row in features if row.moving_avg_30) == [
        30,
        31,
        32,
    ]


def test_crashed_run_resumes_without_rewriting_completed_outputs(spark, source, out):
    prices_path = source(VALID_PRICES_CSV)
    tables = build_stock_tables(read_source(spark, prices_path, STOCK_HEADERS))
    failing_col = F.when(
        F.col("trade_date") == "d2", F.raise_error("disk full")
    ).otherwise(0.0)
    tables.ungated["volatility"] = tables.ungated["volatility"].withColumn(
        "volatility_7", failing_col
    )
    with pytest.raises(Exception, match="disk full"):
        publish(tables, OutputFolder(spark, str(out), "monday"), concurrent=False)
    completed_mtimes = get_file_mtimes(out / "cleaned") | get_file_mtimes(
        out / "weekly_returns"
    )

    run = run_stock_job(spark, prices_path, str(out), run_id="monday")
    assert (
        get_file_mtimes(out / "cleaned") | get_file_mtimes(out / "weekly_returns")
        == completed_mtimes
    )
    retried = {name for name, attempt in run.outputs.finished().items() if attempt == 2}
    assert retried == {"volatility", "moving_averages", "report", "features"}
    assert len(read_stored_csv(out / "volatility")[1]) == len(CLOSES)
    assert OutputFolder(spark, str(out), "tuesday").finished() == {}


def test_outputs_preserve_row_order_of_multipart_compressed_input(spark, tmp_path, out):
    keys = [[f"S{n * 7 % 5}", f"{n * 37 % 300:04d}"] for n in range(300)]
    (tmp_path / "archive").mkdir()
    for part in range(3):
        rows = (
            f"{name},{day},1,1,1,2,word\n"
            for name, day in keys[100 * part : 100 * part + 100]
        )
        text = PRICE_HEADER.replace("\n", ",Close\n") + "".join(rows)
        (tmp_path / "archive" / f"{part}.csv.gz").write_bytes(
            gzip.compress(text.encode())
        )
    main(["stock", str(tmp_path / "archive"), str(out)])
    for name in ("cleaned", *FeatureSet().tables, "features"):
        assert len(list((out / name).glob("*.csv"))) > 1
        assert [row[:2] for row in read_stored_csv(out / name)[1]] == keys

    main(["stock", str(out / "cleaned"), str(tmp_path / "again")])
    assert read_stored_csv(tmp_path / "again" / "features") == read_stored_csv(
        out / "features"
    )


@pytest.mark.parametrize(
    "line", ['"A,d0,1,1,1,1', "A,d0,1,234.5,1,1,1", "A,d0,1,1,1,halted"]
)
def test_malformed_csv_is_rejected_before_any_write(spark, source, out, caplog, line):
    with pytest.raises(MalformedCsvError, match="line 2"):
        run_stock_job(
            spark, source(VALID_PRICES_CSV.replace("\n", f"\n{line}\n", 1)), str(out)
        )
    assert not out.exists() and "Attempt" not in caplog.text


def test_interrupted_publish_leaves_complete_table(spark, out):
    outputs = OutputFolder(spark, str(out))
    outputs.write_table("features", spark.range(3), {})
    failing_col = F.when(F.col("id") == 9, F.raise_error("disk full")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="disk full"):
        outputs.write_table(
            "features", spark.range(10).select(failing_col.alias("id")), {}
        )
    assert read_stored_csv(out / "features")[1] == [["0"], ["1"], ["2"]]

    # Simulate a crash after a table is staged but before it is moved to its final path.
    OutputFolder(spark, str(out / "_staging")).write_table(
        "summary", spark.range(1), {}
    )
    assert_rows_equal(OutputFolder(spark, str(out)).read_table("summary"), [(0,)])


def test_inventory_includes_outputs_from_previous_job(spark, source, out):
    run_country_job(spark, source(COUNTRIES_CSV), str(out), policy="repair")
    assert_rows_equal(
        run_country_job(
            spark, source(COUNTRIES_CSV), str(out), policy="strict"
        ).inventory(),
        [
            ("cleaned", True, 3),
            ("report", True, 2),
            ("summary", False, 1),
            ("medians", False, 2),
        ],
    )


def test_merged_and_quarantined_row_counts_sum_to_input_count(spark, source, out):
    prices = read_source(
        spark, source(VALID_PRICES_CSV + "A,d9,1,1,1,1\n" * 2), STOCK_HEADERS
    )
    merged, _ = merge_stored_features(build_stock_tables(prices).final, str(out))
    assert_rows_equal(load_table(spark, str(out), "quarantine"), [("A", "d9", 3)])
    assert merged.count() + 3 == prices.count()


def test_only_transient_failures_are_retried(spark, source, out):
    attempts = []

    def run_scenario(scenario):
        def build_tables():
            attempts.append(scenario)
            if scenario == "storage fault":
                raise OSError(scenario)
            path = (
                source(INVALID_PRICES_CSV)
                if scenario == "invalid"
                else str(out / "absent.parquet")
            )
            return build_stock_tables(read_source(spark, path, STOCK_HEADERS))

        return run_job(build_tables, OutputFolder(spark, str(out)))

    assert not run_scenario("invalid").published
    with pytest.raises(AnalysisException):
        run_scenario("no input")
    with pytest.raises(OSError):
        run_scenario("storage fault")
    assert attempts == ["invalid", "no input", "storage fault", "storage fault"]


def test_repair_policy_imputes_missing_values_and_caps_outliers(spark, source, out):
    run = run_country_job(spark, source(COUNTRIES_CSV), str(out), policy="repair")
    assert_rows_equal(
        run.outputs.read_table("cleaned"),
        [
            ("East", 10.0, 100.0, 5.0, 10.0, 2.0, 0.125),
            ("East", 20.0, 400.0, 10.0, 20.0, 2.0, 0.5),
            ("East", 30.0, 300.0, 5.0, 10.0, 6.0, 0.375),
            ("West", 40.0, 350.0, 8.0, 8.75, 5.0, 350 / 5350),
            ("West", 50.0, 5000.0, 25.0, 96.8, 2.0, 5000 / 5350),
        ],
    )
    assert_rows_equal(
        run.outputs.read_table("medians"), [("population", 30.0, 1), ("gdp", 350.0, 1)]
    )
    assert_rows_equal(run.final_table(), [(5, 29.11, 3.4, 6150.0, 150.0)])
    assert read_stored_csv(out / "summary")[0][:2] == [
        "Total Countries",
        "Average GDP per Capita",
    ]
    assert read_report(out) == "Validation passed. No errors found."


def test_strict_policy_fails_on_missing_values_and_outlier_warning(spark, source, out):
    run = run_country_job(spark, source(COUNTRIES_CSV), str(out), policy="strict")
    shares = run.outputs.read_table("cleaned").select(
        "population", "regional_gdp_ratio"
    )
    assert_rows_equal(shares, [(10, None), (20, 1.0), (50, None)])
    assert not (out / "summary").exists()
    assert read_report(out) == (
        "Error: Missing values detected.\nWarning: High outliers detected in GDP per capita."
    )


def test_strict_policy_passes_with_tied_maximums_and_no_region_column(
    spark, source, out
):
    text = (
        "name (en.),population,gdp,surface_area\na,1,9,0\nb,2,18,1\nc,4,4,1\nd,,1,1\n"
    )
    run = run_country_job(spark, source(text), str(out), policy="strict")
    assert_rows_equal(run.final_table(), [(3, 19 / 3, inf, 31.0, 7.0)])
    header, rows = read_stored_csv(out / "cleaned")
    assert header == [
        *text.split("\n")[0].split(","),
        "gdp_per_capita",
        "population_density",
    ]
    assert [row[0] for row in rows] == ["a", "b", "c"]


def test_repair_policy_fails_on_all_null_column(spark, source, out):
    text = "population,gdp,surface_area,pop. note\n1,1,1,\n2,2,2,NA\n"
    assert not run_country_job(spark, source(text), str(out), policy="repair").published
    assert read_report(out) == "Error: Missing values detected."


@pytest.mark.parametrize("policy", ["strict", "repair"])
def test_missing_column_fails_job_before_any_write(spark, source, out, policy):
    with pytest.raises(MissingColumnsError, match="'GDP'"):
        run_country_job(
            spark, source(COUNTRIES_CSV.replace("gdp", "GDP")), str(out), policy=policy
        )
    assert not out.exists()


def test_invalid_series_are_quarantined_without_blocking_valid_series(
    spark, source, out
):
    text = PRICE_HEADER + "A,d1,1,1,1,10\nB,d1,1,1,1,\nA,d2,1,1,1,\n,d3,1,1,1,1\n"
    tables = validate_by_series(
        read_source(spark, source(text), STOCK_HEADERS), str(out)
    )
    assert_rows_equal(
        tables["features"].select("index_name", "daily_return"),
        [("A", None), ("A", 0.0)],
    )
    assert_rows_equal(
        tables["quarantine"].select("row_seq", "index_name"), [(2, "B"), (4, None)]
    )


def test_cli_runs_selected_daily_jobs(spark, small_dir, out, capsys):
    main(
        [
            "daily",
            small_dir,
            str(out),
            "--job",
            "country_etl_strict",
            "--job",
            "stock_etl",
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "country_etl_strict: not published" in stdout
        and "stock_etl: published" in stdout
    )
    assert sorted(path.name for path in out.iterdir()) == [
        "country_etl_strict",
        "stock_etl",
    ]


def test_all_daily_jobs_write_compressed_tables(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(stock_queries, "scratch_folder", lambda spark, label: str(out))
    stock_queries.daily_run_reports(spark, awkward_dir)
    suffixes = [
        {path.suffix for path in job_dir.rglob("part-*")} for job_dir in out.iterdir()
    ]
    assert suffixes == [{".gz"}] * 4
    assert all(read_report(job_dir) for job_dir in out.iterdir())


def test_cli_accepts_outlier_quantile(spark, source, out):
    main(["country", source(COUNTRIES_CSV), str(out), "--outlier-quantile", "0.5"])
    assert [float(row[4]) for row in read_stored_csv(out / "cleaned")[1]] == [
        10,
        10,
        10,
        8.75,
        10,
    ]


def test_cli_processes_each_file_in_folder(spark, source, tmp_path, tmp_path_factory):
    source(VALID_PRICES_CSV)
    source(INVALID_PRICES_CSV)
    out = tmp_path_factory.mktemp("out")
    main(["stock-files", str(tmp_path), str(out)])
    reports = spark.read.parquet(str(out / "reports.parquet")).select(
        "file_name", "passed"
    )
    assert_rows_equal(reports, [("input-0.csv", True), ("input-1.csv", False)])
    assert spark.read.parquet(str(out / "features.parquet")).count() == len(CLOSES)
    assert (
        spark.read.parquet(str(out / "volatility.parquet")).count() == len(CLOSES) + 4
    )
