"""Tests for reading and writing CSV. All test data, including malformed lines, is synthetic."""

import csv
from datetime import datetime
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fillgate.plans.intake import ingest_price_files
from fillgate.plans.landed_files import COUNTRY_LAYOUT, PRICE_LAYOUT, run_country_files
from fillgate.sources.csv_lines import land_files, load_files, read_lines, parse_lines
from fillgate.sources.csv_records import MalformedCsvError, scan_text
from fillgate.sources.csv_tables import read_written_csv, read_csv, write_csv
from fillgate.sources.tables import load_table
from tests.awkward_tables import NOTES
from tests.comparing import assert_rows_equal, collect_rows


def test_infers_schema_from_all_rows_and_reads_missing_tokens_as_null(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        "whole,late fraction,late.word,day,nothing\r\n"
        + "1,1,1,2024-01-01,\r\n" * 50
        + 'NA,-inf," x\\",#N/A,null\r\n'
    )
    df = read_csv(spark, str(path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "double",
    ]
    repeated_row = (1, 1.0, "1", "2024-01-01", None)
    assert_rows_equal(df, [repeated_row] * 50 + [(None, -inf, " x\\", None, None)])


def test_accepts_custom_missing_tokens_and_types(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code,dial\nNA,0264\n?,?\n")
    df = read_csv(spark, str(tmp_path), types={"dial": "string"}, missing_tokens=["?"])
    assert_rows_equal(df, [("NA", "0264"), (None, None)])


def test_detects_multiline_records(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,note\n1,"two\nlines"\n2,one\n')
    df = read_csv(spark, str(tmp_path), order="no")
    assert_rows_equal(df, [(1, 1, "two\nlines"), (2, 2, "one")])


def test_reads_multiline_file_across_partitions(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.files.openCostInBytes", "1")
    notes = ['say ""\r\n\n"hi",\n' * (n % 7) + f"note {n}" for n in range(60)] + [
        "x\n" * 400
    ]
    with (tmp_path / "notes").open("w", newline="") as file:
        csv.writer(file).writerows([("id", "no\nte"), *enumerate(notes, start=1)])
    assert scan_text(spark, str(tmp_path)).rdd.getNumPartitions() > 10
    df = read_csv(spark, str(tmp_path), order="no")
    assert df.columns == ["no", "id", "no\nte"]
    assert_rows_equal(df, [(n, n, note) for n, note in enumerate(notes, start=1)])


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        ({11: '"a,1'}, "never closed"),
        ({11: '"a,1', 50: '"b, c",1'}, "misplaced"),
        ({11: '5" disk,1', 60: '3" disk,1'}, "misplaced"),
        ({11: '"a"b,1'}, "misplaced"),
        ({11: "a,1,234.5", 12: "a,word"}, "more fields"),
        ({5: '"two', 6: 'lines",1', 11: "a,halted"}, "'price' is no double"),
    ],
)
def test_malformed_record_raises_with_file_and_line_number(
    spark, tmp_path, damage, problem
):
    (tmp_path / "a.csv").write_text("name,price\n" + "a,1\n" * 7)
    lines = {1: "", 2: "name,price", **dict.fromkeys(range(3, 101), "a,1"), **damage}
    (tmp_path / "b b.csv").write_text("\n".join(lines.values()))
    with pytest.raises(MalformedCsvError, match=f"b b.csv, line 11: .*{problem}"):
        read_csv(spark, str(tmp_path), numeric=["price"])


def test_raises_on_header_mismatch_between_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("low,high\n1,2\n")
    (tmp_path / "b.csv").write_text("high,low\n2,1\n")
    with pytest.raises(MalformedCsvError, match="b.csv, line 1"):
        read_csv(spark, str(tmp_path))


def test_handles_duplicate_or_empty_column_names_and_short_or_blank_lines(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("\ufeffGDP,gdp,x,x,\n1,2,3,4,5\n\n  \n6\n")
    df = read_csv(spark, str(tmp_path), order="no", numeric=["gdp"])
    assert df.columns == ["no", "GDP.1", "gdp", "x", "x.1", "Unnamed: 4"]
    assert_rows_equal(df, [(1, 1, 2, 3, 4, 5), (2, 6, None, None, None, None)])


def test_preserves_row_order_across_splits_and_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "1")
    for name, numbers in {
        "a": range(1, 20),
        "b": range(20, 900),
        "c": range(900, 1000),
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    assert_rows_equal(
        read_csv(spark, str(tmp_path), order="no"), [(n, n) for n in range(1, 1000)]
    )


def test_row_numbers_are_stable_across_split_sizes_without_materializing(
    spark, configure, tmp_path
):
    path = str(tmp_path / "out")
    num_partitions = spark.sparkContext.defaultParallelism * 2
    schema = write_csv(spark.range(1, 2_001, 1, num_partitions), path)
    numbered_df = read_written_csv(spark, path, schema, "no")
    assert not any(file.endswith(".parquet") for file in numbered_df.inputFiles())
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.files.openCostInBytes", "1")
    assert_rows_equal(numbered_df, [(n, n) for n in range(1, 2_001)])
    assert_rows_equal(numbered_df.filter("id = 1234"), [(1234, 1234)])


def test_writes_standard_csv_in_sort_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    notes = NOTES * 5
    df = spark.createDataFrame(
        [(-n, note, nan) for n, note in enumerate(notes)], ["seq", "a", "b"]
    )
    write_csv(spark.range(3), str(tmp_path / "out"))
    write_csv(df, str(tmp_path / "out"), "seq")
    parts = []
    for path in sorted((tmp_path / "out").glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    assert len(parts) > 1 and all(part[0] == ["a", "b"] for part in parts)
    assert [row for part in parts for row in part[1:]] == [
        [note, ""] for note in reversed(notes)
    ]


@given(
    st.lists(
        st.tuples(
            st.none() | st.sampled_from(NOTES) | st.text(' ",\\\n\r#aé𝄞', max_size=6),
            st.none() | st.floats(allow_nan=False),
            st.none() | st.datetimes(datetime(1990, 1, 1), datetime(2040, 1, 1)),
        ),
        min_size=20,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path, rows):
    path = str(tmp_path / "out")
    schema = write_csv(
        spark.createDataFrame(rows, "a string, b double, c timestamp_ntz"), path
    )
    assert sorted(
        collect_rows(read_written_csv(spark, path, schema)), key=hash
    ) == sorted(rows, key=hash)


def test_land_files_preserves_file_names_and_line_order(
    spark, configure, awkward_dir, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = load_table(spark, awkward_dir, "price_csv_lines")
    landing_dir = str(tmp_path / "in box")
    land_files(lines_df, landing_dir)

    def collect_sorted_lines(df):
        return collect_rows(
            df.orderBy("file_name", "line_seq").select("file_name", "line_text")
        )

    assert len(list((tmp_path / "in box" / "file=long.csv").glob("part-*"))) > 1
    assert collect_sorted_lines(read_lines(spark, landing_dir)) == collect_sorted_lines(
        lines_df
    )


def test_parses_plain_files_with_per_file_headers(spark, tmp_path):
    (tmp_path / "monday").mkdir()
    (tmp_path / "a 1+%.csv").write_text(
        'Close,Index Name\r\n\r\n5,x\r\nfive,x\r\n1,2,3\r\n"6"\r\n'
    )
    (tmp_path / "monday" / "a 1+%.csv").write_text("Index Name,Date,Close\ny,d1,7")
    parsed = parse_lines(read_lines(spark, str(tmp_path)), PRICE_LAYOUT)
    assert_rows_equal(
        parsed.accepted.select("file_name", "index_name", "close"),
        [
            ("a 1+%.csv", "x", 5.0),
            ("a 1+%.csv", None, 6.0),
            ("monday/a 1+%.csv", "y", 7.0),
        ],
    )
    rejected_df = parsed.rejected.select("line_text", "reason")
    assert_rows_equal(rejected_df, [("five,x", "not_a_number"), ("1,2,3", "malformed")])


def make_lines_df(spark, files):
    lines = [(name, line) for name, text in files.items() for line in text.split("\n")]
    rows = [(line_seq, *line) for line_seq, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_seq long, file_name string, line_text string"
    )


def test_duplicate_header_name_resolves_to_first_column(spark):
    parsed = parse_lines(
        make_lines_df(spark, {"f": "gdp,x,gdp\n1,NA,word"}), COUNTRY_LAYOUT
    )
    accepted_df = parsed.accepted.select("gdp", "other_names", "other_values")
    assert_rows_equal(accepted_df, [(1.0, ["x", "gdp"], [None, "word"])])


def test_imputes_missing_values_using_per_file_columns(spark, tmp_path):
    files = {
        "wide": "a,population,gdp,surface_area,b\n,1,2,1,p\nx,,2,1\n,3,2,1,q",
        "narrow": "population,gdp,surface_area,c\n10,1,1,\n,1,1,z",
        "refused": 'population,GDP,surface_area\n1,1,1\n"',
    }
    run_country_files(make_lines_df(spark, files), str(tmp_path), "repair")
    assert_rows_equal(
        load_table(spark, str(tmp_path), "cleaned").select(
            "population", "other_values"
        ),
        [
            (1.0, ["x", "p"]),
            (2.0, ["x", "p"]),
            (3.0, ["x", "q"]),
            (10.0, ["z"]),
            (10.0, ["z"]),
        ],
    )
    medians_df = load_table(spark, str(tmp_path), "medians")
    assert_rows_equal(
        medians_df, [("wide", "population", 2.0, 1), ("narrow", "population", 10.0, 1)]
    )
    for name in ("rejected_lines", "reports", "summaries"):
        assert (
            load_table(spark, str(tmp_path), name)
            .filter("file_name = 'refused'")
            .isEmpty()
        )


def read_landed_file(directory, name):
    return "".join(
        part.read_text() for part in sorted((directory / f"file={name}").glob("part-*"))
    )


def test_cleaned_csv_preserves_per_file_columns(spark, tmp_path):
    files = {
        "own": 'gdp_per_capita,x,gdp,population,x,surface_area\nold,"a,""b""",4,2,,1',
        "none": "region,population,gdp,surface_area\nE,,1,1",
    }
    run_country_files(make_lines_df(spark, files), str(tmp_path), "strict")
    assert read_landed_file(tmp_path / "cleaned_csv", "own") == (
        "gdp_per_capita,x,gdp,population,x,surface_area,population_density\n"
        '2.0,"a,""b""",4.0,2.0,,1.0,2.0\n'
    )
    assert read_landed_file(tmp_path / "cleaned_csv", "none") == (
        "region,population,gdp,surface_area,gdp_per_capita,population_density,regional_gdp_ratio\n"
    )


def test_every_record_is_loaded_or_quarantined(spark, tmp_path):
    land_files(make_lines_df(spark, {"f": "Close\n1\nword\n2,3\n4"}), f"{tmp_path}/in")
    loaded_df = load_files(spark, f"{tmp_path}/in", PRICE_LAYOUT, str(tmp_path))
    assert_rows_equal(loaded_df.select("row_no", "close"), [(1, 1.0), (2, 4.0)])
    quarantine_df = load_table(spark, str(tmp_path), "quarantine").select(
        "line_text", "reason"
    )
    assert_rows_equal(quarantine_df, [("word", "not_a_number"), ("2,3", "malformed")])


def test_rejected_or_failed_file_retains_last_successful_outputs(spark, tmp_path):
    valid_csv = (
        "Close,Index Name,Date,Open,High,Low,Volume\n1,a,d1,1,1,1,5\n2,a,d2,1,1,1,"
    )
    ingest_price_files(
        make_lines_df(spark, {"a": valid_csv, "b": valid_csv}), str(tmp_path)
    )
    cleaned, features = (
        read_landed_file(tmp_path / name, "a") for name in ("cleaned", "features")
    )
    assert cleaned.endswith("\n2.0,a,d2,1.0,1.0,1.0,5\n") and features.endswith(
        "\na,d2,1.0,,,,,\n"
    )

    files = {
        "a": f"\n{valid_csv}\nhalted,a,d3,x,1,1",
        "b": valid_csv.replace(",5", ","),
        "c": "Close\n1",
    }
    assert_rows_equal(
        ingest_price_files(make_lines_df(spark, files), str(tmp_path)),
        [
            (
                "a",
                "refused",
                None,
                5,
                "Close",
                None,
                "a: line 5 has no number in Close",
            ),
            ("b", "failed", None, None, None, 2, None),
            (
                "c",
                "refused",
                *[None] * 4,
                "c: the header lacks Index Name, Date, Open, High, Low",
            ),
        ],
    )
    assert [
        read_landed_file(tmp_path / "cleaned", name) == cleaned for name in "ab"
    ] == [True, False]
    assert [read_landed_file(tmp_path / "features", name) for name in "ab"] == [
        features,
        features,
    ]
    assert (
        read_landed_file(tmp_path / "report", "b")
        == "Error: Missing values detected.\n"
    )
