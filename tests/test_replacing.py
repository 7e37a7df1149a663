"""Check that overwriting a table never loses the previous data."""

import pytest
from pyspark.sql import functions as F

from fillgate.sources.csv_lines import land_files, read_lines
from fillgate.sources.csv_tables import read_written_csv, write_csv
from fillgate.sources.files import REPLACED, HadoopFiles
from fillgate.sources.stored import KeyedTable
from fillgate.sources.tables import store_table
from fillgate.streaming.file_gate import FileValidationStream
from tests.comparing import assert_rows_equal


def round_trip_csv(rows, folder):
    path = f"{folder}/closes"
    return read_written_csv(rows.sparkSession, path, write_csv(rows, path))


def round_trip_parquet(rows, folder):
    return store_table(rows, str(folder), "closes")


@pytest.mark.parametrize("store", [round_trip_csv, round_trip_parquet])
def test_table_survives_failed_write_and_supports_self_overwrite(
    spark, tmp_path, store
):
    original_df = store(spark.range(3, numPartitions=1), tmp_path)
    failing_expr = F.when(F.col("id") < 2, F.col("id")).otherwise(
        F.raise_error("cut off")
    )
    with pytest.raises(Exception, match="cut off"):
        store(original_df.withColumn("id", failing_expr), tmp_path)
    assert_rows_equal(original_df, [(0,), (1,), (2,)])

    updated_df = store(original_df.withColumn("id", F.col("id") + 10), tmp_path)
    assert_rows_equal(updated_df, [(10,), (11,), (12,)])


def test_replacing_folder_archives_previous_contents(spark, tmp_path):
    folder = tmp_path / "50% of prices"
    fs = HadoopFiles(spark)
    fs.write_text(f"{folder}/notes.txt", "mine")
    with fs.replacing(f"{folder}/") as staging_path:
        fs.write_text(f"{staging_path}/part.csv", "new")
        assert fs.names(str(folder)) == ["notes.txt"]
    assert fs.names(str(folder)) == ["part.csv"]
    assert [path.read_text() for path in tmp_path.glob(f"{REPLACED}/*/notes.txt")] == [
        "mine"
    ]


def test_redelivering_file_archives_previous_version(spark, tmp_path):
    def make_lines_df(*rows):
        return spark.createDataFrame(
            rows, "file_name string, line_seq long, line_text string"
        )

    def read_landed_lines():
        return read_lines(spark, str(tmp_path)).select("file_name", "line_text")

    land_files(make_lines_df(("a: 5%", 1, "old"), ("b", 2, "stays")), str(tmp_path))
    failing_expr = F.raise_error("cut off").cast("string")
    with pytest.raises(Exception, match="cut off"):
        land_files(
            make_lines_df(("b", 1, "")).withColumn("line_text", failing_expr),
            str(tmp_path),
        )
    assert_rows_equal(read_landed_lines(), [("a: 5%", "old"), ("b", "stays")])

    land_files(make_lines_df(("a: 5%", 1, "new"), ("c", 2, "added")), str(tmp_path))
    assert_rows_equal(
        read_landed_lines(), [("a: 5%", "new"), ("b", "stays"), ("c", "added")]
    )
    assert [path.read_text() for path in tmp_path.glob(f"{REPLACED}/*/*/part-*")] == [
        "old\n"
    ]


def test_replayed_batch_is_logged_once_and_first_attempt_is_archived(spark, tmp_path):
    job = FileValidationStream(spark, str(tmp_path))
    for batch_id, row_id in ((0, 0), (1, 10), (1, 20)):
        job.append_to("log", spark.range(row_id, row_id + 1), batch_id)
    assert_rows_equal(job.read_log("log"), [(0,), (20,)])
    (archive_path,) = (tmp_path / "log" / REPLACED).iterdir()
    assert_rows_equal(spark.read.parquet(str(archive_path)), [(10,)])


def test_readers_and_writers_skip_uncommitted_version(spark, tmp_path):
    def make_df(value):
        return spark.range(1).withColumn("value", F.lit(value))

    writer, reader = (KeyedTable(spark, str(tmp_path), ["id"]) for _ in range(2))
    writer.replace(make_df(1))
    assert_rows_equal(reader.read(), [(0, 1)])
    # Simulate a partial file left by an interrupted write.
    partial_file = tmp_path / "00000002" / "changes.parquet" / "part-0"
    HadoopFiles(spark).write_text(str(partial_file), "PAR1 cut off")
    for value in (2, 3):
        writer.upsert(make_df(value))
        assert_rows_equal(reader.read(), [(0, value)])
    assert partial_file.read_text() == "PAR1 cut off"
