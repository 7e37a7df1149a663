"""Check that streaming jobs recover from a crash between writing a batch and checkpointing it."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fillgate.queries import csv_files_sql, updates_sql
from fillgate.sources.csv_lines import land_files, scan_files
from fillgate.sources.stored import KeyedTable
from fillgate.sources.tables import load_table
from fillgate.streaming.file_gate import FileValidationStream
from fillgate.streaming.prices import (
    CorrectionStream,
    DailyBarStream,
    FeatureStream,
    ValidationStream,
)
from fillgate.streaming.regions import RegionTotalsStream
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_rows,
    assert_only_buckets_accessed,
)


def crash_then_resume(job, stream_df):
    """Crash after writing a batch but before checkpointing, then rerun and return the new job."""

    class CrashingJob(type(job)):
        def handle(self, batch_df, batch_id):
            super().handle(batch_df, batch_id)
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        CrashingJob(job.spark, job.folder).start(stream_df).awaitTermination()
    resumed_job = type(job)(job.spark, job.folder)
    resumed_job.start(stream_df).awaitTermination()
    return resumed_job


def stream_in_halves(job, df, input_dir, newest_first=True):
    order_col = F.col(df.columns[0])
    is_newer = order_col > df.agg(F.percentile_approx(order_col, 0.5)).first()[0]
    first_filter, second_filter = (
        (is_newer, ~is_newer) if newest_first else (~is_newer, is_newer)
    )
    df.filter(first_filter).write.parquet(input_dir)
    stream_df = job.spark.readStream.schema(df.schema).parquet(input_dir)
    job.start(stream_df).awaitTermination()
    df.filter(second_filter).write.mode("append").parquet(input_dir)
    return crash_then_resume(job, stream_df)


@pytest.mark.parametrize(
    ("job_type", "table", "sql"),
    [
        (FeatureStream, "index_prices", updates_sql.FEED_FEATURES),
        (ValidationStream, "index_prices", updates_sql.VIOLATIONS_PER_SERIES),
        (DailyBarStream, "index_prices", updates_sql.DAILY_BARS),
        (RegionTotalsStream, "country_revisions", updates_sql.REGION_TOTALS),
    ],
    ids=["features", "validation", "daily bars", "region totals"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job_type, table, sql
):
    job = job_type(spark, f"{tmp_path}/job")
    df = load_table(spark, awkward_dir, table)
    resumed_job = stream_in_halves(
        job, df, f"{tmp_path}/inbox", job_type is not FeatureStream
    )
    assert_matches_sql(resumed_job.read(), sql, awkward_dir)


def test_corrections_are_applied_and_quarantined_once(spark, awkward_dir, tmp_path):
    job = CorrectionStream(spark, f"{tmp_path}/job")
    job.bars.load(load_table(spark, awkward_dir, "official_prices"))
    corrections_df = load_table(spark, awkward_dir, "price_corrections")
    resumed_job = stream_in_halves(job, corrections_df, f"{tmp_path}/inbox")
    assert_matches_sql(resumed_job.read(), updates_sql.CORRECTED_BARS, awkward_dir)
    null_key_df = corrections_df.filter(
        "index_name IS NULL OR trade_date IS NULL"
    ).select("correction_id")
    assert_rows_equal(
        resumed_job.read_log("quarantine").select("correction_id"),
        collect_rows(null_key_df),
    )


def test_each_landed_file_is_published_or_quarantined_once(
    spark, awkward_dir, tmp_path
):
    land_files(load_table(spark, awkward_dir, "price_csv_lines"), f"{tmp_path}/inbox")
    stream_df = scan_files(spark, f"{tmp_path}/inbox", streaming=True)
    job = crash_then_resume(FileValidationStream(spark, f"{tmp_path}/job"), stream_df)
    validation_df = job.read()
    assert_matches_sql(validation_df, csv_files_sql.PRICE_FILE_VERDICTS, awkward_dir)
    for log_name, file_filter, count_col in (
        ("published", "published", "accepted_rows"),
        ("failed_files", "NOT published", "accepted_rows"),
        ("rejected_lines", "true", "rejected_lines"),
    ):
        expected_df = validation_df.filter(f"{file_filter} AND {count_col} > 0").select(
            "file_name", count_col
        )
        assert_rows_equal(
            job.read_log(log_name).groupBy("file_name").count(),
            collect_rows(expected_df),
        )


def test_superseded_filing_is_retracted_from_previous_region(spark, tmp_path):
    def make_filing_df(revision_id, region, population):
        value_fields = "region string, population long, gdp double, surface_area double"
        schema = f"revision_id long, country_id long, report_year int, {value_fields}, issued_at int"
        row = (revision_id, 1, 2020, region, population, 8.0, 1.0, 0)
        return spark.createDataFrame([row], schema)

    job = RegionTotalsStream(spark, str(tmp_path))
    batches = [
        make_filing_df(1, "West", 0),
        make_filing_df(3, "East", 2),
        make_filing_df(2, "North", 1),
    ]
    for batch_id, batch_df in enumerate(batches):
        job.handle(batch_df, batch_id)
    assert_rows_equal(job.read(), [(2020, "East", 1, 4.0, 2.0, 8.0, 2.0)])


def test_single_filing_accesses_only_its_bucket(spark, small_dir, tmp_path):
    filings_df = load_table(spark, small_dir, "country_revisions")
    is_late = F.col("revision_id") == filings_df.dropna().first().revision_id
    job = RegionTotalsStream(spark, str(tmp_path))
    job.handle(filings_df.filter(~is_late), 0)
    table = KeyedTable(spark, f"{tmp_path}/filings", ["country_id", "report_year"])
    with assert_only_buckets_accessed(
        tmp_path / "filings", table.buckets_of(filings_df.filter(is_late))
    ):
        job.handle(filings_df.filter(is_late), 1)
    assert_matches_sql(job.read(), updates_sql.REGION_TOTALS, small_dir)


def test_bars_on_distant_days_access_only_their_buckets(spark, small_dir, tmp_path):
    job = DailyBarStream(spark, str(tmp_path))
    bars_df = job.prepare(load_table(spark, small_dir, "index_prices"))
    is_late = F.col("row_seq").isin(
        *bars_df.agg(F.min("row_seq"), F.max("row_seq")).first()
    )
    job.handle(bars_df.filter(~is_late), 0)
    table = KeyedTable(spark, f"{tmp_path}/bars", ["trade_day"])
    with assert_only_buckets_accessed(
        tmp_path, table.buckets_of(bars_df.filter(is_late))
    ):
        job.handle(bars_df.filter(is_late), 1)
    assert_matches_sql(job.read(), updates_sql.DAILY_BARS, small_dir)


def test_bar_batch_does_not_merge_stored_history(spark, tmp_path, monkeypatch):
    def make_bars_df(*rows):
        df = spark.createDataFrame(
            rows, "row_seq long, trade_date string, price double"
        )
        price_exprs = dict.fromkeys(["open", "high", "low", "close"], F.col("price"))
        return df.withColumns(
            {"index_name": F.lit("A"), "volume": F.lit(1), **price_exprs}
        )

    batches = [
        make_bars_df(
            (1, "2024-01-02 09", 5.0), (2, "2024-01-02 10", 9.0), (3, "2024-01-03", 1.0)
        ),
        make_bars_df((6, "2024-01-02 10", 6.0)),
        make_bars_df((4, "2024-01-02 10", 99.0), (5, "2024-01-02 11", 4.0)),
        make_bars_df((7, "no date", 1.0)),
    ]
    job = DailyBarStream(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "read")
        for batch_id, batch_df in enumerate(batches):
            job.handle(job.prepare(batch_df), batch_id)
    daily_bars_df = job.read().drop("index_name", "trade_day")
    assert_rows_equal(
        daily_bars_df, [(5.0, 6.0, 4.0, 4.0, 3, 3), (1.0, 1.0, 1.0, 1.0, 1, 1)]
    )


def test_validation_keeps_one_state_entry_per_key(spark, awkward_dir, tmp_path):
    prices_df = load_table(spark, awkward_dir, "index_prices")
    job = ValidationStream(spark, f"{tmp_path}/job")
    prices_df.union(prices_df).write.parquet(f"{tmp_path}/inbox")
    query = job.start(
        spark.readStream.schema(prices_df.schema).parquet(f"{tmp_path}/inbox")
    )
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert (
        state.numRowsUpdated
        == prices_df.select("index_name", "trade_date").distinct().count()
    )
    assert "partial_min" in physical_plan(job.prepare(prices_df))


def test_validation_writes_one_report_file_per_bucket_and_batch(spark, tmp_path):
    key_exprs = {
        "index_name": (F.col("id") % 200).cast("string"),
        "trade_date": F.lit("d1"),
    }
    price_exprs = dict.fromkeys(["open", "high", "low", "close"], F.lit(1.0))
    df = spark.range(400).withColumns(key_exprs | price_exprs)
    job = stream_in_halves(
        ValidationStream(spark, f"{tmp_path}/job"), df, f"{tmp_path}/inbox"
    )
    bucket_dirs = [
        path.parent for path in (tmp_path / "job" / "report").rglob("part-*")
    ]
    assert len(bucket_dirs) == len(set(bucket_dirs)) > 8
    assert_rows_equal(
        job.read().groupBy("row_count", "duplicate_rows").count(), [(2, 1, 200)]
    )
