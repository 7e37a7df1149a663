"""Check that stored tables stay consistent after replayed, out-of-order or interrupted updates."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fillgate.plans.corrections import BarTable, FeatureTable
from fillgate.plans.incremental import FeatureLog, LateRowsError
from fillgate.plans.revisions import CountryTable
from fillgate.plans.versions import VersionHistory
from fillgate.queries import updates_sql
from fillgate.sources.stored import KeyedTable
from fillgate.sources.tables import load_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    assert_only_buckets_accessed,
)


def keyed(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def test_upserts_insert_update_and_delete_across_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=1, max_pending=3)
    table.upsert(keyed(spark, ("a", 1), ("b", 1), (None, 1)))
    initial_df = table.read()
    table.upsert(keyed(spark, (None, 2), ("c", 2)), deleted_keys=keyed(spark, ("a", 0)))
    table.upsert(
        keyed(spark, ("a", 3)), deleted_keys=keyed(spark, ("c", 0), ("never", 0))
    )
    assert_rows_equal(table.read(), [("a", 3), ("b", 1), (None, 2)])
    table.upsert(keyed(spark, ("b", None)))
    assert len(list(tmp_path.glob("*/snapshot.parquet"))) == 2
    assert_rows_equal(table.read(), [("a", 3), ("b", None), (None, 2)])
    assert_rows_equal(initial_df, [("a", 1), ("b", 1), (None, 1)])


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(keyed(spark, ("a", 1)))
    failing_expr = F.when(F.col("key") == "b", F.raise_error("disk full")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(keyed(spark, ("a", 2), ("b", 2)).withColumn("value", failing_expr))
    # Simulate a truncated commit marker.
    (tmp_path / "00000002").mkdir(exist_ok=True)
    (tmp_path / "00000002" / "_COMMITTED").write_text('{"snapshots": [nu')
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(keyed(spark, ("c", 3)))
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_incremental_appends_match_full_run_without_rewriting_history(
    spark, awkward_dir, tmp_path
):
    prices_df = load_table(spark, awkward_dir, "index_prices")
    row_seqs = sorted(row.row_seq for row in prices_df.collect())
    log = FeatureLog(spark, str(tmp_path))
    log.append(prices_df.filter(F.lit(False)))
    for row_count in (2, 580, 581):
        log.append(prices_df.filter(F.col("row_seq") < row_seqs[row_count]))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    log.append(prices_df)
    log.append(prices_df)
    assert len(list(tmp_path.iterdir())) == 5
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
    )
    assert_matches_sql(log.read(), updates_sql.FEED_FEATURES, awkward_dir)


def test_corrections_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    corrections_df = load_table(spark, awkward_dir, "price_corrections")
    bar_table = BarTable(spark, f"{tmp_path}/bars")
    feature_table = FeatureTable(spark, f"{tmp_path}/features")
    bar_table.load(load_table(spark, awkward_dir, "official_prices"))
    feature_table.load(bar_table.read())
    is_latest = F.dayofmonth("issued_at") == 3
    for batch_df in (
        corrections_df.filter(is_latest),
        corrections_df.filter(~is_latest),
        corrections_df,
    ):
        bar_table.correct(batch_df)
        feature_table.restate(bar_table.read(), batch_df)
    assert_matches_sql(bar_table.read(), updates_sql.CORRECTED_BARS, awkward_dir)
    assert_matches_sql(feature_table.read(), updates_sql.RESTATED_FEATURES, awkward_dir)


def test_revisions_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    revisions_df = load_table(spark, awkward_dir, "country_revisions")
    table = CountryTable(spark, str(tmp_path))
    table.load(load_table(spark, awkward_dir, "country_stats"))
    for condition in ("report_year >= 2021", "report_year < 2021", "true"):
        table.revise(revisions_df.filter(condition))
    expected_sql = (
        f"SELECT * EXCLUDE (change_kind) FROM ({updates_sql.REVISED_COUNTRIES})"
    )
    assert_matches_sql(table.read().drop("change_kind"), expected_sql, awkward_dir)
    assert_rows_equal(table.read().select("change_kind").distinct(), [("unchanged",)])
    null_key_dfs = [
        load_table(spark, awkward_dir, "country_stats").filter("country_id IS NULL"),
        revisions_df.filter("country_id IS NULL OR report_year IS NULL"),
    ]
    assert_quarantined(table.quarantined(), null_key_dfs)


def assert_quarantined(quarantine_df, null_key_dfs):
    for null_key_df in null_key_dfs:
        ids_df = null_key_df.select(null_key_df.columns[0]).distinct()
        assert not ids_df.isEmpty()
        assert_rows_equal(
            quarantine_df.select(ids_df.columns).dropna(), collect_rows(ids_df)
        )


def test_bars_and_corrections_with_null_keys_are_quarantined(
    spark, awkward_dir, tmp_path
):
    input_dfs = [
        load_table(spark, awkward_dir, name)
        for name in ("index_prices", "price_corrections")
    ]
    bar_table = BarTable(spark, str(tmp_path))
    bar_table.load(input_dfs[0])
    bar_table.correct(input_dfs[1])
    null_key_dfs = [
        df.filter("index_name IS NULL OR trade_date IS NULL") for df in input_dfs
    ]
    assert_quarantined(bar_table.quarantined(), null_key_dfs)


def test_version_history_is_order_independent_and_supports_as_of_reads(
    spark, awkward_dir, tmp_path
):
    corrections_df = load_table(spark, awkward_dir, "price_corrections")
    history = VersionHistory(spark, str(tmp_path))
    history.load(load_table(spark, awkward_dir, "official_prices"))
    history.correct(corrections_df.filter("day(issued_at) > 1"))
    history.correct(corrections_df.filter("day(issued_at) < 3"))
    assert_matches_sql(history.read(), updates_sql.BAR_VERSIONS, awkward_dir)
    current_bars_sql = (
        f"SELECT * EXCLUDE (correction_id) FROM ({updates_sql.CORRECTED_BARS})"
    )
    assert_matches_sql(
        history.as_of(datetime(2100, 1, 1)), current_bars_sql, awkward_dir
    )
    assert history.as_of(datetime(2000, 1, 1)).isEmpty()


def make_closes_df(spark, *rows):
    schema = "row_seq long, index_name string, close double"
    return spark.createDataFrame(list(rows), schema).withColumn(
        "trade_date", F.lit("d")
    )


@pytest.mark.parametrize(
    "unseen", [(5, "a", 1.0), (1, "a", 9.0)], ids=["gap", "numbered anew"]
)
def test_append_rejects_unseen_row_below_high_water_mark(spark, tmp_path, unseen):
    log = FeatureLog(spark, str(tmp_path))
    log.append(make_closes_df(spark, (1, "a", 1.0), (10, "a", 2.0)))
    with pytest.raises(
        LateRowsError, match=f"1 of these rows before that, from {unseen[0]} on"
    ):
        log.append(make_closes_df(spark, unseen, (10, "a", 2.0), (11, "a", 3.0)))
    assert log.read().count() == 2


def test_single_row_append_does_not_access_other_buckets_or_history(spark, tmp_path):
    log = FeatureLog(spark, str(tmp_path))
    row_df = make_closes_df(spark, (100, "s7", None))
    log.append(make_closes_df(spark, *((n, f"s{n}", n + 1.0) for n in range(80))))
    with assert_only_buckets_accessed(
        tmp_path, KeyedTable(spark, log.folder, ["index_name"]).buckets_of(row_df)
    ):
        log.append(row_df)
    assert_rows_equal(
        log.read().filter("row_seq = 100").select("daily_return"), [(9.0,)]
    )


def test_single_row_upserts_compact_only_their_own_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_pending=2)
    table.replace(keyed(spark, *((str(n), 0) for n in range(80))))
    with assert_only_buckets_accessed(
        tmp_path, table.buckets_of(keyed(spark, ("7", 0)))
    ):
        for value in (1, 3, 2, 4):
            table.upsert_newer(keyed(spark, ("7", value)), ["value"])
    assert_rows_equal(table.read(), [(str(n), 4 * (n == 7)) for n in range(80)])
