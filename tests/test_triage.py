"""Check row-level quarantine, regardless of how many keys are duplicated."""

from pyspark.sql import functions as F

from fillgate.plans import triage
from fillgate.plans.stock import PRICES
from tests.comparing import assert_rows_equal, physical_plan


def bars(spark, rows):
    df = spark.createDataFrame(
        rows, "row_seq long, index_name string, trade_date string, p double"
    )
    return df.withColumns(dict.fromkeys(PRICES, F.col("p"))).drop("p")


def test_keeps_first_valid_row_for_hot_key(spark):
    prices = [None] + [-1.0] * 99 + [1.0] * 100
    df = bars(spark, [(n, "A", "d1", price) for n, price in enumerate(prices)])
    reasons = ["missing"] + ["negative"] * 99 + [None] + ["duplicate"] * 99
    assert_rows_equal(
        triage.with_failure_reason(df).select("row_seq", "reason"), enumerate(reasons)
    )


def test_failure_reasons_are_computed_once_for_all_outputs(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(triage, "store_tables", lambda tables, destination: tables)
    df = bars(spark, [(n, "A", f"d{n // 2}", 1.0) for n in range(6)])
    tables = triage.quarantine_rows(df, str(tmp_path))
    assert "Exchange" not in physical_plan(tables["quarantine"])
    assert "Join" not in physical_plan(tables["features"])
    assert_rows_equal(tables["quarantine"].select("row_seq"), [(1,), (3,), (5,)])
