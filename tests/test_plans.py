"""Test the physical plan properties that determine how the jobs scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fillgate.analytics.markets import daily_closes, most_volatile
from fillgate.operators.fill import forward_fill
from fillgate.operators.quality import validate
from fillgate.operators.quantiles import median
from fillgate.plans.country import country_rules
from fillgate.plans.stock import PRICES, build_stock_tables, with_features
from fillgate.sources.tables import load_table
from fillgate.workspace import scratch_folder, shared_folder
from tests.comparing import physical_plan

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "percentile(",
)


@pytest.fixture
def prices(spark, medium_dir):
    return load_table(spark, medium_dir, "index_prices")


def test_six_features_share_one_shuffle_and_one_sort(prices):
    plan = physical_plan(with_features(prices.filter("length(trade_date) = 10")))
    assert (
        plan.count("Exchange") == 1 and plan.count("Sort ") == 1 and "Join" not in plan
    )


def test_global_fill_is_distributed_across_segments(prices):
    plan = physical_plan(forward_fill(prices, "row_seq"))
    streamed_side, broadcast_side = plan.split("BroadcastExchange")
    assert (
        streamed_side.count("Exchange") == 1 and "SinglePartition" not in streamed_side
    )
    assert streamed_side.count("Sort ") == 1
    assert broadcast_side.index("SinglePartition") < broadcast_side.index("Aggregate")
    assert "Sort" not in broadcast_side[broadcast_side.index("SinglePartition") :]
    assert not any(pattern in plan for pattern in UNSCALABLE_PLAN_PATTERNS)


@pytest.mark.parametrize(("max_scans", "shuffles"), [(256, 0), (1, 1)])
def test_cleaned_prices_preserve_fill_order(
    spark, configure, monkeypatch, max_scans, shuffles
):
    monkeypatch.setattr(
        "fillgate.operators.ordered.MAX_SCANS", max_scans, raising=False
    )
    configure("parquet.block.size", "1024")
    configure("spark.sql.files.maxPartitionBytes", "4k")
    keys = {"row_seq": F.col("id") * 7919 % 5_000, "index_name": F.lit("A")}
    df = spark.range(5_000).withColumns(keys | dict.fromkeys(PRICES, F.lit(1.0)))
    cleaned = build_stock_tables(df.withColumn("trade_date", F.col("row_seq"))).ungated[
        "cleaned"
    ]
    assert physical_plan(cleaned).count("Exchange") == shuffles
    assert [row.trade_date for row in cleaned.collect()] == list(range(5_000))


def test_exact_quantiles_prune_columns_and_avoid_unscalable_operators(prices):
    plan = physical_plan(median(prices, ["close"]))
    assert (
        plan.count("ReadSchema") == plan.count("ReadSchema: struct<close:double>") == 2
    )
    assert not any(pattern in plan for pattern in UNSCALABLE_PLAN_PATTERNS)


def test_row_rules_share_one_scan(spark, medium_dir):
    validation_result = validate(
        load_table(spark, medium_dir, "country_stats"), country_rules("repair")
    )
    assert physical_plan(validation_result).count("FileScan") == 1


def test_daily_closes_push_down_filters_and_rank_before_shuffle(prices, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(most_volatile(daily_closes(prices)))
    assert "GreaterThan(close,0.0)" in plan and "volume" not in plan
    assert "partial_max_by" in plan and "10, Partial" in plan


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
