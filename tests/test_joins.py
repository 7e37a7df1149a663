from math import inf

import pytest
from pyspark.sql import functions as F

from fillgate.operators.columns import (
    MissingColumnsError,
    group_share,
    apply_if_present,
    project,
)
from fillgate.operators.joins import (
    join_lookup,
    latest_per_key,
    merge_features,
    join_by_row_number,
)
from tests.comparing import assert_rows_equal, physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ROWS = [(n, ["hot", None, f"k{n % 20}"][n % 3]) for n in range(240)]
LOOKUP = {"hot": 1, None: 2, "k2": 3, "unused": 4}


@pytest.fixture
def tables(spark):
    return (
        spark.createDataFrame(ROWS, "id int, key string"),
        spark.createDataFrame(list(LOOKUP.items()), "key string, found int"),
    )


@pytest.mark.parametrize(
    ("threshold", "join"), [("1m", "BroadcastHash"), ("20b", "SortMerge")]
)
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_is_broadcast_only_below_threshold(
    tables, configure, threshold, join, nulls_match
):
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    joined = join_lookup(*tables, ["key"], nulls_match=nulls_match)
    assert f"{join}Join" in physical_plan(joined)
    expected_by_key = LOOKUP if nulls_match else LOOKUP | {None: None}
    assert_rows_equal(joined, [(n, key, expected_by_key.get(key)) for n, key in ROWS])


def test_salting_does_not_drop_or_duplicate_rows(tables, configure):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    matched_rows = [row for row in ROWS if row[1] in ("hot", "k2")]
    assert_rows_equal(
        join_lookup(*tables, ["key"], "inner").drop("found"), matched_rows
    )
    assert_rows_equal(join_lookup(*tables, ["key"], "left_semi"), matched_rows)
    assert_rows_equal(
        join_lookup(*tables, ["key"], "left_anti"), set(ROWS) - set(matched_rows)
    )


def test_salting_distributes_hot_key_across_partitions(tables, configure):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        join_lookup(*tables, ["key"])
        .withColumn("partition", F.spark_partition_id())
        .collect()
    )
    assert len({row.partition for row in rows if row.key == "hot"}) >= 4


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("a", 1, 9, 1.0), ("a", 2, 1, 2.0), ("a", 2, 3, None), (None, 1, 1, 4.0)]
    df = spark.createDataFrame(rows * 2, "key string, day int, id int, value double")
    assert_rows_equal(latest_per_key(df, ["key"], ["day", "id"]), rows[2:])


def test_merge_matches_null_keys_and_quarantines_duplicate_keys(spark):
    base = [
        (None, 1),
        ("lone", 2),
        ("empty", None),
        ("twice", 3),
        ("twice", 4),
        ("other", 5),
    ]
    other = [
        (None, 10),
        ("empty", None),
        ("other", 6),
        ("other", 7),
        ("other", 8),
        ("extra", 9),
    ]
    result = merge_features(
        spark.createDataFrame(base, "key string, a int"),
        [spark.createDataFrame(other, "key string, b int")],
        ["key"],
    )
    assert_rows_equal(
        result.merged, [(None, 1, 10), ("lone", 2, None), ("empty", None, None)]
    )
    assert_rows_equal(result.repeated_keys, [("twice", 2), ("other", 3)])


def test_group_share_divides_by_group_total(spark):
    expected = [("a", 1.0, 0.25), ("a", 3.0, 0.75), ("a", None, None), ("A", 2.0, 1.0)]
    expected += [
        (None, 5.0, None),
        ("zero", 1.0, inf),
        ("zero", -1.0, -inf),
        ("zero", 0.0, None),
    ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "key string, value double"
    )
    assert_rows_equal(group_share(df, "value", ["key"], "share"), expected)


def test_column_names_are_case_sensitive(spark):
    df = spark.createDataFrame([(1, 2)], "GDP int, area int")
    assert project(df, ["area", "GDP"]).columns == ["area", "GDP"]
    assert apply_if_present(
        df, "gdp", lambda input_df: input_df.drop("area")
    ).columns == ["GDP", "area"]
    assert apply_if_present(
        df, "GDP", lambda input_df: input_df.drop("area")
    ).columns == ["GDP"]
    with pytest.raises(
        MissingColumnsError, match=r"\['gdp'\].*Available.*\['GDP', 'area'\]"
    ):
        project(df, ["gdp", "area"])


def test_salting_supports_map_columns(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(100).selectExpr("id", "0 AS key", "map('a', id) AS tags")
    assert (
        join_lookup(df, spark.sql("SELECT 0 AS key"), ["key"], "inner").count() == 100
    )


def test_join_by_row_number_partitions_by_block_with_one_shuffle_per_table(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(10_000)
    tables = [df.withColumn(f"times_{n}", F.col("id") * n) for n in (2, 3, 4)]
    joined = join_by_row_number(tables, "id")
    assert physical_plan(joined).count("Exchange") == len(tables)
    expected = [(n, 2 * n, 3 * n, 4 * n, n // 4096) for n in range(10_000)]
    assert_rows_equal(joined.withColumn("task", F.spark_partition_id()), expected)
