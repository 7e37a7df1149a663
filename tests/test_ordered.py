"""Test that segmented windows and fills match a sequential pass for any segment boundaries."""

import json
import random
import statistics
from itertools import pairwise
from math import inf, isfinite, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fillgate.functions.windows import trailing_frame
from fillgate.operators.fill import backward_fill, forward_backward_fill, forward_fill
from fillgate.operators.ordered import (
    running_sum,
    running_max,
    get_last_rows,
    running_last,
    with_lookback,
    with_row_number,
    with_running_aggregates,
)
from fillgate.operators.rolling import pct_change, rolling_mean, rolling_std
from fillgate.operators.segments import (
    MAX_SEGMENTS,
    MIN_ROWS_SETTING,
    SEGMENT,
    Segments,
)
from tests.comparing import assert_rows_equal, physical_plan, collect_rows

SCHEMA = "seq long, key string, value double"


def generate_ordered_rows(seed, gap_share=0.2, size=120):
    """Generate rows sorted by a sparse `seq`, with one hot key and long runs of missing values."""
    rng = random.Random(seed)
    positions = sorted(rng.sample(range(-(2**61), 2**61), size))
    return [
        (
            seq,
            rng.choice(["hot", "hot", "hot", "a", "", None]),
            rng.choice(
                [None, nan] if rng.random() < gap_share else [0.0, -1.0, inf, 2.5, 7.0]
            ),
        )
        for seq in positions
    ]


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), schema)


def reference_forward_fill(rows, per_key):
    last_values, result = {}, []
    for seq, key, value in rows:
        group = key if per_key else "all"
        if value is not None and value == value:
            last_values[group] = value
        result.append((seq, key, last_values.get(group)))
    return result


@given(
    seed=st.integers(0, 10_000),
    gap_share=st.sampled_from([0.9, 0.2]),
    per_key=st.booleans(),
)
def test_fills_match_reference_implementation(spark, seed, gap_share, per_key):
    rows = generate_ordered_rows(seed, gap_share)
    by = ["key"] if per_key else []
    df = table(spark, rows)
    forward = reference_forward_fill(rows, per_key)
    assert_rows_equal(forward_fill(df, "seq", ["value"], by), forward)
    assert_rows_equal(
        backward_fill(df, "seq", ["value"], by),
        reference_forward_fill(rows[::-1], per_key),
    )
    assert_rows_equal(
        forward_backward_fill(df, "seq", ["value"], by),
        reference_forward_fill(forward[::-1], per_key),
    )


def test_global_fill_output_is_sorted_across_multiple_partitions(spark):
    rows = generate_ordered_rows(4, size=500)
    filled = (
        forward_fill(table(spark, rows), "seq")
        .select("seq", F.spark_partition_id())
        .collect()
    )
    assert [seq for seq, _ in filled] == [row[0] for row in rows]
    assert len({partition for _, partition in filled}) > 4


def test_forward_fill_is_idempotent(spark):
    filled = collect_rows(forward_fill(table(spark, generate_ordered_rows(3)), "seq"))
    assert_rows_equal(forward_fill(table(spark, filled), "seq"), filled)


def test_forward_fill_propagates_across_all_null_segments(spark):
    rows = [(n, "first" if n == 1 else None, None) for n in range(300)]
    filled = forward_fill(
        table(spark, rows, "`row no.` long, `a.b` string, c double"), "row no."
    )
    assert_rows_equal(filled, [(n, "first" if n else None, None) for n in range(300)])


def test_running_aggregates_can_exclude_current_row(spark):
    values = [random.Random(n).choice([None, -3, 1, 8]) for n in range(90)]
    df = table(spark, list(enumerate(values)), "seq int, value long")
    aggregates = {
        "last": running_last("value"),
        "top": running_max("value"),
        "sum": running_sum("value"),
    }
    result = with_running_aggregates(
        df, Segments.plan(df, [], "seq"), aggregates, include_current=False
    )
    expected = []
    for seq, value in enumerate(values):
        preceding = [x for x in values[:seq] if x is not None]
        agg_values = (
            (preceding[-1], max(preceding), sum(preceding))
            if preceding
            else (None, None, None)
        )
        expected.append((seq, value, *agg_values))
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(("by", "least_cuts"), [(["key"], 20), ([], 5)])
def test_lookback_spans_short_and_empty_segments(spark, by, least_cuts):
    rows = [("only", f"d{n:03d}") for n in range(100)]
    schema = "key string, day string"
    segments = Segments.plan(table(spark, rows, schema), by, "day")
    sparse_rows = rows[:20] + rows[60::3]

    def add_trailing_days(df, window):
        return df.withColumn(
            "seen", F.collect_list("day").over(trailing_frame(window, 11))
        )

    days = [day for _, day in sparse_rows]
    expected = [
        (*row, days[max(n - 10, 0) : n + 1]) for n, row in enumerate(sparse_rows)
    ]
    assert len(segments.cuts) >= least_cuts
    assert_rows_equal(
        with_lookback(
            table(spark, sparse_rows, schema), segments, 10, add_trailing_days
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("operator", "statistic"),
    [(rolling_mean, statistics.fmean), (rolling_std, statistics.stdev)],
)
def test_rolling_statistics_require_full_window_of_finite_values(
    spark, operator, statistic
):
    rows = generate_ordered_rows(1, size=300)
    windows_by_key = {}
    expected = []
    for seq, key, value in rows:
        window = windows_by_key[key] = [*windows_by_key.get(key, []), value][-3:]
        finite_values = [x for x in window if x is not None and isfinite(x)]
        is_defined = key is not None and len(finite_values) == 3
        expected.append(
            (seq, key, value, statistic(finite_values) if is_defined else None)
        )
    assert any(row[3] is not None for row in expected)
    result = operator(table(spark, rows), "value", ["key"], "seq", 3, "out")
    assert_rows_equal(
        result.drop("value"), [(seq, key, out) for seq, key, _, out in expected]
    )


@pytest.mark.parametrize(
    ("periods", "expected"),
    [
        (1, [None, None, 0.0, 0.5, -1.0, None, -inf]),
        (2, [None, None, None, 0.5, -1.0, -1.0, -inf]),
    ],
)
def test_pct_change_forward_fills_and_handles_division_by_zero(
    spark, periods, expected
):
    values = [None, 10.0, nan, 15.0, 0.0, 0.0, -3.0]
    df = table(spark, [(n, "a", value) for n, value in enumerate(values)])
    changes = pct_change(df, "value", ["key"], "seq", periods, "change").select(
        "seq", "change"
    )
    assert_rows_equal(changes, enumerate(expected))


def test_row_numbers_and_last_rows(spark):
    rows = [(n * n, "hot" if n % 3 else None, 0.0) for n in range(60)]
    df = table(spark, rows)
    row_numbers = [
        sum(other[1] == row[1] for other in rows[: n + 1]) for n, row in enumerate(rows)
    ]
    assert_rows_equal(
        with_row_number(df, ["key"], "seq", "no"),
        [(*r, n) for r, n in zip(rows, row_numbers)],
    )
    assert_rows_equal(get_last_rows(df, ["key"], "seq", 2), [rows[54], *rows[57:]])


def test_only_hot_keys_are_split_and_segment_size_is_bounded(spark, configure):
    configure(MIN_ROWS_SETTING, "256")
    key = F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 500)
    df = spark.range(90_000).select(
        key.alias("key"), (F.col("id") * F.col("id")).alias("seq")
    )
    segments = Segments.plan(df, ["key"], "seq")
    sizes = segments.label(df).groupBy("key", SEGMENT).count()
    assert sizes.agg(F.max("count")).first()[0] < 90_000 / 16
    assert collect_rows(
        sizes.groupBy("key").count().filter("count > 1").select("key")
    ) == [(None,)]


def test_boundary_count_is_capped_and_binary_search_assigns_segment_ids(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", "100000")
    monkeypatch.setattr("fillgate.operators.segments.ROWS_PER_PARTITION", 1)
    df = spark.range(250_000).select((F.col("id") * 7919 % 250_000).alias("seq"))
    segments = Segments.plan(df, [], "seq")
    assert MAX_SEGMENTS / 2 < len(segments.cuts) <= MAX_SEGMENTS * 1.05
    bounds = [json.loads(bound)["position"] for bound in segments.cuts]
    segment_ids = dict(collect_rows(segments.label(df)))
    assert all(
        segment_ids[bound] == n + 1 and segment_ids.get(bound - 1, 0) == n
        for n, bound in enumerate(bounds)
    )


def test_segment_size_stays_bounded_for_large_tables(spark):
    size = 48_000_000
    bounds = [
        json.loads(bound)["position"]
        for bound in Segments.plan(spark.range(size), [], "id").cuts
    ]
    assert max(end - start for start, end in pairwise([0, *bounds, size])) < 2_000_000


def test_segment_filter_does_not_duplicate_binary_search_in_plan(spark):
    df = spark.range(4_000).select(F.lit("hot").alias("key"), F.col("id").alias("seq"))
    segments = Segments.plan(df, ["key"], "seq")
    plan = physical_plan(segments.label(df).filter(F.col(SEGMENT) == 3))
    search_steps_after_first = len(segments.cuts).bit_length() - 1
    assert plan.count("<<") == search_steps_after_first > 3
