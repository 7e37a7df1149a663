"""Tests for source mixing targets and exponentially tilted sampling rates, using synthetic text."""

import math
import random
from collections import defaultdict

import pytest
from pytest import approx

from fillgate.llm.mixing import (
    round_robin_weights,
    mix_sources,
    explode_copies,
    with_targets,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def test_redistributes_excess_from_capped_sources(spark):
    def compute_targets(weights, sizes):
        sources_df = spark.createDataFrame(
            list(zip(weights, sizes)), ["weight", "source_size"]
        )
        return [
            row.target for row in with_targets(sources_df.coalesce(1), 1.0, 2).collect()
        ]

    assert compute_targets([1, 2, 3], [40, 40, 40]) == [20, 40, 60]
    assert compute_targets([1, 2, 3], [80, 25, 15]) == [40, 50, 30]
    assert compute_targets([0, 1, 1], [85, 0, 35]) == [0, 0, 70]
    with pytest.raises(ValueError):
        compute_targets([-1], [1])


def test_rates_are_exponentially_tilted_and_sampled_sizes_approximate_targets(spark):
    rng = random.Random(0)
    sources = ["Z"] * 500 + ["a"] * 150 + ["é"] * 10 + ["𝄞"] * 150 + [None] * 120
    rows = [
        (n, "w " * int(rng.lognormvariate(4, 1) + 1), s) for n, s in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows)
    mixed_rows = (
        mix_sources(docs_df, round_robin_weights(1, 2, 3)).drop("text").collect()
    )

    groups = group_by_source(mixed_rows)
    total_size = sum(row.size for row in mixed_rows)
    assert {row.copies for row in groups["é"]} == {3}
    size_per_weight = (total_size - groups["é"][0].target) / 6
    for source, weight in (("Z", 1), ("a", 2), ("𝄞", 1), (None, 2)):
        group, target = groups[source], weight * size_per_weight
        assert {row.source_size for row in group} == {sum(row.size for row in group)}
        assert group[0].target == approx(target)
        assert sum(row.rate * row.size for row in group) == approx(target, rel=1e-5)
        assert sum(row.copies * row.size for row in group) == approx(target, rel=2e-3)
        tilts = [math.log(row.rate) / row.size for row in group if row.rate < 3]
        assert min(tilts) == approx(max(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
        for row in mixed_rows
    )

    repartitioned_rows = (
        mix_sources(docs_df.repartition(5), round_robin_weights(1, 2, 3))
        .drop("text")
        .collect()
    )
    assert sorted(repartitioned_rows) == sorted(mixed_rows)


def test_preserves_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, None, "empty"), (2, "left out", "unlisted")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "size", "Rate", "tilt"
    )
    result_df = mix_sources(
        docs_df, {"a": 1, "b": 1, "empty": 5, None: 1}, max_copies=2
    )
    mixed_rows = result_df.collect()
    assert_rows_equal(
        [(r.doc_id, r.size) for r in mixed_rows],
        [(n, len(words(t))) for n, t, _ in rows],
    )
    assert {
        row.copies for row in mixed_rows if row.size == 0 or row.source == "unlisted"
    } == {0}
    assert {
        row.copies for row in mixed_rows if row.size and row.source in ("b", None)
    } == {2}
    assert len({row.copies for row in mixed_rows if row.doc_id == 9050}) == 1
    assert_columns_preserved(result_df, mixed_rows)


def test_explode_copies_emits_one_row_per_copy(spark):
    copies_df = spark.createDataFrame(
        [("a", 0), ("b", 1), ("c", 2)], "text string, copies long"
    )
    assert sorted(collect_rows(explode_copies(copies_df).drop("copies"))) == [
        ("b", 0),
        ("c", 0),
        ("c", 1),
    ]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, []), round_robin_weights(1)).isEmpty()


def test_handles_many_sources_and_skew_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(n, "w w", f"{min(n // 4, 298):03d}") for n in range(1791)]
    mixed_df = mix_sources(make_documents_df(spark, rows), round_robin_weights(1, 2, 3))
    copy_counts_df = mixed_df.groupBy("source").sum("copies")
    assert_rows_equal(
        copy_counts_df, [(f"{i:03d}", 3 * (i % 3 + 1)) for i in range(299)]
    )
