"""Histogram-based top-k selection matches a full sort of the scores on synthetic vectors."""

import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from fillgate.llm.top_k import exact_top_k, quantize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<long>"
    ).coalesce(2)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries.items():
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("spread", "bits"), [(2, 2), (3 * 10**8, 16)], ids=["ties", "wide"]
)
def test_matches_full_sort_across_blocks(spark, spread, bits):
    rng = random.Random(0)
    candidates = {
        n: [rng.randint(-spread, spread) for _ in range(4)] for n in range(-20, 130)
    }
    candidates |= dict.fromkeys(range(130, 200), candidates[0])
    queries = {n: vector for n, vector in candidates.items() if n % 10 == 0}
    result_df = exact_top_k(
        make_vectors_df(spark, queries.items()),
        make_vectors_df(spark, candidates.items()),
        7,
        bits_per_pass=bits,
        query_block=12,
        candidate_block=60,
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, candidates, 7))


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [-1, -1, 9], 5: [2, 2]}
    edge_cases = [(5, [2, 2]), (5, [1, 9]), (6, None), (7, [1, None]), (None, [5, 5])]
    df = with_conflicting_columns(
        make_vectors_df(spark, [*valid_vectors.items(), *edge_cases]),
        "id",
        "score",
        "low",
    )
    assert_rows_equal(
        exact_top_k(df, df, 20), brute_force_top_k(valid_vectors, valid_vectors, 20)
    )


def test_query_without_candidates_returns_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        exact_top_k(single_df, single_df, 3).isEmpty()
        and exact_top_k(empty_df, empty_df, 3).isEmpty()
    )
    assert_rows_equal(
        exact_top_k(single_df, single_df, 3, exclude_self=False), [(1, 1, 1, 1)]
    )


def test_raises_if_scores_could_overflow(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**40])])
    with pytest.raises(ValueError, match="overflow"):
        exact_top_k(overflow_df, overflow_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([],), ([1.0, nan],), ([-inf],), ([None],), (None,)]
    df = spark.createDataFrame(rows, "v array<float>").select(quantize(F.col("v"), 64))
    assert collect_rows(df) == [([32, -1],), ([],), (None,), (None,), (None,), (None,)]
