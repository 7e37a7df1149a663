"""Tests for near-duplicate detection against brute-force pairwise comparison, using synthetic text."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillgate.llm.minhash import HammingIndex, compute_shingle_sets, compute_signatures
from fillgate.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_components,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_duplicate_groups(rows, width):
    def get_shingles(text):
        tokens = [word.encode().lower() for word in words(text)]
        starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
        return {tuple(tokens[start : start + width]) for start in starts}

    shingle_sets = [get_shingles(text) for _, text, _ in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for (doc_id, _, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[n][0] for n in group if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(50)}"
    return " ".join(tokens)


@settings(max_examples=100)
@given(st.integers(1, 4), st.integers(0, 2), st.randoms(use_true_random=False))
def test_signatures_within_hamming_radius_match_on_at_least_one_pattern(
    chunks, errors, rng
):
    index = HammingIndex(chunks, 4, errors)
    mismatch_positions = set(rng.sample(range(index.length), index.radius))
    assert any(
        not mismatch_positions & {chunk * 4 + offset for offset in pattern}
        for chunk in range(chunks)
        for pattern in index.patterns
    )


def test_pairs_at_similarity_threshold_are_within_hamming_radius():
    index = HammingIndex.for_similarity(0.8)
    texts = [
        generate_text(seed, length) for seed in range(1000) for length in (100, 80)
    ]
    signatures = compute_signatures(
        compute_shingle_sets(pa.array(texts), 1), index.length
    )
    distances = np.count_nonzero(signatures[::2] != signatures[1::2], axis=1)
    assert distances.max() <= index.radius
    assert distances.mean() / index.length == pytest.approx(0.2, abs=0.01)
    assert distances.std() == pytest.approx(np.sqrt(index.length * 0.2 * 0.8), rel=0.1)


def test_handles_thresholds_transitive_matches_casing_and_edge_case_rows(spark):
    base_words = generate_text("base", 103).split()
    chain_words = generate_text("chain", 400).split()
    texts = [
        *(" ".join(base_words[:length]) for length in (103, 83, 66)),
        *(" ".join(chain_words[start : start + 100]) for start in range(200, -1, -8)),
        *("One Two", "one\ttwo ", "two one", "École", "école"),
    ]
    rows = [
        *((n - 5, text, "a") for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "size", "node"
    )
    result_rows = near_duplicate_components(
        docs_df, SimilarityRule(shingle_words=4)
    ).collect()
    assert_rows_equal(result_rows, brute_force_duplicate_groups(rows, 4))
    assert {(-4, -5), (-3, -3), (23, -2)} <= {
        (row.doc_id, row.component_id) for row in result_rows
    }


def test_splitting_large_groups_into_blocks_preserves_components(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    original = generate_text("original", 150)
    passage = generate_text("passage", 70)
    texts = [
        *(
            apply_random_edits(original, rng.choice([1, 1, 2, 3, 5, 8]), rng)
            for _ in range(250)
        ),
        *(f"{passage} {generate_text(n, rng.randint(1, 60))}" for n in range(120)),
        *[generate_text("copied", 50)] * 200,
        *(generate_text(("alone", n), 40) for n in range(30)),
    ]
    rows = [(n, text, "a") for n, text in enumerate(rng.sample(texts, len(texts)))]
    result_df = near_duplicate_components(
        make_documents_df(spark, rows), SimilarityRule(block_shingles=15_000)
    )
    assert_rows_equal(result_df, brute_force_duplicate_groups(rows, 5))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text("text", 200)
    rows = [
        (2, text, "a"),
        (1, text + " more", "b"),
        (3, text.replace(" ", "\n"), "c"),
        *make_edge_case_rows(),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    deduped_rows = deduped_df.collect()
    expected = {
        row
        for row, (*_, is_kept) in zip(rows, brute_force_duplicate_groups(rows, 5))
        if is_kept
    }
    assert_rows_equal([row[:3] for row in deduped_rows], expected)
    assert_columns_preserved(deduped_df, deduped_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).isEmpty()


def test_deduplication_tie_break_is_independent_of_row_order(spark):
    source_orders = ("a", "c", "b"), ("c", "b", "a"), ("b", "a", "c")
    rows = [
        (n, generate_text(n, 30), source)
        for n, order in enumerate(source_orders)
        for source in order
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows_equal(
        deduped_df.select("doc_id", "source"), [(0, "c"), (1, "c"), (2, "c")]
    )
