"""Substring deduplication matches a brute-force sliding-window lookup on synthetic texts."""

import random
from math import inf

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fillgate.llm.factoring import ReferenceIndex, split_into_blocks, join_word_ranges
from fillgate.llm.substrings import remove_repeated_passages
from fillgate.llm.words import Words
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

BINARY_TEXTS = st.lists(
    st.text("ab", min_size=6, max_size=30).map(" ".join), min_size=1
)


def windows(text, width):
    tokens = words(text)
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def find_duplicate_positions(ids, texts, width):
    ids, min_doc_ids = [inf if doc_id is None else doc_id for doc_id in ids], {}
    for doc_id, text in zip(ids, texts):
        for window in windows(text, width):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, inf))
    for doc_id, text in zip(ids, texts):
        starts = [
            i
            for i, window in enumerate(windows(text, width))
            if min_doc_ids[window] < doc_id
        ]
        yield {start + offset for start in starts for offset in range(width)}


def assert_duplicate_spans_removed(result, rows, width):
    ids, texts, _ = zip(*rows)
    expected = [
        (
            doc_id,
            [w for i, w in enumerate(words(text)) if i not in removed],
            sorted(removed),
            len(removed),
        )
        for doc_id, text, removed in zip(
            ids, texts, find_duplicate_positions(ids, texts, width)
        )
    ]

    def expand_spans(spans):
        return [i for start, length in spans for i in range(start, start + length)]

    actual = [
        (r.doc_id, words(r.text), expand_spans(r.duplicate_spans), r.n_removed)
        for r in result
    ]
    assert_rows_equal(actual, expected)


@settings(max_examples=300)
@given(BINARY_TEXTS, st.integers(1, 6))
def test_long_factors_cover_all_duplicate_windows(texts, width):
    doc_ids = np.arange(len(texts)) * 5 % 4
    covered = [set() for _ in texts]
    for factors in ReferenceIndex(
        Words.of(pa.array(texts)), doc_ids, width
    ).long_factors():
        for block, start, length in zip(*factors):
            covered[block].update(range(start, start + length))
    assert covered == list(find_duplicate_positions(doc_ids, texts, width))


def test_finds_match_across_factor_boundary():
    texts = pa.array(["a b c d e f", "d e f g h", "a b c d e f g h x"])
    batches = ReferenceIndex(Words.of(texts), np.arange(3), 4).long_factors()
    assert [factor for batch in batches for factor in zip(*batch)] == [
        (2, 0, 6),
        (2, 4, 4),
    ]


@settings(max_examples=100)
@given(BINARY_TEXTS, st.integers(1, 9))
def test_blocks_partition_windows_and_equal_windows_share_anchor(texts, width):
    texts = [*texts, "a\t " * 200]
    tokenized = Words.of(pa.array(texts))
    blocks = split_into_blocks(tokenized, width)
    block_texts = join_word_ranges(
        tokenized, tokenized.offsets[blocks.text] + blocks.start, blocks.length
    ).to_pylist()
    window_anchors = [
        (w, anchor)
        for text, anchor in zip(block_texts, blocks.anchor)
        for w in windows(text, width)
    ]
    assert [window for window, _ in window_anchors] == [
        w for text in texts for w in windows(text, width)
    ]
    assert len(set(window_anchors)) == len(dict(window_anchors))


def test_removes_fifty_word_match_but_keeps_forty_nine_word_match(spark):
    passage = generate_text("passage", 60).split()
    rows = [
        (5, " ".join(passage), "a"),
        (6, "before\n" + "  ".join(passage[3:53]) + " \nafter\tall ", "a"),
        (7, " ".join(passage[:49]) + " end", "a"),
        (8, " ".join(passage).upper(), "a"),
        (9, " ".join([generate_text("own", 60)] * 2), "a"),
        (9999, generate_text("long", 30_000), "a"),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "n_removed", "spans"
    )
    result_df = remove_repeated_passages(docs_df)
    result_rows = result_df.collect()
    assert_duplicate_spans_removed(result_rows, rows, 50)
    assert [row.text for row in result_rows if row.doc_id == 6] == [
        "before\nafter\tall "
    ]
    assert {row[:3] for row in result_rows if not row.n_removed} <= set(rows)
    assert_columns_preserved(result_df, result_rows)


@pytest.mark.parametrize("blocks_per_anchor", [4096, 3])
def test_removes_overlapping_and_high_frequency_passages(
    spark, configure, blocks_per_anchor
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(2)
    hot_passage = generate_text("hot", 9)

    def random_text():
        return " ".join(rng.choices("abc", k=rng.randint(0, 40)))

    rows = [
        (
            rng.randrange(500),
            f"{random_text()} {hot_passage * (n % 2)} {random_text()}",
            "a",
        )
        for n in range(150)
    ]
    rows += [(600 + n, "tick tock " * 150, "a") for n in range(40)]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_repeated_passages(
        docs_df, min_words=10, blocks_per_anchor=blocks_per_anchor
    )
    assert_duplicate_spans_removed(result_df.collect(), rows, 10)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
