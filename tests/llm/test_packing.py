"""Tests that sequence packing preserves every document's token IDs, using synthetic text."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fillgate.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from fillgate.llm.queries import END_ID, VOCABULARY
from fillgate.llm.tokens import WordCache, resolve_tokenizer_path
from fillgate.llm.words import Words
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_STRINGS = [
    *" \n\x0b\x1c\x85\u00a0\u0301'sΣİe1.𝄞",
    "<|endoftext|>",
    "'ll",
    "ΟΣ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))


def unpack_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


@settings(max_examples=100)
@given(st.integers(1, 33), st.lists(st.floats(0, 1), max_size=60))
def test_places_each_piece_in_best_fit_window(capacity, fractions):
    packer, free_space = BestFitPacker(capacity), []
    for length in sorted(
        (max(round(fraction * capacity), 1) for fraction in fractions), reverse=True
    ):
        window, offset = packer.place(length)
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if window == len(free_space):
            free_space.append(capacity)
        assert free_space[window] == best_fit_space == capacity - offset
        free_space[window] -= length


@settings(max_examples=100)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_small_word_cache_matches_full_text_tokenization(tokenizer, texts):
    cache = WordCache(tokenizer, np.dtype("u2"), slots=7, tokens=30)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for _ in range(2):
        ids, offsets = cache.encode(Words.of(pa.array(texts)))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary):
    path = resolve_tokenizer_path(vocabulary)
    window = 256
    rows = [
        *((n, generate_text(n, n % 50), "a") for n in range(400)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids", "start", "group", "row"
    )
    pieces = pack_documents(
        docs_df, path, end_id=END_ID, window=window, pieces_per_group=900
    ).collect()

    expected = Counter()
    reference_tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _ in rows:
        ids = (
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_ID,
        )
        starts = range(0, len(ids), window)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + window]) for start in starts
        )
    assert (
        Counter(
            (p.doc_id, p.start, p.doc_tokens, unpack_token_ids(p.ids)) for p in pieces
        )
        == expected
    )

    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[
            piece.sequence_id
        ] and 4 * piece.length == len(piece.ids)
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= window
    assert sum(seq_lengths.values()) > 0.98 * window * len(seq_lengths)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs_df = make_documents_df(
        spark, [(1, "a a a a a a", None), (2, "a a", None), (3, None, None)]
    )
    pieces_df = pack_documents(
        docs_df.union(docs_df.filter("doc_id = 3")),
        resolve_tokenizer_path(VOCABULARY),
        end_id=2,
        window=8,
    )
    a_id = unpack_token_ids(pieces_df.filter("doc_id = 1").first().ids)[0]
    unpadded = (
        assemble_sequences(pieces_df, pad_id=7, window=8).orderBy("length").collect()
    )
    assert [(unpack_token_ids(s.ids), s.offsets) for s in unpadded] == [
        ((a_id, a_id, 2, 2), [0, 3]),
        ((a_id, a_id, a_id, a_id, a_id, a_id, 2, 2), [0, 7]),
    ]
    (padded,) = assemble_sequences(
        pieces_df.filter("doc_id = 2"), pad_id=7, window=8
    ).collect()
    assert (unpack_token_ids(padded.ids), padded.length) == (
        (a_id, a_id, 2, 7, 7, 7, 7, 7),
        3,
    )


def test_tokenizes_invalid_utf8_as_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql(
        "VALUES (1, string(X'61FF')), (2, 'a\ufffd') AS docs(doc_id, text)"
    )
    first, second = pack_documents(
        docs_df, resolve_tokenizer_path(VOCABULARY), end_id=2
    ).collect()
    assert first.ids == second.ids


def test_handles_empty_input(spark):
    assert pack_documents(
        make_documents_df(spark, []), resolve_tokenizer_path(VOCABULARY), end_id=2
    ).isEmpty()
