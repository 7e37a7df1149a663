"""Executor-side tokenization and word hashing agree with the reference tokenizer."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fillgate.llm.arrays import slice_batches
from fillgate.llm.words import Words, window_hashes, split_words
from tests.llm.corpora import words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x0c\r\x00\x1c\u00a0é𝄞", max_size=40), min_size=1
)


@settings(max_examples=200)
@given(TEXTS)
def test_tokens_match_reference_and_map_one_to_one_to_hashes(texts):
    tokenized = Words.of(pa.array(["skipped", *texts], pa.string()).slice(1))
    tokens = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert tokens == [word for text in texts for word in words(text)]
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_split_words_matches_reference_tokenizer(spark):
    texts = [
        None,
        "",
        "  ",
        " a\tb\x0b\x0c\r\nc  d ",
        "a\x00b\x1cc\x85d\u00a0e\u2028f 𝄞",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [tokens for (tokens,) in df.select(split_words(df.text)).collect()] == list(
        map(words, texts)
    )


def test_long_words_are_hashed_without_truncation():
    base_word = "abcdefgh" * 300
    variants = [
        base_word,
        base_word + "a",
        base_word + "b",
        "ABCDEFGH" + base_word,
        base_word + "ABCDEFGH",
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)


@settings(max_examples=100)
@given(st.lists(st.integers(1, 2), max_size=60), st.integers(1, 12))
def test_windows_map_one_to_one_to_hashes(items, width):
    hashes = window_hashes(np.array(items, np.uint64), width).tolist()
    windows = [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_slice_batches_preserves_rows_and_limits_size():
    texts = ["x" * 10, None, "y" * 500, "", *["z" * 30] * 20]
    batches = list(slice_batches([pa.record_batch({"text": texts})], "text", size=100))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        sum(len(t or "") for t in batch["text"].to_pylist()[:-1]) <= 100
        for batch in batches
    )
