"""Executor-side tokenization using a `tokenizers` tokenizer file."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fillgate.llm.arrays import counts_to_offsets, pack_bytes, concat_ranges
from fillgate.llm.words import Words
from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A full word cache uses about 100 MB per Python worker.
CACHE_SLOTS = 1 << 22
CACHE_TOKENS = 1 << 24
WORDS_PER_CALL = 256

# A tokenizer is assumed to ignore whitespace if it encodes this text to the same IDs
# as a whole and word by word.
_PROBE_TEXT = " One two,  (three)\tfour\n\nfive\r\n6 7\x0b'tis\x0c. . é "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(directory, name)


class BroadcastTokenizer:
    """A tokenizer that is broadcast so executors do not need its file. Adds no special tokens."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.highest_id = max(tokenizer.get_vocab().values())
        per_word_ids = [
            token_id
            for word in _PROBE_TEXT.split()
            for token_id in _ids(tokenizer, word)
        ]
        self._ignores_space = per_word_ids == _ids(tokenizer, _PROBE_TEXT)
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Null texts have no tokens."""
        # Workers reuse broadcast values across tasks, so the tokenizer and cache are reused too.
        state = self._shared.value
        if "tokenizer" not in state:
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["cache"] = WordCache(
                state["tokenizer"], np.min_scalar_type(self.highest_id)
            )
        if self._ignores_space:
            return state["cache"].encode(Words.of(texts))
        ids = [
            np.array(_ids(state["tokenizer"], text or ""), "u4")
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


class WordCache:
    """A direct-mapped cache of token IDs that avoids re-tokenizing repeated words.

    Slots are indexed by word hash and overwritten on collision. The cache is cleared when full.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        id_type: np.dtype,
        slots: int = CACHE_SLOTS,
        tokens: int = CACHE_TOKENS,
    ) -> None:
        self._tokenizer = tokenizer
        self._slots = np.zeros(
            slots, [("hash", "u8"), ("start", "i4"), ("count", "i4")]
        )
        self._ids = np.zeros(tokens, id_type)
        self._capacity, self._used = tokens, 0

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all words and the per-text offsets."""
        if self._used >= self._capacity:
            self._slots[:], self._used = 0, 0
        hashes = words.hashes()
        slots = (hashes % len(self._slots)).astype(np.int64)
        entries = self._slots.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        if len(misses):
            _, first_idx, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_idx]
            new_entries = self._learn(words, unique_misses, hashes[unique_misses])
            entries[misses], self._slots[slots[unique_misses]] = (
                new_entries[inverse],
                new_entries,
            )
        counts = entries["count"].astype(np.int64)
        return (
            self._ids[concat_ranges(entries["start"], counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _learn(
        self, words: Words, indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Tokenize the words at `indices`, store their token IDs and return their cache entries."""
        lengths = words.ends[indices] - words.starts[indices]
        word_bytes = pack_bytes(
            words.data[concat_ranges(words.starts[indices], lengths)],
            counts_to_offsets(lengths),
        )
        word_strings = (
            word_bytes.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        ids, counts = [], []
        for batch_start in range(0, len(word_strings), WORDS_PER_CALL):
            batch = word_strings[batch_start : batch_start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )

        entries = np.empty(len(indices), self._slots.dtype)
        entries["hash"], entries["count"] = hashes, np.concatenate(counts)
        entries["start"] = self._used + counts_to_offsets(entries["count"])[:-1]
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[start : self._used] = ids
        return entries


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
