"""Word splitting and hashing. A word is a run of characters other than ASCII whitespace.

Splitting is implemented both as column expressions and as array operations for use inside tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fillgate.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_ranges,
    mix64,
    unpack_bytes,
)
from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    # Splitting on a single literal character is twice as fast as matching each word with a regex.
    normalized = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(normalized, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.size(split_words(text)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges [`starts`, `ends`) of `data`.

    Text `n` starts at byte `text_offsets[n]` and at word index `offsets[n]`.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Find word boundaries in an Arrow string array. Null texts have no words."""
        return cls.in_bytes(*unpack_bytes(texts))

    @classmethod
    def in_bytes(cls, data: np.ndarray, text_offsets: np.ndarray) -> Words:
        """Find word boundaries in a buffer of concatenated UTF-8 texts."""
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = concat_ranges(1, tail_counts) * 8
        tail_chunks = (
            chunks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        tail_chunks = mix64(
            tail_chunks + hashes[word_idx] + byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] = np.add.reduceat(
            tail_chunks, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes
