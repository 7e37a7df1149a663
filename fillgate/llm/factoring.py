"""Split texts into reference blocks and compute their greedy Lempel-Ziv factorization.

Uses relative Lempel-Ziv (Kuruppu, Puglisi and Zobel, 2010): a text may copy only from the
reference, never from itself. Symbols are words, each represented by its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fillgate.llm.arrays import (
    counts_to_offsets,
    counts_to_group_ids,
    pack_bytes,
    concat_ranges,
    run_starts,
)
from fillgate.llm.words import Words, window_hashes
from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The anchor never changes in periodic text, so start a new block after this many windows.
WINDOWS_PER_BLOCK = 64


class Blocks(NamedTuple):
    """Spans of `length` words starting at word offset `start` in the text with index `text`."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


def split_into_blocks(words: Words, width: int) -> Blocks:
    """Split texts into overlapping blocks so each window of `width` words is in exactly one block.

    A window's anchor is its minimizer: the minimum hash of its half-width n-grams. A block is a run
    of windows with the same anchor. Identical windows share an anchor regardless of position, so a
    block's anchor identifies every block that could contain a duplicate of one of its windows.
    """
    ngram_size = (width + 1) // 2
    min_hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts - width + 1, 0)
    text_ids = counts_to_group_ids(window_counts)
    positions = concat_ranges(words.offsets[:-1], window_counts)
    run_offsets = run_starts(text_ids, min_hashes[positions])
    blocks_per_run = -(
        -np.diff(run_offsets, append=len(positions)) // WINDOWS_PER_BLOCK
    )
    block_starts = (
        np.repeat(run_offsets, blocks_per_run)
        + concat_ranges(0, blocks_per_run) * WINDOWS_PER_BLOCK
    )
    lengths = np.diff(block_starts, append=len(positions)) + width - 1
    text_ids = text_ids[block_starts]
    positions = positions[block_starts]
    return Blocks(
        text_ids, positions - words.offsets[text_ids], lengths, min_hashes[positions]
    )


def join_word_ranges(words: Words, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join each range of words into a string, separated by single spaces."""
    lengths = words.ends - words.starts + 1
    offsets = counts_to_offsets(lengths)
    buffer = np.append(words.data, np.uint8(0))[concat_ranges(words.starts, lengths)]
    buffer[offsets[1:] - 1] = ord(" ")
    sizes = offsets[starts + counts] - offsets[starts] - 1
    return pack_bytes(
        buffer[concat_ranges(offsets[starts], sizes)], counts_to_offsets(sizes)
    ).view(pa.string())


class ReferenceIndex:
    """Index from each window to its lowest owner id, over blocks of at least `width` words."""

    def __init__(self, blocks: Words, owner_ids: np.ndarray, width: int) -> None:
        self._symbols = blocks.hashes()
        self._bounds = blocks.offsets
        self._width = width
        window_counts = blocks.counts - width + 1
        positions = concat_ranges(blocks.offsets[:-1], window_counts)
        window_owners = np.repeat(owner_ids, window_counts)
        keys = window_hashes(self._symbols, width)[positions]
        order = np.lexsort((window_owners, keys))
        group_starts = run_starts(keys[order])
        source_idx = np.empty_like(order)
        source_idx[order] = np.repeat(
            order[group_starts], np.diff(group_starts, append=len(order))
        )
        is_duplicate = window_owners[source_idx] < window_owners
        self._seeds = positions[is_duplicate]
        self._sources = positions[source_idx[is_duplicate]]

    def long_factors(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Factorize blocks in lockstep against lower owner ids, yielding (block, start, length).

        Each factor is seeded at an indexed window and extended word by word. Plain greedy parsing
        would resume at the factor's end, missing matches that start inside it and extend past it.
        Instead, parsing resumes at the last matching window that crosses that boundary.
        """
        seeds = self._seeds
        seed_block_ids = self._block_at(self._seeds)
        cursors = run_starts(seed_block_ids)
        while len(cursors):
            block_ids = seed_block_ids[cursors]
            positions = seeds[cursors]
            lengths = self._common_length(positions, self._sources[cursors])
            is_long = lengths >= self._width
            yield block_ids[is_long], (positions - self._bounds[block_ids])[
                is_long
            ], lengths[is_long]

            ends = np.minimum(positions + lengths, self._bounds[block_ids + 1] - 1)
            last_crossing = np.searchsorted(seeds, ends, "right") - 1
            first_uncovered = np.searchsorted(
                seeds, positions + lengths - self._width, "right"
            )
            cursors = np.maximum.reduce([last_crossing, first_uncovered, cursors + 1])
            cursors = cursors[
                cursors < np.searchsorted(seed_block_ids, block_ids, "right")
            ]

    def _block_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def _common_length(
        self, target_pos: np.ndarray, source_pos: np.ndarray
    ) -> np.ndarray:
        max_lengths = np.minimum(
            *(
                self._bounds[self._block_at(pos) + 1] - pos
                for pos in (target_pos, source_pos)
            )
        )
        is_match = (
            self._symbols[concat_ranges(target_pos, max_lengths)]
            == self._symbols[concat_ranges(source_pos, max_lengths)]
        )
        stop_offsets = np.where(
            is_match, np.repeat(max_lengths, max_lengths), concat_ranges(0, max_lengths)
        )
        return np.minimum.reduceat(stop_offsets, counts_to_offsets(max_lengths)[:-1])
