"""Shingling, b-bit MinHash signatures, and similarity search within a block of bounded size.

Signatures follow Li and König (2010), and bucket keys follow the multi-index hashing of Norouzi,
Punjani and Fleet (2012). A shingle is represented by its 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fillgate.llm.arrays import counts_to_offsets, concat_ranges, run_starts, mix64
from fillgate.llm.words import Words, window_hashes
from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A signature keeps the low 16 bits of each minimum hash value.
SYMBOL = np.dtype("<u2")
MAX_CHUNK_LENGTH = 12


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index layout: `chunks` chunks of `chunk_length` symbols, allowing `errors` per chunk.

    By the pigeonhole principle, two signatures within Hamming distance `radius` have a chunk with
    at most `errors` mismatches, so they agree on one of that chunk's `patterns`.
    """

    chunks: int
    chunk_length: int
    errors: int

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        miss_rate: float = 1e-5,
        chunks: int = 20,
        errors: int = 1,
    ) -> HammingIndex:
        """Return the most selective index that stays within `miss_rate` at this similarity."""
        for length in range(MAX_CHUNK_LENGTH, errors, -1):
            index = cls(chunks, length, errors)
            if index.miss_rate(similarity) <= miss_rate:
                return index
        raise ValueError(
            f"A similarity of {similarity} needs more than {chunks} chunks."
        )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.errors + 1) - 1

    @property
    def patterns(self) -> list[tuple[int, ...]]:
        """The positions in a chunk that must match, for each combination of mismatch positions."""
        return list(
            combinations(range(self.chunk_length), self.chunk_length - self.errors)
        )

    def miss_rate(self, similarity: float) -> float:
        """Return an upper bound on the probability that a pair this similar exceeds the radius."""
        return sum(
            math.comb(self.length, n)
            * (1 - similarity) ** n
            * similarity ** (self.length - n)
            for n in range(self.radius + 1, self.length + 1)
        )


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text under `width` words is one shingle."""
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    shingle_sets = []
    for start, end in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if end - start < width:
            shingle_sets.append(window_hashes(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[run_starts(sorted_hashes)])
    return shingle_sets


def compute_signatures(shingle_sets: Sequence[np.ndarray], length: int) -> np.ndarray:
    """Return one MinHash signature row per shingle set, with all zeros for an empty set."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    starts = counts_to_offsets(sizes)[:-1][sizes > 0]
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    # Multiplying by an odd number permutes the 32-bit values.
    multipliers = mix64(np.arange(1, length + 1, dtype=np.uint64)).astype(np.uint32) | 1
    signatures = np.zeros((len(shingle_sets), length), SYMBOL)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    signatures[sizes > 0] = np.stack(min_hashes, axis=1)
    return signatures


class Sketch(NamedTuple):
    """A distinct shingle set with its node id and MinHash signature."""

    node: int
    signature: np.ndarray
    shingles: np.ndarray


class Block:
    """Shingle sets held in one task's memory and compared with each other and with probe sets.

    Pairs with signatures within the radius are candidates, verified by exact Jaccard similarity.
    Only enough edges to preserve connectivity are emitted, so output is linear in the set count.
    """

    def __init__(
        self, members: Sequence[Sketch], radius: int, similarity: Fraction
    ) -> None:
        self._residents = members
        self._radius = radius
        self._similarity = similarity
        self._signatures = np.stack([member.signature for member in members])
        self._sizes = np.array([len(member.shingles) for member in members])
        self._starts = counts_to_offsets(self._sizes)
        shingles = np.concatenate([member.shingles for member in members])
        self._vocabulary, self._terms = np.unique(shingles, return_inverse=True)
        self._roots = np.arange(len(members))

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Cluster the members and yield an edge from each non-root member to its component root."""
        for index, member in enumerate(self._residents):
            self._unite(np.append(self._matching_roots(member, index), index))
        for member, root in zip(self._residents, self._roots):
            if member.node != self._residents[root].node:
                yield member.node, self._residents[root].node

    def links_of(self, probe: Sketch) -> list[tuple[int, int]]:
        """Return an edge from the probe to each component it matches, merging those components."""
        roots = self._matching_roots(probe, len(self._residents))
        self._unite(roots)
        return [(probe.node, self._residents[root].node) for root in roots]

    def _unite(self, roots: np.ndarray) -> None:
        if len(roots) > 1:
            self._roots[np.isin(self._roots, roots)] = roots.min()

    def _matching_roots(self, sketch: Sketch, num_members: int) -> np.ndarray:
        distances = np.count_nonzero(
            self._signatures[:num_members] != sketch.signature, axis=1
        )
        candidates = np.flatnonzero(distances <= self._radius)
        if not len(candidates):
            return candidates
        positions = np.searchsorted(self._vocabulary, sketch.shingles) % len(
            self._vocabulary
        )
        shingle_mask = np.zeros(len(self._vocabulary), bool)
        shingle_mask[positions[self._vocabulary[positions] == sketch.shingles]] = True

        # Verify the nearest member first: if it matches, the rest of its component can be skipped.
        nearest = distances.argmin(keepdims=True)
        matched_roots = self._roots[
            self._confirmed(nearest, shingle_mask, len(sketch.shingles))
        ]
        remaining = (
            candidates[self._roots[candidates] != matched_roots[0]]
            if len(matched_roots)
            else candidates[candidates != nearest]
        )
        return np.union1d(
            matched_roots,
            self._roots[self._confirmed(remaining, shingle_mask, len(sketch.shingles))],
        )

    def _confirmed(
        self, candidates: np.ndarray, shingle_mask: np.ndarray, probe_size: int
    ) -> np.ndarray:
        sizes = self._sizes[candidates]
        hits = shingle_mask[self._terms[concat_ranges(self._starts[candidates], sizes)]]
        overlap = np.add.reduceat(hits, counts_to_offsets(sizes)[:-1], dtype=np.int64)
        threshold = self._similarity
        return candidates[
            overlap * threshold.denominator
            >= (sizes + probe_size - overlap) * threshold.numerator
        ]
