"""Exact top-k inner product search using distributed histogram selection.

Every query block is scored against every candidate block, without shuffling the score matrices.
Each pass sums the per-task score histograms and narrows each query's search range to the bin that
contains its kth score. Once that bin is a single value, a final pass keeps scores at or above it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fillgate.functions.values import column, is_finite, is_true
from fillgate.llm.arrays import (
    numbers,
    counts_to_group_ids,
    concat_ranges,
    run_starts,
    unpack_lists,
)
from fillgate.session import register_pickle_by_value
from fillgate.workspace import materialize

register_pickle_by_value(__name__)

# Target number of scores a task holds in memory at a time.
SCORES_PER_STEP = 1 << 19

_TILE_KEY = ("query_block", "block")
_COUNTS_SCHEMA = pa.schema({"id": pa.int64(), "bin": pa.int64(), "count": pa.int64()})
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any is null or non-finite."""
    is_valid = F.forall(vector, lambda x: is_true(is_finite(x)))
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_self: bool = True,
    bits_per_pass: int = 8,
    query_block: int = 4096,
    candidate_block: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` integer vectors as `query_id`, `rank`, `vec_id` and `score`.

    Ties are broken by ascending ID. A query with fewer than `k` candidates returns all of them.
    Rows with a null ID, vector or component are dropped. Rows are deduplicated by ID, keeping the
    lexicographically largest vector. Short and empty vectors are zero-padded. Other columns are
    ignored. Raises `ValueError` if the norms are so large that a score might overflow 62 bits.
    """
    if min(k, bits_per_pass, query_block, candidate_block) < 1:
        raise ValueError("k, bits_per_pass and the block sizes must be positive.")
    query_df, num_query_blocks, max_query_norm = _prepare_vectors(
        queries, id_col, vector_col, query_block
    )
    candidate_df, num_blocks, max_norm = _prepare_vectors(
        candidates, id_col, vector_col, candidate_block
    )
    # By the Cauchy-Schwarz inequality, all scores lie strictly between -2**bits and 2**bits.
    bits = math.ceil(max_query_norm * max_norm * (1 + 1e-9)).bit_length()
    if bits > 61:
        raise ValueError(
            "The inner products of these vectors might overflow; scale them down."
        )
    score_tile = partial(_iter_score_batches, bits=bits, exclude_self=exclude_self)

    def map_tiles(state: DataFrame, reducer: Callable, schema: pa.Schema) -> DataFrame:
        def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
            batches = [
                pa.record_batch(reducer(*batch), schema)
                for batch in score_tile(left, right)
            ]
            return pa.Table.from_batches(batches, schema)

        tiled_queries = _replicate_to_tiles(
            state, "query_block", num_query_blocks, "block", num_blocks
        )
        tiled_candidates = _replicate_to_tiles(
            candidate_df, "block", num_blocks, "query_block", num_query_blocks
        )
        tiles = tiled_queries.groupBy(*_TILE_KEY).cogroup(
            tiled_candidates.groupBy(*_TILE_KEY)
        )
        return tiles.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in schema.names)
        )

    # Invariant: a query's kth score is the `wanted`-th highest in [low, low + 2**remaining_bits).
    state = query_df.withColumns(
        {"low": F.lit(-(1 << bits)).cast("long"), "wanted": F.lit(k)}
    )
    remaining_bits = bits + 1
    while remaining_bits:
        shift = max(remaining_bits - bits_per_pass, 0)
        histogram = partial(_histogram, shift=shift, bins=1 << remaining_bits - shift)
        state = materialize(
            _narrow_score_range(
                state, map_tiles(state, histogram, _COUNTS_SCHEMA), shift
            ),
            "kth",
        )
        remaining_bits = shift

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = map_tiles(state, _select_top_k_hits, _HITS_SCHEMA).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, block_size: int
) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors, their block count and their maximum L2 norm."""
    vector = column(vector_col).cast("array<long>")
    vectors = materialize(
        df.select(column(id_col).cast("long").alias("id"), vector.alias("vector"))
        .filter(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.max("vector").alias("vector")),
        "vectors",
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    count, max_norm = vectors.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    return vectors, max(math.ceil(count / block_size), 1), max_norm or 0.0


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Assign each row to a block by ID hash and replicate it for every block of the other side."""
    bucketed = df.withColumn(
        block_col, F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")
    )
    return bucketed.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def _narrow_score_range(state: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's range to the lowest bin with fewer than `wanted` scores above it."""
    descending_window = Window.partitionBy("id").orderBy(F.desc("bin"))
    kth_bins = (
        counts.groupBy("id", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn("above", F.sum("count").over(descending_window) - F.col("count"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("bin", "above")).alias("bins"))
        .join(state, "id")
        .withColumn(
            "kth", F.array_min(F.filter("bins", lambda b: b["above"] < F.col("wanted")))
        )
    )
    return kth_bins.select(
        "id",
        "vector",
        (F.col("low") + F.shiftleft("kth.bin", shift)).alias("low"),
        (F.col("wanted") - F.col("kth.above")).alias("wanted"),
    )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table, bits: int, exclude_self: bool
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each query batch with the candidate IDs in ascending order and the score matrix."""
    if not queries.num_rows or not candidates.num_rows:
        return
    candidates = candidates.sort_by("id")
    ids = numbers(candidates, "id")
    # Floating-point products are faster, and exact as long as every partial sum fits the mantissa.
    dtype = np.float32 if bits <= 24 else np.float64 if bits <= 53 else np.int64
    left = _to_matrix(queries, dtype)
    right = _to_matrix(candidates, dtype)
    dim = min(left.shape[1], right.shape[1])
    batch_size = max(SCORES_PER_STEP // len(ids), 1)
    for start in range(0, len(left), batch_size):
        batch = queries.slice(start, batch_size)
        scores = (left[start : start + batch_size, :dim] @ right[:, :dim].T).astype(
            np.int64
        )
        if exclude_self:
            scores[numbers(batch, "id")[:, None] == ids] = -(1 << bits) - 1
        yield batch, ids, scores


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    components, sizes = unpack_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(sizes), sizes.max()), dtype)
    matrix[counts_to_group_ids(sizes), concat_ranges(0, sizes)] = components.to_numpy()
    return matrix


def _histogram(
    queries: pa.Table, _: np.ndarray, scores: np.ndarray, shift: int, bins: int
) -> list[np.ndarray]:
    """Count scores per query and bin, pruning bins below this tile's top `wanted` in range."""
    slots = np.clip((scores - numbers(queries, "low")[:, None]) >> shift, -1, bins)
    slots += np.arange(len(scores))[:, None] * (bins + 2) + 1
    counts = np.bincount(slots.ravel(), minlength=len(scores) * (bins + 2))
    counts = counts.reshape(len(scores), bins + 2)[:, 1:-1]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero(
        (counts > 0) & (counts_above < numbers(queries, "wanted")[:, None])
    )
    return [numbers(queries, "id")[query_idx], bin_idx, counts[query_idx, bin_idx]]


def _select_top_k_hits(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return each query's hits above its kth score, plus up to `wanted` ties in ID order."""
    kth_scores = numbers(queries, "low")
    max_ties = numbers(queries, "wanted")
    query_idx, candidate_idx = np.nonzero(scores >= kth_scores[:, None])
    ties = np.flatnonzero(scores[query_idx, candidate_idx] == kth_scores[query_idx])
    tie_rank = concat_ranges(0, np.diff(run_starts(query_idx[ties]), append=len(ties)))
    excess_ties = ties[tie_rank >= max_ties[query_idx[ties]]]
    query_idx = np.delete(query_idx, excess_ties)
    candidate_idx = np.delete(candidate_idx, excess_ties)
    return [
        numbers(queries, "id")[query_idx],
        ids[candidate_idx],
        scores[query_idx, candidate_idx],
    ]
