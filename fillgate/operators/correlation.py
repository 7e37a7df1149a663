"""Pairwise Pearson correlations between the series in a group, over their overlapping days.

A self-join of the observations would produce one row per pair per day. Instead, each series is
collected into one row, the series in a group are sorted by start day and split into blocks, and
each pair of blocks (a tile) is correlated with a few matrix multiplications. Large groups split
into many tiles of bounded size, blocks without enough time overlap are pruned, and only qualifying
pairs are emitted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import with_row_number
from fillgate.session import register_pickle_by_value
from fillgate.workspace import materialize

register_pickle_by_value(__name__)

BLOCK_SERIES = 256

# A series whose sample standard deviation is below this is treated as constant.
ZERO_VARIANCE_TOLERANCE = 1e-9

# A sum of squared deviations below this fraction of the raw sum of squares indicates
# catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
# Affected pairs are re-centered on their overlapping days and recomputed in batches of this size.
_PAIRS_PER_STEP = 2048


def pairwise_correlations(
    observations: DataFrame, min_shared_days: int, block_size: int = BLOCK_SERIES
) -> DataFrame:
    """Correlate each pair of series in a group that overlap on at least `min_shared_days` days.

    `observations` has one `value` per `group`, `name` and `day`. The result has `name_a`, `name_b`
    (with `name_a` < `name_b`), `group`, `shared_days` and `correlation`. The correlation is null
    if either series is constant on the overlapping days.
    """

    def compute_correlations(tile: pa.Table) -> pa.Table:
        pairs = _correlate_tile(tile, min_shared_days)
        return pa.table(
            {
                "first": tile["name"].take(pairs.first),
                "second": tile["name"].take(pairs.second),
                "group": tile["group"].take(pairs.first),
                "shared_days": pairs.shared_days,
                "correlation": pa.array(pairs.correlation, from_pandas=True),
            }
        )

    schema = _pair_schema(observations).add(
        "group", observations.schema["group"].dataType
    )
    schema.add("shared_days", LongType()).add("correlation", DoubleType())
    pairs = _group_into_tiles(observations, min_shared_days, block_size).applyInArrow(
        compute_correlations, schema
    )
    return pairs.select(
        F.least("first", "second").alias("name_a"),
        F.greatest("first", "second").alias("name_b"),
        "group",
        "shared_days",
        "correlation",
    )


def correlation_edges(
    observations: DataFrame,
    min_shared_days: int,
    threshold: float,
    block_size: int = BLOCK_SERIES,
) -> DataFrame:
    """Return edges (`first`, `second`) connecting series correlated at or above `threshold`.

    The edges form the same connected components as the full set of qualifying pairs. Each tile
    emits at most one edge per series, even if all of its series are correlated.
    """

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("name")
        pairs = _correlate_tile(tile, min_shared_days)
        meets_threshold = pairs.correlation >= threshold
        roots = _find_component_roots(
            tile.num_rows, pairs.first[meets_threshold], pairs.second[meets_threshold]
        )
        non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
        names = tile["name"]
        return pa.table(
            {"first": names.take(non_roots), "second": names.take(roots[non_roots])}
        )

    tiles = _group_into_tiles(observations, min_shared_days, block_size)
    return tiles.applyInArrow(build_edges, _pair_schema(observations))


def _pair_schema(observations: DataFrame) -> StructType:
    name_type = observations.schema["name"].dataType
    return StructType().add("first", name_type).add("second", name_type)


def _group_into_tiles(
    observations: DataFrame, min_shared_days: int, block_size: int
) -> GroupedData:
    """Replicate each series to the tiles of its block where it can overlap on enough days.

    The size of a collected series is bounded by the number of calendar days.
    """
    day = F.unix_date("day").alias("day")
    series_df = materialize(
        observations.dropna()
        .groupBy("group", "name")
        .agg(
            F.collect_list(F.struct(day, "value")).alias("points"),
            F.struct(F.min(day).alias("first"), F.max(day).alias("last"), "name").alias(
                "span"
            ),
        )
        .where(F.size("points") >= min_shared_days),
        "series",
    )
    ranked_df = with_row_number(series_df, ["group"], "span", "block")
    blocks_df = materialize(
        ranked_df.withColumn("block", F.expr(f"(block - 1) div {block_size}"))
    )
    block_ranges_df = (
        blocks_df.groupBy("group", F.col("block").alias("other"))
        .agg(F.min("span.first").alias("first"), F.max("span.last").alias("last"))
        .groupBy("group")
        .agg(F.collect_list(F.struct("other", "first", "last")).alias("reaches"))
    )
    overlap_days = F.least("span.last", "last") - F.greatest("span.first", "first") + 1
    paired_df = join_lookup(blocks_df, block_ranges_df, ["group"]).select(
        "*", F.inline("reaches")
    )
    tile_keys = F.least("block", "other").alias("row"), F.greatest(
        "block", "other"
    ).alias("column")
    tiled_df = paired_df.where(overlap_days >= min_shared_days).select(
        "group", "name", "points", "block", *tile_keys
    )
    return tiled_df.groupBy("group", "row", "column")


class _Pairs(NamedTuple):
    """Series pairs, identified by row index within a tile. Undefined correlations are NaN."""

    first: np.ndarray
    second: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def _correlate_tile(tile: pa.Table, min_shared_days: int) -> _Pairs:
    values, mask = _pivot_by_day(tile)
    block_ids = tile["block"].to_numpy()
    row_block = tile["row"][0].as_py()
    column_block = tile["column"][0].as_py()
    left = np.flatnonzero(block_ids == row_block)
    right = np.flatnonzero(block_ids == column_block)
    centered = _center_rows(values, mask)
    x = centered[left]
    mask_x = mask[left]
    y = centered[right].T
    mask_y = mask[right].T

    shared_days = mask_x @ mask_y
    has_min_overlap = shared_days >= max(min_shared_days, 1)
    pair_idx = np.nonzero(
        np.triu(has_min_overlap, 1) if row_block == column_block else has_min_overlap
    )
    first = left[pair_idx[0]]
    second = right[pair_idx[1]]
    n = shared_days[pair_idx]

    sum_x = (x @ mask_y)[pair_idx]
    sum_y = (mask_x @ y)[pair_idx]
    sum_sq_x = (x**2 @ mask_y)[pair_idx]
    sum_sq_y = (mask_x @ y**2)[pair_idx]
    xx = sum_sq_x - sum_x**2 / n
    yy = sum_sq_y - sum_y**2 / n
    xy = (x @ y)[pair_idx] - sum_x * sum_y / n
    is_accurate = (xx >= _CANCELLATION_THRESHOLD * sum_sq_x) & (
        yy >= _CANCELLATION_THRESHOLD * sum_sq_y
    )
    inaccurate_idx = np.flatnonzero(~is_accurate)
    for batch in np.array_split(
        inaccurate_idx, len(inaccurate_idx) // _PAIRS_PER_STEP + 1
    ):
        overlap_mask = mask[first[batch]] * mask[second[batch]]
        a, b = (
            _center_rows(values[series_idx[batch]], overlap_mask)
            for series_idx in (first, second)
        )
        xx[batch], yy[batch], xy[batch] = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)

    has_variance = (np.minimum(xx, yy) >= (n - 1) * ZERO_VARIANCE_TOLERANCE**2) & (
        n > 1
    )
    correlation = np.full(len(n), np.nan)
    np.divide(xy, np.sqrt(xx) * np.sqrt(yy), out=correlation, where=has_variance)
    return _Pairs(first, second, n.astype(np.int64), np.clip(correlation, -1, 1))


def _center_rows(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Subtract each row's mean over the entries where `mask` is 1, and set the rest to 0."""
    return (
        values - (values * mask).sum(1, keepdims=True) / mask.sum(1, keepdims=True)
    ) * mask


def _pivot_by_day(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-day value matrix (0 where missing) and its mask (1 where present)."""
    point_lists = tile["points"].combine_chunks()
    points = point_lists.flatten()
    days, col_idx = np.unique(points.field("day").to_numpy(), return_inverse=True)
    row_idx = np.repeat(
        np.arange(len(point_lists)), point_lists.value_lengths().to_numpy()
    )
    values, mask = np.zeros((2, len(point_lists), len(days)))
    values[row_idx, col_idx] = points.field("value").to_numpy()
    mask[row_idx, col_idx] = 1
    return values, mask


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while np.any(roots[src] != roots[dst]):
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        roots = roots[roots]
    return roots
