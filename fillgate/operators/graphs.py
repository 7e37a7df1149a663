"""Graph algorithms whose iteration count grows logarithmically with path length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.operators.joins import join_lookup
from fillgate.workspace import ensure_checkpointed


def resolve_chain_ends(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` with an outgoing edge to the `end` of its chain.

    Each node must have at most one outgoing edge. The end is the first node with no outgoing edge
    or, if the chain enters a cycle, the smallest node in that cycle.

    Uses pointer jumping, which doubles the path length on each iteration. `reached` is the path's
    current endpoint, `least` is the smallest node visited, and `end` is the smallest node in the
    second half of the path. Once `end` is unchanged between iterations for all nodes, each second
    half lies on its cycle and covers it completely.
    """
    paths = edges.filter(F.col(dst_col).isNotNull()).select(
        F.col(src_col).alias("node"),
        F.col(dst_col).alias("reached"),
        F.col(src_col).alias("least"),
        F.lit(None).cast(edges.schema[src_col].dataType).alias("end"),
    )
    while True:
        next_hops = paths.select(
            F.col("node").alias("reached"),
            F.col("reached").alias("onward_reached"),
            F.col("least").alias("onward_least"),
        )
        end = F.coalesce("onward_least", "reached")
        paths = ensure_checkpointed(
            join_lookup(paths, next_hops, ["reached"]).select(
                "node",
                F.coalesce("onward_reached", "reached").alias("reached"),
                F.least("least", end).alias("least"),
                end.alias("end"),
                (F.col("onward_least").isNull() | end.eqNullSafe(F.col("end"))).alias(
                    "settled"
                ),
            )
        )
        if paths.filter(~F.col("settled")).isEmpty():
            return paths.select("node", "end")


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Implements the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
    never increases.
    """
    canonical_edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    canonical_edges = ensure_checkpointed(canonical_edges.distinct())
    while not _is_star_forest(canonical_edges):
        canonical_edges = _small_star(_large_star(canonical_edges))
    return canonical_edges.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def _min_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return ensure_checkpointed(
        joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_lookup(edges, _min_neighbours(edges, "high"), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return ensure_checkpointed(
        joined_df.select(high.alias("high"), F.col("least").alias("low")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
