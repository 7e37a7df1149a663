"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Each node is hashed to one bucket per signature chunk and mismatch pattern. Any two signatures
   within the index's radius then share a bucket.
3. Candidate pairs are never materialized. Each node is assigned to its largest bucket, its *primary
   bucket* (`home`), which is split into blocks of bounded size. It also probes the larger primary
   buckets of nodes it shares a bucket with. Each block compares signatures, verifies candidates on
   the full shingle sets, and emits a spanning forest.
4. Skewed primary buckets are first connected using a few sampled probes each. Nodes already known to
   be connected need not be compared, so a large cluster of near-duplicates takes linear work.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.llm.arrays import numbers, counts_to_offsets, pack_bytes, slice_batches
from fillgate.llm.frames import (
    KEY,
    AliasedTable,
    original_id,
    split_by_key_membership,
    filter_duplicate_keys,
)
from fillgate.llm.minhash import (
    SYMBOL,
    Block,
    HammingIndex,
    Sketch,
    compute_shingle_sets,
    compute_signatures,
)
from fillgate.operators.graphs import connected_components
from fillgate.operators.joins import join_lookup, latest_per_key
from fillgate.session import register_pickle_by_value
from fillgate.workspace import materialize

register_pickle_by_value(__name__)

# Fixed per-set overhead, measured in shingles, used when sizing blocks.
SET_OVERHEAD = 512

# Each task receives about this many full blocks' worth of probe rows.
BLOCKS_PER_PROBE_SPLIT = 4

# These two only tune how much work the sampling pass saves; they never affect the result.
SAMPLE_PROBES_PER_BUCKET = 16
MIN_COMPONENT_BUCKET_SIZE = 32

LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class SimilarityRule:
    """Match texts whose `shingle_words`-word shingle sets meet the Jaccard `similarity` threshold.

    Matching ignores ASCII case. `miss_rate` bounds the probability that a pair exactly at the
    threshold has signatures outside the radius; it drops steeply above the threshold. A task holds
    about `block_shingles` shingles in memory at a time, which has no effect on the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_rate: float = 1e-5
    block_shingles: int = 1 << 20

    @property
    def index(self) -> HammingIndex:
        """The signature layout that meets the miss rate."""
        return HammingIndex.for_similarity(self.similarity, self.miss_rate)


def near_duplicate_components(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the smallest id in the connected component, and that document is kept. A null
    text or one without words has an empty shingle set and matches nothing. Null ids sort last.
    Duplicate rows are all returned with the same result; rows that share only an id are evaluated
    separately. The similarity threshold is inclusive. Other columns are ignored.
    """
    table = AliasedTable(docs, id_col, text_col)
    return _compute_components(table, rule, id_col, text_col).select(
        original_id(F.col("doc")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        original_id(F.col("first.doc")).alias("component_id"),
        (F.struct(*KEY) == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicate_components` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated to the one whose other columns sort last as
    JSON, so the result is deterministic across task retries.
    """
    table = AliasedTable(docs, id_col, text_col)
    duplicate_keys = materialize(
        _compute_components(table, rule, id_col, text_col)
        .groupBy(*KEY, (F.struct(*KEY) != F.col("first")).alias("goes"))
        .count()
        .filter(F.col("goes") | (F.col("count") > 1)),
        "duplicates",
    )
    candidates, unaffected = split_by_key_membership(
        table.keyed(id_col, text_col), duplicate_keys, KEY
    )
    tiebreaker = F.to_json(F.struct(*table.rows.drop(table.alias(text_col)).columns))
    deduplicated = latest_per_key(
        candidates.withColumn("others", tiebreaker), KEY, ["others"]
    ).drop("others")
    retained = deduplicated.join(duplicate_keys.filter("goes"), KEY, "left_anti")
    return table.restore(unaffected.unionByName(retained), {})


def _compute_components(
    table: AliasedTable, rule: SimilarityRule, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, shingle set `size`, and its component's smallest key as `first`."""
    texts = table.keyed(id_col, text_col).select(*KEY, table[text_col].alias("text"))
    signature_fn = partial(
        _compute_signature_batches, width=rule.shingle_words, length=rule.index.length
    )
    schema = "doc long, version long, size long, digest binary, signature binary"
    signatures = materialize(texts.mapInArrow(signature_fn, schema), "signatures")
    nodes = materialize(
        signatures.filter(F.col("size") > 0)
        .groupBy("digest", "size", "signature")
        .agg(F.min(F.struct(*KEY)).alias("first"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )
    components = connected_components(
        _find_verified_edges(texts, nodes, rule), "left", "right"
    )
    labeled_nodes = materialize(
        nodes.join(components, "node", "left").select(
            "digest", "first", F.coalesce("root", "node").alias("root")
        ),
        "roots",
    )
    canonical_keys = labeled_nodes.groupBy("root").agg(F.min("first").alias("first"))
    canonical_by_digest = join_lookup(
        labeled_nodes.drop("first"), canonical_keys, ["root"]
    ).drop("root")
    joined = join_lookup(signatures.drop("signature"), canonical_by_digest, ["digest"])
    return joined.select(
        *KEY, "size", F.coalesce("first", F.struct(*KEY)).alias("first")
    )


def _find_verified_edges(
    texts: DataFrame, nodes: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return enough verified edges to preserve the similarity graph's connected components."""
    bucket_members = materialize(_shared_buckets(nodes, rule.index), "buckets")
    bucket_sizes = bucket_members.groupBy("bucket").count()
    primary_buckets = materialize(
        join_lookup(bucket_members, bucket_sizes, ["bucket"])
        .groupBy("node")
        .agg(F.max(F.struct("count", "bucket"))["bucket"].alias("home"))
        .join(nodes, "node")
        .select(
            "node",
            "home",
            F.lit(False).alias("connected"),
            "size",
            "signature",
            "first.*",
        ),
        "homes",
    )
    candidates, _ = split_by_key_membership(texts, primary_buckets, KEY)
    shingle_sets = materialize(
        candidates.dropDuplicates(KEY)
        .join(primary_buckets, KEY)
        .select("node", "signature", "text")
        .mapInArrow(
            partial(_compute_shingle_batches, width=rule.shingle_words),
            "node long, signature binary, shingles binary",
        ),
        "shingles",
    )

    node_blocks = _assign_blocks(primary_buckets, rule)
    skewed = node_blocks.filter(F.col("address.blocks") > 1)
    if skewed.isEmpty():
        return _compare_blocks(
            _assign_comparison_blocks(node_blocks, node_blocks, bucket_members),
            shingle_sets,
            rule,
        )

    sample_probes = skewed.filter(
        F.pmod(F.xxhash64("node", "address"), "address.count")
        < SAMPLE_PROBES_PER_BUCKET
    )
    sample_edges = materialize(
        _compare_blocks(
            _assign_comparison_blocks(skewed, sample_probes, bucket_members),
            shingle_sets,
            rule,
        ),
        "links",
    )
    node_blocks = _assign_blocks(
        _rebucket_large_components(
            primary_buckets, connected_components(sample_edges, "left", "right")
        ),
        rule,
    )
    return sample_edges.unionByName(
        _compare_blocks(
            _assign_comparison_blocks(node_blocks, node_blocks, bucket_members),
            shingle_sets,
            rule,
        )
    )


def _shared_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Return (`node`, `bucket`) rows for buckets that contain more than one node."""
    chunk_bytes = index.chunk_length * SYMBOL.itemsize
    symbols = [
        F.substring("chunk", position * SYMBOL.itemsize + 1, SYMBOL.itemsize)
        for position in range(index.chunk_length)
    ]
    bucket_keys = [
        F.xxhash64(
            "number", F.lit(pattern_id), *(symbols[position] for position in pattern)
        )
        for pattern_id, pattern in enumerate(index.patterns)
    ]
    chunk = F.substring("signature", F.col("number") * chunk_bytes + 1, chunk_bytes)
    bucket_members = (
        nodes.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.lit(index.chunks - 1)))
        )
        .withColumn("chunk", chunk)
        .select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    )
    return filter_duplicate_keys(
        bucket_members, "bucket", nodes.count() * index.chunks * len(bucket_keys)
    )


def _assign_blocks(primary_buckets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each node its primary bucket's `address`, which sorts by size, and a `block` in it."""
    num_blocks = F.ceil(F.sum(F.col("size") + SET_OVERHEAD) / rule.block_shingles)
    bucket_sizes = primary_buckets.groupBy("home", "connected").agg(
        F.least(num_blocks, F.count("*")).alias("blocks"), F.count("*").alias("count")
    )
    node_blocks = join_lookup(
        primary_buckets.select("node", "home", "connected"),
        bucket_sizes,
        ["home", "connected"],
    ).select(
        "node",
        F.struct("blocks", "count", "home", "connected").alias("address"),
        F.pmod(F.xxhash64("node"), "blocks").alias("block"),
    )
    return materialize(node_blocks, "addresses")


def _rebucket_large_components(
    primary_buckets: DataFrame, components: DataFrame
) -> DataFrame:
    """Move the nodes of each large connected component into a dedicated primary bucket."""
    large_components = (
        components.groupBy("root")
        .count()
        .filter(F.col("count") >= MIN_COMPONENT_BUCKET_SIZE)
    )
    joined = primary_buckets.join(
        join_lookup(components, large_components.select("root"), ["root"], "left_semi"),
        "node",
        "left",
    )
    return joined.withColumns(
        {"home": F.coalesce("root", "home"), "connected": F.col("root").isNotNull()}
    )


def _assign_comparison_blocks(
    node_blocks: DataFrame, probes: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    """Return the blocks each node is compared in: its own, and those it probes (`visits`).

    A node's primary bucket is its largest, so a very large bucket maps to few primary buckets.
    """
    bucket_addresses = (
        bucket_members.join(node_blocks, "node")
        .groupBy("bucket")
        .agg(F.collect_set("address").alias("addresses"))
        .filter(F.size("addresses") > 1)
    )
    candidate_addresses = (
        join_lookup(bucket_members, bucket_addresses, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("addresses"))).alias("addresses")
        )
    )
    own_address = F.col("address")
    target_address = F.col("host")
    larger_addresses = F.filter(
        F.coalesce("addresses", F.array()), lambda address: address > own_address
    )
    probe_side = (
        probes.join(candidate_addresses, "node", "left")
        .withColumn("host", F.explode(F.array_append(larger_addresses, own_address)))
        .filter((target_address != own_address) | ~own_address["connected"])
        .withColumn(
            "visited", F.explode(F.sequence(F.lit(0), target_address["blocks"] - 1))
        )
        .filter((target_address != own_address) | (F.col("visited") != F.col("block")))
        .select(
            "node",
            "host.home",
            F.col("visited").alias("block"),
            F.lit(True).alias("visits"),
        )
    )
    build_side = node_blocks.select(
        "node", "address.home", "block", F.lit(False).alias("visits")
    )
    return build_side.unionByName(probe_side)


def _compare_blocks(
    assignments: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the edges from all blocks, salting blocks with many probes into several splits."""
    assignments = materialize(assignments, "stays")
    rows_per_split = math.ceil(
        BLOCKS_PER_PROBE_SPLIT * rule.block_shingles / SET_OVERHEAD
    )
    split_counts = assignments.groupBy("home", "block").agg(
        F.ceil(F.count("*") / rows_per_split).alias("shifts")
    )
    num_splits = F.coalesce("shifts", F.lit(1))
    probe_split = F.array(F.pmod(F.xxhash64("node", "home", "block"), num_splits))
    split_ids = F.when(F.col("visits"), probe_split).otherwise(
        F.sequence(F.lit(0), num_splits - 1)
    )

    similarity = Fraction(rule.similarity).limit_denominator(10**6)
    edge_fn = partial(
        _find_block_edges, radius=rule.index.radius, similarity=similarity
    )
    return (
        join_lookup(assignments, split_counts.filter("shifts > 1"), ["home", "block"])
        .join(shingle_sets.hint("merge"), "node")
        .withColumn("shift", F.explode(split_ids))
        .repartition("home", "block", "shift")
        .sortWithinPartitions("home", "block", "shift", "visits", "node")
        .mapInArrow(edge_fn, "left long, right long")
    )


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        signatures = compute_signatures(shingle_sets, length)
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "version": batch["version"],
                "size": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": pack_bytes(
                    signatures.ravel(), np.arange(len(shingle_sets) + 1) * length
                ),
            }
        )


def _compute_shingle_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = compute_shingle_sets(batch["text"], width)
        packed = pack_bytes(
            np.concatenate(shingle_sets),
            counts_to_offsets([len(shingles) for shingles in shingle_sets]),
        )
        yield batch.drop_columns("text").append_column("shingles", packed)


def _find_block_edges(
    batches: Iterable[pa.RecordBatch], radius: int, similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges by loading each block's build side and streaming its probe rows against it."""

    def iter_sketches() -> Iterator[tuple[list[int], bool, Sketch]]:
        for batch in slice_batches(batches, "shingles"):
            names = "home", "block", "shift", "visits", "node", "signature", "shingles"
            columns = (numbers(batch, name).tolist() for name in names)
            for *block_key, is_probe, node, signature, shingles in zip(*columns):
                arrays = np.frombuffer(signature, SYMBOL), np.frombuffer(
                    shingles, np.uint64
                )
                yield block_key, is_probe, Sketch(node, *arrays)

    def iter_edges() -> Iterator[tuple[int, int]]:
        loaded_key, block = None, None
        for (block_key, is_probe), rows in groupby(iter_sketches(), itemgetter(0, 1)):
            sketches = map(itemgetter(2), rows)
            if not is_probe:
                loaded_key = block_key
                block = Block(list(sketches), radius, similarity)
                yield from block.inner_links()
            elif block_key == loaded_key:
                for probe in sketches:
                    yield from block.links_of(probe)

    for edges in batched(iter_edges(), LINKS_PER_BATCH):
        yield pa.record_batch(list(np.array(edges, np.int64).T), ["left", "right"])
