"""Deduplicate passages across documents using relative Lempel-Ziv factorization.

Each document's reference is all documents with a smaller id, split into blocks and indexed by
anchor (see `factoring`). A block is factorized against all blocks with the same anchor, since no
others can produce a long factor. The long factors are the duplicate spans.

Only anchors are shuffled for the whole corpus, about one per quarter window. Text is shuffled only
for blocks with a shared anchor, and identical blocks are factorized once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.llm.arrays import (
    numbers,
    counts_to_offsets,
    counts_to_group_ids,
    pack_bytes,
    run_starts,
    slice_batches,
    unpack_lists,
)
from fillgate.llm.factoring import ReferenceIndex, split_into_blocks, join_word_ranges
from fillgate.llm.frames import (
    KEY,
    AliasedTable,
    let,
    split_by_key_membership,
    with_struct_fields,
    filter_duplicate_keys,
)
from fillgate.llm.words import Words
from fillgate.operators.joins import join_lookup, union_by_name
from fillgate.session import register_pickle_by_value
from fillgate.workspace import ensure_checkpointed, materialize

register_pickle_by_value(__name__)

# Anchors with at most this many blocks are not worth splitting, regardless of partition count.
SMALL_ANCHOR_MAX_BLOCKS = 64

_SPANS_TYPE = "array<struct<start: long, length: long>>"
_BLOCK_KEY = ["anchor", "digest"]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_words: int = 50,
    blocks_per_anchor: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every passage of `min_words` words that also appears in a document with a smaller id.

    Passages are matched against the original texts. `duplicate_spans` lists the `start` and
    `length` in words of each removed span, and `n_removed` counts those words. A span's trailing
    whitespace is removed with it; all other whitespace is preserved. A skewed anchor, with more
    distinct blocks than `blocks_per_anchor` or the average shuffle partition, is split into
    individual windows and distributed across tasks. This does not change the result.

    No rows are dropped. Null, empty and short texts are unchanged. Rows with the same id, including
    duplicates, are not deduplicated against each other, and a null id sorts last. Other columns
    pass through unless an output column has the same name.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive.")
    table = AliasedTable(docs, id_col, text_col)
    df = table.keyed(id_col, text_col)
    text = table[text_col]
    blocks = _find_shared_blocks(df.select(*KEY, text.alias("text")), min_words)
    factors = materialize(
        _find_long_factors(blocks, min_words, blocks_per_anchor)
        .groupBy(*KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("factors")),
        "factors",
    )

    candidate_docs, unmatched_docs = split_by_key_membership(df, factors, KEY)
    remove_spans_udf = F.arrow_udf(
        _remove_spans, f"remaining string, spans {_SPANS_TYPE}"
    )
    deduplicated = with_struct_fields(
        candidate_docs.join(factors, KEY, "left"), remove_spans_udf(text, "factors")
    )
    deduplicated = deduplicated.withColumn(
        "remaining", F.when(text.isNotNull(), F.col("remaining"))
    )
    unchanged = unmatched_docs.withColumns(
        {"remaining": text, "spans": F.array().cast(_SPANS_TYPE)}
    )
    num_removed = F.aggregate(
        "spans.length", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    output_cols = {
        text_col: F.col("remaining"),
        "duplicate_spans": F.col("spans"),
        "n_removed": num_removed,
    }
    return table.restore(
        unchanged.unionByName(deduplicated.drop("factors")), output_cols
    )


def _find_shared_blocks(texts: DataFrame, width: int) -> DataFrame:
    """Return blocks that share an anchor with another block, with their `position` and `words`."""
    anchor_index = materialize(
        texts.mapInArrow(
            partial(_index_blocks, width=width),
            "doc long, version long, number int, anchor long",
        ),
        "anchors",
    )
    shared_by_doc = filter_duplicate_keys(anchor_index, "anchor").groupBy(*KEY)
    block_numbers = materialize(
        shared_by_doc.agg(F.collect_set("number").alias("numbers")), "shared-anchors"
    )
    candidate_docs, _ = split_by_key_membership(texts, block_numbers, KEY)
    blocks = (
        candidate_docs.dropDuplicates(KEY)
        .join(block_numbers, KEY)
        .mapInArrow(
            partial(_extract_block_text, width=width),
            "doc long, version long, position long, size long, anchor long, words string",
        )
    )
    return materialize(blocks.withColumn("digest", F.xxhash64("words")), "blocks")


def _find_long_factors(
    blocks: DataFrame, width: int, blocks_per_anchor: int
) -> DataFrame:
    """Return the `start` and `length` of each document's long factors, which may overlap."""
    owners = materialize(
        blocks.groupBy(*_BLOCK_KEY).agg(F.min("doc").alias("owner")), "owners"
    )
    multi_block_anchors = materialize(
        owners.groupBy("anchor").count().filter("count > 1"), "contested"
    )
    # Skip anchors with only one distinct block, since there is nothing to factorize against.
    candidate_blocks, _ = split_by_key_membership(
        blocks, multi_block_anchors, ["anchor"]
    )
    reference = candidate_blocks.groupBy(*_BLOCK_KEY, "words").agg(
        F.min("doc").alias("owner")
    )
    total_blocks, max_blocks = (
        multi_block_anchors.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    blocks_per_partition = total_blocks // int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = min(
        blocks_per_anchor, max(blocks_per_partition, SMALL_ANCHOR_MAX_BLOCKS)
    )
    if max_blocks <= skew_threshold:
        factor_dfs = [_factorize_blocks(reference, width)]
    else:
        skewed_anchors = ensure_checkpointed(
            multi_block_anchors.filter(F.col("count") > skew_threshold).select("anchor")
        )
        reference = materialize(reference, "reference")
        factor_dfs = [
            _factorize_blocks(
                join_lookup(reference, skewed_anchors, ["anchor"], "left_anti"), width
            ),
            _factorize_windows(
                join_lookup(reference, skewed_anchors, ["anchor"], "left_semi"), width
            ),
        ]
    factors = F.collect_list(F.when(F.col("length") > 0, F.struct("start", "length")))
    factorizations = union_by_name([owners, *factor_dfs]).groupBy(*_BLOCK_KEY)
    factorizations = materialize(
        factorizations.agg(F.min("owner").alias("owner"), factors.alias("parse"))
    )

    # In documents after its owner (the first to contain it), the entire block is a single factor.
    full_block_factor = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("length"))
    )
    block_factors = F.when(F.col("doc") > F.col("owner"), full_block_factor).otherwise(
        F.col("parse")
    )
    return (
        join_lookup(blocks.drop("words"), factorizations, _BLOCK_KEY)
        .select(*KEY, "position", F.inline(block_factors))
        .select(*KEY, (F.col("position") + F.col("start")).alias("start"), "length")
    )


def _factorize_blocks(reference: DataFrame, width: int) -> DataFrame:
    """Factorize each anchor's blocks against one another within a single task."""
    by_anchor = reference.repartition("anchor").sortWithinPartitions(
        "anchor", "owner", "digest"
    )
    schema = "anchor long, digest long, start long, length long"
    return by_anchor.mapInArrow(partial(_factorize_batches, width=width), schema)


def _factorize_windows(reference: DataFrame, width: int) -> DataFrame:
    """Emit a factor for each sliding window that also occurs in a block with a smaller owner id."""
    window_hashes = let(
        F.split("words", " "),
        lambda words: F.transform(
            F.sequence(F.lit(1), F.size(words) - width + 1),
            lambda start: F.xxhash64(F.slice(words, start, width)),
        ),
    )
    exploded_hashes = F.posexplode(window_hashes).alias("start", "window")
    windows = materialize(
        reference.select(*_BLOCK_KEY, "owner", exploded_hashes), "windows"
    )
    earliest_owners = windows.groupBy("anchor", "window").agg(
        F.min("owner").alias("earliest")
    )
    duplicates = join_lookup(windows, earliest_owners, ["anchor", "window"]).filter(
        "owner > earliest"
    )
    return duplicates.select(*_BLOCK_KEY, "start", F.lit(width).alias("length"))


def _index_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        blocks = split_into_blocks(Words.of(batch["text"]), width)
        block_numbers = np.arange(len(blocks.text)) - np.searchsorted(
            blocks.text, blocks.text
        )
        keys = {name: batch[name].take(blocks.text) for name in KEY}
        yield pa.record_batch(
            {**keys, "number": block_numbers.astype(np.int32), "anchor": blocks.anchor}
        )


def _extract_block_text(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = Words.of(batch["text"])
        blocks = split_into_blocks(words, width)
        block_numbers, counts = unpack_lists(batch["numbers"])
        doc_indices = counts_to_group_ids(counts)
        block_indices = np.sort(
            np.searchsorted(blocks.text, doc_indices) + block_numbers.to_numpy()
        )
        starts = blocks.start[block_indices]
        lengths = blocks.length[block_indices]
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in KEY},
                "position": starts,
                "size": lengths,
                "anchor": blocks.anchor[block_indices],
                "words": join_word_ranges(
                    words, words.offsets[doc_indices] + starts, lengths
                ),
            }
        )


def _factorize_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_anchors(slice_batches(batches, "words")):
        anchor_sizes = np.diff(
            run_starts(numbers(batch, "anchor")), append=batch.num_rows
        )
        batch = batch.filter(np.repeat(anchor_sizes > 1, anchor_sizes))
        reference = ReferenceIndex(
            Words.of(batch["words"]), numbers(batch, "owner"), width
        )
        for block_indices, starts, lengths in reference.long_factors():
            keys = {name: batch[name].take(block_indices) for name in _BLOCK_KEY}
            yield pa.record_batch({**keys, "start": starts, "length": lengths})


def _align_batches_to_anchors(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Re-slice batches sorted by anchor so that no anchor spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_anchor_start = run_starts(numbers(batch, "anchor"))[-1]
        yield batch.slice(0, last_anchor_start)
        pending = [batch.slice(last_anchor_start)]
    yield from pending


def _remove_spans(texts: pa.Array, factors: pa.Array) -> pa.Array:
    """Merge each text's factors into spans and remove them. Return `remaining` text and `spans`."""
    batch = pa.record_batch({"text": texts, "factors": factors})
    return pa.concat_arrays(
        [
            _remove_spans_from_batch(sub_batch)
            for sub_batch in slice_batches([batch], "text")
        ]
    )


def _remove_spans_from_batch(batch: pa.RecordBatch) -> pa.StructArray:
    words = Words.of(batch["text"])
    factors, counts = unpack_lists(batch["factors"])
    doc_indices = counts_to_group_ids(counts)
    starts = words.offsets[doc_indices] + factors.field("start").to_numpy()
    order = np.argsort(starts)
    ends = np.maximum.accumulate((starts + factors.field("length").to_numpy())[order])
    starts = starts[order]

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[doc_indices], ends - starts], ["start", "length"]
    )
    span_offsets = np.searchsorted(doc_indices, np.arange(batch.num_rows + 1))

    byte_starts = words.starts[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.text_offsets[doc_indices + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    offsets = (
        words.text_offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    remaining = pack_bytes(words.data[keep_mask], offsets).view(pa.string())
    return pa.StructArray.from_arrays(
        [remaining, pa.ListArray.from_arrays(span_offsets, spans)],
        ["remaining", "spans"],
    )
