"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the context window, into full-window chunks and one
remainder. Chunks are hash-partitioned into groups of a few thousand, which mixes the sources and
gives every group the corpus's length distribution. Spark sorts each group by descending length,
then a segment tree finds the best-fitting open sequence for each chunk in a single pass.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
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
    concat_ranges,
    slice_batches,
    unpack_bytes,
)
from fillgate.llm.frames import AliasedTable
from fillgate.llm.tokens import BroadcastTokenizer
from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, copy long, ids binary"
)
_PACKED_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long,"
    " sequence_id long, offset long, ids binary"
)


class BestFitPacker:
    """Best-fit bin packer that adds chunks to fixed-capacity windows one at a time.

    The segment tree has one leaf per possible amount of free space. A leaf stores that amount if
    any window has exactly that much free, otherwise 0. Internal nodes store their subtree's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self.opened = 0
        self._capacity = capacity
        self._leaves = 1 << (capacity - 1).bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the best-fitting window, or a new one. Return the window id and offset."""
        if self._tree[1] < length:
            window_id = self.opened
            free_space = self._capacity
            self.opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            free_space = node - self._leaves
            window_id = self._windows[free_space].pop()
            self._update(free_space)
        if free_space > length:
            self._windows[free_space - length].append(window_id)
            self._update(free_space - length)
        return window_id, self._capacity - free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._windows[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 4096,
    pieces_per_group: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `end_id` and pack them into sequences. Return one row per chunk.

    A chunk covers `length` tokens from position `start` of document `doc_id`, which has
    `doc_tokens` in total. It is placed at `offset` in `sequence_id`, with no gaps between chunks.
    `ids` holds its token ids as little-endian 32-bit integers. Sequence ids are unique but not
    consecutive.

    Null or empty text produces only `end_id`, and a null id stays null. Duplicate rows are each
    packed as a separate document and hashed to groups independently. Chunks of equal length are
    ordered by id and start. Invalid UTF-8 is replaced with U+FFFD. Other columns are ignored.
    """
    if window < 1 or pieces_per_group < 1:
        raise ValueError("window and pieces_per_group must be positive.")
    spark = docs.sparkSession
    table = AliasedTable(docs, id_col, text_col)
    texts = table.rows.select(
        table[id_col].cast("long").alias("doc_id"),
        F.coalesce(F.make_valid_utf8(table[text_col]), F.lit("")).alias("text"),
    )
    # Every token is at least one byte, so this bounds the chunk count without tokenizing.
    max_chunks = (
        texts.agg(F.sum(F.floor(F.octet_length("text") / window) + 1)).first()[0] or 1
    )
    num_groups = math.ceil(max_chunks / pieces_per_group)
    num_partitions = min(
        num_groups, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    tokenizer = BroadcastTokenizer(spark, tokenizer_path)
    id_type = np.min_scalar_type(max(tokenizer.highest_id, end_id))
    chunk_fn = partial(
        _tokenize_and_chunk,
        tokenizer=tokenizer,
        end_id=end_id,
        window=window,
        id_type=id_type,
    )
    group_id = F.pmod(F.xxhash64("doc_id", "start", "copy", "ids"), F.lit(num_groups))
    return (
        texts.withColumn("row", F.xxhash64("doc_id", "text"))
        .mapInArrow(chunk_fn, _CHUNK_SCHEMA)
        .withColumn("group", group_id)
        .repartitionById(num_partitions, (F.col("group") % num_partitions).cast("int"))
        .sortWithinPartitions(
            "group", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
        .mapInArrow(
            partial(_pack_chunks, window=window, groups=num_groups, id_type=id_type),
            _PACKED_SCHEMA,
        )
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, window: int = 4096
) -> DataFrame:
    """Concatenate chunks into one row per sequence, with its `length`, chunk `offsets` and `ids`.

    Token ids are padded to `window` unless the sequence length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_bytes = 4 * F.when(F.bit_count("length") == 1, F.col("length")).otherwise(
        window
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return sequences.withColumn("ids", F.rpad("ids", padded_bytes.cast("int"), padding))


def _tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    tokenizer: BroadcastTokenizer,
    end_id: int,
    window: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk texts. Duplicate rows get distinct `copy` numbers in any input order."""
    occurrences: Counter[int] = Counter()
    for batch in slice_batches(batches, "text"):
        token_ids, offsets = tokenizer.encode(batch["text"])
        token_ids = np.insert(
            token_ids.astype(id_type, copy=False), offsets[1:], end_id
        )
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // window)
        doc_indices = counts_to_group_ids(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * window
        lengths = np.minimum(token_counts[doc_indices] - starts, window)
        copy_numbers = np.empty(batch.num_rows, np.int64)
        for i, row_hash in enumerate(numbers(batch, "row").tolist()):
            occurrences[row_hash] += 1
            copy_numbers[i] = occurrences[row_hash]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "copy": copy_numbers[doc_indices],
                "ids": pack_bytes(token_ids, counts_to_offsets(lengths)),
            }
        )


def _pack_chunks(
    batches: Iterable[pa.RecordBatch], window: int, groups: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    current_group_id, packer = None, None
    for batch in slice_batches(batches, "ids"):
        group_ids = numbers(batch, "group")
        placements = []
        for group_id, length in zip(
            group_ids.tolist(), numbers(batch, "length").tolist()
        ):
            if group_id != current_group_id:
                current_group_id = group_id
                packer = BestFitPacker(window)
            placements.append(packer.place(length))
        window_ids, offsets = np.array(placements, np.int64).T
        data, byte_offsets = unpack_bytes(batch["ids"])
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("doc_id", "start", "length", "doc_tokens")
                },
                "sequence_id": window_ids * groups + group_ids,
                "offset": offsets,
                "ids": pack_bytes(
                    data.view(id_type).astype("<u4"), byte_offsets // id_type.itemsize
                ),
            }
        )
