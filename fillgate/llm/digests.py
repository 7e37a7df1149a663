"""Compute SHA-256 digests of texts split into ordered parts.

Partial digests cannot be merged, so one task must process all parts of a text in order. Spark's
built-in `sha2` needs them concatenated into one string, which only works for bounded-length texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.session import register_pickle_by_value

register_pickle_by_value(__name__)


def compute_digests_in_memory(
    parts_df: DataFrame,
    key: str,
    order: str,
    texts: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Group by `key`, computing `aggs` and a hex digest of each concatenated `texts` column.

    Uses only built-in functions and holds each key's full texts in memory. Texts must be non-null
    and `order` must be unique within a key. Null keys form their own group.
    """
    sorted_parts = F.sort_array(F.collect_list(F.struct(order, *texts)))
    digests = (
        F.sha2(F.concat_ws("", sorted_parts[name]), 256).alias(name) for name in texts
    )
    return parts_df.groupBy(key).agg(*aggs, *digests)


def compute_digests_streaming(
    parts_df: DataFrame,
    key: str,
    order: str,
    texts: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """Hash texts of any length batch by batch, matching `compute_digests_in_memory` output."""
    sorted_df = parts_df.repartition(key).sortWithinPartitions(key, order)
    digests_df = sorted_df.mapInArrow(
        partial(_running_digests, key=key, texts=texts), parts_df.schema
    )
    return digests_df.groupBy(key).agg(
        *aggs, *(F.max_by(name, order).alias(name) for name in texts)
    )


def _running_digests(
    batches: Iterable[pa.RecordBatch], key: str, texts: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace each part's texts with the running digests for its key, including that part."""
    current_key, hashers = None, {}
    for batch in batches:
        digests = {name: [] for name in texts}
        for row_idx, row_key in enumerate(batch[key].to_pylist()):
            if not hashers or row_key != current_key:
                current_key = row_key
                hashers = {name: sha256() for name in texts}
            for name, hasher in hashers.items():
                hasher.update(batch[name][row_idx].as_buffer())
                digests[name].append(hasher.hexdigest())
        columns = [digests.get(name, batch[name]) for name in batch.column_names]
        yield pa.record_batch(columns, batch.schema)
