"""A Parquet table with atomic upserts.

Each commit is written to a new numbered directory and becomes visible only once its commit marker
is written. A job that fails mid-write leaves the table unchanged, and the next commit skips the
orphaned directory. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fillgate.functions.values import all_present, column, is_true
from fillgate.operators.joins import equi_join, latest_per_key, union_by_name
from fillgate.session import run_concurrently
from fillgate.sources.files import HadoopFiles

MIN_BUCKETS = 16

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot.parquet"
_CHANGES = "changes.parquet"
_LOG = "log.parquet"
_BUCKET_COLUMN = "bucket_number"


@dataclass
class _CommitState:
    """Commit metadata, including the versions that hold each bucket's snapshot and deltas."""

    snapshots: list[int | None]
    pending: list[list[int]]
    number: int = 0
    schema: dict[str, Any] | None = None
    logs: list[int] = field(default_factory=list)
    log_fields: dict[str, Any] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)


class KeyedTable:
    """A table with one row per key, hash-bucketed by `bucket_by`. Key comparison is null-safe.

    An upsert writes only the changed rows as a delta, which is merged with the bucket's snapshot on
    read. Only buckets that reach `max_pending` deltas are compacted into a new snapshot. The key
    must determine `bucket_by`. The number of `buckets` is fixed when the table is created and
    defaults to the number of shuffle partitions, with a minimum of `MIN_BUCKETS`.

    Any commit can also append `logged` rows to a log and store a small metadata dict, `note`. Both
    are committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        *,
        bucket_by: Sequence[str] | None = None,
        buckets: int | None = None,
        max_pending: int = 8,
    ) -> None:
        self.folder, self.key = folder, list(key)
        self._spark = spark
        self._files = HadoopFiles(spark)
        self._max_pending = max_pending
        self._bucket_by = list(bucket_by or key)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._new_buckets = buckets or max(num_partitions, MIN_BUCKETS)
        self._newest = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._state().number > 0

    def note(self) -> dict[str, Any]:
        """Return the most recently committed `note`, or an empty dict if there is none."""
        return self._state().note

    def bucket(self) -> Column:
        """Return an expression for a row's bucket number."""
        string_cols = (column(name).cast("string") for name in self._bucket_by)
        return F.pmod(F.xxhash64(*string_cols), F.lit(len(self._state().snapshots)))

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the distinct bucket numbers of the rows in `df`."""
        return df.agg(F.collect_set(self.bucket())).first()[0]

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of `buckets` (default: all), isolated from later commits."""
        state = self._state()
        buckets = range(len(state.snapshots)) if buckets is None else buckets
        snapshot_paths, delta_paths = self._bases_and_layers(state, buckets)
        snapshot = self._scan(StructType.fromJson(state.schema), snapshot_paths)
        if not delta_paths:
            return snapshot
        schema = StructType.fromJson(state.schema).add("_deleted", "boolean")
        changes = self._scan(schema.add("_change", "integer"), delta_paths)
        unchanged = equi_join(
            snapshot, changes, self.key, "left_anti", nulls_match=True
        )
        if any(len(state.pending[bucket]) > 1 for bucket in buckets):
            changes = latest_per_key(changes, self.key, ["_change"])
        return unchanged.unionByName(
            changes.filter(~F.col("_deleted")).drop("_deleted", "_change")
        )

    def read_versions(self, buckets: Collection[int]) -> DataFrame:
        """Read all rows in `buckets`, including superseded and deleted rows not yet compacted.

        This scan skips the merge, so callers must identify each key's current row by its values.
        """
        state = self._state()
        snapshot_paths, delta_paths = self._bases_and_layers(state, buckets)
        return self._scan(
            StructType.fromJson(state.schema), [*snapshot_paths, *delta_paths]
        )

    def read_upserted(self, version: int) -> DataFrame:
        """Read back the rows written by one upsert, to avoid recomputing them."""
        schema = StructType.fromJson(self._state().schema)
        column_names = list(schema.names)
        paths = filter(
            self._files.exists, (self._path(version, n) for n in (_SNAPSHOT, _CHANGES))
        )
        df = self._scan(schema.add("_deleted", "boolean"), list(paths))
        return df.filter(~is_true(F.col("_deleted"))).select(*map(column, column_names))

    def read_log(self) -> DataFrame:
        """Read all logged rows using the merged schema, with nulls for missing columns."""
        state = self._state()
        if not state.logs:
            raise FileNotFoundError(f"Nothing is logged in {self.folder}.")
        schema = StructType.fromJson({"fields": list(state.log_fields.values())})
        return self._scan(schema, [self._path(version, _LOG) for version in state.logs])

    def replace(
        self,
        df: DataFrame,
        *,
        logged: DataFrame | None = None,
        note: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `df`."""
        state = self._state()
        state.schema = df.schema.toNullable().jsonValue()
        self._commit_snapshot(state, df, range(len(state.snapshots)), logged, note)

    def upsert(
        self,
        df: DataFrame,
        deleted_keys: DataFrame | None = None,
        *,
        logged: DataFrame | None = None,
        note: Mapping | None = None,
    ) -> int:
        """Upsert `df` and delete `deleted_keys`. Keys must be unique across both inputs.

        Returns the commit version, for use with `read_upserted`.
        """
        state = self._state()
        if state.schema is None:
            self.replace(df, logged=logged, note=note)
            return self._newest
        changes = [df.withColumn("_deleted", F.lit(False))]
        if deleted_keys is not None:
            changes.append(
                deleted_keys.select(
                    *map(column, self.key), F.lit(True).alias("_deleted")
                )
            )
        table_cols = (
            column(f.name).cast(f.dataType) for f in StructType.fromJson(state.schema)
        )
        delta = union_by_name(changes).select(
            *table_cols, "_deleted", F.lit(state.number + 1).alias("_change")
        )
        for bucket in self._write(state, _CHANGES, delta, logged):
            state.pending[bucket].append(state.number)
        self._mark(state, note)
        version = state.number

        to_compact = [
            b
            for b, deltas in enumerate(state.pending)
            if len(deltas) >= self._max_pending
        ]
        if to_compact:
            self._commit_snapshot(state, self.read(to_compact), to_compact, None, None)
        return version

    def upsert_newer(
        self,
        df: DataFrame,
        precedence: Sequence[str],
        *,
        logged: DataFrame | None = None,
    ) -> list[int]:
        """Upsert the row with the highest `precedence` per key, if it outranks the stored row.

        A stored row with a null in `precedence` is always replaced. Calls are idempotent and
        order-independent. Returns the buckets of `df`, which are the only ones read.
        """
        updates = latest_per_key(df, self.key, precedence)
        buckets = self.buckets_of(df)
        if self.exists():
            rank = F.struct(*map(column, precedence))
            stored_rank = F.col("_stored_rank")
            existing = self.read(buckets).filter(all_present(precedence))
            existing_ranks = existing.select(
                *map(column, self.key), rank.alias("_stored_rank")
            )
            joined = equi_join(
                updates, existing_ranks, self.key, "left", nulls_match=True
            )
            updates = joined.filter(stored_rank.isNull() | (rank > stored_rank)).drop(
                stored_rank
            )
        self.upsert(updates, logged=logged)
        return buckets

    def _state(self) -> _CommitState:
        """Load the latest committed state, listing versions only if the cached one may be stale."""
        is_current = self._newest and not self._files.exists(
            self._change_folder(self._newest + 1)
        )
        versions = (
            [self._newest] if is_current else map(int, self._files.names(self.folder))
        )
        for version in sorted(versions, reverse=True):
            if marker := self._files.read_marker(self._path(version, _COMMIT_MARKER)):
                self._newest = version
                return _CommitState(**marker)
        return _CommitState(
            [None] * self._new_buckets, [[] for _ in range(self._new_buckets)]
        )

    def _bases_and_layers(
        self, state: _CommitState, buckets: Collection[int]
    ) -> tuple[list[str], list[str]]:
        """Return the snapshot paths and delta paths for `buckets`."""
        if state.schema is None:
            raise FileNotFoundError(f"No table is stored in {self.folder}.")
        snapshot_paths = [
            self._path(v, _SNAPSHOT, b) for b in buckets if (v := state.snapshots[b])
        ]
        return snapshot_paths, [
            self._path(v, _CHANGES, b) for b in buckets for v in state.pending[b]
        ]

    def _commit_snapshot(
        self,
        state: _CommitState,
        df: DataFrame,
        buckets: Collection[int],
        logged: DataFrame | None,
        note: Mapping | None,
    ) -> None:
        written_buckets = self._write(state, _SNAPSHOT, df, logged)
        for bucket in buckets:
            state.snapshots[bucket] = (
                state.number if bucket in written_buckets else None
            )
            state.pending[bucket] = []
        self._mark(state, note)

    def _write(
        self, state: _CommitState, name: str, df: DataFrame, logged: DataFrame | None
    ) -> set[int]:
        """Write the next version's data files and return the buckets that received rows."""
        state.number += 1
        while self._files.exists(self._change_folder(state.number)):
            state.number += 1
        bucketed = df.withColumn(_BUCKET_COLUMN, self.bucket())
        if len(state.snapshots) > 1:
            bucketed = _repartition_by_bucket(bucketed)
        path = self._path(state.number, name)
        writes = [
            partial(
                bucketed.write.parquet,
                path,
                partitionBy=_BUCKET_COLUMN,
                compression="zstd",
            )
        ]
        if logged is not None:
            writes.append(partial(logged.write.parquet, self._path(state.number, _LOG)))
            state.logs.append(state.number)
            state.log_fields |= {f.name: f.jsonValue() for f in logged.schema}
        run_concurrently(self._spark, writes)
        return {int(folder.partition("=")[2]) for folder in self._files.names(path)}

    def _mark(self, state: _CommitState, note: Mapping | None) -> None:
        state.note = state.note if note is None else dict(note)
        self._files.write_marker(
            self._path(state.number, _COMMIT_MARKER), asdict(state)
        )
        self._newest = state.number

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*paths)

    def _change_folder(self, version: int) -> str:
        return f"{self.folder}/{version:08d}"

    def _path(self, version: int, name: str, bucket: int | None = None) -> str:
        path = f"{self._change_folder(version)}/{name}"
        return path if bucket is None else f"{path}/{_BUCKET_COLUMN}={bucket}"


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket to avoid writing one small file per task per bucket.

    The rebalance hint also splits large buckets, but Spark ignores it without adaptive query
    execution (AQE), which is disabled in the micro-batches of a stateful stream.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true":
        return df.hint("rebalance", _BUCKET_COLUMN)
    return df.repartition(_BUCKET_COLUMN)
