"""Split skewed groups into ranges so that ordered window operations run across many tasks.

A window sends each group to one task, and an unpartitioned window sends the whole table there.
`Segments` splits every *hot* group, one with more than a shuffle partition's share of the rows,
into contiguous ranges of its order column. Other groups are not split and add no overhead.

The cut points are sampled, but they only affect load balancing: downstream operators merge the
per-segment results exactly, regardless of the boundaries. The cut points are literals in the plan,
so segment assignment is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from fillgate.functions.literals import literal_from_json, to_json_text
from fillgate.functions.values import column

SEGMENT = "_segment"

MIN_ROWS_SETTING = "spark.fillgate.minSegmentRows"
DEFAULT_MIN_ROWS = 256

# Approximate upper bound on the number of cut points, regardless of table size. This limits the
# per-segment data that is collected or broadcast.
MAX_SEGMENTS = 65_536

# Spread work across the cores first, and use more shuffle partitions only as the row count grows.
MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 100_000

# A task holds its segment in memory, so beyond this size add segments instead of growing them.
MAX_SEGMENT_ROWS = 1_000_000

# Grouped segments are hash partitioned; several per partition reduces skew from collisions.
HASHED_SEGMENTS_PER_PARTITION = 4

# More samples per segment give more even segments, but the total sample must stay small.
MIN_SAMPLES_PER_SEGMENT = 32
MAX_SAMPLES_PER_SEGMENT = 256
MAX_SAMPLE_ROWS = MAX_SEGMENTS * MIN_SAMPLES_PER_SEGMENT
MAX_SAMPLE_FRACTION = 1 / 8


@dataclass(frozen=True)
class Segments:
    """Range boundaries on `order` for each `by` group. Null keys are treated as regular groups."""

    by: tuple[str, ...]
    order: str
    cuts: tuple[str, ...] = ()
    hot_groups: tuple[int, ...] = ()

    @classmethod
    def plan(
        cls, df: DataFrame, by: Sequence[str], order: str, row_count: int | None = None
    ) -> Segments:
        """Choose cut points from a bounded sample of the key and order columns.

        `df` is counted to size the sample, unless `row_count` provides an upper bound.
        """
        row_count = df.count() if row_count is None else row_count
        segments_per_partition = HASHED_SEGMENTS_PER_PARTITION if by else 1
        segment_rows = _rows_per_segment(
            df.sparkSession, row_count, segments_per_partition
        )
        if row_count <= segment_rows:
            return cls(tuple(by), order)

        stride = _samples_per_segment(row_count, segment_rows)
        points = df.select(
            _group_hash(by).alias("group"), column(order).alias("position")
        )
        group_window = Window.partitionBy("group")
        ranked = points.sample(stride / segment_rows, seed=0).withColumns(
            {
                "rank": F.row_number().over(group_window.orderBy("position")),
                "size": F.count("*").over(group_window),
            }
        )
        is_hot = F.col("size") > stride * segments_per_partition
        # Skip cut points near the end of a group to avoid a tiny trailing segment.
        is_cut = (F.col("rank") % stride == 0) & (
            F.col("rank") + stride // 2 < F.col("size")
        )
        cuts = sorted(
            ranked.filter(is_hot & is_cut)
            .select(
                "group",
                "rank",
                to_json_text(F.struct("group", "position")).alias("point"),
            )
            .collect()
        )
        hot_groups = sorted({cut.group for cut in cuts})
        return cls(
            tuple(by), order, tuple(cut.point for cut in cuts), tuple(hot_groups)
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a segment in a labelled DataFrame."""
        return [*self.by, SEGMENT]

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows in a hot (split) group."""
        return _group_hash(self.by).isin(*self.hot_groups)

    def label(self, df: DataFrame) -> DataFrame:
        """Add `SEGMENT`, an ID that is non-decreasing in the order column within each group.

        A binary search counts the cut points up to each row. Each step is a separate projection,
        which keeps the search in codegen; a higher-order function would be interpreted.
        """
        if not self.cuts:
            return df.withColumn(SEGMENT, F.lit(0))
        cut_type = StructType().add("group", LongType())
        cut_type.add("position", df.schema[self.order].dataType)
        temp_columns = {
            "_tree": literal_from_json(
                self._search_tree(), ArrayType(ArrayType(cut_type))
            ),
            "_group": _group_hash(self.by),
            "_position": column(self.order),
        }
        rows = df.withColumns({SEGMENT: F.lit(0), **temp_columns})
        for level in range(len(self.cuts).bit_length()):
            group, position = (f"_tree[{level}].{field}" for field in cut_type.names)
            is_past_cut = (
                f"get({group}, {SEGMENT}) < _group OR "
                f"get({group}, {SEGMENT}) = _group AND get({position}, {SEGMENT}) <= _position"
            )
            rows = rows.withColumn(
                SEGMENT, F.expr(f"({SEGMENT} << 1) | if({is_past_cut}, 1, 0)")
            )
        # When planning a join or filter, Spark inlines a column's projections into one expression,
        # which would grow fourfold with each step. The generator acts as an optimizer barrier.
        return rows.drop(*temp_columns).withColumn(SEGMENT, F.explode(F.array(SEGMENT)))

    def distribute(self, labelled_df: DataFrame) -> DataFrame:
        """Repartition labelled rows, if needed, for the `within` window.

        An ungrouped table gets one partition per segment, in order. This balances better than hash
        partitioning, and sorting within partitions then yields a global ordering.
        """
        return (
            labelled_df
            if self.by
            else labelled_df.repartitionById(len(self.cuts) + 1, SEGMENT)
        )

    def label_hot(self, df: DataFrame) -> DataFrame:
        """Filter to the hot groups and add their segment IDs."""
        return self.label(df.filter(self.is_hot()))

    def within(self, descending: bool = False) -> WindowSpec:
        """Return the window over the rows of one segment.

        Without cut points, partition by the group keys only, so a later groupBy reuses the shuffle.
        """
        keys = self.by if self.by and not self.cuts else self.keys
        return ordered_window(keys, self.order, descending)

    def across(self, descending: bool = False) -> WindowSpec:
        """Return the window over one group's segments, for a table with one row per segment."""
        return ordered_window(self.by, SEGMENT, descending)

    def _search_tree(self) -> str:
        """Serialize the cut points to JSON as the levels of a binary search tree, root first."""
        steps = [2**depth for depth in reversed(range(len(self.cuts).bit_length()))]
        levels = (",".join(self.cuts[step - 1 :: 2 * step]) for step in steps)
        return "[" + ",".join(f"[{level}]" for level in levels) + "]"


def ordered_window(
    by: Sequence[str], order: str, descending: bool = False
) -> WindowSpec:
    """Build an unsegmented window. Use it directly only when group sizes have a known bound."""
    sort_col = column(order)
    return Window.partitionBy(*map(column, by)).orderBy(
        sort_col.desc() if descending else sort_col
    )


def _group_hash(by: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *map(column, by))


def _rows_per_segment(spark: SparkSession, row_count: int, per_partition: int) -> int:
    parallelism = max(
        spark.sparkContext.defaultParallelism, row_count // ROWS_PER_PARTITION
    )
    partitions = min(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    min_segments = math.ceil(row_count / MAX_SEGMENT_ROWS)
    segment_count = min(
        max(max(partitions, MIN_PARTITIONS) * per_partition, min_segments), MAX_SEGMENTS
    )
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    return max(min_rows, math.ceil(row_count / segment_count))


def _samples_per_segment(row_count: int, segment_rows: int) -> int:
    sample_budget = int(
        segment_rows * min(MAX_SAMPLE_ROWS / row_count, MAX_SAMPLE_FRACTION)
    )
    return min(
        max(sample_budget, MIN_SAMPLES_PER_SEGMENT),
        MAX_SAMPLES_PER_SEGMENT,
        segment_rows,
    )
