"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Sampling rates are chosen to meet each source's target size while minimising relative entropy to one
copy per document. They have the form `exp(tilt * size)`, capped at `max_copies`, with one tilt per
source: a downsampled source drops its long documents first, and an upsampled one repeats them
first. The tilts minimise the convex dual using Newton's method, with the gradient and Hessian
computed as Spark aggregations. Rates are then rounded to integer copy counts. All per-source state
stays in DataFrames, so this scales to high-cardinality sources such as the hosts of a web crawl.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.llm.frames import AliasedTable, columns_by_name
from fillgate.llm.words import word_count
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import with_row_number
from fillgate.session import register_pickle_by_value
from fillgate.workspace import ensure_checkpointed, materialize

register_pickle_by_value(__name__)

# A source-to-weight mapping, or a function adding `weight` to a DataFrame with a row per `source`.
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

# A source has converged once its expected size is within this relative tolerance of its target.
TOLERANCE = 1e-6

# Rounding aggregates each source into at most this many cells per power-of-two size class.
PRIORITY_LEVELS = 4096
SIZE_CLASSES = 40
ROUNDING_CANDIDATES = 64


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights to sources round-robin, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed = sources.withColumn(
            "turn", F.struct(F.isnull("source").alias("last"), "source")
        )
        weight = F.lit(list(map(float, weights)))[(F.col("turn") - 1) % len(weights)]
        return (
            with_row_number(keyed, [], "turn", "turn")
            .withColumn("weight", weight)
            .drop("turn")
        )

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_copies: int = 3,
    measure: Callable[[Column], Column] = word_count,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, the sampling `rate` and integer `copies`.

    `budget_share` of the corpus size is allocated to sources by weight, subject to `max_copies`.
    The result depends on ids, sizes and the seed, but not on row order or partitioning.

    All rows are returned. Null is treated as a regular source, and sources missing from a weight
    mapping get weight 0. A null or empty text has size 0 and no copies. Rows with the same source,
    id and size, including null ids, are all counted and get the same number of copies. Other
    columns pass through unless their name collides with an output column.
    """
    if max_copies < 1 or budget_share < 0:
        raise ValueError(
            "max_copies must be at least 1, and budget_share not negative."
        )
    table = AliasedTable(docs, id_col, text_col, source_col)
    size = F.coalesce(measure(table[text_col]).cast("long"), F.lit(0))
    df = table.rows.withColumns(
        {"source": table[source_col].cast("string"), "size": size}
    )
    row_hash = F.pmod(F.xxhash64(F.lit(seed), table[id_col], "size"), F.lit(2**32))
    df = df.withColumn("draw", (row_hash + 0.5) / 2**32)

    sizes = materialize(df.select("source", "size", "draw"), "sizes")
    size_histogram = materialize(
        sizes.groupBy("source", "size").count(), "size-profile"
    )
    sources = with_targets(
        _with_source_weights(size_histogram, weights), budget_share, max_copies
    )
    solution = _solve_dual(size_histogram, sources, max_copies)
    cutoffs = _rounding_cutoffs(
        _join_on_source(sizes, solution).withColumn("rate", _sampling_rate(max_copies))
    )
    df = _join_on_source(df, _join_on_source(solution, cutoffs)).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    should_round_up = (_fractional_rate() > 0) & (
        _rounding_priority() < F.get("cutoffs", _size_class())
    )
    copies = F.floor("rate") + F.when(should_round_up, 1).otherwise(0)
    return table.restore(
        df,
        {**columns_by_name("size", "source_size", "target", "rate"), "copies": copies},
    )


def explode_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Repeat each row `copies_col` times, adding a zero-based `copy` index."""
    copy_indices = F.when(
        F.col(copies_col) > 0, F.sequence(F.lit(0), F.col(copies_col) - 1)
    )
    return df.withColumn("copy", F.explode(copy_indices))


def with_targets(sources: DataFrame, budget_share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` size, computed from its `weight` and `source_size`.

    Targets are capped at `max_copies` times the source size; the excess goes to uncapped sources.
    """
    weight = F.col("weight")
    cap = max_copies * F.col("source_size")
    size_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        min_weight, num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            F.min(weight),
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            _exact_sum(F.when(~is_capped, weight)),
        ).first()
        if min_weight and min_weight < 0:
            raise ValueError("Weights must not be negative.")
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = max(
            size_per_weight, (budget_share * total_size - capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result is order-independent and bit-identical across reruns."""
    return F.sum(value.cast("decimal(38,12)")).cast("double")


def _join_on_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    return join_lookup(df, lookup, ["source"], nulls_match=True)


def _with_source_weights(size_histogram: DataFrame, weights: Weights) -> DataFrame:
    size = F.col("size")
    total_size = F.col("size") * F.col("count")
    sources = ensure_checkpointed(
        size_histogram.groupBy("source").agg(
            F.sum(total_size).alias("source_size"),
            _exact_sum(total_size.cast("double") * size).alias("squares"),
            F.coalesce(F.min(F.nullifzero(size)), F.lit(1)).alias("least"),
        )
    )
    if callable(weights):
        weighted = weights(sources)
    else:
        schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
        weight_table = pa.table([list(weights), list(weights.values())], schema=schema)
        weighted = _join_on_source(
            sources, size_histogram.sparkSession.createDataFrame(weight_table)
        )
    return ensure_checkpointed(weighted.fillna({"weight": 0.0}))


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _solve_dual(
    size_histogram: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the `tilt` at which each source's expected size equals its target.

    Sources are disjoint, so the Hessian is diagonal. The copy cap makes it discontinuous, so a
    Newton step that would leave the bracket from `low` to `high` falls back to bisection.
    """
    target, tilt, low, high = map(F.col, ("target", "tilt", "low", "high"))
    log_ratio = F.log(F.try_divide(target, "source_size"))
    max_tilt = math.log(max_copies + 1) / F.col("least")
    initial_tilt = (
        F.when(target == 0, -math.inf)
        .when(target == max_copies * F.col("source_size"), max_tilt)
        .otherwise(log_ratio * F.try_divide("source_size", "squares"))
    )
    bracket = {"low": F.least(log_ratio, F.lit(0.0)) / F.col("least"), "high": max_tilt}
    state = sources.withColumns({"tilt": initial_tilt, **bracket})

    sampled_size = _sampling_rate(max_copies) * F.col("size") * F.col("count")
    derivative = F.when(
        _sampling_rate(max_copies) < max_copies, sampled_size * F.col("size")
    )
    expected_size = F.col("taken")
    state_updates = {
        "low": F.when(expected_size < target, tilt).otherwise(low),
        "high": F.when(expected_size > target, tilt).otherwise(high),
        "solved": F.abs(expected_size - target)
        <= TOLERANCE * F.greatest(target, F.lit(1.0)),
    }
    # Take the Newton step on the log of the constraint, which is much closer to linear.
    newton_tilt = tilt + F.log(F.try_divide(target, expected_size)) * F.try_divide(
        expected_size, "hessian"
    )
    next_tilt = F.when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    ).otherwise((low + high) / 2)
    while True:
        state = ensure_checkpointed(
            _join_on_source(size_histogram, state)
            .groupBy("source", "source_size", target, tilt, low, high)
            .agg(
                _exact_sum(sampled_size).alias("taken"),
                _exact_sum(derivative).alias("hessian"),
            )
            .withColumns(state_updates)
            .withColumn("tilt", F.when(F.col("solved"), tilt).otherwise(next_tilt))
        )
        if state.where(~F.col("solved")).isEmpty():
            return state


def _fractional_rate() -> Column:
    return F.col("rate") - F.floor("rate")


def _size_class() -> Column:
    return F.least(F.length(F.bin("size")), F.lit(SIZE_CLASSES)) - 1


def _rounding_priority() -> Column:
    """Return a row's round-up priority, in the lower half with probability `_fractional_rate`."""
    down_weight = F.col("draw") * (1 - _fractional_rate())
    up_weight = (1 - F.col("draw")) * _fractional_rate()
    return F.floor(PRIORITY_LEVELS * down_weight / (down_weight + up_weight))


def _rounding_cutoffs(rates: DataFrame) -> DataFrame:
    """Compute the priority below which rates are rounded up, per source and size class."""
    cells = (
        rates.where(_fractional_rate() > 0)
        .groupBy(
            "source",
            _size_class().alias("size_class"),
            _rounding_priority().alias("priority"),
        )
        .agg(
            F.sum("size").alias("words"),
            _exact_sum(_fractional_rate() * F.col("size")).alias("due"),
        )
    )
    return cells.groupBy("source").applyInPandas(
        _choose_cutoffs, "source string, cutoffs array<int>"
    )


def _choose_cutoffs(cells: pd.DataFrame) -> pd.DataFrame:
    """Choose a cutoff per size class by beam search, carrying rounding error to smaller classes."""
    beam = [(0.0, ())]
    sorted_cells = cells.sort_values(
        ["size_class", "priority"], ascending=[False, True]
    )
    for size_class, group in sorted_cells.groupby("size_class", sort=False):
        cumulative_size = np.concatenate([[0], group["words"].cumsum()])
        cutoffs = [0, *(group["priority"] + 1)]
        target = group["due"].sum()
        candidates = []
        for residual, chosen in beam:
            upper_index = int(
                np.clip(
                    np.searchsorted(cumulative_size, residual + target), 1, len(group)
                )
            )
            for index in (upper_index - 1, upper_index):
                candidates.append(
                    (
                        residual + target - cumulative_size[index],
                        (*chosen, (size_class, cutoffs[index])),
                    )
                )
        beam = sorted(candidates, key=lambda candidate: abs(candidate[0]))[
            :ROUNDING_CANDIDATES
        ]
    best_cutoffs = dict(beam[0][1])
    class_cutoffs = [
        best_cutoffs.get(size_class, 0) for size_class in range(SIZE_CLASSES)
    ]
    return pd.DataFrame(
        {"source": cells["source"].iloc[:1], "cutoffs": [class_cutoffs]}
    )
