"""Audits of the raw price feed: causes of validation failures and effects of forward filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.dates import calendar_day
from fillgate.functions.values import (
    all_present,
    any_missing,
    any_negative,
    any_of,
    finite,
    missing_as_null,
)
from fillgate.operators.fill import forward_fill
from fillgate.operators.joins import join_lookup, union_by_name
from fillgate.operators.ordered import (
    RunningAggregate,
    running_sum,
    running_max,
    running_last,
    with_running_aggregates,
)
from fillgate.operators.quantiles import quantile_summary
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, BAR_VALUES, DATE, PRICES, SERIES
from fillgate.workspace import ensure_checkpointed

DELIVERY = "loaded_at"
PERCENTS = (1, 50, 99)

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def repeated_keys(prices: DataFrame) -> DataFrame:
    """Find duplicate keys after forward filling, counting filled copies and distinct versions."""
    null_key_flags = {f"raw_{name}": F.col(name).isNull() for name in BAR_KEY}
    filled_df = forward_fill(
        missing_as_null(prices).withColumns(null_key_flags), ROW_SEQ, BAR_KEY
    )
    was_filled = any_of(
        F.col(f"raw_{name}") & F.col(name).isNotNull() for name in BAR_KEY
    )
    versions = filled_df.groupBy(*BAR_KEY, *BAR_VALUES).agg(
        F.count("*").alias("copies"),
        F.count_if(was_filled).alias("filled_copies"),
        F.min(ROW_SEQ).alias("first_row_seq"),
        F.max(ROW_SEQ).alias("last_row_seq"),
    )
    key_counts = versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("copies"),
        F.sum("filled_copies").alias("filled_copies"),
        F.count("*").alias("versions"),
        F.min("first_row_seq").alias("first_row_seq"),
        F.max("last_row_seq").alias("last_row_seq"),
    )
    return key_counts.filter(F.col("copies") > 1)


def delivery_trend(prices: DataFrame) -> DataFrame:
    """Count incomplete, negative-price, duplicate and out-of-order rows per delivery."""
    base_counts = prices.groupBy(DELIVERY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(SERIES).alias("series_count"),
        F.count_if(any_missing(prices)).alias("missing_rows"),
        F.count_if(any_negative(PRICES)).alias("negative_rows"),
        F.count_if(all_present(BAR_KEY)).alias("repeated_rows"),
    )
    # Subtract each key's first occurrence from the keyed rows to count duplicates without a join.
    first_occurrences = (
        prices.filter(all_present(BAR_KEY))
        .groupBy(*BAR_KEY)
        .agg(F.min_by(DELIVERY, ROW_SEQ).alias(DELIVERY))
        .select(DELIVERY, F.lit(-1).alias("repeated_rows"))
    )
    out_of_order_df = _out_of_order(prices).select(
        DELIVERY, F.lit(1).alias("out_of_order_rows")
    )
    partial_counts = union_by_name([base_counts, first_occurrences, out_of_order_df])
    return partial_counts.groupBy(DELIVERY).agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in partial_counts.columns[1:]
        )
    )


def leaked_fills(prices: DataFrame) -> DataFrame:
    """Find prices that a global forward fill would copy from another series.

    `own_value` is the value a per-series forward fill would have used instead.
    """
    bars = missing_as_null(prices.select(ROW_SEQ, SERIES, *PRICES))
    leaks = ensure_checkpointed(_cross_series_fills(bars))

    # Limit the second sort to the affected series, unioned with their leak records.
    affected_bars = join_lookup(
        bars, leaks.select(SERIES).distinct(), [SERIES], "left_semi"
    )
    combined_df = union_by_name([affected_bars, leaks])
    filled_df = with_running_aggregates(
        combined_df,
        Segments.plan(combined_df, [SERIES], ROW_SEQ),
        {p: running_last(p) for p in PRICES},
    )
    own_value = F.coalesce(
        *(F.when(F.col("column_name") == p, F.col(p)) for p in PRICES)
    )
    return filled_df.filter(F.col("column_name").isNotNull()).select(
        *leaks.columns, own_value.alias("own_value")
    )


def missing_close_runs(prices: DataFrame) -> DataFrame:
    """Find runs of consecutive missing closes per series, with the closes before and after each."""
    closes = missing_as_null(
        prices.filter(all_present([SERIES])).select(ROW_SEQ, SERIES, "close")
    )
    is_gap = F.col("close").isNull()
    preceding_aggs = {
        "anchor": running_last(F.when(~is_gap, F.col(ROW_SEQ))),
        "close_before": running_last("close"),
        "follows_gap": running_last(is_gap),
    }
    segments = Segments.plan(closes, [SERIES], ROW_SEQ)
    df = with_running_aggregates(
        closes, segments, preceding_aggs, include_current=False
    )
    # A run and the close that ends it share an anchor: the last preceding row with a close.
    runs = df.filter(is_gap | F.col("follows_gap")).groupBy(SERIES, "anchor")
    gap_seq = F.when(is_gap, F.col(ROW_SEQ))
    return runs.agg(
        F.min(gap_seq).alias("first_row_seq"),
        F.max(gap_seq).alias("last_row_seq"),
        F.count(gap_seq).alias("run_length"),
        F.max("close_before").alias("close_before"),
        F.max("close").alias("close_after"),
    ).drop("anchor")


def value_quantiles(
    prices: DataFrame,
    group_cols: Sequence[str] = (),
    percentiles: Sequence[int] = PERCENTS,
    *,
    approximate: bool = False,
) -> DataFrame:
    """Compute percentiles of finite values, one row per group, numeric column and percentile."""
    finite_df = prices.select(
        *group_cols, *(finite(name).alias(name) for name in BAR_VALUES)
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = quantile_summary(
        finite_df, BAR_VALUES, probabilities, group_cols, approximate=approximate
    )
    unpivoted_df = summary.unpivot(
        list(group_cols), list(BAR_VALUES), "column_name", "summary"
    )
    return unpivoted_df.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    ).select(
        *group_cols,
        "column_name",
        "pct",
        "summary.value_count",
        F.get("summary.quantiles", F.col("place")).alias("quantile_value"),
    )


def cumulative_distinct_keys(prices: DataFrame) -> DataFrame:
    """Compute cumulative row counts and approximate distinct series and bar counts by delivery.

    HyperLogLog sketches are built once per delivery and merged in delivery order.
    """
    series_hash = F.when(F.col(SERIES).isNotNull(), F.xxhash64(SERIES))
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    bar_hash = F.xxhash64(*BAR_KEY, *map(F.isnull, BAR_KEY))
    deliveries = ensure_checkpointed(
        prices.groupBy(DELIVERY).agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(series_hash, HLL_LG_CONFIG_K).alias("series"),
            F.hll_sketch_agg(bar_hash, HLL_LG_CONFIG_K).alias("bars"),
        )
    )
    running_aggs = {
        "row_count": running_sum("row_count"),
        **{n: _running_hll_union(n) for n in ("series", "bars")},
    }
    return with_running_aggregates(
        deliveries, Segments.plan(deliveries, [], DELIVERY), running_aggs
    ).select(
        DELIVERY,
        "row_count",
        F.hll_sketch_estimate("series").alias("series_estimate"),
        F.hll_sketch_estimate("bars").alias("key_estimate"),
    )


def _running_hll_union(sketch_col: str) -> RunningAggregate:
    def merge(acc: Column, current: Column) -> Column:
        return F.coalesce(F.hll_union(acc, current, True), current)

    return RunningAggregate(
        F.col(sketch_col),
        fold=lambda sketch: F.hll_union_agg(sketch, True),
        merge=merge,
    )


def _out_of_order(prices: DataFrame) -> DataFrame:
    """Return rows whose day is earlier than that of a preceding row in the same series."""
    named_df = prices.filter(all_present([SERIES]))
    dated_df = named_df.select(
        ROW_SEQ, SERIES, DELIVERY, calendar_day(DATE).alias("day")
    )
    segments = Segments.plan(named_df, [SERIES], ROW_SEQ)
    running_max_df = with_running_aggregates(
        dated_df, segments, {"reached": running_max("day")}
    )
    return running_max_df.filter(F.col("day") < F.col("reached"))


def _cross_series_fills(bars: DataFrame) -> DataFrame:
    def build_donor_struct(price_col: str) -> Column:
        donor = F.struct(
            F.lit(price_col).alias("column_name"),
            F.col(ROW_SEQ).alias("donor_row_seq"),
            F.col(SERIES).alias("donor_index_name"),
            F.col(price_col).alias("leaked_value"),
        )
        return F.when(F.col(price_col).isNotNull(), donor)

    donors = with_running_aggregates(
        bars,
        Segments.plan(bars, [], ROW_SEQ),
        {name: running_last(build_donor_struct(name)) for name in PRICES},
    )
    # A non-null value is its own fill source, so the series comparison filters it out too.
    cells = donors.select(ROW_SEQ, SERIES, F.inline(F.array(*PRICES)))
    return cells.filter(F.col(SERIES) != F.col("donor_index_name")).select(
        ROW_SEQ,
        "column_name",
        SERIES,
        "donor_row_seq",
        "donor_index_name",
        "leaked_value",
    )
