"""Per-series analytics in the feed's original row order, where a single series can be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from fillgate.analytics.markets import TOLERANCE, priced_rows
from fillgate.functions.values import cap, count_true, finite, missing_as_null
from fillgate.functions.windows import change, moving_std
from fillgate.operators.graphs import resolve_chain_ends
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import (
    running_last,
    with_lookback,
    with_running_aggregates,
)
from fillgate.operators.quantiles import with_quantile
from fillgate.operators.rolling import pct_change
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, BAR_VALUES, DATE, LONG, SERIES
from fillgate.workspace import ensure_checkpointed


def fill_missing_by_series(prices: DataFrame) -> DataFrame:
    """Forward-fill prices and volume within each series, counting each row's `filled_cells`.

    Rows with no series name are neither filled nor used as a fill source.
    """
    bars = missing_as_null(prices.select(ROW_SEQ, *BAR_KEY, *BAR_VALUES))
    has_series = F.col(SERIES).isNotNull()
    last_value_aggs = {
        f"known_{name}": running_last(F.when(has_series, F.col(name)))
        for name in BAR_VALUES
    }
    filled_flags = (
        F.col(name).isNull() & F.col(f"known_{name}").isNotNull() for name in BAR_VALUES
    )
    return with_running_aggregates(
        bars, Segments.plan(prices, [SERIES], ROW_SEQ), last_value_aggs
    ).select(
        ROW_SEQ,
        *BAR_KEY,
        *(F.coalesce(name, f"known_{name}").alias(name) for name in BAR_VALUES),
        count_true(filled_flags).alias("filled_cells"),
    )


def capped_returns(prices: DataFrame, q: float = 0.99) -> DataFrame:
    """Compute returns for each non-null series, capped at the `q` quantile of its finite returns."""
    closes = prices.filter(F.col(SERIES).isNotNull()).select(ROW_SEQ, SERIES, "close")
    returns = pct_change(closes, "close", [SERIES], ROW_SEQ, 1, "daily_return").drop(
        "close"
    )
    returns = ensure_checkpointed(returns).withColumn(
        "finite_return", finite("daily_return")
    )
    return (
        with_quantile(returns, "finite_return", q, "return_cap", [SERIES])
        .drop("finite_return")
        .withColumn("capped_return", cap("daily_return", "return_cap"))
    )


def detect_spikes(
    prices: DataFrame, threshold: float = 4.0, length: int = LONG
) -> DataFrame:
    """Find bars whose absolute return exceeds `threshold` times the volatility of prior returns."""

    def add_returns_and_volatility(df: DataFrame, window: WindowSpec) -> DataFrame:
        close_lag_1, close_lag_2 = (
            F.lag("close", offset).over(window) for offset in (1, 2)
        )
        returns = df.withColumns(
            {
                "daily_return": change("close", window),
                "prior_return": close_lag_1 / close_lag_2 - 1,
            }
        )
        return returns.withColumn(
            "prior_volatility", moving_std("prior_return", window, length)
        )

    bars = priced_rows(prices).select(ROW_SEQ, *BAR_KEY, "close")
    metrics_df = with_lookback(
        bars,
        Segments.plan(bars, [SERIES], ROW_SEQ),
        length + 1,
        add_returns_and_volatility,
    )
    score = F.try_divide("daily_return", "prior_volatility")
    is_spike = (F.col("prior_volatility") > TOLERANCE) & (F.abs(score) > threshold)
    return metrics_df.filter(is_spike).select(
        ROW_SEQ, *BAR_KEY, "daily_return", "prior_volatility", score.alias("score")
    )


def returns_across_renames(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Resolve each priced row's `current_name` and compute returns over that index's full history."""

    def add_returns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("daily_return", change("close", window))

    renames = resolve_chain_ends(listings, SERIES, "renamed_to").toDF(
        SERIES, "current_name"
    )
    bars = join_lookup(priced_rows(prices), renames, [SERIES]).select(
        ROW_SEQ,
        SERIES,
        F.coalesce("current_name", SERIES).alias("current_name"),
        DATE,
        "close",
    )
    segments = Segments.plan(bars, ["current_name"], ROW_SEQ)
    return with_lookback(bars, segments, 1, add_returns).drop("close")
