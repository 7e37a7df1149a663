"""Anomaly detection for price bars that pass rule-based validation.

Four features are computed for each bar and compared with per-series baselines. Estimates for short
series are shrunk towards the feed-wide average. Each feature's deviation is expressed in standard
deviations. A bar's score is its largest deviation, and `signal` identifies the feature:

- `price_jump`: the close is far from the preceding closes, e.g. due to a misplaced decimal point.
- `wide_bar`: the range of the bar's OHLC prices is unusually wide.
- `odd_volume`: the volume is unusually high or low.
- `stuck_quote`: the run of identical closes is implausibly long for the series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fillgate.functions.values import any_negative, finite, is_finite
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import (
    running_sum,
    running_max,
    with_lookback,
    with_running_aggregates,
)
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, PRICES, SERIES
from fillgate.workspace import ensure_checkpointed, materialize

# Number of preceding bars that each close is compared with.
NEIGHBOURS = 5

# Weight of the feed-wide prior in each series' estimates, as a pseudo-count of bars.
PRIOR_BARS = 20

# Moves and prices are clipped to these lower bounds so that their logarithms are defined.
SMALLEST_MOVE = 1e-6
SMALLEST_PRICE = 1e-9

# Ratio of the standard deviation to the geometric mean of |X| for a zero-mean normal X.
_NORMAL_SCALE = 1.887
_MIN_VOLUME_SPREAD = 0.05

_STATISTICS = ("log_jump", "log_width", "log_volume", "volume_variance", "repeat_rate")


def score_bars(prices: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Fit baselines on a feed and score its bars, setting `is_anomaly` above `threshold`."""
    bars = materialize(compute_bar_features(prices), "measures")
    return score_against_baselines(bars, fit_baselines(bars), threshold)


def compute_bar_features(prices: DataFrame) -> DataFrame:
    """Compute bar features in feed order.

    Bars with a null series key, no finite close or any negative price are dropped.
    """

    def add_jump_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        log_close = F.col("level")
        lags = [
            F.lag(log_close, offset).over(window) for offset in range(1, NEIGHBOURS + 1)
        ]
        # Use the smaller distance to avoid false positives: a bar following an outlier is near
        # the median, and a bar in a trend is near the previous close.
        sorted_lags = F.array_sort(F.array_compact(F.array(*lags)))
        median = F.get(sorted_lags, (F.size(sorted_lags) / 2).cast("int"))
        abs_return = F.abs(log_close - lags[0])
        return df.withColumns(
            {"jump": F.least(abs_return, F.abs(log_close - median)), "step": abs_return}
        )

    log_prices = {name: _clipped_log(finite(name), SMALLEST_PRICE) for name in PRICES}
    is_valid = F.col(SERIES).isNotNull() & is_finite("close") & ~any_negative(PRICES)
    bars = prices.filter(is_valid).select(
        ROW_SEQ,
        *BAR_KEY,
        log_prices["close"].alias("level"),
        (F.greatest(*log_prices.values()) - F.least(*log_prices.values())).alias(
            "width"
        ),
        F.log1p(F.when(F.col("volume") >= 0, F.col("volume"))).alias("traded"),
    )
    segments = Segments.plan(bars, [SERIES], ROW_SEQ)
    numbered = materialize(
        with_running_aggregates(bars, segments, {"bar_no": running_sum(F.lit(1))}),
        "bars",
    )
    price_changes = materialize(
        with_lookback(numbered, segments, NEIGHBOURS, add_jump_features), "moves"
    )
    last_change_bar = running_max(F.when(~F.col("step").eqNullSafe(0), F.col("bar_no")))
    runs = with_running_aggregates(
        price_changes, segments, {"moved_at": last_change_bar}
    )
    repeat_count = F.col("bar_no") - F.col("moved_at")
    return runs.withColumn("run", repeat_count).drop("level", "bar_no", "moved_at")


def fit_baselines(bars: DataFrame) -> DataFrame:
    """Estimate per-series baselines, averaging in log space to limit the influence of outliers."""
    abs_return = F.col("step")
    series_stats = ensure_checkpointed(
        bars.groupBy(SERIES).agg(
            F.count("*").alias("bars"),
            F.avg(
                _clipped_log(F.when(abs_return > 0, abs_return), SMALLEST_MOVE)
            ).alias("log_jump"),
            F.avg(_clipped_log(F.col("width"), SMALLEST_MOVE)).alias("log_width"),
            F.avg("traded").alias("log_volume"),
            F.var_samp("traded").alias("volume_variance"),
            (F.count_if(F.col("run") == 1) / F.count("*")).alias("repeat_rate"),
        )
    )
    global_stats = series_stats.agg(
        *(F.avg(name).alias(f"overall_{name}") for name in _STATISTICS)
    )
    weight = F.col("bars") / (F.col("bars") + PRIOR_BARS)

    def shrink(name: str) -> Column:
        prior = F.col(f"overall_{name}")
        return F.coalesce(weight * F.col(name) + (1 - weight) * prior, prior)

    return join_lookup(series_stats, global_stats, []).select(
        SERIES,
        (F.exp(shrink("log_jump")) * _NORMAL_SCALE).alias("usual_jump"),
        (F.exp(shrink("log_width")) * _NORMAL_SCALE).alias("usual_width"),
        F.col("log_volume").alias("usual_volume"),
        F.greatest(F.sqrt(shrink("volume_variance")), F.lit(_MIN_VOLUME_SPREAD)).alias(
            "spread"
        ),
        F.greatest(shrink("repeat_rate"), 1 / (F.col("bars") + PRIOR_BARS)).alias(
            "repeat_rate"
        ),
    )


def score_against_baselines(
    bars: DataFrame, baselines: DataFrame, threshold: float
) -> DataFrame:
    """Score bar features against fitted baselines. Bars from an unseen series score 0."""
    z_scores = {
        "price_jump": F.col("jump") / F.col("usual_jump"),
        "wide_bar": F.col("width") / F.col("usual_width"),
        "odd_volume": F.abs(F.col("traded") - F.col("usual_volume")) / F.col("spread"),
        # Approximate z-score whose normal tail probability equals that of this many repeats.
        "stuck_quote": F.sqrt(-2 * F.col("run") * F.log("repeat_rate")),
    }
    candidates = (
        F.struct(
            F.coalesce(z_score, F.lit(0.0)).alias("score"), F.lit(name).alias("signal")
        )
        for name, z_score in z_scores.items()
    )
    scored = join_lookup(bars, baselines, [SERIES]).withColumn(
        "top", F.greatest(*candidates)
    )
    is_anomaly = (F.col("top.score") > threshold).alias("is_anomaly")
    return scored.select(ROW_SEQ, *BAR_KEY, "top.score", "top.signal", is_anomaly)


def _clipped_log(value: Column, lower_bound: float) -> Column:
    return F.log(F.when(value < lower_bound, lower_bound).otherwise(value))
