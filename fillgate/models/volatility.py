"""Forecasting of each series' volatility over its next seven days.

The model is a linear regression on volatility over several horizons, following Corsi, "A Simple
Approximate Long-Memory Model of Realized Volatility" (2009), plus recent absolute returns.
"""

from __future__ import annotations

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.analytics.markets import DAY, features_by_day, daily_series_window
from fillgate.functions.values import ColumnOrName, finite, is_finite
from fillgate.functions.windows import cumulative_frame
from fillgate.plans.stock import LONG, SERIES, SHORT
from fillgate.workspace import ensure_checkpointed

# Returns well beyond this are usually price errors. Features are soft-clipped at this value, and
# days whose label is further than this from the mean absolute return are downweighted, as in
# Huber loss.
LARGE_MOVE = 0.25


def forecast_volatility(closes: DataFrame, start_date: datetime.date) -> DataFrame:
    """Return `forecast` and `actual` volatility for days from `start_date` with a full history.

    To avoid look-ahead bias, training uses only labels known before `start_date`, and features use
    no future closes. Falls back to the 30-day volatility if there is no training data.
    """
    examples = ensure_checkpointed(_build_examples(closes))
    examples = examples.withColumn("features", array_to_vector("inputs"))
    train_df = examples.filter(
        (F.col("outcome_day") < start_date) & is_finite("actual")
    )
    forecast_df = examples.filter(F.col(DAY) >= start_date)

    (label_scale,) = train_df.agg(F.avg(F.col("actual") * F.col("weight"))).first()
    if label_scale is None:
        scored = forecast_df.withColumn("prediction", F.col("volatility_30"))
    else:
        ridge = LinearRegression(
            labelCol="actual",
            weightCol="weight",
            regParam=label_scale / 1000,
            solver="normal",
        )
        scored = ridge.fit(train_df).transform(forecast_df)
    forecast = F.greatest(finite("prediction"), F.lit(0.0)).alias("forecast")
    return scored.select(SERIES, DAY, "volatility_7", "actual", forecast)


def _build_examples(closes: DataFrame) -> DataFrame:
    window = daily_series_window()

    def soft_clip_abs(value: ColumnOrName) -> Column:
        return LARGE_MOVE * F.coalesce(
            F.tanh(F.abs(finite(value)) / LARGE_MOVE), F.lit(1.0)
        )

    abs_return = F.when(
        F.col("daily_return").isNotNull(), soft_clip_abs("daily_return")
    )
    mean_abs_return = F.coalesce(
        F.avg(abs_return).over(cumulative_frame(window)), F.lit(0.0)
    )
    features = [
        soft_clip_abs("volatility_7"),
        soft_clip_abs("volatility_30"),
        mean_abs_return,
        soft_clip_abs("daily_return"),
        soft_clip_abs("weekly_return"),
        soft_clip_abs(F.try_divide("moving_avg_7", "moving_avg_30") - 1),
    ]
    actual = F.lead("volatility_7", SHORT).over(window)
    examples = features_by_day(closes).select(
        SERIES,
        DAY,
        "volatility_7",
        "volatility_30",
        F.array(*features).alias("inputs"),
        actual.alias("actual"),
        (
            LARGE_MOVE / F.greatest(F.abs(actual - mean_abs_return), F.lit(LARGE_MOVE))
        ).alias("weight"),
        F.lead(DAY, SHORT).over(window).alias("outcome_day"),
        (F.row_number().over(window) - 1).alias("returns_so_far"),
    )
    return examples.filter(F.col("returns_so_far") >= LONG)
