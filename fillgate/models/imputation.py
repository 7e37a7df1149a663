"""Model-based imputation of a country's missing indicators from its other indicators.

One in five labelled rows is marked `held_out` and excluded from training for evaluation. Per-region
and per-label statistics stay in DataFrames, so there is no limit on the cardinality of either.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import finite, is_finite_positive, is_true, nan_to_null
from fillgate.operators.columns import summarize
from fillgate.operators.joins import join_lookup, union_by_name
from fillgate.operators.ordered import running_last, with_running_aggregates
from fillgate.operators.segments import Segments
from fillgate.plans.country import REGION
from fillgate.plans.publishing import ROW_SEQ
from fillgate.workspace import materialize

HOLD_OUT_EVERY = 5

# Weight of the global prior in each region's means, as a pseudo-count of rows.
PRIOR_ROWS = 1

GROUP = "income_group"


def impute_gdp(countries: DataFrame) -> DataFrame:
    """Impute GDP using log-scale ridge regression with region effects.

    Estimates are clipped to the range of the training labels, and are null if there are none.
    """
    has_label = is_true(is_finite_positive("gdp"))
    df = countries.withColumn("held_out", _is_holdout(has_label))
    scored = _with_regression_prediction(
        df, F.when(has_label & ~F.col("held_out"), F.log("gdp"))
    )
    estimate = F.exp("prediction")
    filled = F.coalesce(nan_to_null("gdp"), estimate).alias("gdp_filled")
    return scored.select(ROW_SEQ, "held_out", estimate.alias("estimate"), filled)


def impute_income_group(countries: DataFrame) -> DataFrame:
    """Impute the income group by nearest-centroid classification on log GDP per capita.

    Missing GDP per capita is first estimated by regression, as in `impute_gdp`. Ties go to the
    higher income group. Predictions are null if there are no training labels.
    """
    has_label = F.col(GROUP).isNotNull()
    observed_income = _safe_log(F.try_divide("gdp", "population"))
    income = F.coalesce(observed_income, "prediction", F.lit(0.0)).alias("income")
    held_out = _is_holdout(has_label).alias("held_out")
    df = _with_regression_prediction(countries, observed_income)
    df = materialize(
        df.select(ROW_SEQ, GROUP, held_out, income, observed_income.alias("known"))
    )

    # A centroid falls back to estimated incomes only if its label has no observed incomes.
    centroid = F.coalesce(F.avg("known"), F.avg("income")).alias("centre")
    centroids = df.filter(has_label & ~F.col("held_out")).groupBy(GROUP).agg(centroid)
    centroids = materialize(
        centroids.groupBy("centre").agg(F.min(GROUP).alias("predicted_group"))
    )
    centroid_pairs = with_running_aggregates(
        centroids,
        Segments.plan(centroids, [], "centre"),
        {"below": running_last("centre")},
        include_current=False,
    )
    lower_bound = F.coalesce(
        (F.col("below") + F.col("centre")) / 2, F.lit(-math.inf)
    ).alias("income")

    # As-of join: union the rows with each label's lower bound, then forward-fill in income order.
    merged = union_by_name(
        [df, materialize(centroid_pairs.select(lower_bound, "predicted_group"))]
    )
    merged = merged.withColumn("place", F.struct("income", ROW_SEQ))
    forward_fill = {"predicted_group": running_last("predicted_group")}
    labelled = with_running_aggregates(
        merged, Segments.plan(merged, [], "place"), forward_fill
    )
    filled = F.coalesce(GROUP, "predicted_group").alias("income_group_filled")
    return labelled.dropna(subset=[ROW_SEQ]).select(
        ROW_SEQ, "held_out", "predicted_group", filled
    )


def _with_regression_prediction(countries: DataFrame, label: Column) -> DataFrame:
    """Fit a regression on the rows with a non-null label and add a `prediction` to every row.

    Per-region means of the label and features are included as extra features. This captures
    region effects without a coefficient for each region (Mundlak, 1978).
    """
    log_features = {
        "size": _safe_log(F.col("population")),
        "area": _safe_log(F.col("surface_area")),
    }
    base_features = _with_missing_indicators({**log_features, "urban": _urban_share()})
    df = countries.withColumns(
        {"label": label, "region_key": F.lower(F.trim(REGION)), **base_features}
    )
    is_training = F.col("label").isNotNull()
    mean_cols = ["label", *base_features]
    global_stats = df.filter(is_training).agg(
        F.min("label"), F.max("label"), *map(F.avg, mean_cols)
    )
    min_label, max_label, *means = global_stats.first()
    if min_label == max_label:
        return df.withColumn("prediction", F.lit(min_label).cast("double"))

    offsets = {
        f"{name}_offset": F.sum(F.col(name) - mean) / (F.count("*") + PRIOR_ROWS)
        for name, mean in zip(mean_cols, means)
    }
    region_offsets = summarize(df.filter(is_training), offsets, ["region_key"])
    features = F.array(
        *base_features, *(F.coalesce(name, F.lit(0.0)) for name in offsets)
    )
    df = join_lookup(df, region_offsets, ["region_key"], nulls_match=True)
    df = df.withColumn("features", array_to_vector(features))
    model = LinearRegression(regParam=1e-3, solver="normal").fit(df.filter(is_training))
    clipped = F.greatest(F.lit(min_label), F.least("prediction", F.lit(max_label)))
    return model.transform(df).withColumn("prediction", clipped)


def _is_holdout(has_label: Column) -> Column:
    return has_label & (F.col(ROW_SEQ) % HOLD_OUT_EVERY == 0)


def _safe_log(value: Column) -> Column:
    return F.when(is_finite_positive(value), F.log(value))


def _urban_share() -> Column:
    percent = finite("urban_pct")
    return F.when(percent.between(0, 100), percent / 100)


def _with_missing_indicators(features: Mapping[str, Column]) -> dict[str, Column]:
    """Fill null features with 0 and add indicators so that missingness can be modelled."""
    filled = {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
    return filled | {
        f"no_{name}": value.isNull().cast("double") for name, value in features.items()
    }
