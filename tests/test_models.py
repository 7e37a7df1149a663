"""Test the models, including their performance against simple baselines on held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fillgate.analytics.markets import daily_closes
from fillgate.models.anomalies import compute_bar_features, score_bars
from fillgate.models.imputation import impute_gdp, impute_income_group
from fillgate.models.peers import peer_clusters
from fillgate.models.volatility import forecast_volatility
from fillgate.queries import models
from fillgate.sources.tables import load_table
from tests.comparing import assert_rows_equal, collect_rows


def with_countries(result, data_dir):
    countries = pd.read_parquet(f"{data_dir}/country_stats.parquet")
    return countries.merge(result.toPandas(), on="row_seq", validate="1:1")


def test_gdp_imputation_beats_median_gdp_per_capita_baseline(spark, medium_dir):
    pdf = with_countries(models.gdp_model_impute(spark, medium_dir), medium_dir)
    assert (pdf.held_out == ((pdf.gdp > 0) & (pdf.row_seq % 5 == 0))).all()
    assert (pdf.gdp_filled == pdf.gdp.fillna(pdf.estimate)).all()
    labeled = pdf[(pdf.gdp > 0) & (pdf.population > 0)]
    train = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    baseline = holdout.population * (train.gdp / train.population).median()
    assert (
        np.log(holdout.estimate / holdout.gdp).abs().mean()
        < np.log(baseline / holdout.gdp).abs().mean()
    )


def test_income_group_accuracy_is_comparable_to_nearest_centroid_baseline(
    spark, medium_dir
):
    pdf = with_countries(
        models.income_group_model_impute(spark, medium_dir), medium_dir
    )
    assert (
        pdf.income_group_filled == pdf.income_group.fillna(pdf.predicted_group)
    ).all()
    labeled = pdf[(pdf.gdp > 0) & (pdf.population > 0) & pdf.income_group.notna()]
    labeled = labeled.assign(income=np.log(labeled.gdp / labeled.population))
    train = labeled[~labeled.held_out]
    holdout = labeled[labeled.held_out]
    means = train.groupby("income_group").income.mean()
    baseline = holdout.income.map(lambda income: (means - income).abs().idxmin())
    accuracy = (holdout.predicted_group == holdout.income_group).mean()
    assert accuracy >= (baseline == holdout.income_group).mean() - 0.05


@pytest.mark.parametrize(
    ("impute", "label", "other_value", "output"),
    [
        (impute_gdp, "gdp", 1e30, "estimate"),
        (impute_income_group, "income_group", "secret", "predicted_group"),
    ],
)
def test_held_out_labels_do_not_leak(
    spark, awkward_dir, impute, label, other_value, output
):
    countries = load_table(spark, awkward_dir, "country_stats")
    altered_label = F.when(F.col("row_seq") % 5 == 0, other_value).otherwise(
        F.col(label)
    )
    predictions = collect_rows(impute(countries).select("row_seq", output))
    assert len(predictions) == countries.count() and all(
        value for _, value in predictions
    )
    assert_rows_equal(
        impute(countries.withColumn(label, altered_label)).select("row_seq", output),
        predictions,
    )

    holdout_only = impute(countries.where("row_seq % 5 = 0"))
    assert_rows_equal(holdout_only.select(output).distinct(), [(None,)])


def test_peer_clusters_are_compact_and_converged(spark, medium_dir):
    pdf = with_countries(models.country_peer_clusters(spark, medium_dir), medium_dir)
    features = [
        pdf.gdp / pdf.population,
        pdf.population / pdf.surface_area,
        pdf.population,
    ]
    points = np.log(np.column_stack(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.cluster_id == cluster_id].mean(axis=0) for cluster_id in range(8)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.cluster_id]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.95
    assert (pdf.distance**2).mean() <= 1.5


@pytest.mark.parametrize(
    ("distinct", "copies"), [(0, 1), (1, 1), (1, 20), (3, 1), (3, 9), (9, 30)]
)
def test_cluster_count_is_capped_by_distinct_points(spark, distinct, copies):
    rows = [(n, 1 + n % distinct, 5.0, 2.0) for n in range(distinct * copies)]
    schema = "row_seq long, population long, gdp double, surface_area double"
    df = spark.createDataFrame(rows, schema)
    clusters = collect_rows(
        peer_clusters(df).join(df, "row_seq").select("population", "cluster_id")
    )
    assert len(set(clusters)) == distinct
    assert len({cluster_id for _, cluster_id in clusters}) == min(distinct, 8)


def test_forecast_beats_current_volatility_baseline(spark, medium_dir):
    forecasts = models.volatility_forecast(spark, medium_dir).toPandas()
    assert np.isfinite(forecasts.forecast).all() and (forecasts.forecast >= 0).all()
    labeled = forecasts.dropna(subset="actual")
    mse = (
        labeled[["forecast", "volatility_7"]].sub(labeled.actual, axis=0).pow(2).mean()
    )
    assert len(labeled) >= 500 and mse.forecast < mse.volatility_7


def test_forecast_covers_each_day_without_lookahead(spark, awkward_dir):
    closes = daily_closes(load_table(spark, awkward_dir, "official_prices"))
    forecasts = forecast_volatility(closes, models.FORECAST_START)

    expected = []
    for name, series in (
        closes.toPandas().sort_values("trade_day").groupby("index_name")
    ):
        returns = series.close.pct_change().to_numpy()
        for n, day in enumerate(series.trade_day):
            if n >= 30 and day >= models.FORECAST_START:
                actual = (
                    returns[n + 1 : n + 8].std(ddof=1) if n + 7 < len(series) else None
                )
                expected.append((name, day, returns[n - 6 : n + 1].std(ddof=1), actual))
    assert_rows_equal(forecasts.drop("forecast"), expected)

    within_cutoff = F.col("trade_day") <= models.FORECAST_START
    cutoff_forecasts = forecast_volatility(
        closes.where(within_cutoff), models.FORECAST_START
    )
    assert_rows_equal(
        cutoff_forecasts.drop("actual"),
        collect_rows(forecasts.where(within_cutoff).drop("actual")),
    )


def test_detects_injected_anomalies_with_few_false_positives(spark):
    # Synthetic random walks with injected anomalies.
    rng, rows, injected = random.Random(0), [], {}
    for name, sigma in (("calm", 0.001), ("wild", 0.05)):
        close = 100.0
        for day in range(600):
            close *= 1 if 300 < day <= 310 else math.exp(rng.gauss(0, sigma))
            high = close * (1 + abs(rng.gauss(0, sigma)))
            volume = rng.randint(800, 1200)
            bar = [close, high * (10 if day == 200 else 1), close, close]
            bar = [price / 10 for price in bar] if day == 100 else bar
            volume *= 500 if day == 400 else 1
            rows.append((len(rows), name, str(day), *bar, volume))
        signals = {
            100: "price_jump",
            200: "wide_bar",
            310: "stuck_quote",
            400: "odd_volume",
        }
        injected |= {(name, day): signal for day, signal in signals.items()}
    columns = [
        "row_seq",
        "index_name",
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]
    scores = score_bars(spark.createDataFrame(rows, columns)).collect()
    detected = {
        (s.index_name, int(s.trade_date)): s.signal for s in scores if s.is_anomaly
    }
    assert injected.items() <= detected.items()
    assert all(300 < day <= 310 for _, day in detected.keys() - injected.keys())


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_every_valid_bar_has_finite_score(spark, request, folder):
    scores = models.price_anomaly_model(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    assert scores.row_seq.is_unique and np.isfinite(scores.score).all()
    assert 0 < scores.is_anomaly.mean() < 0.15


def test_stale_quote_run_length_is_not_truncated(spark):
    closes = [1.0, *[2.0] * 201, 3.0, 3.0]
    rows = [
        (n, "a", str(n), close, close, close, close, 1)
        for n, close in enumerate(closes)
    ]
    columns = [
        "row_seq",
        "index_name",
        "trade_date",
        "open",
        "high",
        "low",
        "close",
        "volume",
    ]
    run_lengths = compute_bar_features(spark.createDataFrame(rows, columns)).select(
        "row_seq", "run"
    )
    assert_rows_equal(run_lengths, enumerate([0, *range(201), 0, 1]))


def test_imputers_handle_high_cardinality_labels_and_regions(spark):
    # Synthetic countries whose income depends only on their region.
    region_id = F.floor(F.col("id") / 5) % 100
    countries = spark.range(5000).select(
        F.col("id").alias("row_seq"),
        F.concat(F.lit("region "), region_id).alias("region"),
        (1000 + F.col("id") * 37 % 900).alias("population"),
        ((1000 + F.col("id") * 37 % 900) * F.exp(region_id / 10)).alias("gdp"),
        *(F.lit(50.0).alias(name) for name in ("surface_area", "urban_pct")),
        F.concat(F.lit("group "), region_id).alias("income_group"),
    )
    groups = impute_income_group(countries).join(countries, "row_seq")
    assert groups.where("held_out AND predicted_group = income_group").count() == 1000
    estimates = impute_gdp(countries).join(countries, "row_seq")
    assert (
        estimates.where("held_out AND abs(ln(estimate / gdp)) < 0.02").count() == 1000
    )


@pytest.mark.parametrize("training_days", [1, 49, 51])
def test_forecast_model_is_fitted_on_small_training_sets(spark, training_days):
    # Synthetic series that oscillates by 40% before FORECAST_START and is constant from then on.
    rows = [
        ("a", models.FORECAST_START + timedelta(n), 140.0 if n % 2 and n < 0 else 100.0)
        for n in range(-37 - training_days, 40)
    ]
    closes = spark.createDataFrame(
        rows, "index_name string, trade_day date, close double"
    )
    latest = (
        forecast_volatility(closes, models.FORECAST_START)
        .orderBy(F.desc("trade_day"))
        .first()
    )
    assert latest.volatility_7 == 0 and latest.forecast > 0
