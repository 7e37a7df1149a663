"""The approximate queries stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from fillgate.queries.countries import country_repair_approx
from fillgate.queries.feed import approx_distinct_keys, approx_price_quantiles

RANK_ERROR = 0.001


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, q):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (q + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (q - RANK_ERROR) * len(values) - 1


def test_quantiles_per_batch_and_overall(spark, data_dir):
    prices = pd.read_parquet(f"{data_dir}/index_prices.parquet")
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == 15 * (prices.loaded_at.nunique() + 1)
    for loaded_at, column, percentile, value_count, estimate in estimates:
        values = (
            prices[column]
            if loaded_at is None
            else prices[column][prices.loaded_at == loaded_at]
        )
        values = values[np.isfinite(values)]
        assert value_count == len(values)
        assert_near_quantile(estimate, values, percentile / 100)


def test_empty_input_returns_null_estimates(spark, empty_dir):
    estimates = approx_price_quantiles(spark, empty_dir).collect()
    assert [(row.value_count, row.estimate) for row in estimates] == [(0, None)] * 15


def test_cumulative_distinct_counts_per_batch(spark, data_dir):
    prices = pd.read_parquet(f"{data_dir}/index_prices.parquet")
    estimates = approx_distinct_keys(spark, data_dir).collect()
    assert len(estimates) == prices.loaded_at.nunique()
    for loaded_at, row_count, series_estimate, key_estimate in estimates:
        keys = prices[prices.loaded_at <= loaded_at][["index_name", "trade_date"]]
        assert row_count == len(keys)
        assert series_estimate == pytest.approx(
            keys.index_name.nunique(), rel=0.05, abs=2
        )
        assert key_estimate == pytest.approx(
            len(keys.drop_duplicates()), rel=0.05, abs=2
        )


def test_approximate_repair_imputes_medians_and_caps_outliers(spark, data_dir):
    raw = (
        pd.read_parquet(f"{data_dir}/country_stats.parquet")
        .set_index("row_seq")
        .sort_index()
    )
    result = (
        country_repair_approx(spark, data_dir)
        .toPandas()
        .set_index("row_seq")
        .sort_index()
    )
    measures = ["population", "gdp", "surface_area"]
    assert (result.imputed_cells == raw[measures].isna().sum(axis=1)).all()
    for column in measures:
        is_missing = raw[column].isna()
        (median,) = result[column][is_missing].unique()
        assert_near_quantile(median, raw[column].dropna(), 0.5)
        assert (result[column][~is_missing] == raw[column][~is_missing]).all()
    gdp_per_capita = result.gdp / result.population
    (cap_value,) = result.cap_value.unique()
    assert_near_quantile(cap_value, gdp_per_capita.dropna(), 0.99)
    np.testing.assert_array_equal(
        result.gdp_per_capita, gdp_per_capita.clip(upper=cap_value)
    )
    densities = result.population / result.surface_area
    np.testing.assert_array_equal(result.population_density, densities)
