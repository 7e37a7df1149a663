import random
from math import inf, nan

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fillgate.operators.quantiles import (
    cap_at_quantile,
    impute_median,
    quantile,
    quantile_summary,
)
from fillgate.operators.trimming import trim_high_outliers
from tests.comparing import assert_rows_equal


def numbers(spark, values, data_type="double"):
    return spark.createDataFrame([(value,) for value in values], f"value {data_type}")


@pytest.mark.parametrize(
    ("values", "q", "expected"),
    [
        ([1.0, 2.0, 3.0, 100.0], 0.5, 2.5),
        ([1.0, 2.0, 3.0, 100.0, None, nan], 0.99, 97.09),
        ([4.0], 0.99, 4.0),
        ([None, nan], 0.5, None),
        ([], 0.5, None),
        ([1.0, 2.0, inf], 0.99, inf),
        ([1.0, 2.0, inf], 0.5, 2.0),
        ([-inf, 1.0], 0.5, -inf),
        ([-inf, inf], 0.5, None),
        ([-1.5e308, 1.5e308], 0.5, 0.0),
    ],
)
def test_interpolation(spark, values, q, expected):
    assert_rows_equal(quantile(numbers(spark, values), ["value"], q), [(expected,)])


@given(seed=st.integers(0, 10_000))
def test_group_quantiles_match_numpy(spark, seed):
    rng = random.Random(seed)
    probabilities = [0, 0.01, 0.37, 0.5, 0.99, 1]
    rows = [
        (
            rng.choice(["hot"] * 8 + [None, str(n)]),
            rng.choice([7.0, rng.gauss(0, 9)]),
            n % 5,
        )
        for n in range(rng.randint(1, 400))
    ]
    expected = []
    for key in {row[0] for row in rows}:
        columns = list(zip(*(row[1:] for row in rows if row[0] == key)))
        expected.append(
            (key, *((len(c), list(np.quantile(c, probabilities))) for c in columns))
        )
    df = spark.createDataFrame(rows, "key string, a double, b long")
    assert_rows_equal(
        quantile_summary(df, ["a", "b"], probabilities, ["key"]), expected
    )


def test_quantiles_over_a_thousand_ranges_fit_in_memory(spark, configure, monkeypatch):
    configure("spark.sql.shuffle.partitions", "300")
    monkeypatch.setattr("fillgate.operators.segments.ROWS_PER_PARTITION", 1)
    assert_rows_equal(quantile(spark.range(50_000), ["id"], 0.5), [(24_999.5,)])


def test_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile(numbers(spark, [1.0]), ["value"], 99)


def test_imputed_median_of_integers_is_not_rounded(spark):
    imputed_df = impute_median(numbers(spark, [2, 3, None], "long"), ["value"])
    assert_rows_equal(imputed_df, [(2.0,), (3.0,), (2.5,)])


def test_capping_preserves_rows_and_nulls(spark):
    capped_df = cap_at_quantile(numbers(spark, [1.0, 2.0, 3.0, 100.0, None]), "value")
    assert_rows_equal(capped_df, [(1.0,), (2.0,), (3.0,), (97.09,), (None,)])


def reference_trim_outliers(values, deviations):
    trim_iterations = {}
    remaining = np.array(values)
    iteration = 0
    while len(set(remaining)) > 1:
        iteration += 1
        is_outlier = remaining > remaining.mean() + deviations * remaining.std(ddof=1)
        if not is_outlier.any():
            break
        trim_iterations |= dict.fromkeys(remaining[is_outlier], iteration)
        remaining = remaining[~is_outlier]
    return trim_iterations


@pytest.mark.parametrize("deviations", [3.0, 2.0])
def test_trimming_matches_iterative_reference(spark, deviations):
    rng = random.Random(0)
    groups = {
        "heavy tail": [rng.lognormvariate(0, 3) for _ in range(150)],
        None: [1.0] * 100 + [10.0**power for power in range(1, 40)],
        "equal": [0.1] * 30,
        "single": [5.0],
        "low outlier": [-1e9] + [float(n) for n in range(20)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    trim_iterations = {
        key: reference_trim_outliers(values, deviations)
        for key, values in groups.items()
    }
    df = spark.createDataFrame(rows, "key string, value double")
    result_df = trim_high_outliers(df, "value", ["key"], "trim_no", deviations)
    assert max(trim_iterations[None].values()) == 39
    assert_rows_equal(
        result_df,
        [(key, value, trim_iterations[key].get(value)) for key, value in rows],
    )
