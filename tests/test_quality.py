from math import inf, nan

import pytest

from fillgate.operators.quality import (
    RuleSuite,
    no_high_outliers,
    no_missing,
    non_negative,
    rule_results,
    unique_key,
    validate,
)
from tests.comparing import assert_rows_equal

SCHEMA = "file string, key string, value double"
SUITE = RuleSuite(
    (
        no_missing(),
        non_negative("value", "Value"),
        unique_key(["key"]),
        no_high_outliers("value"),
    ),
    "All good.",
)


def test_counts_violations_and_reports_them_in_rule_order(spark):
    rows = [
        (None, -1.0),
        (None, -inf),
        (None, 0.0),
        ("a", nan),
        ("b", 1.0),
        ("c", 50.0),
    ]
    validation_df = validate(
        spark.createDataFrame([("f", *row) for row in rows], SCHEMA), SUITE
    )
    messages = [
        "Error: Missing values detected.",
        "Error: Negative values found in Value column.",
        "Error: Repeated values found in key.",
        "Warning: High outliers detected in value.",
    ]
    assert_rows_equal(validation_df, [(6, 4, 2, 2, 1, False, "\n".join(messages))])
    results_df = rule_results(validation_df, SUITE).select(
        "rule_no", "violations", "message"
    )
    assert_rows_equal(results_df, zip([1, 2, 3, 4], [4, 2, 2, 1], messages))


@pytest.mark.parametrize("values", [[], [3.0], [0.0, 9.0, 9.0], [1.0, inf]])
def test_valid_tables_pass_all_rules(spark, values):
    df = spark.createDataFrame(
        [("f", str(n), value) for n, value in enumerate(values)], SCHEMA
    )
    assert_rows_equal(
        validate(df, SUITE), [(len(values), 0, 0, 0, 0, True, "All good.")]
    )


def test_validates_groups_independently_including_empty_groups(spark):
    rows = [
        ("low", "a", 1.0),
        ("high", "a", 99.0),
        ("bad", "a", 1.0),
        ("bad", "a", 2.0),
    ]
    files_df = spark.createDataFrame(
        [("low",), ("high",), ("bad",), ("empty",)], "file string"
    )
    validation_df = validate(
        spark.createDataFrame(rows, SCHEMA), SUITE, ["file"], groups=files_df
    )
    assert_rows_equal(
        validation_df.select("file", "duplicate_rows", "high_value", "passed"),
        [
            ("low", 0, 0, True),
            ("high", 0, 0, True),
            ("bad", 1, 1, False),
            ("empty", 0, 0, True),
        ],
    )


def test_rejects_duplicate_rule_names():
    with pytest.raises(ValueError, match="different names"):
        RuleSuite((no_missing(["a"]), no_missing(["b"])))
