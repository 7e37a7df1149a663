from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from fillgate.functions.aggregates import any_match, mean, row_count, total
from fillgate.functions.csv_text import (
    COLUMN_TYPES,
    MISSING_TOKENS,
    parse_number,
    cell_text,
    split_fields,
    type_rank,
)
from fillgate.functions.dates import calendar_day
from fillgate.functions.values import any_missing, cap, divide, finite
from tests.comparing import collect_rows


def evaluate(spark, expression, inputs, schema="a string"):
    """Evaluate a column expression and return a dict mapping each input to its result."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = spark.createDataFrame(rows, schema).select(expression).collect()
    return {value: result for value, (result,) in zip(inputs, results)}


def test_divide_preserves_infinity_and_returns_null_when_undefined(spark):
    cases = {
        (6.0, 4.0): 1.5,
        (1.0, 0.0): inf,
        (-1.0, 0.0): -inf,
        (1.0, inf): 0.0,
        (0.0, 0.0): None,
        (inf, inf): None,
        (nan, 1.0): None,
        (None, 0.0): None,
        (1.0, None): None,
    }
    assert evaluate(spark, divide("a", "b"), cases, "a double, b double") == cases


def test_cap_clips_only_values_above_limit(spark):
    cases = {(9.0, 5.0): 5.0, (inf, 5.0): 5.0, (-inf, 5.0): -inf, (9.0, None): 9.0}
    cases |= {(None, 5.0): None, (nan, 5.0): None}
    assert evaluate(spark, cap("a", "b"), cases, "a double, b double") == cases


def test_finite_returns_null_for_nan_and_infinity(spark):
    cases = {-2.0: -2.0, 0.0: 0.0, inf: None, -inf: None, nan: None, None: None}
    assert evaluate(spark, finite("a"), cases, "a double") == cases


def test_any_missing_flags_null_and_nan_but_not_empty_string_or_infinity(spark):
    rows = [("", inf), (None, 1.0), ("NaN", nan), ("x", None)]
    df = spark.createDataFrame(rows, "`a.b` string, `c d` double")
    assert collect_rows(df.select(any_missing(df))) == [
        (False,),
        (True,),
        (True,),
        (True,),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([], (0, None, 0.0, False)),
        ([None, nan], (2, None, 0.0, False)),
        ([-1.0, 4.0, nan, None], (4, 1.5, 3.0, True)),
        ([inf, 1.0], (2, inf, inf, False)),
        ([inf, -inf], (2, None, None, True)),
    ],
)
def test_aggregates_skip_missing_values(spark, values, expected):
    df = spark.createDataFrame([(value,) for value in values], "a double")
    result_df = df.agg(row_count(), mean("a"), total("a"), any_match(F.col("a") < 0))
    assert collect_rows(result_df) == [expected]


def test_calendar_day_parses_only_valid_iso_dates(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "2024-03-05 09:30:00.000": date(2024, 3, 5),
    }
    cases |= dict.fromkeys(
        ["2023-02-29", "2024-3-5", "2024", " 2024-03-05", "5 Mar 2024"]
    )
    cases |= dict.fromkeys(["", None])
    assert evaluate(spark, calendar_day("a"), cases) == cases


def test_split_fields_handles_quoting_and_malformed_lines(spark):
    # The malformed lines are synthetic test data.
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ' a ,"b,c","""",""': [" a ", "b,c", '"', ""],
        '"a\\",b\\': ["a\\", "b\\"],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
        '"x",' * 20_000: ["x"] * 20_000 + [""],
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', '"a" ,b']),
    }
    assert evaluate(spark, split_fields(F.col("a")), cases) == cases


def test_missing_tokens_match_exactly(spark):
    cases = dict.fromkeys(MISSING_TOKENS) | {
        text: text for text in (" NA", "na", "NONE", " ")
    }
    assert len(MISSING_TOKENS) == 19
    assert evaluate(spark, cell_text(F.col("a")), cases) == cases


def test_parse_number_accepts_only_valid_numeric_strings(spark):
    cases = {
        " +1.5e2 ": 150.0,
        ".5": 0.5,
        "5.": 5.0,
        "-INF": -inf,
        "+infinity": inf,
        "1e999": inf,
    }
    cases |= dict.fromkeys(
        ["1d", "0x1p3", "1,5", "١", "1e", ".", "1\n", "\t1", "NAN", "infinit"]
    )
    assert evaluate(spark, parse_number(F.col("a")), cases, "a string") == cases


def test_type_rank_infers_narrowest_type(spark):
    cases = {
        " -7 ": "bigint",
        "9223372036854775807": "bigint",
        "9223372036854775808": "double",
        "7.0": "double",
        "2024-01-01": "string",
        None: None,
    }
    type_name = F.get(F.lit(list(COLUMN_TYPES)), type_rank(F.col("a")))
    assert evaluate(spark, type_name, cases) == cases
