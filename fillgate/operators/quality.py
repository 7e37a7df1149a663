"""Data quality rules and validation reports.

Each rule counts the rows that violate it and fails if there are any. Every rule in a suite is
always evaluated, and no rule modifies the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillgate.functions.aggregates import row_count
from fillgate.functions.values import (
    all_of,
    any_missing,
    any_negative,
    column,
    nan_to_null,
)
from fillgate.operators.columns import summarize
from fillgate.operators.joins import union_by_name
from fillgate.operators.quantiles import with_quantile

# Report messages for the two most common failures.
MISSING_MESSAGE = "Error: Missing values detected."
NEGATIVE_MESSAGE = "Error: Negative values found in {} column."


@dataclass(frozen=True)
class Rule:
    """Base rule. `name` is its violation count column; `message` is reported on failure."""

    name: str
    message: str


@dataclass(frozen=True)
class RowRule(Rule):
    """Flags each row matching a condition built from the DataFrame being validated."""

    condition: Callable[[DataFrame], Column]


@dataclass(frozen=True)
class UniqueKeyRule(Rule):
    """Flags each duplicate row after the first for a key. Null keys compare equal."""

    key: tuple[str, ...]


@dataclass(frozen=True)
class QuantileRule(Rule):
    """Flags each value strictly above the column's exact quantile."""

    column_name: str
    q: float


def no_missing(columns: Sequence[str] | None = None) -> RowRule:
    """Require no null or NaN values in `columns` (all columns by default)."""
    return RowRule("missing_rows", MISSING_MESSAGE, lambda df: any_missing(df, columns))


def non_negative(name: str, label: str | None = None) -> RowRule:
    """Require no negative values. `label` is the column's display name in the report."""
    message = NEGATIVE_MESSAGE.format(label or name)
    return RowRule(f"negative_{name}", message, lambda df: any_negative([name]))


def unique_key(key: Sequence[str], message: str | None = None) -> UniqueKeyRule:
    """Require `key` to be unique."""
    message = message or f"Error: Repeated values found in {', '.join(key)}."
    return UniqueKeyRule("duplicate_rows", message, tuple(key))


def no_high_outliers(
    name: str, q: float = 0.99, label: str | None = None
) -> QuantileRule:
    """Require no values above the column's `q` quantile.

    An interpolated quantile is below the maximum unless the top values tie, so most datasets fail
    this rule. Its message is worded as a warning, but it fails validation like any other rule.
    """
    message = f"Warning: High outliers detected in {label or name}."
    return QuantileRule(f"high_{name}", message, name, q)


@dataclass(frozen=True)
class RuleSuite:
    """Rules in report order, and the message to report when all of them pass."""

    rules: tuple[Rule, ...]
    pass_line: str = "Validation passed."

    def __post_init__(self) -> None:
        names = [rule.name for rule in self.rules]
        if len(set(names)) < len(names):
            raise ValueError(f"The rules of a suite need different names: {names}")


def validate(
    df: DataFrame,
    suite: RuleSuite,
    by: Sequence[str] = (),
    groups: DataFrame | None = None,
    metrics: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate all rules and return one result row per `by` group, or one for the whole DataFrame.

    Each row has `row_count`, a violation count column named after each rule, `passed`, and the
    `report` text. `groups` lists groups to include even if they have no rows. `metrics` are
    additional aggregates for the result, computed in the same pass as the row-level rules.
    """
    metrics = metrics or {}
    partial_counts = [_count_row_violations(df, suite.rules, by, metrics)]
    partial_counts += [
        _count_duplicates(df, r, by)
        for r in suite.rules
        if isinstance(r, UniqueKeyRule)
    ]
    if groups is not None:
        partial_counts.append(groups.select(*map(column, by)))
    count_cols = ["row_count", *(rule.name for rule in suite.rules)]
    agg_exprs = {name: F.coalesce(F.sum(column(name)), F.lit(0)) for name in count_cols}
    agg_exprs |= {name: F.first(column(name), ignorenulls=True) for name in metrics}
    counts_df = summarize(union_by_name(partial_counts), agg_exprs, by)
    passed = all_of(column(rule.name) == 0 for rule in suite.rules)
    failure_report = F.concat_ws("\n", *map(_message_if_failed, suite.rules))
    return counts_df.withColumns(
        {
            "passed": passed,
            "report": F.when(passed, suite.pass_line).otherwise(failure_report),
        }
    )


def rule_results(
    validation_df: DataFrame, suite: RuleSuite, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot validation results into one row per rule, numbered from 1 in report order."""
    result_structs = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule.name).alias("rule"),
            column(rule.name).alias("violations"),
            (column(rule.name) > 0).alias("failed"),
            _message_if_failed(rule).alias("message"),
        )
        for rule_no, rule in enumerate(suite.rules, start=1)
    ]
    return validation_df.select(
        *map(column, by), F.inline(F.array(*result_structs)), "passed"
    )


def _count_row_violations(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Count violations of all row-level rules in a single aggregation."""
    enriched_df = df
    agg_exprs = {"row_count": row_count(), **metrics}
    for i, rule in enumerate(rules):
        if isinstance(rule, RowRule):
            agg_exprs[rule.name] = F.count_if(rule.condition(df))
        elif isinstance(rule, QuantileRule):
            limit_col = f"_limit_{i}"
            enriched_df = with_quantile(
                enriched_df, rule.column_name, rule.q, limit_col, by
            )
            agg_exprs[rule.name] = F.count_if(
                nan_to_null(rule.column_name) > F.col(limit_col)
            )
    return summarize(enriched_df, agg_exprs, by)


def _count_duplicates(
    df: DataFrame, rule: UniqueKeyRule, by: Sequence[str]
) -> DataFrame:
    key_counts_df = summarize(
        df, {"_copies": row_count()}, list(dict.fromkeys([*by, *rule.key]))
    )
    return summarize(key_counts_df, {rule.name: F.sum(F.col("_copies") - 1)}, by)


def _message_if_failed(rule: Rule) -> Column:
    return F.when(column(rule.name) > 0, rule.message)
