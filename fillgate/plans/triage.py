"""Quality gates that quarantine individual rows or series instead of blocking the whole stock job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.functions.values import any_missing, any_negative
from fillgate.operators.fill import forward_fill
from fillgate.operators.joins import join_lookup
from fillgate.operators.ordered import running_min, with_running_aggregates
from fillgate.operators.quality import (
    RowRule,
    RuleSuite,
    no_missing,
    unique_key,
    validate,
)
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import (
    BAR_KEY,
    DUPLICATE_MESSAGE,
    FEATURES,
    PRICES,
    SERIES,
    STOCK_RULES,
    clean_prices,
    with_features,
)
from fillgate.sources.tables import store_tables
from fillgate.workspace import ensure_checkpointed, materialize

# The stock rules, but a row with multiple negative prices counts as a single violation.
ROW_COUNT_RULES = RuleSuite(
    (
        no_missing(),
        RowRule(
            "negative_rows",
            "Error: Negative prices found.",
            lambda df: any_negative(PRICES),
        ),
        unique_key(BAR_KEY, DUPLICATE_MESSAGE),
    )
)


def with_failure_reason(cleaned: DataFrame) -> DataFrame:
    """Add a `reason` column stating why a row fails the stock rules, or null if it is valid.

    Among otherwise valid rows with the same key, all but the first are marked as duplicates.
    """
    row_error = F.when(any_missing(cleaned), "missing").when(
        any_negative(PRICES), "negative"
    )
    first_valid_agg = {
        "first_seq": running_min(F.when(row_error.isNull(), F.col(ROW_SEQ)))
    }
    df = with_running_aggregates(
        cleaned, Segments.plan(cleaned, BAR_KEY, ROW_SEQ), first_valid_agg
    )
    reason = row_error.when(F.col(ROW_SEQ) > F.col("first_seq"), "duplicate")
    return df.withColumn("reason", reason).drop("first_seq")


def quarantine_rows(prices: DataFrame, destination: str) -> dict[str, DataFrame]:
    """Write invalid rows to `quarantine` and the features of the valid rows to `features`."""
    labelled = materialize(with_failure_reason(clean_prices(prices)), "labelled")
    valid_df = labelled.filter(F.col("reason").isNull()).drop("reason")
    result = validate(valid_df, STOCK_RULES).first()
    if not result.passed:
        raise RuntimeError(
            f"Rows left after quarantine still fail validation:\n{result.report}"
        )
    tables = {
        "quarantine": labelled.filter(F.col("reason").isNotNull()),
        "features": with_features(valid_df).select(ROW_SEQ, *BAR_KEY, *FEATURES),
    }
    return store_tables(tables, destination)


def validate_by_series(prices: DataFrame, destination: str) -> dict[str, DataFrame]:
    """Forward-fill and validate each series independently.

    Writes the validation results to `verdicts`, the features of passing series to `features`, and
    the raw input rows of the remaining series to `quarantine`.
    """
    filled = ensure_checkpointed(forward_fill(prices, ROW_SEQ, by=[SERIES]))
    validation_df = ensure_checkpointed(validate(filled, ROW_COUNT_RULES, [SERIES]))
    valid_series = validation_df.filter("passed").select(SERIES)
    valid_df = join_lookup(filled, valid_series, [SERIES], "left_semi")
    tables = {
        "verdicts": validation_df,
        "features": with_features(valid_df).select(*BAR_KEY, *FEATURES),
        "quarantine": join_lookup(prices, valid_series, [SERIES], "left_anti"),
    }
    return store_tables(tables, destination)
