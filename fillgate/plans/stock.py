"""The stock job: forward-fill, derive six features per series, validate, and publish if valid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from fillgate.functions.literals import materialize_single_row
from fillgate.functions.windows import change, moving_mean, moving_std
from fillgate.operators.columns import project, require_columns
from fillgate.operators.fill import forward_fill
from fillgate.operators.joins import (
    MergeResult,
    merge_features,
    join_by_row_number,
    union_by_name,
)
from fillgate.operators.ordered import in_order, scan_in_order, with_lookback
from fillgate.operators.quality import (
    RuleSuite,
    no_missing,
    non_negative,
    unique_key,
    validate,
)
from fillgate.operators.segments import Segments
from fillgate.plans.publishing import (
    CLEANED,
    ROW_SEQ,
    JobRun,
    JobTables,
    read_source,
    run_job,
)
from fillgate.session import run_concurrently
from fillgate.sources.outputs import OutputFolder
from fillgate.sources.tables import store_table, store_tables
from fillgate.workspace import ensure_checkpointed, materialize

SERIES, DATE = "index_name", "trade_date"
BAR_KEY = (SERIES, DATE)
PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Column headers used in price files and the published CSV tables.
STOCK_HEADERS = {
    "index_name": "Index Name",
    "trade_date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "volume": "Volume",
}
VOLATILITY_HEADER = "{}_day_volatility"
MOVING_AVERAGE_HEADER = "{}_day_moving_avg"

# Default window sizes, in rows: a trading week, and the short and long rolling windows.
WEEK, SHORT, LONG = 5, 7, 30

# Validation report messages specific to the stock job.
DUPLICATE_MESSAGE = (
    "Error: Duplicate dates detected in Index Name and Date combination."
)
PASS_LINE = "Validation passed."

STOCK_RULES = RuleSuite(
    (
        no_missing(),
        *(non_negative(price, STOCK_HEADERS[price]) for price in PRICES),
        unique_key(BAR_KEY, DUPLICATE_MESSAGE),
    ),
    PASS_LINE,
)


@dataclass(frozen=True)
class FeatureSet:
    """Daily and weekly returns, plus a volatility and a moving average for each of `windows`."""

    week: int = WEEK
    windows: tuple[int, ...] = (SHORT, LONG)

    @property
    def lookback(self) -> int:
        """The number of preceding closes a row depends on. Volatility over n returns needs n."""
        return max(self.week, *self.windows)

    @property
    def tables(self) -> dict[str, list[str]]:
        """The feature columns of each separately published table."""
        return {
            "daily_returns": ["daily_return"],
            "weekly_returns": ["weekly_return"],
            "volatility": [f"volatility_{n}" for n in self.windows],
            "moving_averages": [f"moving_avg_{n}" for n in self.windows],
        }

    @property
    def names(self) -> list[str]:
        """All feature column names, in output order."""
        return [name for names in self.tables.values() for name in names]

    @property
    def headers(self) -> dict[str, str]:
        """The published headers of the rolling features."""
        volatilities = {
            f"volatility_{n}": VOLATILITY_HEADER.format(n) for n in self.windows
        }
        averages = {
            f"moving_avg_{n}": MOVING_AVERAGE_HEADER.format(n) for n in self.windows
        }
        return volatilities | averages

    def derive(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the features over a per-series window. Rows with a null series name get nulls."""
        close = F.when(F.col(SERIES).isNotNull(), F.col("close"))
        returns = {
            "daily_return": change(close, window),
            "weekly_return": change(close, window, self.week),
        }
        rolling = {
            f"volatility_{n}": moving_std("daily_return", window, n)
            for n in self.windows
        }
        rolling |= {
            f"moving_avg_{n}": moving_mean(close, window, n) for n in self.windows
        }
        return df.withColumns(returns).withColumns(rolling)

    def split(
        self, features: DataFrame, key: Sequence[str] = BAR_KEY
    ) -> dict[str, DataFrame]:
        """Split the features into separate tables that share the same key columns."""
        return {
            name: project(features, [*key, *columns])
            for name, columns in self.tables.items()
        }


DEFAULT_FEATURE_SET = FeatureSet()
FEATURES = tuple(DEFAULT_FEATURE_SET.names)


def clean_prices(
    prices: DataFrame, order: str = ROW_SEQ, by: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill every column, including keys, over the whole file and across series.

    `by` lists the columns that identify each file. The result is materialized.
    """
    return materialize(forward_fill(prices, order, by=by), CLEANED)


def with_features(
    prices: DataFrame,
    order: str = ROW_SEQ,
    by: Sequence[str] = (),
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    row_count: int | None = None,
) -> DataFrame:
    """Add the features per series with one shuffle and one sort, splitting long series.

    Pass `row_count`, if known, to avoid counting the table.
    """
    segments = Segments.plan(prices, [*by, SERIES], order, row_count)
    return with_lookback(prices, segments, feature_set.lookback, feature_set.derive)


def build_stock_tables(
    prices: DataFrame,
    order: str = ROW_SEQ,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    headers: Mapping[str, str] = STOCK_HEADERS,
) -> JobTables:
    """Compute the job's tables.

    Validation runs on the cleaned prices rather than the features, so leading nulls in each series
    do not fail it. Passing guarantees unique keys, so the merged table needs no join. Every table
    matches the input row for row.
    """
    row_count = require_columns(prices, [order, *BAR_KEY, *PRICES]).count()
    segments = Segments.plan(prices, [], order, row_count)
    cleaned = materialize(forward_fill(prices, order, segments=segments), CLEANED)

    def build_sorted_features() -> DataFrame:
        derived = with_features(
            cleaned, order, feature_set=feature_set, row_count=row_count
        )
        sorted_df = in_order(
            project(derived, [order, *BAR_KEY, *feature_set.names]), segments
        )
        # Checkpointing preserves partition order, so five tables can reuse this sort.
        return ensure_checkpointed(sorted_df.drop(order))

    actions = [
        build_sorted_features,
        lambda: materialize_single_row(validate(cleaned, STOCK_RULES)),
    ]
    features, validation_df = run_concurrently(prices.sparkSession, actions)
    sorted_cleaned = scan_in_order(cleaned, segments).drop(order)
    return JobTables(
        ungated={CLEANED: sorted_cleaned, **feature_set.split(features)},
        final_name="features",
        final=features,
        suite=STOCK_RULES,
        verdict=validation_df,
        headers={**headers, **feature_set.headers},
    )


def run_stock_job(
    spark: SparkSession,
    source: str,
    destination: str,
    *,
    feature_set: FeatureSet = DEFAULT_FEATURE_SET,
    headers: Mapping[str, str] = STOCK_HEADERS,
    compression: str = "none",
    run_id: str | None = None,
    retries: int = 1,
) -> JobRun:
    """Run the job on a CSV or Parquet `source`, writing to the `destination` folder.

    `headers` maps column names to file headers. Reuse an interrupted run's `run_id` to resume it
    and keep its completed outputs. A malformed CSV file or a missing column raises an error before
    anything is written. With `compression` "gzip" the tables are published as `.csv.gz` files.
    """

    def build_tables() -> JobTables:
        prices = read_source(
            spark, source, headers, text=BAR_KEY, numeric=PRICES, parse_once=False
        )
        return build_stock_tables(prices, ROW_SEQ, feature_set, headers)

    return run_job(
        build_tables,
        OutputFolder(spark, destination, run_id, compression),
        retries=retries,
    )


def read_published_features(outputs: OutputFolder) -> DataFrame:
    """Read the merged feature table with `row_no`; the result is empty if none was published."""
    if "features" in outputs.stored():
        return outputs.read_table("features", "row_no")
    empty_df = union_by_name(
        outputs.read_table(name) for name in DEFAULT_FEATURE_SET.tables
    ).filter(F.lit(False))
    return empty_df.select(F.lit(None).cast("long").alias("row_no"), "*")


def read_separate_features(outputs: OutputFolder) -> DataFrame:
    """Read the four feature tables and join them on `row_no`, since keys may be duplicated."""
    reads = [
        partial(outputs.read_table, name, "row_no")
        for name in DEFAULT_FEATURE_SET.tables
    ]
    first, *others = run_concurrently(outputs.spark, reads)
    return join_by_row_number(
        [first, *(table.drop(*BAR_KEY) for table in others)], "row_no"
    )


def merge_stored_features(features: DataFrame, folder: str) -> MergeResult:
    """Store the four feature tables and merge them by series and date.

    Duplicate keys cannot be merged, so they are written to `quarantine` with their row counts.
    """
    base, *others = store_tables(
        DEFAULT_FEATURE_SET.split(materialize(features)), folder
    ).values()
    merged, duplicate_keys = merge_features(base, others, BAR_KEY)
    return MergeResult(merged, store_table(duplicate_keys, folder, "quarantine"))
