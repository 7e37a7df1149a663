"""Market statistics computed in chronological order.

The feed is first reduced to one close per series and day, with partial aggregation before the
shuffle. Each series then has at most one row per calendar day, however dense its intraday bars
were, so standard window functions are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fillgate.functions.dates import calendar_day
from fillgate.functions.values import (
    all_present,
    divide,
    is_finite_positive,
    nan_to_null,
)
from fillgate.functions.windows import (
    change,
    moving_mean,
    moving_std,
    cumulative_frame,
    trailing_frame,
)
from fillgate.operators.columns import group_share
from fillgate.operators.correlation import correlation_edges, pairwise_correlations
from fillgate.operators.graphs import connected_components
from fillgate.operators.joins import join_lookup, latest_per_key
from fillgate.operators.segments import ordered_window
from fillgate.plans.publishing import ROW_SEQ
from fillgate.plans.stock import BAR_KEY, DATE, LONG, SERIES, SHORT, DEFAULT_FEATURE_SET
from fillgate.workspace import ensure_checkpointed

DAY = "trade_day"

# Relative differences and deviations below this are rounding noise.
TOLERANCE = 1e-9
MIN_VARIANCE = 1e-18


def daily_series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by trading day."""
    return ordered_window([SERIES], DAY)


def priced_rows(prices: DataFrame) -> DataFrame:
    """Return rows with a non-null series name and a finite, positive close."""
    return prices.filter(F.col(SERIES).isNotNull() & is_finite_positive("close"))


def daily_closes(prices: DataFrame) -> DataFrame:
    """Return the close per series and day, taken from the latest version of the day's last bar."""
    dated_df = (
        priced_rows(prices)
        .withColumn(DAY, calendar_day(DATE))
        .filter(F.col(DAY).isNotNull())
    )
    return dated_df.groupBy(SERIES, DAY).agg(
        F.max_by("close", F.struct(DATE, ROW_SEQ)).alias("close")
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute daily returns, dropping each series' first day, which has no return."""
    returns = closes.withColumn("daily_return", change("close", daily_series_window()))
    return returns.filter(F.col("daily_return").isNotNull()).drop("close")


def features_by_day(closes: DataFrame) -> DataFrame:
    """Derive the stock job's six features from daily closes, unaffected by late or duplicate rows."""
    return DEFAULT_FEATURE_SET.derive(closes, daily_series_window())


def fill_trading_days(
    closes: DataFrame, listings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Forward-fill each listed series' close to every session from its first day to its last.

    Each close is exploded over the days until the next close, then filtered by the trading calendar.
    """
    next_day = F.lead(DAY).over(daily_series_window())
    close_ranges = closes.withColumn(
        "last_day", F.coalesce(F.date_sub(next_day, 1), F.col(DAY))
    )
    market_ranges = calendar.groupBy("market_code").agg(
        F.min("session_date").alias("first_session"),
        F.max("session_date").alias("last_session"),
    )
    listed_df = close_ranges.join(listings.select(SERIES, "market_code"), SERIES)
    start = F.greatest(DAY, "first_session")
    end = F.least("last_day", "last_session")
    daily_df = (
        join_lookup(listed_df, market_ranges, ["market_code"], "inner")
        .filter(start <= end)
        .withColumn("session_date", F.explode(F.sequence(start, end)))
    )
    return join_lookup(
        daily_df, calendar, ["market_code", "session_date"], "left_semi"
    ).select(
        SERIES,
        "session_date",
        F.col(DAY).alias("source_day"),
        "close",
        (F.col(DAY) != F.col("session_date")).alias("is_filled"),
    )


def weekly_closes(closes: DataFrame) -> DataFrame:
    """Aggregate each series by Monday-to-Sunday week, with returns between consecutive weeks."""
    weekly_df = closes.groupBy(SERIES, F.trunc(DAY, "week").alias("week_start")).agg(
        F.count("*").cast("int").alias("day_count"),
        F.avg("close").alias("mean_close"),
        F.max_by("close", DAY).alias("week_close"),
    )
    week_window = ordered_window([SERIES], "week_start")
    is_consecutive = (
        F.datediff("week_start", F.lag("week_start").over(week_window)) == 7
    )
    return weekly_df.withColumn(
        "week_return", F.when(is_consecutive, change("week_close", week_window))
    )


def summarize_series(closes: DataFrame) -> DataFrame:
    """Summarize each series' date range, total and mean return, volatility and maximum drawdown."""
    peak = F.max("close").over(cumulative_frame(daily_series_window()))
    daily_df = closes.withColumns(
        {
            "daily_return": change("close", daily_series_window()),
            "drawdown": 1 - F.col("close") / peak,
        }
    )
    return daily_df.groupBy(SERIES).agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        F.count("*").alias("day_count"),
        F.max_by("close", DAY).alias("last_close"),
        (F.max_by("close", DAY) / F.min_by("close", DAY) - 1).alias("total_return"),
        F.avg("daily_return").alias("mean_return"),
        nan_to_null(F.stddev_samp("daily_return")).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )


def average_crossovers(closes: DataFrame) -> DataFrame:
    """Return the days on which the short moving average crosses the long moving average."""
    averages = closes.withColumns(
        {
            "moving_avg_7": moving_mean("close", daily_series_window(), SHORT),
            "moving_avg_30": moving_mean("close", daily_series_window(), LONG),
        }
    )
    relative_diff = F.try_divide("moving_avg_7", "moving_avg_30") - 1
    side = F.when(relative_diff > TOLERANCE, "above").when(
        relative_diff < -TOLERANCE, "below"
    )
    return (
        averages.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .withColumn("previous_side", F.lag("side").over(daily_series_window()))
        .filter(F.col("side") != F.col("previous_side"))
        .select(SERIES, DAY, "side", "moving_avg_7", "moving_avg_30")
    )


def most_volatile(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` series per day by long-window volatility.

    Spark pushes the per-day limit down before the shuffle.
    """
    volatility = moving_std("daily_return", daily_series_window(), LONG)
    rank_window = Window.partitionBy(DAY).orderBy(F.desc("volatility_30"), SERIES)
    return (
        daily_returns(closes)
        .withColumn("volatility_30", volatility)
        .filter(F.col("volatility_30").isNotNull())
        .select(
            DAY,
            F.row_number().over(rank_window).alias("place"),
            SERIES,
            "volatility_30",
        )
        .filter(F.col("place") <= top_n)
    )


def beta_to(closes: DataFrame, benchmark: str) -> DataFrame:
    """Compute other series' excess returns and rolling betas against `benchmark` on shared days."""
    is_benchmark = F.col(SERIES) == benchmark
    market_returns = daily_returns(closes.filter(is_benchmark)).select(
        DAY, F.col("daily_return").alias("market_return")
    )
    joined_df = join_lookup(
        daily_returns(closes.filter(~is_benchmark)), market_returns, [DAY], "inner"
    )
    frame = trailing_frame(daily_series_window(), LONG)
    moments = joined_df.withColumns(
        {
            "day_no": F.row_number().over(daily_series_window()),
            "variance": F.var_samp("market_return").over(frame),
            "covariance": F.covar_samp("daily_return", "market_return").over(frame),
        }
    )
    is_defined = (F.col("day_no") >= LONG) & (F.col("variance") >= MIN_VARIANCE)
    return moments.select(
        SERIES,
        DAY,
        nan_to_null(F.col("daily_return") - F.col("market_return")).alias(
            "excess_return"
        ),
        F.when(is_defined, divide("covariance", "variance")).alias("beta_30"),
    )


def volume_shares(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute each series' daily volume and share of market volume after deduplicating bars."""
    valid_df = prices.filter(all_present(BAR_KEY) & (F.col("volume") >= 0))
    bars = valid_df.groupBy(*BAR_KEY).agg(F.max_by("volume", ROW_SEQ).alias("volume"))
    daily_volumes = (
        bars.groupBy(SERIES, calendar_day(DATE).alias(DAY))
        .agg(F.sum("volume").alias("day_volume"))
        .filter(F.col(DAY).isNotNull())
        .join(listings.select(SERIES, "market_code"), SERIES, "left")
        .select(SERIES, DAY, "market_code", "day_volume")
    )
    return group_share(
        ensure_checkpointed(daily_volumes),
        "day_volume",
        ["market_code", DAY],
        "volume_share",
    )


def regional_returns(
    closes: DataFrame, listings: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute each region's daily return as the GDP-weighted average of country mean returns."""
    country_lookup = latest_per_key(
        countries.filter(all_present(["country_id"])).select(
            "country_id", ROW_SEQ, "region", "gdp"
        ),
        ["country_id"],
        [ROW_SEQ],
    ).filter(F.col("region").isNotNull() & is_finite_positive("gdp"))
    country_returns = (
        _returns_by_country(closes, listings)
        .groupBy("country_id", DAY)
        .agg(
            F.avg("daily_return").alias("country_return"),
            F.count("*").alias("series_count"),
        )
    )
    weighted_return = F.sum(F.col("country_return") * F.col("gdp")) / F.sum("gdp")
    return (
        country_returns.join(country_lookup, "country_id")
        .groupBy("region", DAY)
        .agg(
            F.count("*").alias("country_count"),
            F.sum("series_count").alias("series_count"),
            F.sum("gdp").alias("covered_gdp"),
            nan_to_null(weighted_return).alias("weighted_return"),
        )
    )


def correlations_within_countries(
    closes: DataFrame, listings: DataFrame, min_days: int = LONG
) -> DataFrame:
    """Correlate returns for pairs of series in the same country that share at least `min_days`."""
    pairs = pairwise_correlations(_observations(closes, listings), min_days)
    return pairs.withColumnRenamed("group", "country_id")


def comoving_groups(
    closes: DataFrame, listings: DataFrame, threshold: float = 0.7, min_days: int = LONG
) -> DataFrame:
    """Group each country's series into connected components of the return correlation graph."""
    closes = ensure_checkpointed(closes)
    edges = correlation_edges(_observations(closes, listings), min_days, threshold)
    components = connected_components(edges, "first", "second").toDF(
        SERIES, "group_name"
    )
    group_sizes = components.groupBy("group_name").agg(
        (F.count("*") + 1).alias("group_size")
    )
    labeled_df = closes.select(SERIES).distinct().join(components, SERIES, "left")
    labeled_df = labeled_df.withColumn("group_name", F.coalesce("group_name", SERIES))
    return join_lookup(labeled_df, group_sizes, ["group_name"]).fillna(1, "group_size")


def _returns_by_country(closes: DataFrame, listings: DataFrame) -> DataFrame:
    return daily_returns(closes).join(
        listings.select(SERIES, "country_id").dropna(), SERIES
    )


def _observations(closes: DataFrame, listings: DataFrame) -> DataFrame:
    column_mapping = {
        "country_id": "group",
        SERIES: "name",
        DAY: "day",
        "daily_return": "value",
    }
    return _returns_by_country(closes, listings).withColumnsRenamed(column_mapping)
