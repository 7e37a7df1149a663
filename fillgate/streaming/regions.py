"""Regional summaries over a stream of country filings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.values import nan_to_null
from fillgate.plans.country import DENSITY, PER_CAPITA, REGION, get_complete_countries
from fillgate.plans.revisions import FILING_KEY, PRECEDENCE, YEAR, drop_null_key_filings
from fillgate.sources.stored import KeyedTable
from fillgate.streaming.job import StreamJob

_SUM_COLUMNS = (PER_CAPITA, DENSITY, "gdp", "population")


class RegionTotalsStream(StreamJob):
    """Maintains a yearly summary per region from filings arriving in any order.

    Partial aggregates are stored per bucket of filings, and only the buckets affected by a batch
    are recomputed. Subtracting a superseded filing instead would accumulate rounding errors and
    could not remove an infinite ratio from a sum.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._filings = KeyedTable(
            spark, f"{folder}/filings", FILING_KEY, buckets=buckets
        )
        self._partials = KeyedTable(
            spark, f"{folder}/partials", ["bucket", YEAR, REGION], buckets=1
        )
        self._totals = KeyedTable(spark, f"{folder}/totals", [YEAR, REGION], buckets=1)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_buckets = self._filings.upsert_newer(
            drop_null_key_filings(batch_df), PRECEDENCE
        )
        partials = (
            get_complete_countries(self._filings.read(affected_buckets))
            .groupBy(self._filings.bucket().alias("bucket"), YEAR, REGION)
            .agg(
                *(
                    F.sum(F.col(name).cast("double")).alias(name)
                    for name in _SUM_COLUMNS
                ),
                *(F.count(name).alias(f"{name}_count") for name in _SUM_COLUMNS),
            )
        )
        if self._partials.exists():
            unchanged = self._partials.read().filter(
                ~F.col("bucket").isin(affected_buckets)
            )
            partials = partials.unionByName(unchanged)
        self._partials.replace(partials)
        self._totals.replace(_merge_partial_aggregates(self._partials.read()))

    def read(self) -> DataFrame:
        return self._totals.read()


def _merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    def mean(name: str) -> Column:
        return nan_to_null(F.try_divide(F.sum(name), F.sum(f"{name}_count")))

    return partials.groupBy(YEAR, REGION).agg(
        F.sum("gdp_count").alias("total_countries"),
        mean(PER_CAPITA).alias("avg_gdp_per_capita"),
        mean(DENSITY).alias("avg_population_density"),
        nan_to_null(F.sum("gdp")).alias("total_gdp"),
        nan_to_null(F.sum("population")).alias("total_population"),
    )
