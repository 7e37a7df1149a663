"""Process yearly country filings and their revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.functions.literals import to_json_text, create_single_row_df
from fillgate.functions.values import all_of, all_present, missing_as_null
from fillgate.operators.joins import join_lookup, latest_per_key, union_by_name
from fillgate.operators.quality import validate
from fillgate.plans.country import (
    MEASURES,
    REGION,
    SUMMARY_HEADERS,
    country_rules,
    repair,
    summary_metrics,
    with_ratios,
    with_regional_share,
)
from fillgate.plans.publishing import CLEANED, ROW_SEQ, JobTables, publish
from fillgate.sources.outputs import OutputFolder
from fillgate.sources.stored import KeyedTable
from fillgate.workspace import ensure_checkpointed, materialize, scratch_folder

COUNTRY, YEAR = "country_id", "report_year"
FILING_KEY = (COUNTRY, YEAR)
FIGURES = (REGION, *MEASURES)

# Deduplication order: keep the filing that sorts last by these columns per country and year.
PRECEDENCE = ("issued_at", "revision_id")

# Each yearly edition is a separate run, so cap the count at a plausible number of years.
MAX_EDITIONS = 1000

_FILING_RANK = "struct<report_year:int,issued_at:timestamp_ntz,revision_id:bigint>"


def drop_null_key_filings(revisions: DataFrame) -> DataFrame:
    """Return the filings that have both a country and a year."""
    valid_df = revisions.filter(all_present(FILING_KEY))
    return missing_as_null(valid_df.select(*FILING_KEY, *FIGURES, *PRECEDENCE))


def get_latest_filings(revisions: DataFrame) -> DataFrame:
    """Return the latest filing per country and year."""
    return latest_per_key(drop_null_key_filings(revisions), FILING_KEY, PRECEDENCE)


class CountryTable:
    """Stored figures and ratios, one row per country.

    The source filing of each figure is tracked, so revisions can be merged in any order.
    `change_kind` records how the latest merge affected each row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, [COUNTRY], buckets=1)

    def load(self, countries: DataFrame) -> None:
        """Overwrite the table from a country file, keeping the last row for each country."""
        valid_df = countries.filter(all_present([COUNTRY])).select(
            ROW_SEQ, COUNTRY, *FIGURES
        )
        df = missing_as_null(latest_per_key(valid_df, [COUNTRY], [ROW_SEQ])).drop(
            ROW_SEQ
        )
        null_source_cols = {
            _source_column_name(name): F.lit(None).cast(_FILING_RANK)
            for name in FIGURES
        }
        df = df.withColumns({**null_source_cols, "change_kind": F.lit("inserted")})
        self._store(df, countries.filter(~all_present([COUNTRY])))

    def revise(self, revisions: DataFrame) -> None:
        """Upsert the latest non-null value of each figure and recompute all ratios."""
        stored = self._table.read().withColumn("was_stored", F.lit(True))
        joined = stored.join(_get_latest_figures(revisions), COUNTRY, "full")
        merged_cols = {}
        for name in FIGURES:
            incoming = F.col(f"{name}_filed")
            stored_rank = F.col(_source_column_name(name))
            is_newer = incoming.isNotNull() & (
                stored_rank.isNull() | (incoming["rank"] > stored_rank)
            )
            merged_cols[name] = F.when(is_newer, incoming["value"]).otherwise(
                F.col(name)
            )
            merged_cols[_source_column_name(name)] = F.when(
                is_newer, incoming["rank"]
            ).otherwise(stored_rank)
        merged_cols["change_kind"] = (
            F.when(F.col("was_stored").isNull(), "inserted")
            .when(
                all_of(merged_cols[name].eqNullSafe(F.col(name)) for name in FIGURES),
                "unchanged",
            )
            .otherwise("updated")
        )
        df = joined.select(
            COUNTRY, *(value.alias(name) for name, value in merged_cols.items())
        )
        self._store(df, revisions.filter(~all_present(FILING_KEY)))

    def read(self) -> DataFrame:
        """Return the current figures and ratios."""
        df = self._table.read().drop(*map(_source_column_name, FIGURES))
        return df.select(
            *(name for name in df.columns if name != "change_kind"), "change_kind"
        )

    def quarantined(self) -> DataFrame:
        """Return the distinct rows and filings quarantined for a missing country or year."""
        return self._table.read_log().distinct()

    def _store(self, df: DataFrame, null_key_df: DataFrame) -> None:
        # A single GDP change affects every share in its region, so overwrite the whole table.
        self._table.replace(
            with_regional_share(with_ratios(materialize(df))), logged=null_key_df
        )


def refresh_editions(revisions: DataFrame, destination: str) -> DataFrame:
    """Run the repair job on each year's edition, oldest first, writing to the same folder.

    Returns one row per year with its validation result and the summary stored after its run. That
    summary comes from `summary_year`, the latest year to have passed. All editions are repaired
    and validated together and stored partitioned by year; only publishing is sequential. Raises
    `ValueError` before publishing anything if there are more than `MAX_EDITIONS` distinct years.
    """
    spark = revisions.sparkSession
    editions = get_latest_filings(revisions).select(
        YEAR, F.col(COUNTRY).alias(ROW_SEQ), *FIGURES
    )
    repaired, medians, _ = repair(materialize(editions, "editions"), by=[YEAR])
    suite = country_rules("repair")
    medians = ensure_checkpointed(medians)
    validation_df = validate(repaired, suite, [YEAR], metrics=summary_metrics())
    year_rows = (
        validation_df.select(YEAR, to_json_text(F.struct("*")))
        .orderBy(YEAR)
        .take(MAX_EDITIONS + 1)
    )
    if len(year_rows) > MAX_EDITIONS:
        raise ValueError(
            f"The filings name more than {MAX_EDITIONS} years; is {YEAR} right?"
        )
    staging_path = scratch_folder(spark, "editions")
    repaired.write.partitionBy(YEAR).parquet(staging_path)
    cleaned = spark.read.schema(repaired.schema).parquet(staging_path)

    empty_result = validation_df.withColumn("summary_year", F.col(YEAR)).filter(
        F.lit(False)
    )
    results, summary_year = [empty_result], None
    for year, row_json in year_rows:
        year_validation_df = create_single_row_df(spark, row_json, validation_df.schema)
        year_filter = F.col(YEAR) == year
        tables = JobTables(
            ungated={
                CLEANED: cleaned.filter(year_filter)
                .orderBy(ROW_SEQ)
                .drop(YEAR, ROW_SEQ),
                "medians": medians.filter(year_filter).drop(YEAR),
            },
            final_name="summary",
            final=year_validation_df.select(*SUMMARY_HEADERS),
            suite=suite,
            verdict=year_validation_df.drop(*SUMMARY_HEADERS),
            headers=SUMMARY_HEADERS,
        )
        run = publish(tables, OutputFolder(spark, destination))
        summary_year = year if run.published else summary_year
        result = run.verdict.withColumn("summary_year", F.lit(summary_year).cast("int"))
        if "summary" in run.outputs.stored():
            result = join_lookup(result, run.outputs.read_table("summary"), [])
        results.append(result)
    return union_by_name(results).select(
        YEAR, "row_count", "passed", "summary_year", *SUMMARY_HEADERS
    )


def _get_latest_figures(revisions: DataFrame) -> DataFrame:
    """Return each figure's latest non-null `value` and its filing's `rank`, per country."""
    rank = F.struct(YEAR, *PRECEDENCE).alias("rank")

    def get_latest_non_null(name: str) -> Column:
        ranked_value = F.when(
            F.col(name).isNotNull(), F.struct(rank, F.col(name).alias("value"))
        )
        return F.max(ranked_value).alias(f"{name}_filed")

    return (
        drop_null_key_filings(revisions)
        .groupBy(COUNTRY)
        .agg(*map(get_latest_non_null, FIGURES))
    )


def _source_column_name(name: str) -> str:
    return f"{name}_source"
