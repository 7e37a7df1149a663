"""Daily batch jobs. Scheduling is left to the caller."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.operators.joins import union_by_name
from fillgate.plans.country import run_country_job
from fillgate.plans.publishing import JobRun
from fillgate.plans.stock import run_stock_job
from fillgate.session import run_concurrently
from fillgate.sources.tables import table_path


@dataclass(frozen=True)
class DailyJob:
    """A job's entry point and source table."""

    run: Callable[..., JobRun]
    table: str


DAILY_JOBS = {
    "stock_etl": DailyJob(run_stock_job, "official_prices"),
    "stock_etl_raw_feed": DailyJob(run_stock_job, "index_prices"),
    "country_etl_strict": DailyJob(
        partial(run_country_job, policy="strict"), "country_stats"
    ),
    "country_etl_repair": DailyJob(
        partial(run_country_job, policy="repair"), "country_stats"
    ),
}


def run_daily_jobs(
    spark: SparkSession,
    data_dir: str,
    destination: str,
    names: Sequence[str] = tuple(DAILY_JOBS),
    *,
    compression: str = "none",
    run_id: str | None = None,
    retries: int = 1,
) -> dict[str, JobRun]:
    """Run the named jobs concurrently, each writing to its own subfolder of `destination`.

    A validation failure or error in one job does not stop the others.
    """
    options = {"compression": compression, "run_id": run_id, "retries": retries}

    def run_job(name: str) -> JobRun:
        job = DAILY_JOBS[name]
        source = table_path(data_dir, job.table)
        return job.run(spark, source, f"{destination}/{name}", **options)

    names = list(dict.fromkeys(names))
    return dict(
        zip(names, run_concurrently(spark, [partial(run_job, name) for name in names]))
    )


def read_reports(runs: Mapping[str, JobRun]) -> DataFrame:
    """Read each run's report lines, adding the job name and its `published` flag."""
    return union_by_name(
        run.outputs.read_report().select(
            F.lit(name).alias("job_name"), "*", F.lit(run.published).alias("published")
        )
        for name, run in runs.items()
    )
