"""Command-line interface. See `python -m fillgate --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fillgate.plans.country import OUTLIER_QUANTILE, POLICIES, run_country_job
from fillgate.plans.daily import DAILY_JOBS, run_daily_jobs
from fillgate.plans.intake import ingest_country_files, ingest_price_files
from fillgate.plans.landed_files import run_country_files, run_stock_files
from fillgate.plans.publishing import JobRun
from fillgate.plans.stock import LONG, SHORT, FeatureSet, run_stock_job
from fillgate.session import build_session
from fillgate.sources.csv_lines import read_lines
from fillgate.sources.csv_tables import COMPRESSIONS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested subcommand, creating a Spark session if none is provided.

    Validation failures are reported but not treated as errors.
    """
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    args.command(spark or build_session(args.master), args)


def _run_daily_command(spark: SparkSession, args: argparse.Namespace) -> None:
    job_names = args.job or list(DAILY_JOBS)
    _print_runs(
        run_daily_jobs(
            spark, args.input, args.output, job_names, **_get_publish_options(args)
        )
    )


def _run_stock_command(spark: SparkSession, args: argparse.Namespace) -> None:
    feature_set = FeatureSet(windows=tuple(args.windows))
    run = run_stock_job(
        spark,
        args.input,
        args.output,
        feature_set=feature_set,
        **_get_publish_options(args),
    )
    _print_runs({"stock": run})


def _run_country_command(spark: SparkSession, args: argparse.Namespace) -> None:
    run = run_country_job(
        spark,
        args.input,
        args.output,
        policy=args.policy,
        outlier_quantile=args.outlier_quantile,
        **_get_publish_options(args),
    )
    _print_runs({"country": run})


def _run_stock_files_command(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_lines(spark, args.input)
    if args.refuse_damaged:
        _print_outcomes(ingest_price_files(lines, args.output))
    else:
        run_stock_files(lines, args.output)["reports"].groupBy("passed").count().show()


def _run_country_files_command(spark: SparkSession, args: argparse.Namespace) -> None:
    lines = read_lines(spark, args.input)
    if args.refuse_damaged:
        _print_outcomes(ingest_country_files(lines, args.output, args.policy))
    else:
        run_country_files(lines, args.output, args.policy).groupBy(
            "status"
        ).count().show()


def _print_outcomes(outcomes: DataFrame) -> None:
    outcomes.groupBy("status").count().show()
    outcomes.select("refusal").dropna().show(truncate=False)


def _get_publish_options(args: argparse.Namespace) -> dict:
    return {name: getattr(args, name) for name in ("compression", "run_id", "retries")}


def _print_runs(runs: Mapping[str, JobRun]) -> None:
    for name, run in runs.items():
        status = "published" if run.published else "not published"
        print(f"{name}: {status} ({run.outputs.folder})")
        for line in run.verdict.first().report.splitlines():
            print(f"  {line}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "fillgate", description="Clean, validate and publish tables."
    )
    parser.add_argument(
        "--master", help="a Spark master URL, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=f"run {summary}")
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="the folder for the outputs")
        subparser.set_defaults(command=handler)
        return subparser

    table_help = "a Parquet table, or CSV as a file or a folder, compressed or not"
    files_help = "a folder of CSV files, each a run of its own"
    daily = add_command(
        "daily", _run_daily_command, "the daily jobs", "the folder of tables"
    )
    stock = add_command("stock", _run_stock_command, "the stock job", table_help)
    country = add_command(
        "country", _run_country_command, "the country job", table_help
    )
    stock_files = add_command(
        "stock-files",
        _run_stock_files_command,
        "the stock job on landed files",
        files_help,
    )
    country_files = add_command(
        "country-files",
        _run_country_files_command,
        "the country job on landed files",
        files_help,
    )

    daily.add_argument(
        "--job",
        action="append",
        choices=list(DAILY_JOBS),
        help="may be repeated; default: all",
    )
    stock.add_argument(
        "--windows",
        type=int,
        nargs="+",
        default=[SHORT, LONG],
        help="rolling windows, in rows",
    )
    country.add_argument(
        "--outlier-quantile",
        type=float,
        default=OUTLIER_QUANTILE,
        help="the quantile of GDP per capita above which a value is an outlier",
    )
    for command_parser in (country, country_files):
        command_parser.add_argument("--policy", choices=POLICIES, default="repair")
    for command_parser in (stock_files, country_files):
        command_parser.add_argument(
            "--refuse-damaged",
            action="store_true",
            help="refuse a file with a broken line whole, instead of setting the line aside",
        )
    for command_parser in (daily, stock, country):
        command_parser.add_argument(
            "--compression",
            choices=COMPRESSIONS,
            default="none",
            help="of the published CSV files",
        )
        command_parser.add_argument(
            "--run-id", help="names the run; give it again to resume after a crash"
        )
        command_parser.add_argument(
            "--retries", type=int, default=1, help="further attempts after a failure"
        )
    return parser
