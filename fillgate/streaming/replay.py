"""Backfill a streaming job by feeding a table into its input directory in batches.

The job is restarted for each batch, as it would be by a scheduler, so it resumes from its
checkpoint each time.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from fillgate.sources.csv_lines import land_files, scan_files
from fillgate.sources.files import HadoopFiles
from fillgate.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay_rows(
    job: StreamJob,
    df: DataFrame,
    order: str | None = None,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream `df` through a job, batched by ascending `order` if given, and return its output."""
    staging_dir, input_dir = _get_replay_folders(job)
    num_files = max(num_batches, job.spark.sparkContext.defaultParallelism)
    if order:
        df.repartitionByRange(num_files, order).write.parquet(staging_dir)
    else:
        df.write.option("maxRecordsPerFile", df.count() // num_files + 1).parquet(
            staging_dir
        )
    _deliver_staged_files(
        job, job.spark.readStream.schema(df.schema).parquet(input_dir), num_batches
    )
    return job.read()


def replay_files(
    job: StreamJob, lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a table of lines through a job as whole files, and return its output."""
    staging_dir, input_dir = _get_replay_folders(job)
    land_files(lines, staging_dir)
    if not _deliver_staged_files(
        job, scan_files(job.spark, input_dir, streaming=True), num_batches
    ):
        # No batch runs without input files, so process an empty one to create the job's tables.
        job.handle(scan_files(job.spark, input_dir), 0)
    return job.read()


def _get_replay_folders(job: StreamJob) -> tuple[str, str]:
    staging_dir = f"{job.folder}/staging"
    input_dir = f"{job.folder}/inbox"
    HadoopFiles(job.spark).make_folder(input_dir)
    return staging_dir, input_dir


def _deliver_staged_files(
    job: StreamJob, stream_df: DataFrame, num_batches: int
) -> int:
    """Feed the staged files to the job in batches, in name order, and return the file count."""
    fs, (staging_dir, input_dir) = HadoopFiles(job.spark), _get_replay_folders(job)
    file_names = sorted(fs.names(staging_dir), key=lambda name: (len(name), name))
    boundaries = sorted(
        {len(file_names) * i // num_batches for i in range(num_batches + 1)}
    )
    for start, end in pairwise(boundaries):
        for name in file_names[start:end]:
            fs.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        job.start(stream_df).awaitTermination()
    return len(file_names)
