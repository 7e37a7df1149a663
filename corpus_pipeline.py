"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema,
updating `n_chars` wherever the text was shortened. Nulls, empty and very long texts, ties and
duplicate rows are handled as documented by each stage's operator. Empty input yields empty output,
and extra columns pass through unchanged regardless of their names.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgate.llm.frames import AliasedTable
from fillgate.llm.mixing import mix_sources, explode_copies
from fillgate.llm.near_duplicates import drop_near_duplicates
from fillgate.llm.packing import pack_documents
from fillgate.llm.quality import apply_quality_rules
from fillgate.llm.queries import (
    END_ID,
    SOURCE_WEIGHTS,
    VOCABULARY,
    load_documents,
    with_checksums,
)
from fillgate.llm.substrings import remove_repeated_passages
from fillgate.llm.tokens import resolve_tokenizer_path
from fillgate.llm.words import WORD_PATTERN
from fillgate.session import build_session
from fillgate.sources.files import HadoopFiles
from fillgate.sources.tables import load_table, store_table, table_path
from fillgate.workspace import scratch_folder

_SUCCESS_MARKER = "_FINISHED"


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents."""
    table = AliasedTable(docs, "text", "source")
    text_col, source_col = map(table.alias, ("text", "source"))
    flagged_df = apply_quality_rules(table.rows, text_col=text_col, host_col=source_col)
    return _with_updated_char_counts(
        table, flagged_df.filter("kept"), F.col("n_removed_lines") > 0
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages found in a lower-ID document; drop documents that lose every word."""
    table = AliasedTable(docs, "doc_id", "text")
    id_col, text_col = map(table.alias, ("doc_id", "text"))
    deduped_df = remove_repeated_passages(table.rows, id_col=id_col, text_col=text_col)
    is_shortened = F.col("n_removed") > 0
    return _with_updated_char_counts(
        table,
        deduped_df.filter(~is_shortened | F.col(text_col).rlike(WORD_PATTERN)),
        is_shortened,
    )


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, with source weights cycling through 1, 2 and 3."""
    table = AliasedTable(docs, "doc_id", "text", "source")
    id_col, text_col, source_col = map(table.alias, ("doc_id", "text", "source"))
    mixed_df = mix_sources(
        table.rows,
        SOURCE_WEIGHTS,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
    )
    return table.restore(explode_copies(mixed_df), {})


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk's token IDs and position in a 4,096-token sequence."""
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path(VOCABULARY), end_id=END_ID)
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", resample_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each stage's output as Parquet."""
    return run_with_checkpoints(spark, sf_dir, scratch_folder(spark, "corpus"))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Run all stages, checkpointing each output to `output_dir` as `<stage>.parquet`.

    After a crash, rerunning with the same input and `run_id` resumes at the first incomplete stage.
    """
    fs = HadoopFiles(spark)
    run_metadata = {"input": sf_dir, "run_id": run_id or uuid.uuid4().hex}
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        marker_path = f"{table_path(output_dir, name)}/{_SUCCESS_MARKER}"
        if fs.read_marker(marker_path) == run_metadata:
            docs = load_table(spark, output_dir, name)
        else:
            docs = store_table(stage(spark, docs, sf_dir), output_dir, name)
            fs.write_marker(marker_path, run_metadata)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("destination", help="the folder for each stage's result")
    parser.add_argument(
        "--run-id", help="repeat it after a crash to keep the finished stages"
    )
    parser.add_argument("--master", help="by default the one given to spark-submit")
    args = parser.parse_args(argv)
    run_with_checkpoints(
        build_session(args.master), args.tables, args.destination, args.run_id
    )


def _with_updated_char_counts(
    table: AliasedTable, df: DataFrame, is_shortened: Column
) -> DataFrame:
    if "n_chars" not in table:
        return table.restore(df, {})
    n_chars = F.when(is_shortened, F.length(table["text"])).otherwise(table["n_chars"])
    return table.restore(df, {"n_chars": n_chars})


if __name__ == "__main__":
    main()
