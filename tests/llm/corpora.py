"""Small test corpora and reference helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "host",
    "draw",
    "place",
    "factors",
    "_input_0",
    "_word",
    "a.`b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, length: int) -> str:
    """Generate a deterministic sequence of `length` random words specific to `seed`."""
    rng = random.Random(str(seed))
    syllables = "ka", "lo", "mi", "né", "ru", "ßa", "to", "vi", "𝄞"
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 6))) for _ in range(length)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in each column, empty and long texts, and duplicate rows and IDs."""
    texts = [None, "", " \t\n\x0b\x0c\r", "one", "a\u00a0b\u2003c"]
    texts += ["x" * 70_000, generate_text("long", 30_000)]
    duplicate_row = first_id + 50, generate_text("repeated", 80), "a"
    return [
        *((first_id + i, text, "a") for i, text in enumerate(texts)),
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text("same id", 80), "a"),
        (None, generate_text("no id", 80), "b"),
        (None, generate_text("repeated", 80), "b"),
        (first_id + 60, generate_text("no source", 80), None),
        (None, None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)),
    )


def assert_columns_preserved(
    result_df: DataFrame, rows: Sequence, names: Sequence[str] = CONFLICTING_COLUMNS
) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert all(row[name] == "mine" for row in rows for name in names)
