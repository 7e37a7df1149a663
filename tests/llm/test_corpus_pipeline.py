"""Tests for each corpus pipeline stage, using a synthetic corpus with known defects."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run, run_with_checkpoints
from fillgate.sources.tables import store_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

RESULT_COLUMNS = "kept", "copies", "n_removed"


def make_corpus_df(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    return with_conflicting_columns(docs_df, *RESULT_COLUMNS)


def test_removes_low_quality_and_duplicate_text_and_keeps_clean_documents(
    spark, tmp_path
):
    clean_texts = {n: generate_text(n, 100 + 5 * n) for n in range(30)}
    passage = " ".join(clean_texts[3].split()[10:70])
    rows = [
        *(
            (n, f"{text}\nSubscribe to our letter", "abc"[n % 3])
            for n, text in clean_texts.items()
        ),
        (100, "too short", "a"),
        (101, "buy now " * 50, "a"),
        (102, clean_texts[1], "b"),
        (103, clean_texts[2] + " reposted", "b"),
        (104, f"{generate_text('new', 100)} {passage}", "c"),
        (105, passage, "c"),
    ]
    docs_df, results = make_corpus_df(spark, rows), {}
    input_dtypes = docs_df.dtypes
    for name, stage in STAGES:
        docs_df = store_table(stage(spark, docs_df, str(tmp_path)), str(tmp_path), name)
        results[name] = docs_df.collect()
        if name != "packing":
            assert docs_df.dtypes == input_dtypes
            assert_columns_preserved(
                docs_df, results[name], [*CONFLICTING_COLUMNS, *RESULT_COLUMNS]
            )

    def get_stage_texts(name):
        assert all(row.n_chars == len(row.text) for row in results[name])
        return {row.doc_id: row.text for row in results[name]}

    assert set(get_stage_texts("quality_rules")) == {*clean_texts, 102, 103, 104, 105}
    assert set(get_stage_texts("near_dedup")) == {*clean_texts, 104, 105}
    assert get_stage_texts("substring_dedup") == {
        **clean_texts,
        104: generate_text("new", 100) + " ",
    }

    word_counts = Counter()
    for row in results["mixing"]:
        word_counts[row.source] += len(words(row.text))
    assert [
        round(6 * word_counts[source] / word_counts.total()) for source in "abc"
    ] == [1, 2, 3]
    packed_counts = Counter(
        piece.doc_id for piece in results["packing"] if piece.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in results["mixing"])


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    docs_df = make_corpus_df(spark, make_edge_case_rows())
    results = {
        name: stage(spark, docs_df, str(tmp_path)).collect() for name, stage in STAGES
    }
    assert len(results["quality_rules"]) == 7
    assert len(results["near_dedup"]) == len(make_edge_case_rows()) - 2
    assert len(results["substring_dedup"]) == len(make_edge_case_rows()) - 1
    assert Counter(row.source for row in results["mixing"])[None] == 3
    assert sum(piece.start == 0 for piece in results["packing"]) == len(
        make_edge_case_rows()
    )


def test_handles_empty_corpus(spark, tmp_path):
    store_table(make_corpus_df(spark, []), str(tmp_path), "documents")
    packed_df = run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(name):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            suffix = (
                F.raise_error("power cut") if name in failing_stages else F.lit(name)
            )
            return docs_df.withColumn("text", F.concat("text", suffix))

        return name, stage

    def run_pipeline(run_id):
        started_stages.clear()
        text = (
            run_with_checkpoints(spark, str(tmp_path), f"{tmp_path}/stages", run_id)
            .first()
            .text
        )
        return "".join(started_stages), text

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [make_append_stage(name) for name in "abc"]
    )
    store_table(make_documents_df(spark, [(1, "-", None)]), str(tmp_path), "documents")
    with pytest.raises(Exception, match="power cut"):
        run_pipeline("monday")
    failing_stages.clear()
    assert run_pipeline("monday") == ("bc", "-abc")
    assert run_pipeline("monday") == ("", "-abc")
    store_table(make_documents_df(spark, [(1, "+", None)]), str(tmp_path), "documents")
    assert run_pipeline("tuesday") == ("abc", "+abc")
