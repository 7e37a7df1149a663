"""Tests for quality rules against a pure Python reference, using synthetic text."""

import random
from collections import Counter

from fillgate.llm.quality import QualityRules, apply_quality_rules
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_computes_metrics_for_repetitive_and_edge_case_texts(spark):
    rng = random.Random(0)
    noisy_texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "#é\t", "\r\n"], k=n))
        for n in range(0, 300, 5)
    ]
    passage = generate_text("twice", 15)
    boundary_texts = [
        f"{passage} {generate_text(1, filler_length)} {passage}"
        for filler_length in (70, 69)
    ]
    texts = [
        *noisy_texts,
        *boundary_texts,
        "a " * 9,
        "a " * 20_000,
        generate_text(2, 19),
        generate_text(3, 20),
    ]
    rows = [
        *((n, text, f"host {n}") for n, text in enumerate(texts)),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents_df(spark, rows), "KEPT", "n_words")
    )
    result_rows = result_df.collect()
    assert_rows_equal(
        [
            (row.doc_id, row.text, *(row[name] for name in METRIC_COLUMNS))
            for row in result_rows
        ],
        [(doc_id, text, *compute_expected_metrics(text)) for doc_id, text, _ in rows],
    )
    assert all(row.kept is not row.base_failed for row in result_rows)
    assert [compute_expected_metrics(text)[-1] for text in boundary_texts] == [
        False,
        True,
    ]
    assert_columns_preserved(result_df, result_rows)


def test_removes_boilerplate_per_host_and_rejects_documents_with_too_little_left(spark):
    footer = generate_text("footer", 25)
    bodies = {n: generate_text(n, 30) for n in range(40)}
    header_variants = ["Page 1 of 12", " page  22 OF 3\r", "PAGE\t7 of 7"]
    rows = [
        *((n, f"{header_variants[n]}\n{bodies[n]}\n\n{footer}", "a") for n in range(3)),
        (3, f"{generate_text(3, 24)}\n{footer}", "a"),
        (4, f"{generate_text(4, 19)}\nPage 5 of 6", "a"),
        *((n, f"{bodies[n]}\n{footer}", "at the limit") for n in (5, 6)),
        *((n, f"{bodies[n]}\n{footer}\n{footer}", None) for n in (7, 8, 9)),
        *((n, bodies[10], "mirror") for n in (10, 10, 11, 12, 13)),
    ]
    rules = QualityRules(max_line_documents=2, max_repeat_percent=100)
    result_df = apply_quality_rules(make_documents_df(spark, rows), rules)
    assert_rows_equal(
        result_df.select(
            "doc_id", "text", "n_removed_lines", "n_removed_words", "kept"
        ),
        [
            *((n, f"{bodies[n]}\n", 2, 29, True) for n in range(3)),
            (3, generate_text(3, 24), 1, 25, False),
            (4, generate_text(4, 19), 1, 4, False),
            *((n, f"{bodies[n]}\n{footer}", 0, 0, True) for n in (5, 6)),
            *((n, bodies[n], 2, 50, False) for n in (7, 8, 9)),
            *((n, bodies[10], 0, 0, True) for n in (10, 10, 11, 12, 13)),
        ],
    )
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Pandas", "Arrow")
    )


def test_applies_line_share_threshold_to_large_host_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    menu = "\n".join(generate_text(("menu", line), 2) for line in range(11))
    expected = {
        n: generate_text(n, 40) + ("\nquoted now and then" if n < 10 else "")
        for n in range(100)
    }
    rows = [
        (n, f"{menu}\n{text}" if n < 11 else text, "hot")
        for n, text in expected.items()
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, rows), QualityRules(max_line_share=0.1)
    )
    assert_rows_equal(result_df.select("doc_id", "text"), expected.items())


def test_handles_empty_input(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).isEmpty()
