"""Tests for license scanning, using a synthetic repository."""

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fillgate.llm.license_notices import NOTICES, ALL_RIGHTS_RESERVED
from fillgate.llm.licenses import UNRECOGNIZED, NoticeMatcher, scan_licenses
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)


def get_longest_notice(name):
    return max(NOTICES[name], key=len)


def match_licenses(texts, whole=False):
    matcher = NoticeMatcher(NOTICES, min_cosine=0.7)
    return matcher.match(
        pa.array(texts, pa.string()), np.full(len(texts), whole)
    ).to_pylist()


def make_files_df(spark, rows):
    return spark.createDataFrame(
        rows, "repository string, path string, text string"
    ).coalesce(3)


@pytest.mark.parametrize("name", NOTICES)
def test_detects_notice_in_wrapped_comment_anywhere_in_file(name):
    lines = [
        "Copyright (c) 2031 Madeup Widgets",
        "",
        *textwrap.wrap(get_longest_notice(name), 60),
    ]
    comment = "\n".join(f" * {line}" for line in lines)
    texts = [
        f"/*\n{comment}\n */\nint main();",
        f"{generate_text(1, 30_000)}\n{comment.upper()}",
    ]
    assert [match["license"] for match in match_licenses(texts)] == [name, name]


def test_score_matches_tfidf_cosine_similarity():
    def count_terms(text):
        return Counter(re.findall("[0-9a-z]+", text.lower()))

    def compute_tfidf(text):
        doc_freqs = {
            term: sum(term in template for template in templates)
            for term in count_terms(text)
        }
        idf = {
            term: math.log((1 + len(templates)) / (1 + n)) + 1
            for term, n in doc_freqs.items()
        }
        weights = {term: n * idf[term] for term, n in count_terms(text).items()}
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    notice_texts = [text for texts in NOTICES.values() for text in texts]
    templates = list(map(count_terms, notice_texts))
    line = "This tool is licensed under the GNU General Public License, version 3."
    best_score = max(
        sum(w * compute_tfidf(text).get(t, 0) for t, w in compute_tfidf(line).items())
        for text in notice_texts
    )
    assert match_licenses([line]) == [
        {"license": "GPL-3.0", "score": pytest.approx(best_score)}
    ]


def test_ignores_plain_text_and_prefers_full_notice_over_all_rights_reserved():
    plain_texts = [
        None,
        "",
        "...",
        "Mit.",
        "Of the and to the.",
        "He lost his license in version two.",
    ]
    assert (
        match_licenses(plain_texts)
        == match_licenses(plain_texts, whole=True)
        == [None] * len(plain_texts)
    )
    assert match_licenses([None]) == match_licenses([generate_text(1, 9)]) == [None]
    reserved_text = "All rights reserved.\nsome other words here\n"
    matches = match_licenses(
        [reserved_text, reserved_text + get_longest_notice("BSD-3-Clause")]
    )
    assert [match["license"] for match in matches] == [
        ALL_RIGHTS_RESERVED,
        "BSD-3-Clause",
    ]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_files_inherit_license_from_nearest_ancestor(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    mit = ("MIT", "LICENSE")
    gpl = ("GPL-3.0", "lib/COPYING.txt")
    no_license = (None, None, None)
    cases = [
        ("r", "LICENSE", get_longest_notice("MIT"), "license_file", *mit),
        ("r", "main.c", "int main();", "inherited", *mit),
        ("r", "main.c", "int main();", "inherited", *mit),
        ("r", "library/license.py", None, "inherited", *mit),
        ("r", "lib/COPYING.txt", get_longest_notice("GPL-3.0"), "license_file", *gpl),
        ("r", "lib/LICENCE", "see there", "license_file", UNRECOGNIZED, "lib/LICENCE"),
        ("r", "/lib//deep/er/a.c", "", "inherited", *gpl),
        (
            "r",
            "lib/b.c",
            "// SPDX-License-Identifier: MPL-2.0",
            "header",
            "MPL-2.0",
            "lib/b.c",
        ),
        ("r", "odd/LICENSE.md", None, "license_file", UNRECOGNIZED, "odd/LICENSE.md"),
        ("r", "odd/LICENSE", "ask first", "license_file", UNRECOGNIZED, "odd/LICENSE"),
        ("r", "odd/c.c", "x", "inherited", UNRECOGNIZED, "odd/LICENSE"),
        ("r", None, "x", *no_license),
        ("other", "lib/a.c", "x", *no_license),
        (None, "LICENSE", "Released under the MIT License.", "license_file", *mit),
        (None, "a/b", "x", "inherited", *mit),
    ]
    files_df = with_conflicting_columns(
        make_files_df(spark, [case[:3] for case in cases]), "directory", "License"
    )
    result_df = scan_licenses(files_df)
    result_rows = result_df.collect()
    assert_rows_equal(
        [
            (r.repository, r.path, r.origin, r.license, r.license_path)
            for r in result_rows
        ],
        [case[:2] + case[3:] for case in cases],
    )
    assert_columns_preserved(result_df, result_rows)


def test_handles_empty_input(spark):
    assert scan_licenses(make_files_df(spark, [])).isEmpty()
