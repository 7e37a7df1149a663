"""Detect licenses by TF-IDF cosine similarity to notice templates, with directory inheritance.

A file's own header determines its license. A file without one inherits from the license file of its
nearest ancestor directory, found by joining each directory's ancestor paths to those files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fillgate.llm.arrays import (
    numbers,
    counts_to_group_ids,
    concat_ranges,
    run_starts,
    slice_batches,
    unpack_bytes,
)
from fillgate.llm.frames import AliasedTable, let
from fillgate.llm.license_notices import NOTICES
from fillgate.llm.words import Words
from fillgate.operators.joins import join_lookup
from fillgate.session import register_pickle_by_value
from fillgate.workspace import materialize

register_pickle_by_value(__name__)

LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*)?(\.(txt|md|rst|lesser))?\z"

# Assigned to a license file that matches no template. It still overrides any ancestor's license.
UNRECOGNIZED = "NOASSERTION"

# Avoid false positives from a single shared term, such as the German word "mit".
MIN_SHARED_TERMS = 2

# Terms are lowercased runs of letters and digits; every other ASCII byte becomes a space.
_TERM_BYTES = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()), "u1"
)


class NoticeMatcher:
    """Match texts against TF-IDF vectors of license templates, with IDF fitted on the templates.

    Out-of-vocabulary terms get the highest weight, so they lower the cosine similarity the most.
    """

    def __init__(
        self, templates: Mapping[str, Sequence[str]], min_cosine: float
    ) -> None:
        self._min_cosine = min_cosine
        self._names = np.array(
            [name for name in sorted(templates) for _ in templates[name]]
        )
        texts = [text for name in sorted(templates) for text in templates[name]]
        words = _terms(*unpack_bytes(pa.array(texts, pa.string())))
        if not texts or not words.counts.all():
            raise ValueError("There must be templates, and each must have a word.")
        self._vocabulary, term_ids = np.unique(words.hashes(), return_inverse=True)
        counts = np.zeros((len(self._vocabulary) + 1, len(texts)))
        np.add.at(counts, (term_ids, counts_to_group_ids(words.counts)), 1)
        self._idf = (
            np.log((1 + len(texts)) / (1 + np.count_nonzero(counts, axis=1))) + 1
        )
        vectors = counts * self._idf[:, None]
        self._vectors = vectors / np.linalg.norm(vectors, axis=0)

    def match(self, texts: pa.Array, include_full_text: np.ndarray) -> pa.StructArray:
        """Return the `license` and `score` for each text, or null if nothing matches.

        If several spans match, the one with the largest unnormalized dot product is chosen, so a
        full notice outranks an adjacent "All rights reserved".
        """
        data, offsets = unpack_bytes(texts)
        words = _terms(data, offsets)
        hashes = words.hashes()
        oov_id = len(self._vocabulary)
        term_ids = np.searchsorted(self._vocabulary, hashes) % oov_id
        term_ids[self._vocabulary[term_ids] != hashes] = oov_id
        line_breaks = np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
        starts, ends = _find_candidate_spans(
            words.offsets, line_breaks, term_ids != oov_id, include_full_text
        )

        positions = concat_ranges(starts, ends - starts)
        span_ids = counts_to_group_ids(ends - starts)
        positions = positions[np.lexsort((hashes[positions], span_ids))]
        term_starts = run_starts(span_ids, hashes[positions])
        span_terms = term_ids[positions[term_starts]]
        span_offsets = run_starts(span_ids[term_starts])
        weights = np.diff(term_starts, append=len(positions)) * self._idf[span_terms]
        norms = np.sqrt(np.add.reduceat(weights**2, span_offsets))
        dot_products = np.column_stack(
            [
                np.add.reduceat(weights * vector[span_terms], span_offsets)
                * (
                    np.add.reduceat(
                        vector[span_terms] > 0, span_offsets, dtype=np.int64
                    )
                    >= MIN_SHARED_TERMS
                )
                for vector in self._vectors.T
            ]
        )

        raw_scores = dot_products.max(axis=1)
        text_ids = np.searchsorted(words.offsets, starts, "right") - 1
        matched_spans = np.flatnonzero(raw_scores >= self._min_cosine * norms)
        matched_spans = matched_spans[
            np.lexsort((-raw_scores[matched_spans], text_ids[matched_spans]))
        ]
        best_spans = matched_spans[run_starts(text_ids[matched_spans])]
        matches = pa.StructArray.from_arrays(
            [
                pa.array(
                    self._names[dot_products[best_spans].argmax(axis=1)], pa.string()
                ),
                np.minimum(raw_scores[best_spans] / norms[best_spans], 1.0),
            ],
            ["license", "score"],
        )
        match_indices = np.full(len(texts), -1)
        match_indices[text_ids[best_spans]] = np.arange(len(best_spans))
        return matches.take(pa.array(match_indices, mask=match_indices < 0))


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    *,
    min_cosine: float = 0.7,
    repository_col: str = "repository",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Replace each file's text with its `license`, cosine `score`, `origin` and `license_path`.

    `origin` is "header" for a notice anywhere in the file, "license_file" for a license file itself,
    or "inherited". All four columns are null if there is no license. If a directory has several
    license files, the highest-scoring one is used, with ties broken by ascending name.

    All rows are returned, including duplicates. A null or empty text has no notice. A file with a
    null path inherits nothing, and rows with a null repository are treated as one repository. Other
    columns pass through unless their name collides with an output column.
    """
    matcher = NoticeMatcher(templates, min_cosine)

    @F.arrow_udf("license string, score double")
    def match_notice(texts: pa.Array, include_full_text: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts, "whole": include_full_text})], "text"
        )
        return pa.concat_arrays(
            [matcher.match(b["text"], numbers(b, "whole")) for b in batches]
        )

    table = AliasedTable(files, repository_col, path_col, text_col)
    path = table[path_col]
    path_parts = F.array_remove(F.split(path, "/"), "")
    is_license_file = (
        F.try_element_at(path_parts, F.lit(-1)).rlike(LICENSE_FILE).eqNullSafe(True)
    )
    dir_parts = F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0)))
    scanned = table.rows.withColumns(
        {
            "repository": table[repository_col],
            "directory": F.array_join(dir_parts, "/"),
            "governs": is_license_file,
            "notice": match_notice(table[text_col], is_license_file),
        }
    )
    scanned = materialize(scanned.drop(table.alias(text_col)), "notices")

    license_info = F.struct(
        F.coalesce("notice.license", F.lit(UNRECOGNIZED)).alias("license"),
        F.coalesce("notice.score", F.lit(0.0)).alias("score"),
        F.when(F.col("governs"), "license_file").otherwise("header").alias("origin"),
        path.alias("license_path"),
    )
    scanned = scanned.withColumn(
        "own", F.when(F.expr("governs OR notice IS NOT NULL"), license_info)
    )
    joined = join_lookup(
        scanned,
        _resolve_inherited_licenses(scanned),
        ["repository", "directory"],
        nulls_match=True,
    )
    resolved = F.coalesce(
        "own", F.col("inherited").withField("origin", F.lit("inherited"))
    )
    output_cols = {
        name: resolved[name] for name in ("license", "score", "origin", "license_path")
    }
    return table.restore(joined, output_cols, without=[text_col])


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve each directory's license from the nearest license file in it or an ancestor."""
    sort_key = F.struct(-F.col("own.score"), "own.license_path", "own.license")
    declared_licenses = (
        scanned.filter("governs")
        .groupBy("repository", F.col("directory").alias("ancestor"))
        .agg(F.min_by("own", sort_key).alias("inherited"))
    )
    ancestors = let(
        F.split("directory", "/"),
        lambda path_parts: F.transform(
            F.sequence(F.lit(0), F.size(path_parts)),
            lambda depth: F.array_join(F.slice(path_parts, 1, depth), "/"),
        ),
    )
    directories = scanned.select("repository", "directory").distinct()
    dir_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    return (
        join_lookup(
            dir_ancestors,
            declared_licenses,
            ["repository", "ancestor"],
            "inner",
            nulls_match=True,
        )
        .groupBy("repository", "directory")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )


def _terms(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words.in_bytes(_TERM_BYTES[data], offsets)


def _find_candidate_spans(
    offsets: np.ndarray,
    line_breaks: np.ndarray,
    in_vocab: np.ndarray,
    include_full_text: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word offsets of spans that may be license notices.

    Candidates are lines with at least half their terms in the vocabulary, runs of such lines, and
    entire texts flagged by `include_full_text`.
    """
    boundaries = np.union1d(offsets, line_breaks)
    starts, ends = boundaries[:-1], boundaries[1:]
    is_candidate = (
        2 * np.add.reduceat(in_vocab, starts, dtype=np.int64) >= ends - starts
    )
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] != ends[:-1]) | np.isin(starts[1:], offsets)
    full_text_mask = include_full_text & (np.diff(offsets) > 0)
    return (
        np.concatenate([starts, starts[is_run_start], offsets[:-1][full_text_mask]]),
        np.concatenate(
            [ends, ends[np.roll(is_run_start, -1)], offsets[1:][full_text_mask]]
        ),
    )
