"""Tests for the corpus queries, using the sample tables."""

import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from fillgate.llm import queries, queries_sql
from fillgate.llm.tokens import resolve_tokenizer_path
from tests.comparing import assert_matches_sql, assert_rows_equal

SQL_BY_QUERY = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.document_quality: queries_sql.DOCUMENT_QUALITY,
    queries.deduplicated_passages: queries_sql.DEDUPLICATED_PASSAGES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}


@pytest.fixture(scope="module")
def texts(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet").set_index("doc_id").text


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), SQL_BY_QUERY[query], medium_dir)


def test_every_source_is_within_one_percent_of_target(spark, medium_dir, texts):
    mixed_pdf = queries.source_mixture(spark, medium_dir).toPandas()
    assert (
        sorted(mixed_pdf.doc_id) == sorted(texts.index)
        and (mixed_pdf.taken <= 3 * mixed_pdf["size"]).all()
    )
    sources_pdf = mixed_pdf.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert sources_pdf.target.sum() == pytest.approx(mixed_pdf["size"].sum())
    np.testing.assert_allclose(sources_pdf.taken, sources_pdf.target, rtol=0.01)


def test_packed_checksums_match_full_text_tokenization(spark, medium_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY))
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    assert sum(p.length for p in pieces) > 0.99 * 4096 * len(
        {p.sequence_id for p in pieces}
    )


def test_shards_contain_every_document(spark, medium_dir, texts):
    shards_df = queries.document_shards(spark, medium_dir).select(
        "doc_id", "text_sha256"
    )
    assert_rows_equal(
        shards_df, [(n, sha256(text.encode()).hexdigest()) for n, text in texts.items()]
    )
