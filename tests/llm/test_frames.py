"""Tests for the shared DataFrame helpers."""

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from fillgate.llm import frames
from fillgate.llm.frames import (
    AliasedTable,
    split_by_key_membership,
    spread,
    filter_duplicate_keys,
)
from fillgate.operators.columns import MissingColumnsError
from fillgate.sources.tables import store_table
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_result_column_replaces_input_column_with_same_name(spark):
    table = AliasedTable(
        spark.createDataFrame([(1, 2, 3)], ["SIZE", "a.b", "other"]), "a.b"
    )
    result_df = table.restore(
        table.rows, {"size": table["a.b"] * 10, "new": F.lit(0)}, ["other"]
    )
    assert result_df.columns == ["size", "a.b", "new"]
    assert_rows_equal(result_df, [(20, 2, 0)])
    with pytest.raises(MissingColumnsError):
        AliasedTable(result_df, "text")


def test_spread_rewrites_only_tables_with_few_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 4)
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    single_file_df = store_table(docs_df.coalesce(1), str(tmp_path), "documents")
    repartitioned_df = spread(single_file_df)
    assert (
        len(repartitioned_df.inputFiles()) == 4
        and repartitioned_df.dtypes == single_file_df.dtypes
    )
    assert_rows_equal(repartitioned_df, collect_rows(single_file_df))
    assert all(
        spread(df) is df for df in (spark.range(9, numPartitions=2), docs_df.limit(0))
    )


def test_finds_duplicate_keys_regardless_of_skew(spark):
    keys = [7] * 400 + [1, 1, 2, 2, 2] + list(range(100, 700))
    df = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    assert_rows_equal(filter_duplicate_keys(df, "key"), list(enumerate(keys))[:405])


@pytest.mark.parametrize(("most_words", "most_suspects"), [(1 << 20, 200), (1, 1000)])
def test_bitmap_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words, most_suspects
):
    monkeypatch.setattr(frames, "MAX_BITMAP_WORDS", most_words)
    candidates, unmatched = map(
        collect_rows,
        split_by_key_membership(spark.range(1000), spark.range(100), ["id"]),
    )
    assert sorted(candidates + unmatched) == [(n,) for n in range(1000)]
    assert all(n >= 100 for (n,) in unmatched) and len(candidates) <= most_suspects
