"""Tests for shard lookup table balance and stability, and for shard write/read round trips."""

from collections import Counter

import pytest

from fillgate.llm.sharding import (
    assign_shards,
    lookup_table,
    numbered_shards,
    write_shards,
)
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def test_allocates_slots_by_weight_regardless_of_shard_order():
    shard_names = numbered_shards(10)
    assert set(Counter(lookup_table(shard_names, 1009)).values()) == {100, 101}
    assert lookup_table(shard_names[::-1], 1009) == lookup_table(shard_names, 1009)
    slot_counts = Counter(lookup_table({"a": 1, "b": 3}, 1009))
    assert slot_counts["b"] == pytest.approx(3 * slot_counts["a"], abs=3)


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = lookup_table(numbered_shards(64))
    after = lookup_table(numbered_shards(65))
    extra_reassignments = sum(
        old != new != "shard-00064" for old, new in zip(before, after)
    )
    assert extra_reassignments < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (["a"], 9), ({"a": 0}, 7), (list("abc"), 2)]
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        lookup_table(shards, size)


def test_assigns_shards_without_shuffle_and_round_trips_rows(spark, tmp_path):
    rows = [*((n, "text", "a") for n in range(600)), *make_edge_case_rows()]
    shard_names = ["007", "b c", "d"]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "shard", "SLOT")
    sharded_df = assign_shards(docs_df, ["doc_id"], shard_names, table_size=101)
    assert "Exchange hashpartitioning" not in physical_plan(sharded_df)

    stored_rows = write_shards(sharded_df, f"{tmp_path}/shards").collect()
    shard_by_slot = lookup_table(shard_names, 101)
    assert_rows_equal([row[:3] for row in stored_rows], rows)
    assert all(row.shard == shard_by_slot[row.slot] for row in stored_rows)
    assert len({(row.doc_id, row.shard) for row in stored_rows}) == len(
        {row[0] for row in rows}
    )
    assert min(Counter(row.shard for row in stored_rows).values()) > 160
    assert_columns_preserved(sharded_df, stored_rows)


def test_handles_empty_input(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, []), ["doc_id"], ["a"], table_size=7
    )
    assert write_shards(sharded_df, f"{tmp_path}/shards").isEmpty()
