"""Tests that Maglev hashing balances slots across shards and moves few rows on resharding."""

import numpy as np
import pytest

from roadpulse.llm.sharding import assign_shards, build_maglev_table, write_shards
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents,
    make_edge_case_documents,
)


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert np.ptp(np.bincount(build_maglev_table(range(37)))) == 1


def test_removing_shard_reassigns_few_other_slots():
    before = build_maglev_table(range(50))
    after = build_maglev_table(set(range(50)) - {17})
    assert 17 not in after
    assert (before != after)[before != 17].mean() < 0.01


@pytest.mark.parametrize(
    "shards, slots", [([], 7), ([-1], 7), (range(3), 9), (range(9), 7)]
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        build_maglev_table(shards, slots)


def test_assigns_shards_from_lookup_table_without_shuffle(spark):
    sharded_df = assign_shards(spark.range(5_000), range(5), key="id", slots=503)
    lookup_table = build_maglev_table(range(5), 503)
    rows = sharded_df.selectExpr("shard", "xxhash64(id) AS hash").collect()
    assert len(rows) == 5_000 and all(
        row.shard == lookup_table[row.hash % 503] for row in rows
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_preserves_edge_case_rows(spark, tmp_path):
    rows = write_shards(
        make_edge_case_documents(spark), str(tmp_path / "out"), range(3), slots=307
    ).collect()
    assert len(rows) == 8 and len({row.shard for row in rows if row.doc_id == 5}) == 1
    partition_dirs = {path.name for path in (tmp_path / "out").glob("shard=*")}
    assert partition_dirs == {f"shard={row.shard}" for row in rows}
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        make_documents(spark, []), str(tmp_path / "out"), range(3), slots=307
    ).isEmpty()
