"""Tests for distributed union-find and the packed join on hash keys."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from roadpulse.llm.arrays import mix64
from roadpulse.llm.buckets import map_buckets
from roadpulse.llm.components import merge_similar_components, connected_components
from roadpulse.runtime import create_local_dataframe
from tests.llm.corpus import brute_force_connected_components


def test_chain_and_star_components_are_merged_across_tasks(spark):
    chain = random.Random(1).sample(range(100), 100)
    star = [(leaf, 999) for leaf in range(200, 300)]
    edges = [*zip(chain, chain[1:]), *star, (500, 501), (501, 500), (7, 7)]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task=60
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([*range(200, 300), 999], 200)
    assert dict(actual.collect()) == expected | {500: 500, 501: 500}


def test_tiled_large_bucket_matches_brute_force_components(spark):
    values = sorted(random.Random(2).sample(range(400), 120))
    members = create_local_dataframe(
        spark, [(1, value) for value in values], "key long, id long"
    )

    def make_matcher(tile):
        ids = tile["id"].to_numpy()
        assert len(ids) < 60
        return lambda index: abs(ids - ids[index]) <= 4

    empty_components = create_local_dataframe(spark, [], "id long, component long")
    items = members.selectExpr("id", "1 AS weight")
    actual = dict(
        merge_similar_components(
            empty_components, members, items, make_matcher, 12
        ).collect()
    )
    expected = brute_force_connected_components(values, lambda a, b: abs(a - b) <= 4)
    assert [actual.get(value, value) for value in values] == [
        values[i] for i in expected
    ]


def test_hot_key_is_split_without_losing_ids(spark):
    def generate_entries(batch):
        ids = batch["id"].to_numpy()
        yield mix64(np.where(ids % 3, ids % 5_000 + 1, 0).astype(np.uint64)), ids

    def to_record_batch(buckets):
        return pa.record_batch(
            buckets._asdict() | {"held": [len(buckets.ids)] * len(buckets.ids)}
        )

    schema = "keys long, ids long, is_first boolean, is_crowded boolean, held long"
    result = map_buckets(
        spark.range(12_000, numPartitions=4),
        generate_entries,
        3,
        to_record_batch,
        schema,
    )
    buckets = defaultdict(list)
    for row in result.orderBy("ids").collect():
        buckets[row.keys].append(row)
    assert sum(map(len, buckets.values())) == 12_000
    for bucket in buckets.values():
        assert [row.is_first for row in bucket] == [True] + [False] * (len(bucket) - 1)
        assert all(
            row.is_crowded == (len(bucket) > 3) and row.held <= 1_000 for row in bucket
        )
