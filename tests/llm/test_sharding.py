"""Tests for shard assignment by hierarchical weighted rendezvous hashing."""

import math
import struct
from collections import Counter, defaultdict

import pytest
import xxhash

from blotter.errors import ConfigurationError
from blotter.llm.sharding import Shard, ShardTree, assign_shards
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    TEXT_SCHEMA,
    uses_python_worker,
    with_colliding_columns,
)
from tests.support import get_executed_plan, to_sorted_tuples

REGULAR_TREE = ShardTree.regular(2, 2, 2)
UNEVEN_TREE = ShardTree(
    (Shard(0, 0, 5, 1), Shard(0, 3, 2, 3), Shard(4, 0, 9, 4), Shard(4, 1, 1, 0))
)
NUM_KEYS = 40_000


def count_shard_reassignments(spark, old_tree, new_tree):
    assignments_df = (
        spark.range(NUM_KEYS)
        .select(old_tree.locate("id"), new_tree.locate("id"))
        .toDF("old", "new")
    )
    return Counter(
        move for move in to_sorted_tuples(assignments_df) if move[0] != move[1]
    )


def find_expected_shard(tree, key):
    candidates = [shard for shard in tree.shards if shard.weight]
    for depth, level in enumerate(("region", "rack", "shard")):
        scores = {}
        for node_id in {shard[depth] for shard in candidates}:
            hash_value = 42
            for part in (
                f"{level}:0".encode(),
                struct.pack("<q", key),
                struct.pack("<i", node_id),
            ):
                hash_value = xxhash.xxh64_intdigest(part, hash_value)
            weight = sum(
                shard.weight for shard in candidates if shard[depth] == node_id
            )
            scores[node_id] = math.log1p(-(hash_value >> 11) / 2**53) / weight
        candidates = [
            shard for shard in candidates if shard[depth] == max(scores, key=scores.get)
        ]
    return candidates[0].number


def test_assignment_matches_reference_and_is_proportional_to_weight(spark):
    shard_by_key = dict(
        to_sorted_tuples(
            spark.range(NUM_KEYS).select("id", UNEVEN_TREE.locate("id").alias("shard"))
        )
    )
    assert all(
        shard_by_key[key] == find_expected_shard(UNEVEN_TREE, key) for key in range(500)
    )
    shares = {
        shard: count / NUM_KEYS
        for shard, count in Counter(shard_by_key.values()).items()
    }
    assert shares == pytest.approx({5: 1 / 8, 2: 3 / 8, 9: 4 / 8}, abs=0.01)


@pytest.mark.parametrize(
    "tree", [REGULAR_TREE, REGULAR_TREE.grown()], ids=["ninth", "tenth"]
)
def test_adding_shard_reassigns_only_its_share_of_keys(spark, tree):
    reassignments = count_shard_reassignments(spark, tree, tree.grown())
    assert {new for _, new in reassignments} == {len(tree.shards)}
    assert reassignments.total() / NUM_KEYS == pytest.approx(
        1 / (len(tree.shards) + 1), abs=0.01
    )


def test_reassigns_keys_only_where_weights_change(spark):
    reweighted_tree = REGULAR_TREE.with_shard(Shard(0, 0, 0, 1.5)).with_shard(
        Shard(0, 0, 1, 0.5)
    )
    assert set(count_shard_reassignments(spark, REGULAR_TREE, reweighted_tree)) == {
        (1, 0)
    }
    reassignments = count_shard_reassignments(
        spark, REGULAR_TREE, REGULAR_TREE.with_shard(Shard(0, 0, 8))
    )
    assert (
        all(new in (0, 1, 2, 3, 8) for _, new in reassignments)
        and (2, 3) not in reassignments
    )


def test_slots_are_contiguous_and_independent_of_partitioning(frame):
    rows = [(key, None) for key in [*range(3000), 7, None, None]] + [
        (-1, "x" * 10**6),
        (-2, ""),
    ]
    documents_df = with_colliding_columns(frame(rows, TEXT_SCHEMA)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = assign_shards(documents_df, REGULAR_TREE)
    assert sharded_df.columns == [*documents_df.columns, "slot"]
    assert not uses_python_worker(get_executed_plan(sharded_df))
    actual = to_sorted_tuples(sharded_df)
    slots_by_shard = defaultdict(list)
    for _, _, *extra_values, shard, slot in actual:
        assert extra_values == COLLIDING_COLUMNS
        slots_by_shard[shard].append(slot)
    assert len(actual) == len(rows) and set(slots_by_shard) == set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        to_sorted_tuples(assign_shards(documents_df.repartition(5), REGULAR_TREE))
        == actual
    )


def test_rejects_invalid_shard_layouts():
    for shards in [(), (Shard(0, 0, 0, -1),), (Shard(0, 0, 0), Shard(1, 0, 0))]:
        with pytest.raises(ConfigurationError):
            ShardTree(shards)
