"""Sharding: load balance, contiguous slots, clockwise probing and minimal reassignment."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank.llm.sharding import Ring, assign_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def assert_contiguous_and_balanced(assignments: list[tuple], shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(shards)]) <= 1


def test_hot_key_spans_shards_and_other_keys_stay_colocated(spark):
    rows = [(n, "hot" if n % 3 == 0 else f"pair {n // 3}") for n in range(3003)]
    sharded_rows = collect_sorted_rows(
        assign_shards(create_text_df(spark, rows), 8, key="text")
    )
    assert [row[:2] for row in sharded_rows] == rows
    assert_contiguous_and_balanced([row[2:] for row in sharded_rows], 8)
    shards_per_key = Counter(
        text for text, _ in {(text, shard) for _, text, shard, _ in sharded_rows}
    )
    assert (
        shards_per_key.pop("hot") >= 3
        and sum(count > 1 for count in shards_per_key.values()) <= 8
    )

    reordered_df = assign_shards(
        create_text_df(spark, rows[::-1]).repartition(7), 8, key="text"
    )
    assert collect_sorted_rows(reordered_df) == sharded_rows


def test_assignments_match_sequential_reference(spark):
    df = spark.range(900).selectExpr("id as doc_id", "if(id % 3 = 0, 0, id) as key")
    df = df.selectExpr("xxhash64(key) point", "xxhash64(doc_id) tie", "*")
    ring = Ring.of(6, 8)
    docs_by_arc = defaultdict(list)
    loads = Counter()
    expected = []
    for point, _, doc_id, _ in collect_sorted_rows(df):
        docs_by_arc[int((ring.points < point).sum())].append(doc_id)
    while any(docs_by_arc.values()):
        full_shards = {shard for shard, load in loads.items() if load == 150}
        for arc in sorted(docs_by_arc, key=lambda arc: len(docs_by_arc[arc])):
            shard = next(
                s for s in np.roll(ring.owners, -arc).tolist() if s not in full_shards
            )
            while docs_by_arc[arc] and loads[shard] < 150:
                expected.append((docs_by_arc[arc].pop(0), shard, loads[shard]))
                loads[shard] += 1
    sharded_df = assign_shards(df, 6, key="key", virtual_nodes=8)
    assert collect_sorted_rows(sharded_df, "doc_id", "shard", "slot") == sorted(
        expected
    )


def test_rows_skip_only_full_shards_and_adding_a_shard_moves_few_rows(spark):
    ids_df = spark.range(8000).selectExpr("id as doc_id", "xxhash64(id) as hashed")
    before, after = (
        collect_sorted_rows(assign_shards(ids_df, shards, slack=0.02))
        for shards in (8, 9)
    )
    loads = Counter(shard for _, _, shard, _ in before)
    ring = Ring.of(8, 256)
    overflow_count = 0
    assert max(loads.values()) == 1020
    for _, point, shard, _ in before:
        probe_order = np.roll(
            ring.owners, -np.searchsorted(ring.points, point)
        ).tolist()
        skipped_shards = probe_order[: probe_order.index(shard)]
        assert all(loads[skipped] == 1020 for skipped in skipped_shards)
        overflow_count += bool(skipped_shards)
    assert overflow_count > 0
    assert sum(old[2] != new[2] for old, new in zip(before, after)) < 1.5 * 8000 / 9


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_preserves_edge_case_rows_and_conflicting_columns(spark, shards):
    documents_df = with_conflicting_columns(create_text_df(spark, EDGE_CASE_TEXTS))
    sharded_df = assign_shards(documents_df, shards)
    assert sorted(sharded_df.columns) == sorted(documents_df.columns)
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "point") == sort_rows(
        (*r, "mine") for r in EDGE_CASE_TEXTS
    )
    assert_contiguous_and_balanced(
        collect_sorted_rows(sharded_df, "shard", "slot"), shards
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_text_df(spark, []), 8).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(create_text_df(spark, []), 0)
