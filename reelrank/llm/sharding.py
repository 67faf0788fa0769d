"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A row is assigned to the first node
clockwise of its key's hash whose shard has spare capacity. All rows in the arc between two nodes
share a probe sequence, so the allocation is computed from per-arc row counts alone. A row's rank in
ring order then determines its shard.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.columns import named
from reelrank.runtime import checkpoint

# Number of low bits that `monotonically_increasing_id` uses for the row offset within a partition.
ROW_BITS = 33


class Ring(NamedTuple):
    """A hash ring of sorted virtual node hashes (`points`) and their shard IDs (`owners`)."""

    points: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build the ring for shards 0 to `num_shards` - 1. New shards never move existing nodes."""
        names = (
            f"{shard}/{node}"
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        hashes = (xxh64_intdigest(name.encode()) for name in names)
        points = np.fromiter(hashes, np.uint64).view(np.int64)
        order = np.argsort(points, kind="stable")
        return cls(points[order], order // virtual_nodes)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column | str = "doc_id",
    tiebreaker: Column | str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard to each row.

    Shard size is capped at (1 + `slack`) times the mean row count, rounded up. With no slack, sizes
    differ by at most one. Higher slack reassigns fewer rows when a shard is added. Rows with the
    same `key` are colocated until their shard is full, then overflow to subsequent shards in
    `tiebreaker` hash order. This spreads hot keys of any size across both shards and tasks.

    Null is a valid key, and text length is not considered. Duplicate rows each get a slot. Existing
    `shard` and `slot` columns are replaced and all others are preserved. Empty input returns an
    empty result.
    """
    if min(num_shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "Shards and virtual nodes must be at least 1, and slack at least 0."
        )
    ring = Ring.of(num_shards, virtual_nodes)
    cols = map(named, df.drop("shard", "slot").columns)
    hashed_df = df.select(
        F.struct(*cols).alias("row"),
        F.xxhash64(key).alias("point"),
        F.xxhash64(tiebreaker).alias("tie"),
    )
    sorted_df = checkpoint(
        hashed_df.repartitionByRange("point", "tie")
        .sortWithinPartitions("point", "tie")
        .select("row", "point", F.monotonically_increasing_id().alias("serial"))
    )
    partition_counts, arc_counts = _count_rows(sorted_df, ring)
    partition_starts = np.cumsum(partition_counts) - partition_counts
    capacities = _shard_capacities(int(arc_counts.sum()), num_shards, slack)
    first_ranks, range_shards, first_slots = _allocate_rank_ranges(
        ring, arc_counts, capacities
    ).T

    @F.arrow_udf("shard int, slot long")
    def assign_slots(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_offsets = np.divmod(row_ids.to_numpy(), 1 << ROW_BITS)
        ranks = partition_starts[partition_ids] + row_offsets
        idx = np.searchsorted(first_ranks, ranks, side="right") - 1
        fields = [
            range_shards[idx].astype(np.int32),
            first_slots[idx] + ranks - first_ranks[idx],
        ]
        return pa.StructArray.from_arrays(fields, ["shard", "slot"])

    return sorted_df.select("row", assign_slots("serial").alias("place")).select(
        "row.*", "place.*"
    )


def _count_rows(df: DataFrame, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Count rows per partition and per arc. Both are ring ranges, so few pairs are collected."""
    points = ring.points

    @F.arrow_udf("long")
    def find_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(points, hashes.to_numpy()))

    pair_counts = (
        df.groupBy(F.shiftright("serial", ROW_BITS), find_arc("point"))
        .count()
        .collect()
    )
    partition_ids, arcs, counts = np.array(pair_counts, np.int64).reshape(-1, 3).T
    per_partition = np.bincount(partition_ids, counts)
    per_arc = np.bincount(arcs, counts, len(points) + 1)
    return per_partition.astype(np.int64), per_arc.astype(np.int64)


def _shard_capacities(num_rows: int, num_shards: int, slack: float) -> np.ndarray:
    if slack:
        return np.full(num_shards, math.ceil((1 + slack) * num_rows / num_shards))
    return num_rows // num_shards + (np.arange(num_shards) < num_rows % num_shards)


def _allocate_rank_ranges(
    ring: Ring, arc_counts: np.ndarray, capacities: np.ndarray
) -> np.ndarray:
    """Allocate contiguous rank ranges to shards as (first rank, shard, first slot) rows.

    Each iteration sends every arc's pending rows to the next node with spare capacity. Small arcs
    go first, so overflow comes from arcs with hot keys, and each shard splits at most one arc.
    """
    pending = arc_counts.copy()
    next_rank = np.cumsum(arc_counts) - arc_counts
    loads, ranges = np.zeros_like(capacities), []
    while len(arcs := np.flatnonzero(pending)):
        arcs = arcs[np.argsort(pending[arcs], kind="stable")]
        open_nodes = np.flatnonzero((loads < capacities)[ring.owners])
        targets = ring.owners[
            open_nodes[np.searchsorted(open_nodes, arcs) % len(open_nodes)]
        ]
        for arc, shard in zip(arcs, targets):
            if num_assigned := min(pending[arc], capacities[shard] - loads[shard]):
                ranges.append((next_rank[arc], shard, loads[shard]))
                loads[shard] += num_assigned
                next_rank[arc] += num_assigned
                pending[arc] -= num_assigned
    return np.array(sorted(ranges), np.int64).reshape(-1, 3)
