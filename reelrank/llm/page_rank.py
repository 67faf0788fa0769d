"""Personalised PageRank over an edge table, computed to a given tolerance.

Most links stay within a domain, so edges are partitioned by domain into blocks of bounded size
(Kamvar et al., 2003). In each iteration, a task propagates incoming rank mass within its block
until it converges locally. Only mass that leaves a block is shuffled to the next iteration.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.frames import IterationCheckpointer, store
from reelrank.llm.salting import HotKeys

NODE = ["walk", "host"]
BLOCK_EDGES = 200_000
# A task defers its residual to the next iteration once it falls to this fraction of the input mass.
LEFT_OVER = 1e-13


def personalised_page_rank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the `rank` of each `host` that a `walk` reaches from its `seeds` (`walk`, `host`).

    `edges` holds distinct (`walk`, `host`, `target`) rows; walks are independent of each other.
    Every seed starts with rank 1, so ranks do not shrink as the graph grows. A host distributes
    `damping` times its incoming mass evenly among its targets. Iteration stops once the total error
    across all hosts is within `tolerance`. A high-degree host's edges are split across blocks.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must be at least 0 and below 1, and the tolerance above 0."
        )
    edges = store(_assign_blocks(store(edges)))
    senders = store(edges.groupBy(*NODE, "block", "degree").count())
    blocks = edges.drop("degree").groupBy("walk", "block")
    rank_checkpointer = IterationCheckpointer()
    mass_checkpointer = IterationCheckpointer()
    state = rank_checkpointer.store(
        seeds.select(*NODE).distinct().selectExpr("*", "1d as rank", "1d as mass")
    )
    while True:
        sender_mass = mass_checkpointer.store(
            senders.join(state.drop("rank"), NODE, "left").fillna({"mass": 0})
        )
        (residual_mass,) = sender_mass.selectExpr(
            "nvl(sum(mass * count / degree), 0)"
        ).first()
        if residual_mass * damping / (1 - damping) <= tolerance:
            return state.drop("mass")
        cogrouped = blocks.cogroup(sender_mass.groupBy("walk", "block"))
        contributions = cogrouped.applyInArrow(
            lambda block_edges, block_senders: _push_rank_mass(
                damping, block_edges, block_senders
            ),
            state.schema,
        )
        grouped_by_node = contributions.union(
            state.withColumn("mass", F.lit(0.0))
        ).groupBy(*NODE)
        state = rank_checkpointer.store(
            grouped_by_node.agg(*(F.sum(name).alias(name) for name in ("rank", "mass")))
        )


def _assign_blocks(edges: DataFrame) -> DataFrame:
    """Add each edge's `block` and its host's `degree`, splitting large domains and hubs."""
    degrees = store(
        edges.groupBy(*NODE)
        .agg(F.count("*").alias("degree"))
        .withColumn("domain", F.xxhash64("walk", F.substring_index("host", ".", -2)))
    )
    domains = store(degrees.groupBy("domain").agg(F.sum("degree").alias("load")))
    hosts = HotKeys.of(domains, "domain", count="load").join(degrees, domains)
    host_bucket = f"pmod(xxhash64(host), ceil(load / {BLOCK_EDGES}))"
    target_bucket = f"pmod(xxhash64(target), ceil(degree / {BLOCK_EDGES}))"
    block_id = f"pmod(xxhash64(domain, {host_bucket}, {target_bucket}), {math.ceil(edges.count() / BLOCK_EDGES)}L)"
    enriched_edges = HotKeys.of(degrees, *NODE, count="degree").join(edges, hosts)
    return enriched_edges.selectExpr(*NODE, "target", "degree", f"{block_id} as block")


def _push_rank_mass(damping: float, edges: pa.Table, senders: pa.Table) -> pa.Table:
    """Propagate mass within a block and return each target's `rank` gain and residual `mass`."""
    targets = edges["target"].unique()
    degrees = senders["degree"].to_numpy()
    src_indices = pc.index_in(edges["host"], senders["host"]).to_numpy().astype(np.intp)
    dst_indices = pc.index_in(edges["target"], targets).to_numpy().astype(np.intp)
    # A host can propagate incoming mass locally only if all its edges are in this block.
    sender_positions = pc.index_in(senders["host"], targets).fill_null(-1).to_numpy()
    is_local = (sender_positions >= 0) & (senders["count"].to_numpy() == degrees)

    mass = senders["mass"].to_numpy()
    rank_gain = np.zeros(len(targets))
    threshold = LEFT_OVER * mass.sum()
    while mass.sum() > threshold:
        incoming_mass = np.bincount(
            dst_indices, (damping * mass / degrees)[src_indices], len(targets)
        )
        rank_gain += incoming_mass
        mass = incoming_mass[sender_positions] * is_local
    residual_mass = rank_gain.copy()
    residual_mass[sender_positions[is_local]] = mass[is_local]
    walk = pa.repeat(edges["walk"][0], len(targets))
    return pa.table(
        [walk, targets, rank_gain, residual_mass], [*NODE, "rank", "mass"]
    ).filter(rank_gain > 0)
