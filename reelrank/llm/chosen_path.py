"""Chosen Path candidate generation for set similarity joins (Christiani, Pagh and Sivertsen, 2018).

Each set has a fixed number of sampled tokens. A run starts with all sets in one bucket and
recursively splits it by the token at a randomly chosen position. Two sets at the similarity
threshold collide with that probability, so the mean branching factor is 1 / threshold. A bucket
that is small, or too dense for splitting to help, is compared by brute force. Runs are repeated
until the target recall is reached.

Buckets are split with shuffles only until they fit in a task, which continues splitting locally.
A bucket too dense to ever fit has a *core* of sets that are similar to the bucket as a whole. These
form a group without pairwise comparison, so only the remaining sets, the *fringe*, are compared
against the whole bucket.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.batches import rebatch_by_key
from reelrank.llm.components import merge_labels
from reelrank.llm.frames import screen, store
from reelrank.llm.salting import HotKeys
from reelrank.runtime import broadcast_if_small

TOKENS = 64
# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
DENSE_SHARE = 0.75
# Maximum bucket size for a single task, and maximum depth of further splits within the task.
TASK_SETS = 4096
TASK_DEPTH = 2
# Shuffle depth assumed when planning the initial runs; runs are added if buckets split deeper.
EXPECTED_DEPTH = 2
ROWS_PER_STEP = 20_000


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold and search parameters for the join.

    Two sets of `shingle_words`-word shingles are similar if their Jaccard index is at least
    `threshold`. A pair exactly at the threshold is found with probability at least `recall`, and
    more similar pairs with higher probability. Buckets of up to `bucket_size` sets are compared by
    brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    bucket_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1], and the recall in (0, 1)."
            )
        if self.shingle_words < 1 or self.bucket_size < 2:
            raise ValueError("A shingle needs a word, and a bucket two sets.")
        if self.min_agreement() < 1:
            raise ValueError(
                f"{TOKENS} sampled tokens cannot reach this recall at this threshold."
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        matches = np.arange(TOKENS + 1)
        coefficients = np.array([float(math.comb(TOKENS, k)) for k in matches])
        return (
            coefficients
            * self.threshold**matches
            * (1 - self.threshold) ** (TOKENS - matches)
        )

    def min_agreement(self) -> int:
        """Return the minimum number of matching tokens for a candidate pair.

        This cutoff uses half of the false negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 2)
        )

    def runs(self, depth: int) -> int:
        """Return the fewest runs that reach the target recall with at most `depth` split levels."""
        match_rate = np.arange(TOKENS + 1) / TOKENS
        extra_prob, branches = math.modf(1 / self.threshold)
        survival_prob = np.where(
            np.arange(TOKENS + 1) >= self.min_agreement(), 1.0, 0.0
        )
        for _ in range(depth):
            miss_prob = 1 - match_rate * survival_prob
            survival_prob = 1 - miss_prob**branches * (
                1 - extra_prob + extra_prob * miss_prob
            )
        pmf = self._agreement_odds()
        return next(
            n for n in count(1) if pmf @ (1 - survival_prob) ** n <= 1 - self.recall
        )


def find_candidate_groups(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return a row per `node` and candidate `group`; similar sets very likely share a group.

    `sets` is a materialized DataFrame of `node`, `size`, the sampled `tokens` and a `sketch` of one
    byte per token. Group size is unbounded, and `home` is the lowest node in the group.
    """
    buckets = []
    completed_runs = 0
    depth = EXPECTED_DEPTH
    while completed_runs < (required_runs := settings.runs(depth + TASK_DEPTH)):
        levels = list(
            _split_buckets(sets, range(completed_runs, required_runs), settings)
        )
        buckets += levels
        completed_runs = required_runs
        depth = max(depth, len(levels))

    members = reduce(DataFrame.unionByName, buckets)
    return (
        _in_tiles(members.join(sets.drop("tokens"), "node"))
        .repartition("tile")
        .sortWithinPartitions("tile", "size")
        .mapInArrow(partial(_search_tiles, settings), "nodes array<long>")
        .distinct()
        .selectExpr(
            "xxhash64(nodes) as group", "nodes[0] as home", "explode(nodes) as node"
        )
        .union(members.filter("core").select("path", "home", "node"))
    )


def tile_side() -> Column:
    """Return a row's `side` in a `block`/`partner` tile. Rows are compared if sides sum to 0."""
    return F.expr("int(block > partner) - int(block < partner) as side")


def _in_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and create a `tile` for each pair of blocks.

    Pairs of core blocks are skipped. Core blocks have negative ids.
    """
    n_fringe, n_core = (
        f"ceil({col} / {TASK_SETS})" for col in ("fringe_sets", "core_sets")
    )
    block_pairs = members.filter("fringe_sets > 0").selectExpr(
        "*",
        f"pmod(xxhash64(node), if(core, {n_core}, {n_fringe})) - if(core, {n_core}, 0) as block",
        f"explode(sequence(if(core, 0, -{n_core}), {n_fringe} - 1)) as partner",
    )
    tile_id = F.xxhash64(
        "path", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return block_pairs.select(
        tile_id.alias("tile"), tile_side(), "node", "size", "sketch"
    )


def _split_buckets(
    sets: DataFrame, runs: range, settings: JoinSettings
) -> Iterator[DataFrame]:
    """Yield the members of each level's leaf buckets, in the schema of `_flag_core_members`.

    Only paths and node ids are shuffled by bucket, and singleton buckets are dropped immediately.
    """
    root_paths = F.array(
        *(F.xxhash64(F.lit(settings.seed), F.lit(run)) for run in runs)
    )
    sets = sets.select("node", "tokens")
    parents = sets.select("*", F.explode(root_paths).alias("path"))
    while True:
        children = parents.select(
            "node", F.explode(_child_paths(settings)).alias("path")
        )
        bucket_sizes = store(children.groupBy("path").count().filter("count > 1"))
        hot_paths = HotKeys.of(bucket_sizes, "path")
        members = store(hot_paths.join(children, bucket_sizes))
        large = members.filter(F.col("count") > TASK_SETS)
        small = members.filter(F.col("count") <= TASK_SETS).selectExpr(
            "path",
            "node",
            "false core",
            "count fringe_sets",
            "0L core_sets",
            "bigint(null) home",
        )
        if large.isEmpty():
            yield small
            return
        paths_by_node = large.groupBy("node").agg(F.collect_list("path").alias("paths"))
        large_bucket_sets = store(
            screen(sets, large, "node").join(paths_by_node, "node")
        )
        sets = large_bucket_sets.drop("paths")
        parents = large_bucket_sets.select(
            "node", "tokens", F.explode("paths").alias("path")
        )
        centroids = parents.groupBy("path").agg(_mean_signs().alias("signs"))
        centroids = store(
            centroids.withColumn("dense", _is_similar_to_bucket("signs", settings))
        )
        n_dense, n_sparse = centroids.selectExpr(
            "count_if(dense)", "count_if(not dense)"
        ).first()
        dense = broadcast_if_small(centroids.filter("dense"), n_dense, 8 * TOKENS + 64)
        yield (
            small.union(_flag_core_members(parents, dense, hot_paths, settings))
            if n_dense
            else small
        )
        if not n_sparse:
            return
        sparse = broadcast_if_small(
            centroids.filter("not dense").select("path"), n_sparse, 24
        )
        parents = hot_paths.join(parents, sparse, "left_semi")


def _flag_core_members(
    members: DataFrame, dense: DataFrame, hot_paths: HotKeys, settings: JoinSettings
) -> DataFrame:
    """Return `path`, `node` and a `core` flag for the `members` of `dense` buckets.

    Each row also has its bucket's `fringe_sets` and `core_sets` counts, and `home`, the lowest node
    in the core.
    """
    is_core = _is_similar_to_bucket(
        "transform(tokens, token -> 2 * (token & 1) - 1)", settings
    )
    flagged = store(
        hot_paths.join(members, dense).select("path", "node", is_core.alias("core"))
    )
    stats = flagged.groupBy("path").agg(
        F.expr("count_if(not core) as fringe_sets"),
        F.expr("count_if(core) as core_sets"),
        F.expr("min(node) filter (where core) as home"),
    )
    return hot_paths.join(flagged, store(stats)).select(
        *flagged.columns, *stats.columns[1:]
    )


def _child_paths(settings: JoinSettings) -> Column:
    """Return the paths of a set's child buckets. Split positions depend only on the parent path."""

    def child_path(branch: int) -> Column:
        seed = F.xxhash64("path", F.lit(branch))
        return F.xxhash64(
            seed, F.get("tokens", F.pmod(seed, F.lit(TOKENS)).cast("int"))
        )

    branching_factor = 1 / settings.threshold
    uniform_sample = F.pmod(F.xxhash64("path"), F.lit(1 << 20)) / (1 << 20)
    children = F.array(*map(child_path, range(math.ceil(branching_factor))))
    return F.slice(children, 1, F.floor(uniform_sample + branching_factor).cast("int"))


def _mean_signs() -> Column:
    """Average a bucket's token signs at each position. A token's lowest bit determines its sign."""
    means = (f"2 * avg(tokens[{position}] & 1) - 1" for position in range(TOKENS))
    return F.expr(f"array({', '.join(means)})")


def _is_similar_to_bucket(signs_expr: str, settings: JoinSettings) -> Column:
    """Check whether the mean similarity to a bucket reaches `DENSE_SHARE` of the threshold.

    The expected product of two sets' signs at a position equals their similarity. Multiplying a
    set's signs by the bucket's mean `signs` therefore estimates its mean similarity to the members,
    and squaring the mean signs estimates the bucket's mean pairwise similarity.
    """
    dot_product = f"aggregate(zip_with({signs_expr}, signs, (a, b) -> a * b), 0D, (a, b) -> a + b)"
    return F.expr(dot_product) / TOKENS >= DENSE_SHARE * settings.threshold


def _search_tiles(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split and compare each tile's sketches; yield the connected components of candidate pairs."""
    for tiles in rebatch_by_key(batches, "tile", ROWS_PER_STEP):
        labels = _label_components(tiles, settings)
        nodes = tiles["node"].to_numpy()
        sizes = np.bincount(labels)
        order = np.lexsort((nodes, labels))
        members = nodes[order[sizes[labels[order]] > 1]]
        offsets = np.concatenate(([0], np.cumsum(sizes[sizes > 1]))).astype(np.int32)
        yield pa.record_batch({"nodes": pa.ListArray.from_arrays(offsets, members)})


def _iter_leaf_buckets(
    rows: np.ndarray, sketches: np.ndarray, depth: int, rng, settings: JoinSettings
) -> Iterator[np.ndarray]:
    """Recursively split `rows` on sketch bytes, up to `depth` levels, and yield the leaf buckets."""
    if len(rows) <= settings.bucket_size or not depth:
        yield rows
    elif (
        np.mean((2 * (sketches[rows] & 1).mean(0) - 1) ** 2)
        >= DENSE_SHARE * settings.threshold
    ):
        yield rows
    else:
        for position in rng.integers(
            TOKENS, size=int(rng.random() + 1 / settings.threshold)
        ):
            tokens = sketches[rows, position]
            for token in np.flatnonzero(np.bincount(tokens) > 1):
                yield from _iter_leaf_buckets(
                    rows[tokens == token], sketches, depth - 1, rng, settings
                )


def _label_components(tiles: pa.Table, settings: JoinSettings) -> np.ndarray:
    """Return connected component labels for rows sorted by tile and size.

    All leaf buckets are concatenated and processed together. Each row is compared with the rows at
    offset 1, 2 and so on, until the other row is outside its bucket or too large to be similar.
    Pairs already in the same component are skipped.
    """
    tile, side, size = (tiles[name].to_numpy() for name in ("tile", "side", "size"))
    sketches = np.frombuffer(b"".join(tiles["sketch"].to_numpy()), np.uint8).reshape(
        -1, TOKENS
    )
    buckets = []
    for tile_rows in np.split(
        np.arange(len(tile)), np.flatnonzero(tile[1:] != tile[:-1]) + 1
    ):
        if len(tile_rows) <= settings.bucket_size:
            buckets.append(tile_rows)
        else:
            rng = np.random.default_rng(abs(int(tile[tile_rows[0]])))
            buckets += _iter_leaf_buckets(
                tile_rows, sketches, TASK_DEPTH, rng, settings
            )
    lengths = np.array([len(bucket) for bucket in buckets], np.intp)
    rows = np.concatenate([lengths[:0], *buckets])
    bucket_ends = lengths.cumsum().repeat(lengths)

    labels = np.arange(len(tile))
    idx = np.arange(len(rows))
    min_matches = settings.min_agreement()
    for offset in count(1):
        idx = idx[idx + offset < bucket_ends[idx]]
        idx = idx[size[rows[idx]] / size[rows[idx + offset]] >= settings.threshold]
        if not len(idx):
            return labels
        left, right = rows[idx], rows[idx + offset]
        should_compare = (labels[left] != labels[right]) & (
            side[left] + side[right] == 0
        )
        left = left[should_compare]
        right = right[should_compare]
        is_match = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        if is_match.any():
            labels = merge_labels(labels, left[is_match], right[is_match])
