"""Similarity self-join of a corpus on the Jaccard similarity of word n-grams.

Texts with identical n-grams are first deduplicated into one shingle set. The chosen-path search
then finds candidate groups of similar sets, and only their texts are fetched and compared exactly.
Neighbouring sets are partitioned into blocks, and each task compares a pair of blocks (a tile) as a
matrix. Even a huge group of near-duplicates is therefore distributed across the cluster, and its
pairs are only materialised on request. Counting such a group's links is quadratic in its size;
deduplicating it is not.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelrank.functions.batches import to_list_array
from reelrank.llm.chosen_path import (
    TOKENS,
    JoinSettings,
    find_candidate_groups,
    tile_side,
)
from reelrank.llm.columns import row_key
from reelrank.llm.components import connected_components, merge_labels
from reelrank.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    one_per_key,
    screen,
    store,
)
from reelrank.llm.salting import HotKeys
from reelrank.llm.shingles import jaccard_matrix, minhash_signature, shingle_set
from reelrank.operators.ordering import top_n_per_group

SHINGLES_PER_BLOCK = 1_000_000
MIN_BLOCK_SETS = 96
# In a home bucket with more blocks than this, sets are first matched against a few anchor sets.
CROWDED_BLOCKS = 3
ANCHORS = 4
SET_COLUMNS = {
    "digest": "binary",
    "size": "long",
    "tokens": "array<long>",
    "sketch": "binary",
}


class JaccardJoin:
    """Similarity self-join of `documents` (`doc_id`, `text`); finds candidates on construction.

    Text is lower-cased and split on ASCII whitespace. Two documents are linked if their similarity
    is at least the threshold. Every link is verified exactly, and `settings` controls the
    probability of a false negative.

    A text too short for one shingle only matches texts with the same words, so null, empty and
    blank texts are all duplicates of each other. Long texts are not truncated. Repeated rows also
    count as duplicates. A class (connected component) is identified by its lowest id, with nulls
    last. Other columns are ignored, but preserved by `deduplicated`. Empty input gives empty
    results.
    """

    def __init__(self, documents: DataFrame, settings: JoinSettings = JoinSettings()):
        limit_arrow_batch_size(documents.sparkSession)
        self._documents = documents
        self._settings = settings
        self._texts = documents.select(row_key().alias("key"), "text")
        placeholder_cols = (
            F.lit(None).cast(dtype).alias(name) for name, dtype in SET_COLUMNS.items()
        )
        schema = self._texts.select("key", *placeholder_cols).schema
        row_signatures = store(
            self._texts.mapInArrow(partial(_compute_signatures, settings), schema)
        )
        sets = store(
            row_signatures.groupBy("digest")
            .agg(
                F.min("key").alias("key"),
                F.count("*").alias("copies"),
                *(F.first(name).alias(name) for name in ("size", "tokens", "sketch")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        self._rows = row_signatures.select("key", "digest")
        self._sets = sets.drop("tokens", "sketch")
        set_signatures = sets.select("node", "size", "tokens", "sketch")
        self._members = store(find_candidate_groups(set_signatures, settings))
        home_buckets = self._members.groupBy("node").agg(F.min("home").alias("home"))
        self._placed = _assign_blocks(home_buckets.join(self._sets, "node"), settings)

    def classes(self) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and `copy_of` for each input row.

        A class is a connected component of the similarity graph. `n_links` counts the other rows
        directly similar to this one, including duplicates. `copy_of` is the lowest id among the
        rows with the same shingles, and represents them in `pairs`.
        """
        sets = self._classified_sets(self._count_links(self._placed))
        class_id = F.min("key.doc_id").alias("class_id")
        components = store(
            sets.groupBy("root").agg(class_id, F.count("*").alias("count"))
        )
        labelled = HotKeys.of(components, "root").join(sets, components)
        labelled = labelled.selectExpr(
            "digest", "class_id", "n_links", "key.doc_id as copy_of"
        )
        rows = HotKeys.of(self._sets, "digest", count="copies").join(
            self._rows, labelled
        )
        return rows.select("key.doc_id", "class_id", "n_links", "copy_of")

    def pairs(self) -> DataFrame:
        """Return each similar pair of sets once, as `doc_id` (the lower), `other_id` and `jaccard`.

        Output is quadratic in the size of a near-duplicate group; `classes` only counts the pairs.
        """
        ids = self._sets.select("node", "key.doc_id")
        candidates = _with_partner_blocks(self._members, self._placed)
        return (
            self._compare(
                candidates, _build_pair_table, "node long, other long, jaccard double"
            )
            .join(ids.toDF("node", "one"), "node")
            .join(ids.toDF("other", "two"), "other")
            .select(F.array_sort(F.array("one", "two")).alias("ids"), "jaccard")
            .selectExpr("ids[0] as doc_id", "ids[1] as other_id", "jaccard")
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the lowest id in each class.

        A bitmap pre-filter limits the shuffle to texts that may need to be dropped.
        """
        key_col = unique_column_name(self._documents, "key")
        sets = self._classified_sets(self._spanning_links())
        canonical_keys = sets.groupBy("root").agg(F.min("key").alias("key"))
        flagged = self._rows.groupBy("key").count().join(canonical_keys, "key", "left")
        flagged = flagged.selectExpr(
            f"key as {key_col}", "root is null as goes", "count"
        )
        duplicates = store(flagged.filter("goes or count > 1").drop("count"))
        keyed = self._documents.withColumn(key_col, row_key())
        prefilter = partial(screen, keyed, duplicates, key_col, duplicates.count())
        retained = one_per_key(prefilter(), key_col).join(
            duplicates.filter("goes"), key_col, "left_anti"
        )
        return prefilter("left_anti").unionByName(retained).drop(key_col)

    def _compare(
        self, candidates: DataFrame, compare_fn: Callable, columns: str
    ) -> DataFrame:
        """Group the candidates' texts into tiles (block pairs) and apply `compare_fn` to each."""
        settings = self._settings
        candidates = store(candidates)
        texts = one_per_key(screen(self._texts, candidates, "key"), "key")
        return (
            texts.join(candidates, "key")
            .select(
                "node",
                "copies",
                "text",
                "block",
                F.explode("partners").alias("partner"),
            )
            .select(
                "node",
                "copies",
                "text",
                tile_side(),
                F.least("block", "partner").alias("low"),
                F.greatest("block", "partner").alias("high"),
            )
            .groupBy("low", "high")
            .applyInArrow(lambda tile: compare_fn(settings, tile), columns)
        )

    def _count_links(self, assignments: DataFrame) -> DataFrame:
        candidates = _with_partner_blocks(self._members, assignments)
        return store(
            self._compare(candidates, _count_links, "node long, other long, n long")
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough links to recover the connected components, but not the link counts.

        Each block of an oversized home bucket is first compared only with itself and the bucket's
        anchors. Sets connected to the same anchor move to a new bucket with a negative id, within
        which further comparisons are skipped.
        """
        oversized = self._placed.filter(F.col("blocks") > CROWDED_BLOCKS)
        if oversized.isEmpty():
            return self._count_links(self._placed)
        other_blocks = F.explode(
            F.expr(f"array_remove({_block_ids_sql('home', 'blocks')}, block)")
        )
        anchors = top_n_per_group(oversized, ["home"], "node", ANCHORS, "turn").drop(
            "turn"
        )
        candidates = oversized.union(anchors.withColumn("block", other_blocks))
        candidates = candidates.withColumn("partners", F.array("block"))
        anchor_edges = self._compare(
            candidates, _build_anchor_edges, "node long, other long"
        )
        resolved = store(
            anchor_edges.groupBy("node").agg(F.min("other").alias("other"))
        )
        reassigned = self._placed.join(resolved, "node", "left")
        reassigned = reassigned.withColumn("home", F.expr("nvl(~other, home)")).drop(
            "blocks", "block"
        )
        return self._count_links(
            _assign_blocks(reassigned, self._settings)
        ).unionByName(resolved, True)

    def _classified_sets(self, found: DataFrame) -> DataFrame:
        """Return each set's `digest`, lowest `key`, component `root` and `n_links`."""
        link_counts = found.groupBy("node").agg(F.sum("n").alias("n"))
        return store(
            self._sets.join(link_counts, "node", "left")
            .join(connected_components(found), "node", "left")
            .selectExpr(
                "digest",
                "key",
                "nvl(root, node) root",
                "nvl(n, 0) + copies - 1 n_links",
            )
        )


def _compute_signatures(
    settings: JoinSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(settings.seed)
    multipliers = rng.integers(1 << 64, size=TOKENS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        digests, sizes, tokens = [], [], np.empty((len(batch), TOKENS), np.int64)
        for row, text in enumerate(batch["text"]):
            shingles = shingle_set(text.as_py(), settings.shingle_words)
            digests.append(xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            tokens[row] = minhash_signature(shingles, multipliers)
        sketches = [low_bytes.tobytes() for low_bytes in tokens.astype(np.uint8)]
        signature_cols = zip(
            SET_COLUMNS, (digests, sizes, to_list_array(tokens), sketches)
        )
        yield pa.record_batch({"key": batch["key"], **dict(signature_cols)})


def _block_ids_sql(home_col: str, blocks: str) -> str:
    return f"transform(sequence(0, {blocks} - 1), part -> xxhash64({home_col}, part))"


def _assign_blocks(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each set to one `block` out of the `blocks` in its `home` bucket.

    A set's home bucket is the lowest node id in any of its groups, so neighbours usually share one.
    """
    sets = store(sets)
    # Block size grows with the square root of bucket size, so medium buckets also yield many tiles.
    block_size = (
        f"least(greatest(2 * sqrt(count(*)), {MIN_BLOCK_SETS}), {settings.bucket_size})"
    )
    num_blocks = F.expr(
        f"greatest(count(*) / {block_size}, sum(size) / {SHINGLES_PER_BLOCK})"
    )
    size_aggs = (F.ceil(num_blocks).alias("blocks"), F.count("*").alias("count"))
    bucket_sizes = store(sets.groupBy("home").agg(*size_aggs))
    joined = HotKeys.of(bucket_sizes, "home").join(sets, bucket_sizes.drop("count"))
    return store(
        joined.selectExpr("*", "xxhash64(home, pmod(xxhash64(node), blocks)) as block")
    )


def _with_partner_blocks(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each set with `partners`, the blocks to compare it with given its candidate groups.

    Two sets can only be compared in the tile formed by their own blocks, so each pair is compared
    once, however many search runs found it.
    """
    members = members.drop("home")
    buckets = F.sort_array(F.collect_set(F.struct("home", "blocks"))).alias("nearby")
    groups = store(
        members.join(assignments, "node")
        .groupBy("group")
        .agg(buckets, F.expr("count(*) n"))
    )
    unresolved = "filter(nearby, h -> h.home >= 0 or h.home != home)"
    return (
        HotKeys.of(groups, "group", count="n")
        .join(members, groups)
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_set("nearby"))).alias("nearby"))
        .join(assignments, "node")
        .selectExpr(
            "node",
            "key",
            "copies",
            "block",
            f"flatten(transform({unresolved}, h -> {_block_ids_sql('h.home', 'h.blocks')})) as partners",
        )
    )


def _find_similar_pairs(
    settings: JoinSettings, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the similarity of each distinct similar pair in a tile."""
    sets = [shingle_set(text.as_py(), settings.shingle_words) for text in tile["text"]]
    similarity = jaccard_matrix(sets)
    side = tile["side"].to_numpy()
    is_match = (similarity >= settings.threshold) & (side[:, None] + side == 0)
    left, right = np.nonzero(np.triu(is_match))
    return left, right, similarity[left, right]


def _build_pair_table(settings: JoinSettings, tile: pa.Table) -> pa.Table:
    left, right, similarity = _find_similar_pairs(settings, tile)
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes[left], "other": nodes[right], "jaccard": similarity})


def _count_links(settings: JoinSettings, tile: pa.Table) -> pa.Table:
    """Count the rows linked to each `node` in a tile as `n`, omitting nodes without links.

    `other` is the lowest node id in the node's connected component within the tile.
    """
    tile = tile.sort_by("node")
    left, right, _ = _find_similar_pairs(settings, tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate((left, right))
    dst = np.concatenate((right, left))
    counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = nodes[merge_labels(np.arange(len(nodes)), left, right)]
    return pa.table({"node": nodes, "other": roots, "n": counts}).filter(counts > 0)


def _build_anchor_edges(settings: JoinSettings, tile: pa.Table) -> pa.Table:
    """Map each `node` connected to an anchor (one of the lowest nodes) to that anchor, `other`."""
    edges = _count_links(settings, tile).drop("n")
    anchors = np.sort(tile["node"].to_numpy())[:ANCHORS]
    return edges.filter(np.isin(edges["other"].to_numpy(), anchors))
