"""Group a corpus's spelling variants under their most frequent form.

Two words at edit distance 1 share the first or second half of either word, so the vocabulary is
sharded by prefix and suffix. A word is indexed in every shard a neighbour's half could hash to, and
queried in the shards of its own two halves. Each task builds an FM-index of its shard and returns
only the neighbour count and best neighbour per word, rather than all matching pairs.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import ascii_lower
from reelrank.llm.fm_index import WordIndex
from reelrank.llm.frames import IterationCheckpointer, store
from reelrank.llm.salting import HotKeys
from reelrank.runtime import broadcast_if_small, shuffle_partitions, task_count

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
INDEXED, FORWARDS, BACKWARDS = range(3)
# Each word is replicated to up to four shards for indexing and two for querying.
COPIES = 6
SHARD_LETTERS = 600_000
QUERIES_PER_STEP = 20_000


def extract_words(
    documents: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` `letters` in `text`.

    Only A-Z are lowercased. Null and empty texts yield no rows, and long texts are not truncated.
    """
    word_pattern = F.lit(f"[{letters}]{{{min_length},}}")
    words = F.regexp_extract_all(ascii_lower(F.col("text")), word_pattern, 0)
    return documents.select("doc_id", F.explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2.0,
) -> DataFrame:
    """Map each `word` with at least `min_length` code points and `min_count` rows to its usual form.

    Neighbours are words at Levenshtein distance 1, measured in code points. A word's `form` is its
    most frequent neighbour, provided that occurs at least `dominance` times as often. Ties are
    broken in ascending code point order. Returns `word`, `form`, the `root` reached by following
    forms transitively, the word count `n`, the neighbour count `n_near`, and the form's count
    `form_n`. A word with no form is its own root.

    Null words are skipped, long words are not truncated, and duplicate rows are all counted. Other
    columns are ignored. Empty input returns an empty result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, so dominance is above 1."
        )
    counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = store(
        counts.filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    )
    is_dominant = f"-best.rarity >= {dominance}d * n"
    forms = store(
        _find_neighbours(vocabulary)
        .groupBy("word", "n")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.expr(
                "min(struct(-near_n as rarity, near)) filter (where n_near > 0) as best"
            ),
        )
        .selectExpr(
            *("word", "n", "n_near"),
            f"if({is_dominant}, best.near, null) as form",
            f"if({is_dominant}, -best.rarity, null) as form_n",
        )
    )
    with_roots = forms.join(_resolve_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "nvl(root, word) as root", "n", "n_near", "form_n"
    )


def build_search_tiles(vocabulary: DataFrame, num_shards: int) -> DataFrame:
    """Replicate each `word` and its count `n` per `tile` and index or query role (`duty`).

    A tile is normally a whole shard. If a common prefix or suffix skews a shard, its indexed words
    and queries are split into blocks, and each (index block, query block) pair becomes a tile.
    """

    def shard_expr(role: int, length: str) -> str:
        side, length_expr = (
            ("left", length) if role == FORWARDS else ("right", f"{length} + 1")
        )
        return f"int(pmod(xxhash64({role}, {side}(word, int(({length_expr}) div 2))), {num_shards}))"

    roles = (FORWARDS, BACKWARDS)
    # Each half of an equal-length query is already covered by the shorter or the longer case.
    index_shards = ", ".join(
        shard_expr(role, f"length(word) + {delta}")
        for role in roles
        for delta in (-1, 1)
    )
    index_routes = f"transform(array_distinct(array({index_shards})), home -> struct(home, {INDEXED}))"
    query_routes = (
        f"struct({shard_expr(role, 'length(word)')} as home, {role})" for role in roles
    )
    routes = f"inline(concat({index_routes}, array({', '.join(query_routes)}))) as (shard, duty)"
    routed = vocabulary.selectExpr("word", "n", routes)

    num_blocks = F.ceil(F.sum(F.length("word") + 1) / (2 * SHARD_LETTERS))
    hot_shards = store(
        routed.groupBy("shard").agg(num_blocks.alias("blocks")).filter("blocks > 1")
    )
    block_pair = (
        f"if(duty = {INDEXED}, block * blocks + partner, partner * blocks + block)"
    )
    return (
        routed.join(broadcast_if_small(hot_shards, num_shards, 32), "shard", "left")
        .fillna({"blocks": 1})
        .selectExpr("*", "pmod(xxhash64(word), blocks) block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) partner")
        .selectExpr(
            "word", "n", "duty", f"int(shard + {num_shards + 1} * {block_pair}) as tile"
        )
    )


def _find_neighbours(vocabulary: DataFrame) -> DataFrame:
    (num_chars,) = vocabulary.selectExpr("nvl(sum(length(word) + 1), 0)").first()
    spark = vocabulary.sparkSession
    num_shards = max(
        task_count(spark, COPIES * num_chars, SHARD_LETTERS), shuffle_partitions(spark)
    )
    tiles = (
        build_search_tiles(vocabulary, num_shards)
        .repartitionById(num_shards, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(
        _search_tile, "word string, n long, n_near long, near string, near_n long"
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    """Return each query's neighbour count and most frequent neighbour within the tile."""

    def filter_by_role(role: int) -> pa.Table:
        return tile.filter(pc.equal(tile["duty"], role)).select(["word", "n"])

    indexed = filter_by_role(INDEXED).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    index = WordIndex(indexed["word"].to_pylist()) if len(indexed) else None
    results = []
    for role in (FORWARDS, BACKWARDS):
        queries = filter_by_role(role)
        counts = np.zeros(len(queries), np.int64)
        best_indices = np.full(len(queries), len(indexed))
        for start in range(0, len(queries) if index else 0, QUERIES_PER_STEP):
            words = queries["word"].slice(start, QUERIES_PER_STEP).to_pylist()
            pairs = np.fromiter(
                chain.from_iterable(index.search(words, role == BACKWARDS)), int
            )
            np.add.at(counts, start + pairs[::2], 1)
            np.minimum.at(best_indices, start + pairs[::2], pairs[1::2])
        neighbours = indexed.take(pa.array(best_indices, mask=counts == 0))
        names = ["word", "n", "n_near", "near", "near_n"]
        results.append(pa.table([*queries.columns, counts, *neighbours.columns], names))
    return pa.concat_tables(results)


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Find the `root` of each `word` with a form by pointer jumping, doubling the hops each pass."""
    links = forms.filter("form is not null").selectExpr("word", "form as root")
    checkpointer = IterationCheckpointer()
    while True:
        hot_roots = HotKeys.of(links.groupBy("root").count(), "root")
        joined = checkpointer.store(
            hot_roots.join(links, links.toDF("root", "further"), "left")
        )
        links = joined.selectExpr("word", "nvl(further, root) as root")
        if joined.filter("further is not null").isEmpty():
            return links
