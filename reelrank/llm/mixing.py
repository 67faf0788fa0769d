"""Mix sources to target weights using only DataFrame functions.

Each source's words are concatenated and split into fixed-length blocks. The output is a sequence
of slots, split into shards. Each shard samples how many of its slots go to each source. A source's
slots follow a pseudorandom permutation of its blocks, reshuffled every epoch, and a join on the
block index maps words to slots. Only ids and counts are shuffled between tasks until the text is
requested.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.columns import (
    SPACE,
    WORD,
    let,
    named,
    row_key,
    text_or_empty,
    split_words,
)
from reelrank.llm.frames import one_per_key, store
from reelrank.llm.salting import HotKeys
from reelrank.operators.ordering import in_slices, with_running_aggregates
from reelrank.runtime import broadcast_if_small, checkpoint, task_count

SHUFFLE_ROUNDS = 24
SLOTS_PER_TASK = 2_000_000
WORDS_PER_TASK = 4_000_000
SOURCE_ROW_BYTES = 256

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mixture:
    """A mixing plan for `corpus`; see `mix_sources`.

    `sources` has one row per source, with its `weight`, `source_size` and `target`. `layout` holds
    each document's word offset within its source. Each row of `spans` maps `length` words of a
    document, beginning at word `start`, to an `offset` in the block assigned to a `shard` and
    `slot` in the given `epoch`. `large_sources` are the skewed sources that are salted in joins.
    The mix has `slots` slots in total, `shard_blocks` per shard, each of up to `block_words` words.
    """

    corpus: DataFrame
    sources: DataFrame
    layout: DataFrame
    spans: DataFrame
    large_sources: HotKeys
    slots: int
    shard_blocks: int
    block_words: int

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.
        """
        join_keys = ["key", "source_index", "first_word"]
        sampled_counts = self.spans.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        usage_df = self.large_sources.join(
            self.layout.join(sampled_counts, join_keys, "left"), self.sources
        )
        return usage_df.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) as taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with the sampled `text`.

        Partitions and their rows are in training order, by the position of each row's first word.
        This keeps the sources interleaved and a document's epochs far apart.
        """
        num_partitions = task_count(
            self.corpus.sparkSession, self.slots * self.block_words, WORDS_PER_TASK
        )
        texts = self._parts().selectExpr(
            f"spans[0].shard * {self.shard_blocks} + spans[0].slot as place",
            *("spans[0].offset as offset", "row", "array_join(parts.text, '') as text"),
        )
        return (
            texts.select(
                "place", "offset", F.col("row").dropFields("text").alias("row"), "text"
            )
            .repartitionById(
                num_partitions,
                F.expr(f"int(place * {num_partitions} div {max(self.slots, 1)})"),
            )
            .sortWithinPartitions("place", "offset")
            .select("row.*", "text")
            .select(*map(named, self.corpus.columns))
        )

    def blocks(self) -> DataFrame:
        """Return each block's `source`, `doc_ids` and `texts`.

        `shard` and `slot` give the training order.
        """
        parts = self._parts(cut_all=True).select("source", F.inline("parts"), "doc_id")
        sorted_parts = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return (
            parts.groupBy("shard", "slot", "source")
            .agg(sorted_parts.alias("held"))
            .selectExpr(
                "shard",
                "slot",
                "source",
                "held.doc_id as doc_ids",
                "held.text as texts",
            )
        )

    def _parts(self, cut_all: bool = False) -> DataFrame:
        """Return the input `row` and its span texts in document order, per document and epoch.

        Unless `cut_all` is set, a fully sampled document is not split: its first span holds the
        entire text.
        """
        span = F.struct("start", "length", "shard", "slot", "offset")
        epoch_spans = self.spans.groupBy(
            "key", "source_index", "first_word", "epoch", "size"
        ).agg(
            F.array_sort(F.collect_list(span)).alias("spans"),
            F.sum("length").alias("taken"),
        )
        keyed_rows = self.corpus.select(
            row_key().alias("key"), F.struct("*").alias("row")
        )

        def extract_span_texts(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                span_words = F.slice(
                    words, (span.start + 1).cast("int"), span.length.cast("int")
                )
                return span.withField("text", F.array_join(span_words, ""))

            return F.transform("spans", with_text)

        parts = let(
            F.regexp_extract_all("row.text", F.lit(f"{WORD}[{SPACE}]*"), 0),
            extract_span_texts,
        )
        if not cut_all:
            unsplit_parts = F.array(
                F.col("spans")[0].withField("text", F.col("row.text"))
            )
            parts = F.when(F.col("taken") == F.col("size"), unsplit_parts).otherwise(
                parts
            )
        return (
            self.large_sources.join(
                epoch_spans, self.sources.select("source_index", "source")
            )
            .join(one_per_key(keyed_rows, "key"), "key")
            .select("row", "source", "key.doc_id", "spans", parts.alias("parts"))
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 512,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of `documents` (`doc_id`, `source`, `text`) of `budget` times their word count.

    `weights` is either a mapping from source name to weight (unlisted sources get 0) or a list
    assigned round-robin to the sources in code-point order. No source is read more than
    `max_epochs` times; any shortfall is redistributed among the others by weight. Each source
    supplies exactly its target, rounded to a whole word, and the plan depends only on the rows and
    `seed`. Sources of any size are distributed across the cluster; only the source table, with one
    row per source, is processed in a single task.

    A null source is treated as a separate source and sorts last. Null and empty texts have no words
    and are never sampled. A long text spans as many blocks as needed. Duplicate rows and rows with
    a null id are treated like any other document. Extra columns are only passed through to
    `Mixture.documents`. Empty input produces an empty mix.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, budget) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "Give weights and a budget of at least 0, and sizes of at least 1."
        )
    word_count = F.size(split_words(text_or_empty())).cast("long")
    doc_sizes = store(
        documents.select(row_key().alias("key"), "source", word_count.alias("size"))
    )
    sources = checkpoint(
        _with_block_quotas(
            _compute_targets(doc_sizes, weights, budget, max_epochs), block_words
        )
    )
    num_sources, num_slots = sources.selectExpr(
        "count(*)", "nvl(sum(draws), 0)"
    ).first()
    layout = checkpoint(_assign_word_offsets(doc_sizes, sources, num_sources, seed))
    large_sources = HotKeys.of(sources, "source_index", count="n_documents")
    sources = broadcast_if_small(sources, num_sources, SOURCE_ROW_BYTES)

    shard_counts = _draw_shard_counts(
        sources, num_sources, num_slots, shard_blocks, seed
    )
    schedule = _choose_blocks(shard_counts, sources, large_sources, block_words, seed)
    spans = _compute_spans(layout, schedule, block_words)
    return Mixture(
        documents,
        sources,
        layout,
        spans,
        large_sources,
        num_slots,
        shard_blocks,
        block_words,
    )


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 to `count` - 1 seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indices,
    and a hash shared by the pair decides whether they swap. Works for any `count`.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), count) - current, count)
        pair_hash = F.xxhash64(key, round_number, F.greatest(current, partner))
        return F.when(pair_hash < 0, partner).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("source_index") % len(weights)
        ]
    weights_by_name = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = F.create_map(
        *(F.lit(item) for entry in weights_by_name.items() for item in entry)
    )
    mapped_weight = F.try_element_at(weight_map.cast("map<string, double>"), "source")
    null_source_weight = F.when(F.isnull("source"), float(weights.get(None, 0)))
    return F.coalesce(null_source_weight, mapped_weight, F.lit(0.0))


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Return each source's target: its weight times a shared scale factor, capped at its ceiling.

    Sources reach their ceilings in order of ceiling / weight. Capping any prefix of that order and
    redistributing the remaining budget never overestimates the scale factor, so the maximum over
    all prefixes is the correct one.
    """
    order_clause = "order by try_divide(ceiling, weight) nulls last, source_index"
    capped_words = f"nvl(sum(ceiling) over ({order_clause} rows between unbounded preceding and 1 preceding), 0)"
    remaining_weight = f"sum(weight) over ({order_clause} rows between current row and unbounded following)"
    scale_factor = f"try_divide({budget}D * sum(source_size) over () - {capped_words}, {remaining_weight})"
    source_window = Window.orderBy(F.col("source").asc_nulls_last())
    return (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
        .withColumn("source_index", F.row_number().over(source_window) - 1)
        .withColumns(
            {
                "weight": _source_weight(weights),
                "ceiling": F.col("source_size") * max_epochs,
            }
        )
        .withColumn("level", F.expr(scale_factor))
        .withColumn(
            "target",
            F.expr("least(double(ceiling), weight * nvl(max(level) over (), 0))"),
        )
        .drop("ceiling", "level")
    )


def _with_block_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's block count, block quota (`draws`) and quota offset (`first_ticket`)."""

    def block_count_sql(words_sql: str) -> str:
        return f"({words_sql} + {block_words - 1}) div {block_words}"

    quota_sql = (
        f"goal div source_size * blocks + {block_count_sql('goal % source_size')}"
    )
    return (
        sources.selectExpr(
            "*",
            "bigint(round(target)) goal",
            f"{block_count_sql('source_size')} as blocks",
        )
        .selectExpr("*", f"if(goal = 0, 0, {quota_sql}) as draws")
        .selectExpr(
            "*", "sum(draws) over (order by source_index) - draws as first_ticket"
        )
    )


def _assign_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, num_sources: int, seed: int
) -> DataFrame:
    """Order each source's documents pseudorandomly and compute their `first_word` offsets."""
    # Wrap the source in a struct to make the join key null-safe.
    join_key = F.struct("source").alias("name")
    large_sources = HotKeys.of(
        sources.select(join_key, "n_documents"), "name", count="n_documents"
    )
    source_lookup = broadcast_if_small(
        sources.select(join_key, "source_index"), num_sources, SOURCE_ROW_BYTES
    )
    indexed_docs = large_sources.join(
        doc_sizes.select("key", "size", join_key), source_lookup
    ).select(
        "key", "size", "source_index", F.xxhash64(F.lit(seed), "key").alias("turn")
    )
    sliced = in_slices(indexed_docs, ["source_index", "turn", "key"])
    layout = with_running_aggregates(
        sliced, ["source_index"], ["turn", "key"], {"first_word": ("sum", "size")}
    )
    return layout.select("key", "size", "source_index", "first_word")


def _draw_shard_counts(
    sources: DataFrame, num_sources: int, num_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the sampled `slots` per shard and source, and the source's count in earlier shards.

    Each slot samples a ticket without replacement, with one ticket per block in a source's quota.
    Shard counts are therefore multinomial conditioned on the source totals. Independent sampling
    would miss those totals by about their square root and could exceed a source's ceiling.
    """
    bucket_width = num_slots // max(num_sources, 1) + 1
    buckets_sql = f"sequence(first_ticket div {bucket_width}, (first_ticket + draws) div {bucket_width})"
    source_ranges = sources.selectExpr(
        "source_index", "first_ticket", "draws", f"explode({buckets_sql}) cell"
    )
    spark = sources.sparkSession
    ticket = permute_index(F.col("id"), F.lit(max(num_slots, 1)), F.lit(seed))
    sampled_slots = (
        spark.range(
            num_slots, numPartitions=task_count(spark, num_slots, SLOTS_PER_TASK)
        )
        .select("id", F.explode(F.array(ticket)).alias("ticket"))
        .selectExpr(
            "*", f"ticket div {bucket_width} as cell", f"id div {shard_blocks} as shard"
        )
        .join(
            broadcast_if_small(source_ranges, 2 * num_sources, SOURCE_ROW_BYTES), "cell"
        )
        .filter("ticket - first_ticket between 0 and draws - 1")
        .groupBy("source_index", "shard")
        .agg(F.array_sort(F.collect_list(F.col("id") % shard_blocks)).alias("slots"))
    )
    sliced = in_slices(sampled_slots, ["source_index", "shard"])
    return with_running_aggregates(
        sliced, ["source_index"], ["shard"], {"earlier": ("sum", "size(slots)")}
    )


def _choose_blocks(
    shard_counts: DataFrame,
    sources: DataFrame,
    large_sources: HotKeys,
    block_words: int,
    seed: int,
) -> DataFrame:
    """Assign each slot a `block` from its source and the maximum number of `words` to take.

    A source's only partial block comes last in each epoch, so the word count before any draw is
    known and the final draw can stop exactly at the target.
    """
    draw_index = F.col("turn")
    num_full_blocks = F.expr(f"source_size div {block_words}")
    permuted_block = permute_index(
        draw_index, num_full_blocks, F.xxhash64(F.lit(seed), "source", "epoch")
    )
    remaining_words = (
        F.col("goal") - F.col("epoch") * F.col("source_size") - draw_index * block_words
    )
    slots = shard_counts.selectExpr("*", "posexplode(slots) (nth, slot)").drop("slots")
    return (
        large_sources.join(slots, sources)
        .selectExpr(
            "*",
            "(earlier + nth) div blocks as epoch",
            "(earlier + nth) % blocks as turn",
        )
        .select(
            "source_index",
            "shard",
            "slot",
            "epoch",
            F.when(draw_index < num_full_blocks, permuted_block)
            .otherwise(draw_index)
            .alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("words"),
        )
    )


def _compute_spans(
    layout: DataFrame, schedule: DataFrame, block_words: int
) -> DataFrame:
    overlapping_blocks = f"sequence(first_word div {block_words}, (first_word + size - 1) div {block_words})"
    return (
        layout.filter("size > 0")
        .selectExpr("*", f"explode({overlapping_blocks}) as block")
        .join(schedule, ["source_index", "block"])
        .selectExpr("*", f"first_word - block * {block_words} as lead")
        .selectExpr("*", "greatest(-lead, 0) as start", "greatest(lead, 0) as offset")
        .selectExpr("*", "least(lead + size, words) - offset as length", "key.doc_id")
        .filter("length > 0")
        .drop("lead", "words")
    )
