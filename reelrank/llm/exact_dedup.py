"""Exact text deduplication with a Bloom filter, using only DataFrame functions.

The first pass hashes every text's digest and builds a filter of the bits set more than once. The
second pass probes the filter with each digest. Rows that miss are unique and skip the shuffle; only
the remaining candidates are shuffled for exact grouping. False positives therefore increase the
shuffle size but never affect the result.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import SPACE, named, text_or_empty
from reelrank.llm.frames import store
from reelrank.llm.salting import HotKeys
from reelrank.runtime import BROADCAST_BYTES, broadcast_if_small

RESULT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")
# Each digest sets one bit in each half of a 64-bit word. At this load factor, the false positive
# rate is about 1 in 30.
ROWS_PER_WORD = 3
WORD_BYTES = 40
# Beyond this many broadcasts, rescanning all digests for each costs more than a single shuffle.
MAX_BROADCASTS = 64


def text_digest() -> Column:
    """Return the hex SHA-256 of `text` after collapsing each ASCII whitespace run to one space."""
    # Most runs are already a single space, so the pattern skips them.
    return F.sha2(
        F.regexp_replace(text_or_empty(), rf"[{SPACE}]{{2,}}|[\x09-\x0D]", " "), 256
    )


def mark_duplicates(
    documents_df: DataFrame,
    columns: Sequence[str] | None = None,
    max_filter_bytes: int = BROADCAST_BYTES // 2,
) -> DataFrame:
    """Annotate each document (`doc_id`, `text`) with its duplicate group, keyed by `text_digest`.

    Returns `columns` (all by default) plus `keep_id` (the group's lowest id), `group_size`, `kept`
    (whether this row is retained) and `text_sha256`. The filter is broadcast sequentially in shards
    of about `max_filter_bytes`. To handle skew, groups of any size are counted before the shuffle
    and salted across tasks after it.

    Null text is treated as empty, and long texts are compared in full. Null ids sort last. Exactly
    one row is kept among repeated rows or rows that tie on id and digest. Input columns that share
    a name with a result column are replaced; the rest are preserved. Empty input returns an empty
    result.
    """
    passthrough_cols = (
        documents_df.select(*map(named, columns or documents_df.columns))
        .drop(*RESULT_COLUMNS)
        .columns
    )
    hashed_df = store(
        documents_df.select(
            F.struct(*map(named, passthrough_cols)).alias("row"),
            "doc_id",
            F.unhex(text_digest()).alias("digest"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    flagged_df = flag_candidate_duplicates(hashed_df, max_filter_bytes)
    candidates_df = flagged_df.filter("suspect")
    canonical = F.min(F.struct(F.isnull("doc_id"), "doc_id", "serial"))
    groups_df = store(
        candidates_df.groupBy("digest")
        .agg(
            canonical.doc_id.alias("keep_id"),
            canonical.serial.alias("first"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    joined_df = HotKeys.of(groups_df, "digest", count="size").join(
        candidates_df, groups_df, "left", ["serial"]
    )
    return joined_df.unionByName(
        flagged_df.filter("not suspect"), allowMissingColumns=True
    ).select(
        "row.*",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        F.expr("nvl(first = serial, true) as kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def remove_duplicates(documents_df: DataFrame) -> DataFrame:
    """Return the rows `mark_duplicates` keeps, preserving all input columns regardless of name."""
    packed_df = documents_df.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    deduplicated_df = (
        mark_duplicates(packed_df).filter("kept").select("others.*", "text")
    )
    return deduplicated_df.select(*map(named, documents_df.columns))


def flag_candidate_duplicates(hashed_df: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Add a `suspect` flag to a materialized DataFrame. Every repeated `digest` is flagged."""
    bucketed_df = hashed_df.selectExpr(
        "*",
        f"pmod(xxhash64(digest), {hashed_df.count() // ROWS_PER_WORD + 1}L) as word",
        "shiftleft(1L, hash(digest) & 31) | shiftleft(1L, 32 + (hash(digest) >> 5 & 31)) as mask",
    )
    filter_df = store(build_duplicate_filter(bucketed_df))
    num_shards = math.ceil(filter_df.count() * WORD_BYTES / max_filter_bytes)

    def probe_filter(df: DataFrame, shard_df: DataFrame) -> DataFrame:
        lookup_df = broadcast_if_small(
            shard_df.drop("count"), shard_df.count(), WORD_BYTES
        )
        joined_df = HotKeys.of(shard_df, "word").join(df, lookup_df, "left", ["serial"])
        return joined_df.select(
            *hashed_df.columns, F.expr("nvl(twice, 0) & mask = mask as suspect")
        )

    if not 1 < num_shards <= MAX_BROADCASTS:
        return probe_filter(bucketed_df, filter_df)
    predicates = (F.col("word") % num_shards == shard for shard in range(num_shards))
    probed_dfs = (
        store(probe_filter(bucketed_df.filter(pred), filter_df.filter(pred)))
        for pred in predicates
    )
    return reduce(DataFrame.union, probed_dfs)


def build_duplicate_filter(bucketed_df: DataFrame) -> DataFrame:
    """Return the repeated bits (`twice`) and row `count` of each `word` where a `mask` may repeat.

    OR, XOR and count all support partial aggregation. Together they identify the bits set an even
    number of times and show whether every bit was set at most twice. If not, the bit set three or
    more times cannot be identified, so all set bits are treated as repeated.
    """
    bit_aggs = (F.bit_or("mask").alias("seen"), F.bit_xor("mask").alias("odd"))
    repeated_bits_sql = "if(2 * count = 2 * bit_count(seen) - bit_count(odd), seen & ~odd, seen) as twice"
    return (
        bucketed_df.groupBy("word")
        .agg(*bit_aggs, F.count("*").alias("count"))
        .selectExpr("word", repeated_bits_sql, "count")
        .filter("twice >> 32 != 0 and twice << 32 != 0")
    )
