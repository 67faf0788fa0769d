"""Hot key detection and salted joins for skewed data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.runtime import fits_broadcast, fits_auto_broadcast, shuffle_partitions


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the `key` values whose exact row count exceeds half an average shuffle partition.

    The number of hot keys is at most twice the number of partitions.
    """
    max_hot_keys = 2 * shuffle_partitions(rows.sparkSession)
    key_counts = (
        rows.rollup(key).count().orderBy(F.desc("count")).head(max_hot_keys + 1)
    )
    total = max((count for _, count in key_counts), default=0)
    return [
        value
        for value, count in key_counts
        if count * max_hot_keys > total and value is not None
    ]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    like: DataFrame | None = None,
    size: float = math.inf,
) -> DataFrame:
    """Join `rows` to a `lookup` table that is unique on `key`, mitigating skew from hot keys.

    The lookup is broadcast if its file size or measured `size` in bytes is small enough. Otherwise
    each hot key, including null, is salted across all partitions and its lookup row is replicated
    per salt. This does not require adaptive query execution. If `like` is given, hot keys are
    detected in that table instead. Streams cannot be counted, so join each micro-batch to salt them.
    """
    if fits_broadcast(1, size):
        return rows.join(F.broadcast(lookup), key, how)
    key_hashes = (rows if like is None else like).select(F.xxhash64(key).alias(key))
    if (
        key_hashes.isStreaming
        or fits_auto_broadcast(lookup)
        or not (hot_hashes := find_hot_keys(key_hashes, key))
    ):
        return rows.join(lookup, key, how)
    num_salts = F.when(
        F.xxhash64(key).isin(hot_hashes), shuffle_partitions(rows.sparkSession)
    ).otherwise(1)
    # Hashing the partition ID also spreads exact duplicates, and is stable across task retries.
    salt = F.pmod(F.xxhash64("*", F.spark_partition_id()), num_salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(salted_lookup, [key, "_salt"], how)
        .drop("_salt")
    )
