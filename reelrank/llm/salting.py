"""Salted joins that handle skewed keys without adaptive query execution."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.runtime import shuffle_partitions

# Keys with at most this many rows are not worth salting.
MIN_PART_ROWS = 500


@dataclass(frozen=True)
class HotKeys:
    """The skewed keys in `columns`; `parts` maps each key's hash to its number of salt buckets."""

    columns: tuple[str, ...]
    parts: Mapping[int, int]

    @classmethod
    def of(cls, counted: DataFrame, *columns: str, count: str = "count") -> "HotKeys":
        """Detect hot keys in `counted`, whose `count` column holds the row count per key.

        No salt bucket or unsalted key exceeds half a shuffle partition's share of the rows or
        `MIN_PART_ROWS`, whichever is larger. At most two keys per partition are collected, and a
        lookup table grows by at most that many rows, so a broadcastable one stays broadcastable.
        """
        max_hot_keys = 2 * shuffle_partitions(counted.sparkSession)
        candidates = counted.filter(F.col(count) > MIN_PART_ROWS).select(
            F.xxhash64(*columns), count
        )
        top_counts = dict(candidates.orderBy(F.desc(count)).head(max_hot_keys))
        bucket_size = max(sum(top_counts.values()) / max_hot_keys, MIN_PART_ROWS)
        return cls(
            columns,
            {
                key_hash: math.ceil(n / bucket_size)
                for key_hash, n in top_counts.items()
                if n > bucket_size
            },
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Inner- or left-join `df` to `lookup`, replicating hot-key lookup rows per salt bucket.

        Rows are salted by a hash of the `by` columns, or of all columns by default.
        """
        if not self.parts:
            return df.join(lookup, list(self.columns), how)
        num_buckets = self._parts_of_key()
        # Hashing the partition id also spreads exact duplicates, and is stable across task retries.
        salt = F.pmod(F.hash(*(by or df.columns), F.spark_partition_id()), num_buckets)
        salted_df = df.withColumn("salt", F.when(num_buckets > 1, salt).otherwise(0))
        replicated_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted_df.join(replicated_lookup, [*self.columns, "salt"], how).drop(
            "salt"
        )

    def _parts_of_key(self) -> Column:
        hash_sql = f"xxhash64({', '.join(self.columns)})"
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in self.parts)
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}"
            for key_hash, num_buckets in self.parts.items()
        )
        return F.expr(
            f"if({hash_sql} in ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
        )
