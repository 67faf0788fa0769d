"""Access to the three source tables that every job starts from."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import checkpoint
from reelrank.schema import TABLE_SCHEMAS
from reelrank.sources.feeds import FEEDS, ParsedLines, keep_latest_per_id, read_lines
from reelrank.sources.files import Folder, listing_digest
from reelrank.sources.keyed_table import BUCKET_BYTES, KeyedTable
from reelrank.sources.tables import read_table


def open_source_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """Open the source table `name` as the `KeyedTable` that deliveries are ingested into."""
    # The rating log is append-only and never looked up by key, so it stays in arrival order.
    bucket_bytes = math.inf if name == "ratings" else BUCKET_BYTES
    return KeyedTable(spark, f"{folder}/stored_{name}", FEEDS[name].key, bucket_bytes)


class Dataset:
    """A folder containing `ratings`, `users` and `movies` as Parquet, keyed tables or raw files.

    Raw user and movie files are deduplicated by id, keeping the last line.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def _entry(self, name: str) -> str:
        candidates = (f"stored_{name}", f"{name}.parquet", FEEDS[name].file_name)
        return next(filter(self._folder.has, candidates), f"{name}.parquet")

    def _read(self, name: str) -> DataFrame:
        entry = self._entry(name)
        folder = self._folder.path
        if entry == f"{name}.parquet":
            return read_table(self.spark, folder, name)
        if entry == f"stored_{name}":
            return (
                open_source_table(self.spark, folder, name)
                .read()
                .select(*TABLE_SCHEMAS[name])
            )
        accepted = ParsedLines.of(
            read_lines(self.spark, f"{folder}/{entry}"), name
        ).accepted
        return (
            accepted.drop("line_id")
            if name == "ratings"
            else checkpoint(keep_latest_per_id(accepted, name))
        )

    @cached_property
    def ratings(self) -> DataFrame:
        """The rating log, including duplicate and incomplete rows."""
        return self._read("ratings")

    @cached_property
    def users(self) -> DataFrame:
        """The user profiles, one row per user."""
        return self._read("users")

    @cached_property
    def movies(self) -> DataFrame:
        """The catalog, one row per movie."""
        return self._read("movies")

    def digest(self) -> str:
        """Return a digest that changes when any file in the three tables changes."""
        paths = (f"{self._folder.path}/{self._entry(name)}" for name in FEEDS)
        return listing_digest(self.spark, *paths)
