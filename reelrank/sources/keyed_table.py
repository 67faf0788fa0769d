"""A Parquet table that supports atomic upserts by key."""

import hashlib
import json
import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.sources.files import Folder, ManagedFolder

MANIFEST = "manifest.json"
MAX_LAYERS = 12
BUCKET = "_bucket"
BUCKET_BYTES = 32 << 20
# All bucket counts are powers of two, so a key's bucket in any layer can be derived from this one.
MAX_BUCKETS = 1 << 14

CommitMarker = tuple[str, int]
"""Identifies a commit by its source and an increasing sequence number within that source."""


class KeyedTable:
    """A layered, merge-on-read table for a single writer and multiple readers.

    Each commit writes a layer containing only the replaced keys and their new rows, followed by a
    manifest listing the layers. Readers see the previous snapshot until the manifest is complete,
    and resolve each key from the newest layer that contains it. When there are too many layers, the
    newest are compacted; a large layer is rewritten only once newer layers add up to its size.
    The commit marker is stored atomically with the data, so replayed writes are skipped.

    Layers larger than `bucket_bytes` are hash-partitioned by key, so key lookups, including those
    in every update, benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        bucket_bytes: float = BUCKET_BYTES,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._key = key
        self._bucket_bytes = bucket_bytes
        self._written: list[ManagedFolder] = []
        names = reversed(self._folder.subfolders())
        manifests = (self._folder.read_json(f"{name}/{MANIFEST}") for name in names)
        self._manifest = next(filter(None, manifests), {"version": 0, "layers": []})

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._manifest["version"] > 0

    def read(self) -> DataFrame:
        """Return all rows in the current snapshot."""
        self._require_table()
        return self._rows_of(self._manifest["layers"])

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching `keys`. Note that `keys` is evaluated twice."""
        self._require_table()
        return self._rows_with(keys, self._buckets_of(keys))

    def overwrite(self, df: DataFrame, mark: CommitMarker | None = None) -> None:
        """Replace the table with `df`, discarding all previous rows and commit markers."""
        version = self._new_version()
        df.write.parquet(f"{version.path}/rows")
        self._commit(
            version, [], mark=mark, schema=df.schema.json(), origin=version.name
        )

    def append(self, df: DataFrame, mark: CommitMarker) -> None:
        """Append `df` to the table. Idempotent per `mark`."""
        if self._is_due(mark):
            version = self._new_version()
            df.write.parquet(f"{version.path}/rows")
            self._add_layer(version, mark)

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Replace all stored rows matching `keys` (default: the keys in `df`) with `df`."""
        if not self.exists:
            return self.overwrite(df)
        self.update(df if keys is None else keys, lambda stored_df: df)

    def fold(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        mark: CommitMarker,
    ) -> None:
        """Upsert `merge_fn(stored_df, df)`, or create the table from `df`. Idempotent per `mark`."""
        if not self.exists:
            return self.overwrite(df, mark)
        self.update(df, lambda stored_df: merge_fn(stored_df, df), mark)

    def update(
        self,
        changes_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        mark: CommitMarker | None = None,
    ) -> None:
        """Rewrite the stored rows for the keys in `changes_df` by applying `update_fn`."""
        if not self._is_due(mark):
            return
        changes_df.persist()
        try:
            if buckets := self._buckets_of(changes_df):
                version = self._new_version()
                self._write(changes_df.select(self._key).distinct(), version, "keys")
                stored_df = self._rows_with(
                    self._part({"name": version.name}, "keys"), buckets
                )
                self._write(update_fn(stored_df), version, "rows")
                self._add_layer(version, mark)
        finally:
            changes_df.unpersist()

    def _require_table(self) -> None:
        if not self.exists:
            raise FileNotFoundError(
                f"No table has been committed in {self._folder.path}."
            )

    def _schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._manifest["schema"]))

    def _same_key(self):
        return F.col(self._key).eqNullSafe(F.col("_key"))

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(count)).cast("int")

    def _buckets_of(self, keys: DataFrame) -> list[int]:
        """Cast `keys` to the stored type and return their bucket IDs, modulo `MAX_BUCKETS`."""
        typed_keys = keys.select(
            F.col(self._key).cast(self._schema()[self._key].dataType)
        )
        return [
            row[0]
            for row in typed_keys.select(self._bucket(MAX_BUCKETS)).distinct().collect()
        ]

    def _part(
        self, layer: dict, part: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read a layer's `rows` or `keys`. Pruning by `buckets`, if given, may return a superset."""
        schema = (
            self._schema()
            if part == "rows"
            else StructType([self._schema()[self._key]])
        )
        path = f"{self._folder.path}/{layer['name']}/{part}"
        count = layer.get("buckets", 1)
        if count == 1 or buckets is None:
            return self._spark.read.schema(schema).parquet(path).drop(BUCKET)
        df = self._spark.read.schema(schema.add(BUCKET, "integer")).parquet(path)
        bucket_ids = ", ".join(["-1", *{str(bucket % count) for bucket in buckets}])
        return df.filter(f"{BUCKET} in ({bucket_ids})").drop(BUCKET)

    def _replacements(self, layers: Sequence[dict], buckets=None) -> DataFrame | None:
        """Return each `_key` replaced by one of `layers`, with that layer's index as `_height`."""
        key_dfs = [
            self._part(layer, "keys", buckets)
            .toDF("_key")
            .withColumn("_height", F.lit(index))
            for index, layer in enumerate(layers)
            if layer["replaces"]
        ]
        return reduce(DataFrame.union, key_dfs) if key_dfs else None

    def _rows_of(self, layers: Sequence[dict], buckets=None) -> DataFrame:
        layer_dfs = (self._part(layer, "rows", buckets) for layer in layers)
        indexed_dfs = (
            df.withColumn("_layer", F.lit(index)) for index, df in enumerate(layer_dfs)
        )
        rows_df = reduce(DataFrame.union, indexed_dfs)
        if replaced_keys := self._replacements(layers, buckets):
            rows_df = rows_df.join(
                replaced_keys, self._same_key() & F.expr("_layer < _height"), "anti"
            )
        return rows_df.drop("_layer")

    def _rows_with(self, keys: DataFrame, buckets: Collection[int]) -> DataFrame:
        pruned_df = self._rows_of(self._manifest["layers"], buckets)
        return pruned_df.join(
            keys.select(F.col(self._key).alias("_key")), self._same_key(), "semi"
        )

    def _mark_file(self, source: str) -> str:
        return f"marks/{self._manifest['origin']}/{hashlib.sha256(source.encode()).hexdigest()}"

    def _is_due(self, mark: CommitMarker | None) -> bool:
        """Return whether `mark` is None or newer than the last commit from its source.

        The manifest holds the latest marker; markers from earlier sources each have their own file.
        """
        self._require_table()
        if mark is None:
            return True
        committed = (
            self._manifest["mark"],
            self._folder.read_json(self._mark_file(mark[0])),
        )
        return all(
            source != mark[0] or seq < mark[1]
            for source, seq in filter(None, committed)
        )

    def _new_version(self) -> ManagedFolder:
        return ManagedFolder(
            self._spark, self._folder.path, f"v{self._manifest['version'] + 1:010d}"
        )

    def _write(self, df: DataFrame, version: ManagedFolder, name: str) -> None:
        """Write `df`, rebalancing so task and file counts depend on output size, not input size."""
        df.hint("rebalance").write.parquet(f"{version.path}/{name}")

    def _add_layer(self, version: ManagedFolder, mark: CommitMarker | None) -> None:
        last_mark = self._manifest["mark"]
        if mark and last_mark and mark[0] != last_mark[0]:
            self._folder.write_json(self._mark_file(last_mark[0]), last_mark)
        self._commit(version, self._manifest["layers"], mark=mark or last_mark)
        if len(self._manifest["layers"]) > MAX_LAYERS:
            self._merge_layers()

    def _merge_layers(self) -> None:
        """Compact two or more of the newest layers.

        Compaction starts at the oldest layer that is no larger than all newer layers combined.
        """
        layers = self._manifest["layers"]
        sizes = [layer["bytes"] for layer in layers]
        candidates = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        start = min(next(candidates, len(layers)), len(layers) - 2)
        version = self._new_version()
        self._write(self._rows_of(layers[start:]), version, "rows")
        if start and (replaced_keys := self._replacements(layers[start:])):
            self._write(
                replaced_keys.select("_key").distinct().toDF(self._key), version, "keys"
            )
        self._commit(version, layers[:start])

    def _in_buckets(self, staged: ManagedFolder, count: int) -> ManagedFolder:
        """Replace an oversized staged layer with a hash-partitioned copy."""
        version = self._new_version()
        for part in staged.subfolders():
            df = self._spark.read.parquet(f"{staged.path}/{part}")
            bucketed_df = df.withColumn(BUCKET, self._bucket(count)).repartitionById(
                count, BUCKET
            )
            bucketed_df.write.parquet(f"{version.path}/{part}", partitionBy=BUCKET)
        staged.remove()
        return version

    def _commit(
        self, version: ManagedFolder, base_layers: list[dict], **updates
    ) -> None:
        previous = self._manifest
        layer = {"bytes": version.size(), "replaces": version.has("keys"), "buckets": 1}
        if (buckets_needed := layer["bytes"] / self._bucket_bytes) > 1:
            layer["buckets"] = min(
                2 ** math.ceil(math.log2(buckets_needed)), MAX_BUCKETS
            )
            version = self._in_buckets(version, layer["buckets"])
        layer["name"] = version.name
        updates |= {"version": previous["version"] + 1, "layers": [*base_layers, layer]}
        manifest = previous | updates
        version.write_json(MANIFEST, manifest)
        self._manifest = manifest
        self._remove_superseded(
            {previous_layer["name"] for previous_layer in previous["layers"]}
        )
        self._written.append(version)

    def _remove_superseded(self, in_use: set[str]) -> None:
        """Delete versions written by this instance that the last two snapshots do not reference."""
        for version in [v for v in self._written if v.name not in in_use]:
            version.remove()
            self._written.remove(version)
