"""Helpers for folders and small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelrank.runtime import hadoop_path, get_checkpoint_dir


class Folder:
    """A folder at a local path or at a URL such as `hdfs://` or `s3a://`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._system, _ = hadoop_path(spark, self.path)
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path

    def _entry(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")

    def url(self) -> str:
        """Return the folder's fully qualified URL, independent of the working directory."""
        return self._system.makeQualified(self._entry()).toString()

    def has(self, name: str = "") -> bool:
        """Return whether the entry `name` exists, or the folder itself if `name` is omitted."""
        return self._system.exists(self._entry(name))

    def subfolders(self) -> list[str]:
        """List the names of the immediate subfolders, sorted by code point."""
        return self._names(folders=True)

    def files(self) -> list[str]:
        """List the names of the files directly in this folder, sorted by code point."""
        return self._names(folders=False)

    def _names(self, folders: bool) -> list[str]:
        entries = self._system.listStatus(self._entry()) if self.has() else []
        return sorted(
            e.getPath().getName() for e in entries if e.isDirectory() == folders
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._entry()).getLength()

    def write_json(self, name: str, document: Any) -> None:
        """Write `document` as JSON to `name`, overwriting any existing file."""
        content = (json.dumps(document, indent=2, allow_nan=False) + "\n").encode()
        stream = self._system.create(self._entry(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read the JSON file `name`; return None if missing or invalid, e.g. partially written."""
        if not self.has(name):
            return None
        stream = self._system.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


class ManagedFolder(Folder):
    """A uniquely named folder created by this run, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._system.mkdirs(self._entry())

    def remove(self) -> None:
        """Remove the folder now."""
        self._system.delete(self._entry(), True)

    def remove_at_exit(self) -> None:
        """Remove the folder when the application exits."""
        self._system.deleteOnExit(self._entry())


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is removed when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_dir(spark), "reelrank")
    folder.remove_at_exit()
    return folder.path


def checksum_sql(columns: str) -> str:
    """Build a SQL aggregate that checksums `columns`, independent of row order."""
    return f"concat_ws(':', count(*), sum(cast(xxhash64({columns}) as decimal(28, 0))))"


def content_digest(frame: DataFrame) -> str:
    """Return an order-independent digest of the rows in `frame`."""
    return frame.selectExpr(checksum_sql("*")).first()[0]


def listing_digest(spark: SparkSession, *paths: str) -> str:
    """Return a digest of the file metadata under `paths`, without opening any file."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return content_digest(files.select("path", "length", "modificationTime"))
