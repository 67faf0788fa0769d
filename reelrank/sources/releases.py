"""A file-based registry of published model versions."""

from collections.abc import Mapping
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelrank.runtime import run_concurrently
from reelrank.sources.files import Folder, ManagedFolder

MANIFEST = "manifest.json"
MODEL = "model"


class Version(NamedTuple):
    """A published model version."""

    name: str
    model_dir: str
    manifest: dict


class ModelRegistry:
    """Stores validated model versions, one per subfolder. The last in name order is served.

    The manifest is written last, so an interrupted publish is never visible as a version. Retries
    are safe because each attempt copies the model into a separate folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Folder(spark, folder)

    def _version(self, name: str) -> Version | None:
        manifest = self._folder.read_json(f"{name}/{MANIFEST}")
        if not manifest:
            return None
        return Version(
            name, f"{self._folder.path}/{name}/{manifest.get(MODEL, MODEL)}", manifest
        )

    def latest(self, **filters) -> Version | None:
        """Return the latest version whose manifest matches all `filters`, or None."""
        versions = filter(None, map(self._version, reversed(self._folder.subfolders())))
        return next(
            (v for v in versions if filters.items() <= v.manifest.items()), None
        )

    def publish(
        self,
        model_dir: str,
        reports: Mapping[str, dict],
        metadata: dict,
        name: str | None = None,
    ) -> Version:
        """Copy a model and its reports into a new version. `name` defaults to a UTC timestamp."""
        now = datetime.now(timezone.utc)
        name = name or f"{now:%Y%m%d%H%M%S%f}"
        if self._version(name):
            raise FileExistsError(
                f"Version {name} exists already in {self._folder.path}."
            )
        target = ManagedFolder(self._folder.spark, f"{self._folder.path}/{name}", MODEL)
        _copy_model(Folder(self._folder.spark, model_dir), target)
        for file_name, report in reports.items():
            self._folder.write_json(f"{name}/{file_name}", report)
        manifest = {
            "version": name,
            "published_at": now.isoformat(),
            "reports": list(reports),
        }
        self._folder.write_json(
            f"{name}/{MANIFEST}", manifest | metadata | {MODEL: target.name}
        )
        return self._version(name)


def _copy_model(source: Folder, target: Folder) -> None:
    """Copy a model's JSON files on the driver and its potentially large tables on the executors."""
    spark = source.spark

    def copy_entry(name: str) -> None:
        source_path = f"{source.path}/{name}"
        target_path = f"{target.path}/{name}"
        if name.endswith(".parquet"):
            spark.read.parquet(source_path).write.parquet(target_path)
        else:
            _copy_model(Folder(spark, source_path), Folder(spark, target_path))

    files = source.files()
    entries = [
        *source.subfolders(),
        *(name for name in files if name.endswith(".parquet")),
    ]
    run_concurrently(spark, *(partial(copy_entry, name) for name in entries))
    for name in files:
        if name.endswith(".json"):
            target.write_json(name, source.read_json(name))
