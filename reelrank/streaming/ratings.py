"""Helpers for reading the rating stream and starting queries on it.

These jobs set no watermark: late ratings are never dropped, and the final tables do not depend on
arrival order or batch boundaries. State is one row per user or per day, never per rating.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelrank.schema import TABLE_SCHEMAS, to_ddl


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger and rate limit settings for a streaming query.

    With `interval_seconds`, the query polls for new files; otherwise it processes the available
    files and stops. `files_per_batch` splits a backlog into several micro-batches.
    """

    interval_seconds: int | None = None
    files_per_batch: int | None = None


def read_rating_stream(
    spark: SparkSession, path: str, pace: TriggerSettings = TriggerSettings()
) -> DataFrame:
    """Stream ratings from `path`, which may be a Parquet directory or a single file."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS["ratings"])).option(
        "maxFileAge", "36500d"
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # Spark can stream from a single file only if the path is a glob pattern.
    return reader.parquet(re.sub(r"(\w)$", r"[\1]", str(path)))


def start(
    writer: DataStreamWriter, output_dir: str, pace: TriggerSettings
) -> StreamingQuery:
    """Start a query that checkpoints under `output_dir` so it can resume after a restart."""
    if pace.interval_seconds:
        writer = writer.trigger(processingTime=f"{pace.interval_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.option("checkpointLocation", f"{output_dir}/progress").start()
