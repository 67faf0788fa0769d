"""Spark execution helpers: checkpoints, task counts, broadcasts and concurrent actions."""

import atexit
import gc
import math
import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20
BROADCAST_BYTES = 64 * MEGABYTE
MAX_SIZED_FILES = 256
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as `spark.checkpoint.dir` names it.

    Only a session on one machine may leave the setting out; it gets a temporary folder, which is
    removed when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelrank-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_unused(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced DataFrames.

    Spark detects them only during driver GC, which runs every 30 minutes on an idle driver.
    Until then, shuffle files from every iteration of a loop stay on the executors' disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def fits_broadcast(rows: int, row_bytes: int) -> bool:
    """Return whether `rows` rows of `row_bytes` each fit within the broadcast limit."""
    return rows * row_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if the given size fits the limit; otherwise return `df` unchanged."""
    return F.broadcast(df) if fits_broadcast(rows, row_bytes) else df


def checkpoint_with_size(df: DataFrame, row_bytes_sql: str) -> tuple[DataFrame, int]:
    """Checkpoint `df` and sum `row_bytes_sql` to get its size, which Spark cannot estimate."""
    checkpointed = checkpoint(df)
    return (
        checkpointed,
        checkpointed.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0],
    )


def prepare_lookup(df: DataFrame, row_bytes_sql: str) -> DataFrame:
    """Checkpoint a lookup table for a join, and broadcast it if its estimated size is small."""
    checkpointed, size_bytes = checkpoint_with_size(df, row_bytes_sql)
    return broadcast_if_small(checkpointed, 1, size_bytes)


def task_count(spark: SparkSession, work: int = 0, work_per_task: int = 1) -> int:
    """Return a task count that uses all cores and gives each task at most `work_per_task`."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(work / work_per_task))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_max_concurrent_writers(spark: SparkSession, count: int) -> None:
    """Allow a task to write `count` partitions or buckets concurrently without sorting its rows."""
    # Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(OPEN_FILES, max(int(spark.conf.get(OPEN_FILES)), count + 1))


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def input_size_bytes(df: DataFrame) -> float:
    """Return the total size of the input files, or infinity if there are none or too many."""
    files = df.inputFiles()
    if not 0 < len(files) <= MAX_SIZED_FILES:
        return math.inf
    resolved_paths = (hadoop_path(df.sparkSession, unquote(file)) for file in files)
    return sum(fs.getFileStatus(jvm_path).getLen() for fs, jvm_path in resolved_paths)


def fits_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of `df` fit within the auto-broadcast join threshold."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold).groups()
    return input_size_bytes(df) <= int(number) * 1024 ** " kmgtp".index(unit)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few MB, which Spark reads in one or two tasks, across all cores.

    Call this before expensive per-row work. Tiny and large inputs are returned unchanged.
    """
    cores = task_count(df.sparkSession)
    return (
        df.repartition(cores)
        if MEGABYTE < input_size_bytes(df) < 2 * MEGABYTE * cores
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as a model's trees."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)
