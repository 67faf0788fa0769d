"""Read and write Parquet tables stored at `<folder>/<name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.schema import TABLE_SCHEMAS, to_ddl

ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
from reelrank.sources.files import create_scratch_folder


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name`, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one. Raises if the table is missing."""
    reader = (
        spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        if name in TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(folder, name))


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    by: str | None = None,
    plain_columns: Sequence[str] = (),
) -> DataFrame:
    """Overwrite a table, optionally partitioned on the column `by`, and read it back.

    `plain_columns` lists high-cardinality columns where dictionary encoding is not worth the cost.
    """
    path = table_path(folder, name)
    df.write.options(**parquet_options(plain_columns)).parquet(
        path, mode="overwrite", partitionBy=by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, using far less space than `checkpoint` for many narrow rows."""
    return write_table(df, create_scratch_folder(df.sparkSession), "rows")


def parquet_options(plain_columns: Sequence[str]) -> dict[str, str]:
    """Return writer options that disable dictionary encoding for `plain_columns`.

    These columns rely on compression alone, so their table uses zstd instead of Spark's default.
    """
    options = {
        f"parquet.enable.dictionary#{column}": "false" for column in plain_columns
    }
    return options | ZSTD_OPTIONS if plain_columns else options
