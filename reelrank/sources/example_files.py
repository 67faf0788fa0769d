"""CSV I/O for labelled examples, whether delivered externally or written by this library.

Both can be read as *lines*: rows of `split`, `file_id`, the file's `header` and the line's
raw `fields`. Validation runs on lines, because casting would hide malformed values.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import parse_field
from reelrank.runtime import set_max_concurrent_writers, prepare_lookup, spread
from reelrank.schema import EXAMPLE_COLUMNS, SPLITS, to_ddl
from reelrank.sources.feeds import read_lines
from reelrank.sources.files import Folder
from reelrank.sources.tables import read_table

# The `rated_at` column is named `timestamp` in CSV headers.
HEADER_NAMES = {
    name: "timestamp" if name == "rated_at" else name for name in EXAMPLE_COLUMNS
}

CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark distinguishes `""` from null only if its null marker is a non-empty string.
# The marker contains a Unicode noncharacter and never appears in the files.
NULL_MARKER = "\uffffnull"
# Quoted values may contain line breaks, so each file is read by one task and must stay small.
ROWS_PER_FILE = 2_000_000


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode a table with one whole file per row, in `csv_text`, into lines."""
    return (
        files.selectExpr(
            "split", "file_id", r"array_remove(split(csv_text, '\r?\n'), '') as lines"
        )
        .selectExpr("*", "split(get(lines, 0), ',') as header")
        .selectExpr(
            "split",
            "file_id",
            "header",
            "explode(slice(lines, 2, size(lines))) as line",
        )
        .transform(_with_fields)
    )


def read_folder_lines(spark: SparkSession, split_paths: Mapping[str, str]) -> DataFrame:
    """Read lines from one folder per split. Large files can be read by multiple tasks."""
    split_dfs = (
        read_lines(spark, path).withColumn("split", F.lit(split))
        for split, path in split_paths.items()
    )
    lines = (
        reduce(DataFrame.unionByName, split_dfs)
        .selectExpr(
            "split",
            "line_id.file as file_id",
            "line_id.block",
            r"regexp_replace(string(raw_line), r'\r\z', '') as line",
            "line_id.line as line_no",
        )
        .filter("line <> ''")
    )
    headers = (
        lines.groupBy("split", "file_id")
        .agg(F.expr("min(struct(block, line_no, line)) as top"))
        .selectExpr("*", "split(top.line, ',') as header")
    )
    row_bytes_sql = (
        "octet_length(file_id) + 2 * octet_length(top.line) + 16 * size(header) + 128"
    )
    with_headers = lines.join(
        prepare_lookup(headers, row_bytes_sql), ["split", "file_id"]
    )
    return _with_fields(
        with_headers.filter("block <> top.block or line_no <> top.line_no")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split each line on commas, dropping lines whose field count differs from the header's."""
    tokenized = lines.selectExpr(
        "split", "file_id", "header", "split(line, ',') as fields"
    )
    return tokenized.filter("size(fields) = size(header)")


def read_delivered_lines(
    spark: SparkSession, source: str | Mapping[str, str]
) -> DataFrame:
    """Read lines from unquoted CSV files whose first non-empty line is the header.

    `source` is either a mapping of splits to folders, or a folder containing an `example_files`
    table or a subfolder or `.csv` file named after each split.
    """
    if isinstance(source, Mapping):
        return read_folder_lines(spark, source)
    root = Folder(spark, source)
    if root.has("example_files.parquet"):
        return explode_file_lines(spread(read_table(spark, source, "example_files")))
    split_paths = {
        split: f"{source}/{name}"
        for split in SPLITS
        for name in (f"{split}.csv", split)
        if root.has(name)
    }
    if not split_paths:
        raise FileNotFoundError(f"No example files in {source}.")
    return read_folder_lines(spark, split_paths)


def parse_examples(lines: DataFrame) -> DataFrame:
    """Parse each example column by header name. Missing, empty or malformed values become null."""
    field_exprs = [
        f"get(fields, int(array_position(header, '{HEADER_NAMES[name]}')) - 1) as {name}"
        for name in EXAMPLE_COLUMNS
    ]
    typed_columns = {
        name: parse_field(name, dtype) for name, dtype in EXAMPLE_COLUMNS.items()
    }
    return lines.selectExpr("split", *field_exprs).withColumns(typed_columns)


def split_files_path(folder: str) -> str:
    """Return the base path of the `split=<name>` partitions written by `write_split_files`."""
    return f"{folder}/examples"


def write_split_files(examples: DataFrame, folder: str) -> None:
    """Write each split as standard quoted CSV with a header, overwriting existing files.

    Each task keeps one file open per split to avoid buffering and sorting its rows.
    """
    set_max_concurrent_writers(examples.sparkSession, len(SPLITS))
    columns = (f"{name} as {header}" for name, header in HEADER_NAMES.items())
    writer = examples.selectExpr(*columns, "split").write.partitionBy("split")
    writer = writer.options(maxRecordsPerFile=ROWS_PER_FILE, **CSV_DIALECT)
    writer.csv(split_files_path(folder), mode="overwrite")


def _scan_split_files(
    spark: SparkSession, folder: str, columns: Mapping[str, str]
) -> DataFrame:
    reader = spark.read.schema(to_ddl({**columns, "split": "string"})).options(
        **CSV_DIALECT
    )
    return reader.csv(
        split_files_path(folder),
        multiLine=True,
        nullValue=NULL_MARKER,
        enforceSchema=False,
    )


def read_split_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the examples written by `write_split_files`, preserving every value exactly."""
    columns = {HEADER_NAMES[name]: dtype for name, dtype in EXAMPLE_COLUMNS.items()}
    alias_exprs = (f"{header} as {name}" for name, header in HEADER_NAMES.items())
    return _scan_split_files(spark, folder, columns).selectExpr("split", *alias_exprs)


def read_split_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files written by `write_split_files` as untyped lines."""
    headers = HEADER_NAMES.values()
    return _scan_split_files(
        spark, folder, dict.fromkeys(headers, "string")
    ).selectExpr(
        "split",
        "_metadata.file_name as file_id",
        "array({}) as header".format(", ".join(f"'{name}'" for name in headers)),
        "array({}) as fields".format(
            ", ".join(f"coalesce({name}, '')" for name in headers)
        ),
    )
