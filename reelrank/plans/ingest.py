"""Ingest raw feeds, pre-split example files and evaluation reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.reports import metric_rows
from reelrank.operators.validation import find_anomalies, infer_schema
from reelrank.runtime import run_concurrently, spread
from reelrank.sources.example_files import read_delivered_lines, parse_examples
from reelrank.sources.feeds import ParsedLines, read_delivery
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.reports import read_reports
from reelrank.sources.tables import read_table, write_table


def ingest_feed(
    spark: SparkSession, feed: str, source: str, output_dir: str
) -> DataFrame:
    """Load raw `ratings`, `users` or `movies` lines into a typed table of the same name.

    `source` is a raw file, a directory of raw files, or a directory with a `feed_lines` table.
    Malformed lines go to `<feed>_rejected` with a reason, so the two tables account for every line.
    A rerun overwrites both.
    """
    parsed = ParsedLines.of(read_delivery(spark, source, feed), feed).pinned()
    accepted, _ = run_concurrently(
        spark,
        lambda: write_table(parsed.accepted.drop("line_id"), output_dir, feed),
        lambda: write_table(parsed.rejected, output_dir, f"{feed}_rejected"),
    )
    return accepted


def load_example_splits(
    spark: SparkSession, source: str | Mapping[str, str], output_dir: str
) -> DataFrame:
    """Parse pre-split CSV files by header into a typed `examples` table partitioned by split."""
    examples = parse_examples(read_delivered_lines(spark, source))
    stored_examples = write_table(examples, output_dir, "examples", by="split")
    # Spark reads an empty-string partition value back as null.
    return stored_examples.select(examples.columns).fillna({"split": ""})


def infer_example_schema(
    spark: SparkSession, source: str | Mapping[str, str], output_dir: str
) -> DataFrame:
    """Infer a schema from the training files and save it for validating later deliveries."""
    schema = infer_schema(read_delivered_lines(spark, source))
    return write_table(schema, output_dir, "example_schema")


def validate_example_files(
    spark: SparkSession,
    source: str | Mapping[str, str],
    schema_dir: str,
    output_dir: str,
) -> DataFrame:
    """Validate example files against a saved schema and write anomalies without failing the job."""
    schema = read_table(spark, schema_dir, "example_schema")
    anomalies = find_anomalies(read_delivered_lines(spark, source), schema)
    return write_table(anomalies, output_dir, "anomalies")


def record_metrics(spark: SparkSession, input_dir: str, table_dir: str) -> DataFrame:
    """Upsert the reports in `input_dir` (a table or JSON files) into a long-format metrics table.

    Reloading a report replaces its existing rows, even if the new version has no metrics.
    """
    reports = read_reports(spark, input_dir)
    table = KeyedTable(spark, table_dir, "report_id")
    table.upsert(metric_rows(spread(reports)), keys=reports.select("report_id"))
    return table.read()
