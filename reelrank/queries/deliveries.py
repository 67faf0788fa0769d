"""Queries over raw feeds, externally split example files and evaluation reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.split import leakage_report
from reelrank.plans import delivery, ingest, ranker_release
from reelrank.schema import GENRE_FLAGS
from reelrank.sources.example_files import read_delivered_lines, parse_examples
from reelrank.sources.feeds import ParsedLines, read_feeds
from reelrank.sources.files import create_scratch_folder


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the ratings feed into typed rows."""
    return ingest.ingest_feed(spark, "ratings", data_dir, create_scratch_folder(spark))


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the users feed into typed rows, keeping zip codes as strings."""
    return ingest.ingest_feed(spark, "users", data_dir, create_scratch_folder(spark))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the movies feed into typed rows, keeping dates as strings."""
    return ingest.ingest_feed(spark, "movies", data_dir, create_scratch_folder(spark))


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rejected lines of all three feeds, with reasons, for the upstream producers."""
    ratings, users, movies = (
        ParsedLines.of(lines, feed).rejected.withColumn("feed", F.lit(feed))
        for feed, lines in read_feeds(spark, data_dir).items()
    )
    return ratings.union(users).union(movies).select("feed", "line_id", "reason")


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all feeds and return every row of the three source tables with its `change_kind`."""
    tables_dir = create_scratch_folder(spark)
    delivery.start_dataset(spark, data_dir, tables_dir)
    ratings, users, movies = delivery.apply_delivery(spark, tables_dir, data_dir)
    movies = movies.withColumn("genre_flags", F.array(*GENRE_FLAGS)).drop(*GENRE_FLAGS)
    combined = ratings.selectExpr(
        "'ratings' as table_name", "change_kind", "* except (change_kind)"
    )
    for name, table in (("users", users), ("movies", movies)):
        combined = combined.unionByName(
            table.withColumn("table_name", F.lit(name)), True
        )
    return combined


def load_example_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered example files into one typed table, preserving their split assignment."""
    return ingest.load_example_splits(spark, data_dir, create_scratch_folder(spark))


def temporal_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the delivered splits for temporal leakage and count the overlapping rows."""
    return leakage_report(parse_examples(read_delivered_lines(spark, data_dir)))


def infer_example_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type, nullability and allowed values from the delivered train files."""
    return ingest.infer_example_schema(spark, data_dir, create_scratch_folder(spark))


def validate_example_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report anomalies in the delivered files against the schema inferred from their train split."""
    scratch_dir = create_scratch_folder(spark)
    ingest.infer_example_schema(spark, data_dir, scratch_dir)
    return ingest.validate_example_files(spark, data_dir, scratch_dir, scratch_dir)


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of all past runs, with one row per report and metric."""
    return ingest.record_metrics(spark, data_dir, create_scratch_folder(spark))


def promote_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion decision for each reported ranker version, with any rejection reason."""
    return ranker_release.promote_rankers(spark, data_dir, create_scratch_folder(spark))
