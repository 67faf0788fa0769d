"""Data profiling queries for ratings and training examples."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.models.loading import load_embeddings
from reelrank.operators import profiling
from reelrank.operators.enrich import build_examples
from reelrank.operators.skew import join_lookup
from reelrank.operators.split import filter_labelled_ratings
from reelrank.plans.retrieval_data import build_split_examples
from reelrank.sources.dataset import Dataset


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the three source tables and the time range of the ratings."""
    dataset = Dataset(spark, data_dir)
    return profiling.dataset_overview(dataset.ratings, dataset.users, dataset.movies)


def preview_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest ratings."""
    return profiling.preview(Dataset(spark, data_dir).ratings)


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the number of ratings per user."""
    return profiling.activity_profile(Dataset(spark, data_dir).ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each rating value and label."""
    return profiling.rating_distribution(Dataset(spark, data_dir).ratings)


def rating_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that violate each integrity constraint assumed by downstream jobs."""
    dataset = Dataset(spark, data_dir)
    embeddings = load_embeddings(spark, data_dir)
    return profiling.integrity_report(
        dataset.ratings, dataset.users, dataset.movies, embeddings
    )


def column_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count of each example column."""
    dataset = Dataset(spark, data_dir)
    examples = build_examples(
        filter_labelled_ratings(dataset.ratings), dataset.users, dataset.movies
    )
    return profiling.column_quality(examples)


def numeric_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the moments, median and histogram of each numeric example column, per split."""
    return profiling.numeric_statistics(build_split_examples(Dataset(spark, data_dir)))


def text_feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, mean length and most frequent values of each text feature, per split."""
    return profiling.text_statistics(build_split_examples(Dataset(spark, data_dir)))


def approximate_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and deciles for the ratings columns and the joined user age."""
    dataset = Dataset(spark, data_dir)
    user_ages = dataset.users.select("user_id", "age")
    return profiling.approximate_profile(
        join_lookup(dataset.ratings, user_ages, "user_id")
    )
