"""Run each streaming job over the full rating log and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.sources.files import create_scratch_folder
from reelrank.sources.tables import table_path
from reelrank.streaming import examples, user_state


def stream_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled, enriched examples."""
    source = table_path(data_dir, "ratings")
    folder = create_scratch_folder(spark)
    examples.stream_examples(spark, source, data_dir, folder).awaitTermination()
    return examples.read_streamed_examples(spark, folder)


def stream_daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily confusion matrix and calibration for the stored embeddings."""
    source = table_path(data_dir, "ratings")
    folder = create_scratch_folder(spark)
    examples.stream_daily_quality(spark, source, data_dir, folder).awaitTermination()
    return examples.read_daily_quality(spark, folder)


def stream_user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest rating and their history features just before it."""
    source = table_path(data_dir, "ratings")
    folder = create_scratch_folder(spark)
    user_state.stream_user_snapshot(spark, source, folder).awaitTermination()
    return user_state.read_user_snapshot(spark, folder)


def stream_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's like counts and preferences per genre."""
    source = table_path(data_dir, "ratings")
    folder = create_scratch_folder(spark)
    user_state.stream_genre_preferences(
        spark, source, data_dir, folder
    ).awaitTermination()
    return user_state.read_genre_preferences(spark, folder)


def stream_unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten candidates that they have not rated."""
    source = table_path(data_dir, "ratings")
    folder = create_scratch_folder(spark)
    user_state.stream_unseen_candidates(
        spark, source, data_dir, folder
    ).awaitTermination()
    return user_state.read_unseen_candidates(spark, folder)
