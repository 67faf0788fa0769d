"""Queries for user and movie history features, computed from complete ratings."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import history, taste
from reelrank.operators.labelling import rated_pairs
from reelrank.operators.split import filter_complete_ratings
from reelrank.plans import updates
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import create_scratch_folder


def global_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rating and both like rates, used as defaults for missing history."""
    return history.global_priors(
        filter_complete_ratings(Dataset(spark, data_dir).ratings)
    )


def historical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with point-in-time user and movie statistics from preceding ratings."""
    return history.historical_features(
        filter_complete_ratings(Dataset(spark, data_dir).ratings)
    )


def user_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-user history features used for ranking."""
    dataset = Dataset(spark, data_dir)
    return history.user_snapshot(
        filter_complete_ratings(dataset.ratings), dataset.users
    )


def movie_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-movie history features used for ranking."""
    dataset = Dataset(spark, data_dir)
    return history.movie_snapshot(
        filter_complete_ratings(dataset.ratings), dataset.movies
    )


def genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre distribution of each user's likes."""
    dataset = Dataset(spark, data_dir)
    return taste.genre_preferences(
        filter_complete_ratings(dataset.ratings), dataset.movies
    )


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each rated user-movie pair by how well the genres match the user's preferences."""
    dataset = Dataset(spark, data_dir)
    pairs = rated_pairs(dataset.ratings)
    return taste.with_genre_affinity(
        pairs, filter_complete_ratings(dataset.ratings), dataset.movies
    )


def merge_movie_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ratings feed into the movie state and return the updated history features."""
    state_dir = create_scratch_folder(spark)
    updates.start_movie_state(spark, data_dir, state_dir)
    return updates.merge_rating_delivery(spark, data_dir, state_dir)
