"""Queries for feature tables, time splits, training examples and feature encoding."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.models import encoder
from reelrank.operators import enrich, split
from reelrank.operators.split import (
    TimeSplit,
    filter_complete_ratings,
    filter_labelled_ratings,
)
from reelrank.plans import ingest, retrieval_data
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import create_scratch_folder


def movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, release year and genres."""
    return enrich.movie_features(Dataset(spark, data_dir).movies)


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's profile and age band."""
    return enrich.user_features(Dataset(spark, data_dir).users)


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with the user profile, movie features, label, hour and weekday."""
    dataset = Dataset(spark, data_dir)
    return enrich.enrich_ratings(dataset.ratings, dataset.users, dataset.movies)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all complete ratings, including neutral ones, 80/10/10 in chronological order."""
    time_split = TimeSplit(filter_complete_ratings(Dataset(spark, data_dir).ratings))
    time_split.verify()
    return time_split.rows


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, fraction, time range and like rate per split of labelled ratings."""
    return TimeSplit(
        filter_labelled_ratings(Dataset(spark, data_dir).ratings)
    ).summary()


def split_population_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings assigned to different splits for ranker training and for evaluation."""
    return split.population_overlap(Dataset(spark, data_dir).ratings)


def heldout_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation ground truth: positive user-movie pairs in the val and test splits."""
    return split.heldout_positives(
        TimeSplit(filter_labelled_ratings(Dataset(spark, data_dir).ratings))
    )


def request_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the simulated recommendation request time for each user in each ranking split."""
    return split.request_times(
        TimeSplit(filter_complete_ratings(Dataset(spark, data_dir).ratings))
    )


def prepare_retrieval_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retrieval model's examples as CSV splits and read them back."""
    return retrieval_data.prepare_retrieval_data(
        spark, data_dir, create_scratch_folder(spark)
    )


def fit_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense id to every user, movie, gender, occupation and genre in the train split."""
    return retrieval_data.fit_encoder(spark, data_dir, create_scratch_folder(spark))


def encode_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer-encode all examples with an encoder fitted on the train split."""
    return retrieval_data.encode_examples(spark, data_dir, create_scratch_folder(spark))


def encode_delivered_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a pipeline on the rating log, then reload it to encode the delivered examples."""
    scratch_dir = create_scratch_folder(spark)
    retrieval_data.fit_encoding_pipeline(spark, data_dir, f"{scratch_dir}/pipeline")
    ingest.load_example_splits(spark, data_dir, scratch_dir)
    return retrieval_data.encode_examples(
        spark, scratch_dir, scratch_dir, f"{scratch_dir}/pipeline"
    )


def out_of_vocabulary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-vocabulary rates for the val and test splits against the train vocabularies."""
    return encoder.out_of_vocabulary_rates(
        retrieval_data.build_split_examples(Dataset(spark, data_dir))
    )


def age_quantile_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries of six equal-frequency age buckets from the train split."""
    return retrieval_data.estimate_age_boundaries(
        spark, data_dir, create_scratch_folder(spark)
    )
