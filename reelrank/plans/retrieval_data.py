"""Jobs that build and encode training examples for the two-tower model from the source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.labels import LabelRules
from reelrank.models.encoder import (
    Encoder,
    approximate_age_boundaries,
    encoding_pipeline,
)
from reelrank.operators.enrich import build_examples
from reelrank.operators.split import SplitFractions, TimeSplit, filter_labelled_ratings
from reelrank.runtime import checkpoint, spread
from reelrank.sources.dataset import Dataset
from reelrank.sources.example_files import read_split_files, write_split_files
from reelrank.sources.files import Folder
from reelrank.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def build_split_examples(
    dataset: Dataset,
    split: str | None = None,
    shares: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Build examples from the source tables for the given split, or for all splits by default."""
    time_split = TimeSplit(filter_labelled_ratings(dataset.ratings), shares)
    ratings = time_split.target(split) if split else time_split.rows
    return build_examples(ratings, dataset.users, dataset.movies)


def read_examples(spark: SparkSession, examples_dir: str) -> DataFrame:
    """Read split examples from Parquet, falling back to CSV, then to building them from ratings."""
    if Folder(spark, examples_dir).has("examples.parquet"):
        return read_table(spark, examples_dir, "examples")
    if Folder(spark, examples_dir).has("examples"):
        return read_split_files(spark, examples_dir)
    return build_split_examples(Dataset(spark, examples_dir))


def prepare_retrieval_data(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    shares: SplitFractions = SplitFractions(),
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Label and enrich the likes and dislikes, split them by time and write each split as CSV.

    Nothing is written if the splits overlap in time. `split_summary.json` reports each split's
    row count, fraction of rows, time range and like rate.
    """
    dataset = Dataset(spark, input_dir)
    time_split = TimeSplit(
        filter_labelled_ratings(dataset.ratings, rules), shares, rules
    )
    summary = time_split.verify()
    examples = build_examples(
        spread(time_split.rows), dataset.users, dataset.movies, rules=rules
    )
    write_split_files(examples, output_dir)
    Folder(spark, output_dir).write_json("split_summary.json", summary)
    log.info("Prepared examples: %s", summary)
    return read_split_files(spark, output_dir)


def fit_encoder(
    spark: SparkSession,
    examples_dir: str,
    output_dir: str,
    boundaries_dir: str | None = None,
) -> DataFrame:
    """Fit vocabularies and age bucket boundaries on the train split and save them.

    If `boundaries_dir` is set, use the approximate boundaries written by `estimate_age_boundaries`
    instead of computing exact ones.
    """
    boundaries = None
    if boundaries_dir:
        boundary_rows = read_table(spark, boundaries_dir, "age_boundaries").collect()
        boundaries = sorted(row.boundary for row in boundary_rows)
    train = read_examples(spark, examples_dir).filter("split = 'train'")
    return Encoder.fit(train, output_dir, boundaries).vocabularies


def fit_encoding_pipeline(
    spark: SparkSession, examples_dir: str, pipeline_dir: str
) -> None:
    """Fit the encoding pipeline on the train split and save the `PipelineModel` to a new directory.

    Other Spark applications can load it and add their own stages. Jobs in this package accept it
    as an encoder.
    """
    train = checkpoint(read_examples(spark, examples_dir).filter("split = 'train'"))
    encoding_pipeline().fit(train).save(str(pipeline_dir))


def estimate_age_boundaries(
    spark: SparkSession, examples_dir: str, output_dir: str
) -> DataFrame:
    """Write five approximate age quantiles dividing the train split into six equal-size buckets."""
    train = read_examples(spark, examples_dir).filter("split = 'train'")
    return write_table(approximate_age_boundaries(train), output_dir, "age_boundaries")


def encode_examples(
    spark: SparkSession,
    examples_dir: str,
    output_dir: str,
    encoder_dir: str | None = None,
) -> DataFrame:
    """Integer-encode all splits and write them to `encoded_examples`.

    Load the encoder from `encoder_dir` if set. Otherwise, fit one on the train split and save it.
    """
    examples = read_examples(spark, examples_dir)
    if encoder_dir:
        encoder = Encoder.load(spark, encoder_dir)
    else:
        examples = checkpoint(examples)
        encoder = Encoder.fit(examples.filter("split = 'train'"), output_dir)
    encoded = encoder.encode(examples)
    stored = write_table(encoded, output_dir, "encoded_examples", by="split")
    # Spark reads an empty-string partition value back as null.
    return stored.select(encoded.columns).fillna({"split": ""})
