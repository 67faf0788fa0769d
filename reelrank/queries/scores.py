"""Classification metrics for pair scores, and baseline comparisons for the two-tower model."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.labels import binary_label
from reelrank.models.loading import load_embeddings
from reelrank.operators import classification
from reelrank.operators.split import TimeSplit, filter_labelled_ratings
from reelrank.plans import retrieval_training
from reelrank.plans.retrieval_data import build_split_examples
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import create_scratch_folder


def _load_labelled_ratings(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    time_split = TimeSplit(filter_labelled_ratings(Dataset(spark, data_dir).ratings))
    return (time_split.target(split) if split else time_split.rows).withColumn(
        "label", binary_label()
    )


def _score_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_embeddings(spark, data_dir).score(
        _load_labelled_ratings(spark, data_dir, "val")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the stored embeddings on each split."""
    scored = load_embeddings(spark, data_dir).with_dot(
        _load_labelled_ratings(spark, data_dir)
    )
    return classification.auc(scored, ["split"], score="dot")


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored embeddings' AUC per split, to within 0.005, from a score histogram."""
    scored = load_embeddings(spark, data_dir).score(
        _load_labelled_ratings(spark, data_dir)
    )
    return classification.approximate_auc(scored, ["split"])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation AUC, precision, recall, accuracy and log loss of the stored embeddings."""
    return classification.classification_metrics(
        _score_validation_split(spark, data_dir)
    )


def confusion_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation confusion matrix at 1,001 thresholds to choose an operating point."""
    return classification.confusion_by_threshold(
        _score_validation_split(spark, data_dir)
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean validation scores with observed positive rates in 20 score bins."""
    return classification.calibration_bins(_score_validation_split(spark, data_dir))


def sliced_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation metrics overall and by gender, age bucket, occupation and genre."""
    scored = load_embeddings(spark, data_dir).score(
        build_split_examples(Dataset(spark, data_dir), "val")
    )
    sliced = classification.with_slices(scored)
    return classification.classification_metrics(
        sliced, classification.SLICE_KEYS
    ).drop("log_loss")


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved two-tower model with the stored baseline embeddings on each metric."""
    return retrieval_training.compare_to_baseline(spark, data_dir, data_dir, data_dir)


def sliced_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved two-tower model with the baseline per slice to identify regressions."""
    return retrieval_training.compare_to_baseline(
        spark, data_dir, data_dir, data_dir, sliced=True
    )


def retrieval_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if the saved two-tower model can replace the stored embeddings, per rule and slice."""
    return retrieval_training.gate_retrieval_model(
        spark, data_dir, data_dir, create_scratch_folder(spark), baseline_dir=data_dir
    )
