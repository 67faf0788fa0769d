"""Queries for preparing ranking data, running the production ranker and training a new one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.labels import LabelRules, relevance_grade
from reelrank.models.loading import load_embeddings, load_ranker
from reelrank.operators import evaluation, labelling
from reelrank.operators.evaluation import Holdout
from reelrank.operators.list_metrics import RANKING_KS, graded_metrics, top_ranked
from reelrank.operators.retrieval import candidate_partition_count, top_candidates
from reelrank.operators.split import TimeSplit, filter_complete_ratings
from reelrank.plans import previews, ranker_release, ranking, retrieval
from reelrank.runtime import run_concurrently
from reelrank.schema import (
    CANDIDATE_DEPTH,
    PAIR_KEYS,
    PROFILE_COLUMNS,
    SCALAR_FEATURES,
    SPLITS,
    TABLE_SCHEMAS,
)
from reelrank.sources.buckets import read_buckets
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import create_scratch_folder

RULE_SETS = {"default": LabelRules(), "strict": LabelRules(5, 4, 2.0, 0.1)}


def _rerank_test_candidates(
    spark: SparkSession, data_dir: str
) -> tuple[Holdout, DataFrame]:
    """Return the test holdout and its users' unseen candidates, scored by the production ranker."""
    dataset = Dataset(spark, data_dir)
    embeddings = load_embeddings(spark, data_dir)
    holdout = Holdout(dataset.ratings).require_positives()
    labelled, features, ranker = run_concurrently(
        spark,
        lambda: holdout.labelled(embeddings, counted=True),
        lambda: holdout.features(dataset.movies, embeddings),
        lambda: load_ranker(spark, data_dir),
    )
    return holdout, ranker.score(evaluation.build_scoring_rows(labelled, features))


def embedding_cross_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both embeddings, their element-wise product and absolute difference per rated pair."""
    pairs = labelling.rated_pairs(Dataset(spark, data_dir).ratings)
    return load_embeddings(spark, data_dir).cross_features(pairs)


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each candidate a relevance grade and sample weight from its rating in each split."""
    time_split = TimeSplit(filter_complete_ratings(Dataset(spark, data_dir).ratings))
    embeddings = load_embeddings(spark, data_dir)
    candidates = top_candidates(embeddings, for_users=time_split.rows, packed=True)
    return labelling.label_candidates(
        candidates, time_split, tasks=candidate_partition_count(embeddings)
    )


def ranking_query_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate labelled candidates into one ordered query group per split and user."""
    return labelling.build_query_groups(label_candidates(spark, data_dir))


def ranking_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and label statistics for each split of the ranking data."""
    return labelling.label_summary(label_candidates(spark, data_dir))


def prepare_ranking_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking rows and return their labels and scalar features."""
    ranking_rows = ranking.prepare_ranking_data(
        spark, data_dir, data_dir, create_scratch_folder(spark)
    )
    label_columns = ("label", "label_source", "sample_weight")
    return ranking_rows.selectExpr(
        "split", *PAIR_KEYS, *label_columns, *SCALAR_FEATURES
    )


def build_scoring_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build request-time feature vectors for unseen candidates of users with a test positive."""
    return ranking.build_scoring_dataset(spark, data_dir, data_dir)


def graded_metrics_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graded NDCG and recall per user, ranking rated movies by the stored embeddings."""
    latest_ratings = labelling.get_latest_ratings(
        filter_complete_ratings(Dataset(spark, data_dir).ratings)
    )
    scored = load_embeddings(spark, data_dir).with_dot(
        latest_ratings.withColumn("label", relevance_grade())
    )
    return graded_metrics(scored, "dot", RANKING_KS)


def evaluate_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production ranker's AUC, graded NDCG and graded recall on stored test rows."""
    scratch_dir = create_scratch_folder(spark)
    ranking.prepare_ranking_data(
        spark, data_dir, data_dir, scratch_dir, splits=["test"]
    )
    return ranking.evaluate_ranker(spark, scratch_dir, data_dir, scratch_dir)


def ranker_truncation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation NDCG after each tree of the production ranker."""
    dataset = Dataset(spark, data_dir)
    embeddings = load_embeddings(spark, data_dir)
    time_split = TimeSplit(filter_complete_ratings(dataset.ratings))
    val_rows = evaluation.build_graded_rows(
        time_split, "val", dataset.movies, embeddings
    )
    return load_ranker(spark, data_dir).truncation_curve(
        val_rows, candidate_partition_count(embeddings)
    )


def rerank_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each evaluated user's top 100 unseen candidates by production ranker score."""
    _, scored = _rerank_test_candidates(spark, data_dir)
    return top_ranked(scored, "ranker_score", 100, "final_rank").selectExpr(
        "user_id", "final_rank", "movie_id", "ranker_score", "retrieval_rank", "label"
    )


def rerank_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the production ranker's lift over the retrieval order."""
    return evaluation.rerank_lift(*_rerank_test_candidates(spark, data_dir), RANKING_KS)


def evaluate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the production retrieval and ranking models together on all test positives."""
    return ranking.evaluate_end_to_end(
        spark, data_dir, data_dir, data_dir, create_scratch_folder(spark)
    )


def rerank_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end evaluation on a new index and return the stored, enriched candidates."""
    scratch_dir = create_scratch_folder(spark)
    retrieval.build_movie_index(spark, data_dir, scratch_dir)
    metrics = ranking.evaluate_end_to_end(
        spark, data_dir, data_dir, data_dir, scratch_dir, index_dir=scratch_dir
    )
    metrics_by_k = {row.k: row for row in metrics.collect()}
    scored = read_buckets(spark, scratch_dir, "scored_candidates")
    return top_ranked(scored, "ranker_score", CANDIDATE_DEPTH, "final_rank").select(
        *(*TABLE_SCHEMAS["candidates"], "label", "ranker_score", "final_rank"),
        *("title", "genres", *PROFILE_COLUMNS, "zip_code"),
        F.lit(metrics_by_k[10].ndcg).alias("ndcg_at_10"),
        F.lit(metrics_by_k[100].recall).alias("recall_at_100"),
    )


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top 10 recommendations for every user."""
    return ranking.recommend(
        spark, data_dir, data_dir, data_dir, create_scratch_folder(spark)
    )


def preview_tower_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview per-user top 10 changes if the saved two-tower model replaced stored embeddings."""
    return previews.preview_tower_switch(
        spark, *[data_dir] * 4, create_scratch_folder(spark)
    )


def compare_label_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both stages' training data under default and strict (five-star positives) rules."""
    report = previews.compare_label_rules(
        spark, data_dir, data_dir, RULE_SETS, create_scratch_folder(spark)
    )
    return report.drop(*vars(LabelRules()))


def _write_ranking_rows(spark: SparkSession, data_dir: str, *splits: str) -> str:
    scratch_dir = create_scratch_folder(spark)
    ranking.prepare_ranking_data(spark, data_dir, data_dir, scratch_dir, splits=splits)
    return scratch_dir


def train_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a new ranker, then use it to score the test rows."""
    scratch_dir = _write_ranking_rows(spark, data_dir, *SPLITS)
    ranking.train_ranker(spark, scratch_dir, scratch_dir)
    scored = load_ranker(spark, scratch_dir).score(
        ranking.read_ranking_rows(spark, scratch_dir, "test")
    )
    return scored.select(*PAIR_KEYS, "label", "candidate_score", "ranker_score")


def ranker_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker; return train and validation NDCG per tree and the selected tree count."""
    scratch_dir = _write_ranking_rows(spark, data_dir, "train", "val")
    return ranking.train_ranker(spark, scratch_dir, scratch_dir)


def continue_ranker_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start from the production ranker and return NDCG after each existing and new tree."""
    scratch_dir = _write_ranking_rows(spark, data_dir, "train", "val")
    return ranking.continue_ranker_training(
        spark, scratch_dir, scratch_dir, start_dir=data_dir
    )


def release_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ranker release on the stored embeddings, writing to an empty release directory."""
    return ranker_release.release_ranker(
        spark, data_dir, data_dir, create_scratch_folder(spark)
    )


def train_both_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models and return each evaluated user's top 10 before and after reranking."""
    return ranker_release.train_both_stages(
        spark, data_dir, create_scratch_folder(spark)
    )
