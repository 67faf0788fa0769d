"""Queries for candidate retrieval from stored embeddings and its evaluation on held-out likes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.models.loading import load_embeddings
from reelrank.operators import evaluation
from reelrank.operators.evaluation import Holdout
from reelrank.operators.list_metrics import RETRIEVAL_KS, hits_per_user, retrieved_hits
from reelrank.operators.retrieval import exclude_seen, top_candidates
from reelrank.operators.split import filter_complete_ratings
from reelrank.plans import retrieval
from reelrank.plans.candidate_store import serve_candidates
from reelrank.runtime import checkpoint
from reelrank.schema import CANDIDATE_DEPTH
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import create_scratch_folder

DEEP_KS = (*RETRIEVAL_KS, CANDIDATE_DEPTH)
# (depth, force refresh) for successive requests: an initial request, a smaller depth, a larger
# depth, a smaller depth again, and a forced refresh.
STORE_REQUESTS = ((100, False), (50, False), (1000, False), (100, False), (100, True))


def generate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 movies per user by dot product."""
    return retrieval.generate_candidates(spark, data_dir, create_scratch_folder(spark))


def topk_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 1,000 movies per user by cosine similarity."""
    return top_candidates(load_embeddings(spark, data_dir), cosine=True)


def approximate_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index and return the approximate top 100 movies per user by cosine similarity."""
    scratch_dir = create_scratch_folder(spark)
    retrieval.build_movie_index(spark, data_dir, scratch_dir)
    return retrieval.search_movie_index(spark, data_dir, scratch_dir, scratch_dir)


def reuse_candidate_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STORE_REQUESTS` against an empty candidate store and summarize per request and user."""
    embeddings = load_embeddings(spark, data_dir)
    store_dir = create_scratch_folder(spark)
    results = []
    for request_no, (depth, refresh) in enumerate(STORE_REQUESTS, start=1):
        response = serve_candidates(spark, store_dir, embeddings, depth, refresh)
        candidate_stats = response.candidates.groupBy("user_id").agg(
            F.expr("count(*) as candidate_rows"),
            F.expr("max_by(movie_id, retrieval_rank) as last_movie_id"),
            F.expr("max_by(candidate_score, retrieval_rank) as last_score"),
        )
        result = embeddings.users.join(candidate_stats, "user_id", "left").selectExpr(
            f"{request_no} as request_no",
            "user_id",
            f"{depth} as k",
            f"'{'reused' if response.reused else 'generated'}' as served_by",
            f"int({response.stored_depth or 'null'}) as stored_depth",
            "coalesce(candidate_rows, 0) as candidate_rows",
            "last_movie_id",
            "last_score",
        )
        # Checkpoint because the next request may overwrite the files this result reads.
        results.append(checkpoint(result))
    return reduce(DataFrame.union, results)


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's candidates, excluding movies they have already rated."""
    history = filter_complete_ratings(Dataset(spark, data_dir).ratings)
    return exclude_seen(top_candidates(load_embeddings(spark, data_dir)), history)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval recall, hit rate and catalog coverage on the test split."""
    return retrieval.evaluate_retrieval(
        spark, data_dir, data_dir, create_scratch_folder(spark)
    )


def retrieval_hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test positives retrieved for each user, with their ranks."""
    holdout = Holdout(Dataset(spark, data_dir).ratings)
    candidates = holdout.candidates(load_embeddings(spark, data_dir), max(RETRIEVAL_KS))
    hits = retrieved_hits(candidates, holdout.positives)
    return hits_per_user(holdout.users, hits, RETRIEVAL_KS).selectExpr(
        "user_id",
        "k",
        "positive_count",
        "hit_count",
        "recall",
        "hit_movie_ids",
        "hit_ranks",
    )


def cold_start_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retrieval recall on the test split for warm and cold-start users."""
    holdout = Holdout(Dataset(spark, data_dir).ratings)
    return evaluation.recall_by_segment(
        holdout, load_embeddings(spark, data_dir), DEEP_KS
    )


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users each movie is retrieved for, along with its rating count."""
    dataset = Dataset(spark, data_dir)
    candidates = top_candidates(load_embeddings(spark, data_dir))
    return evaluation.catalog_exposure(
        candidates, filter_complete_ratings(dataset.ratings), dataset.movies, DEEP_KS
    )


def candidate_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test positives that remain after retrieval and after excluding seen movies."""
    dataset = Dataset(spark, data_dir)
    holdout = Holdout(dataset.ratings).require_positives()
    labelled_candidates = holdout.labelled(load_embeddings(spark, data_dir))
    return evaluation.candidate_funnel(holdout, labelled_candidates, dataset.movies)
