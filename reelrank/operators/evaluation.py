"""Holdout evaluation of the retrieval stage, the ranker and the end-to-end pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.labels import LabelRules
from reelrank.operators.classification import auc
from reelrank.operators.distinct import distinct_counts
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.labelling import heldout_candidates, label_candidates
from reelrank.operators.list_metrics import (
    coverage,
    exposure,
    graded_metrics,
    hits_per_user,
    mean_hit_metrics,
    positive_counts,
    retrieved_hits,
    top_ranked,
)
from reelrank.operators.ranking_features import FeatureTables, HistoryTotals
from reelrank.operators.retrieval import (
    Retriever,
    candidate_partition_count,
    top_candidates,
)
from reelrank.operators.split import (
    SplitFractions,
    TimeSplit,
    validate_split_name,
    filter_labelled_ratings,
    request_times,
)
from reelrank.runtime import checkpoint
from reelrank.schema import CANDIDATE_DEPTH, PAIR_KEYS
from reelrank.sources.tables import materialize_as_parquet


class Holdout:
    """Ground truth from one split of the likes and dislikes, plus the history that precedes it."""

    def __init__(
        self,
        ratings: DataFrame,
        split: str = "test",
        fractions: SplitFractions = SplitFractions(),
        rules: LabelRules = LabelRules(),
    ):
        validate_split_name(split)
        self.split = split
        self.timeline = TimeSplit(
            filter_labelled_ratings(ratings, rules), fractions, rules
        )
        self.history = self.timeline.history(split)
        self.likes = self.timeline.target(split).filter(rules.is_like())
        self.positives = self.likes.select(*PAIR_KEYS).distinct()
        self.users = positive_counts(self.positives)

    def require_positives(self) -> "Holdout":
        """Raise ValueError if the split has no likes to evaluate against."""
        if self.likes.isEmpty():
            raise ValueError(
                f"The {self.split} split has no likes to evaluate against."
            )
        return self

    def candidates(
        self, embeddings: Embeddings, depth: int = CANDIDATE_DEPTH
    ) -> DataFrame:
        """Retrieve the top `depth` candidates for the evaluated users."""
        return top_candidates(embeddings, depth, for_users=self.likes)

    def labelled(
        self,
        embeddings: Embeddings,
        depth: int = CANDIDATE_DEPTH,
        retriever: Retriever = top_candidates,
        counted: bool = False,
    ) -> DataFrame:
        """Retrieve candidates with a binary `label` and a `seen` flag for pairs in the history.

        If `counted`, add `most_known`, an upper bound on the seen candidates ranked above each row.
        """
        packed_df = retriever(embeddings, depth, self.likes, packed=True)
        num_partitions = candidate_partition_count(embeddings, depth)
        return heldout_candidates(
            packed_df, self.timeline, self.split, num_partitions, counted
        )

    def features(self, movies: DataFrame, embeddings: Embeddings) -> FeatureTables:
        """Build user and movie features from the history, including each user's `request_time`."""
        rules = self.timeline.rules
        totals = HistoryTotals.of(self.history, movies, embeddings, [rules])
        last_rated_df = totals.users.select("user_id", "last.rated_at")
        times_df = request_times(self.timeline, [self.split], last_rated_df).select(
            "user_id", "request_time"
        )
        features = FeatureTables.of(self.history, movies, embeddings, rules, totals)
        return features.with_user_columns(times_df)


def build_scoring_rows(
    labelled_df: DataFrame, features: FeatureTables, keep_seen: bool = False
) -> DataFrame:
    """Drop seen movies unless `keep_seen`, and add compact, leakage-free request-time features."""
    eligible_df = labelled_df if keep_seen else labelled_df.filter("not seen")
    return features.attach(eligible_df.drop("seen"), "request_time")


def build_graded_rows(
    time_split: TimeSplit,
    split: str,
    movies: DataFrame,
    embeddings: Embeddings,
    depth: int = CANDIDATE_DEPTH,
) -> DataFrame:
    """Build compact ranking rows for one split, partitioned by user, without materializing them."""
    features = FeatureTables.of(
        time_split.history(split), movies, embeddings, time_split.rules
    )
    candidates = top_candidates(
        embeddings, depth, for_users=time_split.target(split), packed=True
    )
    labelled_df = label_candidates(
        candidates, time_split, split, candidate_partition_count(embeddings, depth)
    )
    return features.attach(labelled_df, "event_time")


def retrieval_quality(
    holdout: Holdout, candidates: DataFrame, movies: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Compute retrieval recall, hit rate and catalog coverage at each k."""
    hits = retrieved_hits(candidates, holdout.positives)
    return (
        mean_hit_metrics(hits_per_user(holdout.users, hits, ks))
        .join(coverage(candidates, "retrieval_rank", ks), "k")
        .withColumn("catalog_size", movies.selectExpr("count(*)").scalar())
        .selectExpr(
            "k",
            "recall",
            "micro_recall",
            "hit_rate",
            "unique_movies as unique_candidates",
            "try_divide(unique_movies, catalog_size) as candidate_coverage",
            "mean_positive_rank",
            "user_count as evaluated_users",
            "positive_count as positive_interactions",
            "max(list_rows) over () as candidate_rows",
            "catalog_size",
        )
    )


def recall_by_segment(
    holdout: Holdout, embeddings: Embeddings, ks: Sequence[int]
) -> DataFrame:
    """Compute recall by user segment: `warm`, `cold` (no history), `no_vector` (no embedding)."""
    segment_expr = "case when embedded is null then 'no_vector' when warm then 'warm' else 'cold' end"
    embedded_users = embeddings.users.selectExpr("user_id", "true as embedded")
    users = (
        holdout.users.join(embedded_users, "user_id", "left")
        .join(
            holdout.history.selectExpr("user_id", "true as warm").distinct(),
            "user_id",
            "left",
        )
        .selectExpr("user_id", "positive_count", f"{segment_expr} as segment")
    )
    hits = retrieved_hits(holdout.candidates(embeddings, max(ks)), holdout.positives)
    metrics = mean_hit_metrics(hits_per_user(users, hits, ks), ["segment"])
    return metrics.drop("ndcg", "mean_positive_rank")


def catalog_exposure(
    candidates: DataFrame, history: DataFrame, movies: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Return each catalog movie's exposure at each k, along with its historical rating count."""
    rating_counts = history.groupBy("movie_id").agg(F.expr("count(*) as rating_count"))
    return (
        movies.select("movie_id")
        .join(exposure(candidates, "retrieval_rank", ks), "movie_id", "left")
        .join(rating_counts, "movie_id", "left")
        .fillna(0, [*(f"users_at_{k}" for k in ks), "rating_count"])
    )


def candidate_funnel(
    holdout: Holdout, labelled_df: DataFrame, movies: DataFrame, keep_seen: bool = False
) -> DataFrame:
    """Return one row of counts after retrieval and the seen filter, which cap ranker recall."""
    is_eligible = "true" if keep_seen else "not seen"
    holdout_totals = holdout.users.selectExpr(
        "struct(count(*) as users, sum(positive_count) as positives)"
    )
    id_exprs = {
        f"candidate_{entity}s": f"if({is_eligible}, {entity}_id, null)"
        for entity in ("user", "movie")
    }
    count_conditions = {
        "retrieved_rows": "true",
        "candidate_rows": is_eligible,
        "kept_positives": f"label = 1 and {is_eligible}",
        "retrieved_positives": "label = 1",
    }
    return (
        distinct_counts(labelled_df, id_exprs, count_conditions)
        .withColumn("truth", holdout_totals.scalar())
        .withColumn("catalog_size", movies.selectExpr("count(*)").scalar())
        .selectExpr(
            "truth.users as evaluated_users",
            "truth.positives as positive_interactions",
            "catalog_size",
            "retrieved_rows",
            "candidate_rows",
            "candidate_users",
            "candidate_movies",
            "kept_positives as retrieved_positive_interactions",
            "retrieved_positives - kept_positives as dropped_positives",
            "kept_positives / truth.positives as retrieval_micro_recall",
        )
    )


def ranker_quality(scored_df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute mean graded NDCG and recall at each k, plus the AUC over all scored rows."""
    scored_df = materialize_as_parquet(
        scored_df.select(*PAIR_KEYS, "label", "ranker_score")
    )
    mean_metrics = (
        graded_metrics(scored_df, "ranker_score", ks)
        .groupBy("k")
        .agg(F.expr("avg(ndcg) as ndcg"), F.expr("avg(recall) as recall"))
    )
    k_col = F.explode(F.lit(sorted(set(ks)))).alias("k")
    auc_df = auc(scored_df, score="ranker_score").select(k_col, "auc")
    return auc_df.join(mean_metrics, "k", "left").select("k", "ndcg", "recall", "auc")


def _reranked_hits(
    df: DataFrame, score_col: str, ks: Sequence[int], per: Sequence[str]
) -> DataFrame:
    return top_ranked(df, score_col, max(ks), per=per).filter("label = 1")


def end_to_end_quality(
    holdout: Holdout, scored_df: DataFrame, ks: Sequence[int]
) -> DataFrame:
    """Evaluate the final top-k lists against all positives. `scored_df` should be materialized."""
    recommendations = checkpoint(top_ranked(scored_df, "ranker_score", max(ks)))
    k_col = F.explode(F.lit(sorted(set(ks)))).alias("k")
    return (
        mean_hit_metrics(
            hits_per_user(holdout.users, recommendations.filter("label = 1"), ks)
        )
        .join(coverage(recommendations, "position", ks), "k")
        .join(auc(scored_df, score="ranker_score").select(k_col, "auc"), "k")
        .selectExpr(
            "k",
            "ndcg",
            "recall",
            "micro_recall",
            "hit_rate",
            "unique_movies as unique_recommendations",
            "auc as candidate_auc",
            "user_count as evaluated_users",
        )
    )


def rerank_lift(holdout: Holdout, scored_df: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compare retrieval order with reranked order at each k, counting users who gain or lose hits.

    Both rankings are computed in one pass over `scored_df`, and only their hits are materialized.
    If present, `most_known` prunes rows that cannot reach the top k in retrieval order.
    """
    df = scored_df.withColumn("reranked", F.explode(F.lit([False, True])))
    if "most_known" in scored_df.columns:
        df = df.filter(f"reranked or retrieval_rank - most_known <= {max(ks)}")
    score_expr = "if(reranked, ranker_score, -retrieval_rank) as score"
    df = df.selectExpr(*PAIR_KEYS, "label", "reranked", score_expr)
    hits = materialize_as_parquet(_reranked_hits(df, "score", ks, per=["reranked"]))
    retrieval_metrics, reranked_metrics = (
        hits_per_user(holdout.users, hits.filter(condition), ks).alias(name)
        for name, condition in (("before", "not reranked"), ("after", "reranked"))
    )
    return (
        retrieval_metrics.join(reranked_metrics, ["user_id", "k"])
        .groupBy("k")
        .agg(
            F.expr("avg(before.ndcg) as retrieval_ndcg"),
            F.expr("avg(after.ndcg) as reranked_ndcg"),
            F.expr("avg(before.recall) as retrieval_recall"),
            F.expr("avg(after.recall) as reranked_recall"),
            F.expr("count_if(after.hit_count > before.hit_count) as users_better"),
            F.expr("count_if(after.hit_count < before.hit_count) as users_worse"),
            F.expr("count_if(after.hit_count = before.hit_count) as users_same"),
        )
    )
