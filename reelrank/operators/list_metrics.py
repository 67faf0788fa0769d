"""Ranking metrics, computed against all held-out likes or against each list's graded labels."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.labels import TOP_GRADE
from reelrank.operators.ordering import top_n_per_group
from reelrank.schema import PAIR_KEYS

RETRIEVAL_KS = (10, 50, 100)
RANKING_KS = (10, 20, 100)


def validate_ks(ks: Sequence[int]) -> list[int]:
    """Return the sorted, distinct cutoffs. Raise ValueError if there are none or any is below 1."""
    if not ks or min(ks) < 1:
        raise ValueError(f"Expected list lengths of at least 1, got {list(ks)}.")
    return sorted(set(ks))


def _explode_ks_sql(ks: Sequence[int]) -> str:
    return f"explode(array({', '.join(map(str, validate_ks(ks)))})) as k"


def _discount_sum_sql(length_expr: str, max_k: int) -> str:
    """Return SQL that sums the DCG discount 1 / log2(rank + 1) over ranks 1 to `length_expr`."""
    prefix_sums = accumulate(
        (1 / math.log2(rank + 1) for rank in range(1, max_k + 1)), initial=0.0
    )
    return f"get(array({', '.join(f'{total}d' for total in prefix_sums)}), int({length_expr}))"


def top_ranked(
    df: DataFrame,
    score_col: str,
    limit: int,
    rank_col: str = "position",
    per: Sequence[str] = (),
) -> DataFrame:
    """Return each user's top `limit` rows by `score_col`, ranked from 1.

    Ties are broken by ascending `movie_id`. The `per` columns separate multiple lists per user.
    """
    return top_n_per_group(
        df, ["user_id", *per], f"{score_col} desc, movie_id", limit, rank_col
    )


def positive_counts(positives: DataFrame) -> DataFrame:
    """Count held-out likes per user as `positive_count`. These are the evaluated users."""
    return positives.groupBy("user_id").agg(F.expr("count(*) as positive_count"))


def retrieved_hits(candidates: DataFrame, positives: DataFrame) -> DataFrame:
    """Return the candidates that are positives, with their retrieval rank as `position`."""
    return candidates.join(positives, PAIR_KEYS, "semi").selectExpr(
        *PAIR_KEYS, "retrieval_rank as position"
    )


def hits_per_user(users: DataFrame, hits: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Compute each user's hits, recall and NDCG at each k.

    `users` has `positive_count` and any passthrough columns; `hits` has `user_id`, `movie_id`
    and `position`. Users without hits are kept and score 0. The ideal DCG uses all of the user's
    positives, retrieved or not.
    """
    user_hits = (
        hits.filter(f"position <= {max(validate_ks(ks))}")
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(position, movie_id))) as found"))
    )
    dcg_expr = (
        "aggregate(hits.position, 0d, (total, place) -> total + 1 / log2(place + 1))"
    )
    return (
        users.join(user_hits, "user_id", "left")
        .selectExpr("*", _explode_ks_sql(ks))
        .selectExpr(
            "*", "coalesce(filter(found, hit -> hit.position <= k), array()) as hits"
        )
        .selectExpr(
            *users.columns,
            "k",
            "bigint(size(hits)) as hit_count",
            "size(hits) / positive_count as recall",
            f"{dcg_expr} / {_discount_sum_sql('least(k, positive_count)', max(ks))} as ndcg",
            "hits.movie_id as hit_movie_ids",
            "hits.position as hit_ranks",
        )
    )


def mean_hit_metrics(user_metrics: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `hits_per_user` by `keys` and k."""
    rank_sum_expr = "sum(aggregate(hit_ranks, 0L, (total, place) -> total + place))"
    return user_metrics.groupBy(*keys, "k").agg(
        F.expr("count(*) as user_count"),
        F.expr("sum(positive_count) as positive_count"),
        F.expr("avg(ndcg) as ndcg"),
        F.expr("avg(recall) as recall"),
        F.expr("sum(hit_count) / sum(positive_count) as micro_recall"),
        F.expr("avg(int(hit_count > 0)) as hit_rate"),
        F.expr(f"try_divide({rank_sum_expr}, sum(hit_count)) as mean_positive_rank"),
    )


def exposure(ranked_df: DataFrame, rank_col: str, ks: Sequence[int]) -> DataFrame:
    """Count each ranked movie's top-k appearances as `users_at_<k>`, and find its `best_rank`."""
    return ranked_df.groupBy("movie_id").agg(
        *(
            F.expr(f"count_if({rank_col} <= {k}) as users_at_{k}")
            for k in validate_ks(ks)
        ),
        F.expr(f"min({rank_col}) as best_rank"),
    )


def coverage(ranked_df: DataFrame, rank_col: str, ks: Sequence[int]) -> DataFrame:
    """Count the `unique_movies` and `list_rows` across all top-k lists, for each k."""
    count_structs = ", ".join(
        f"""struct({k} as k, count_if(best_rank <= {k}) as unique_movies,
                   coalesce(sum(users_at_{k}), 0) as list_rows)"""
        for k in validate_ks(ks)
    )
    totals = exposure(ranked_df, rank_col, ks).selectExpr(
        f"array({count_structs}) as counts"
    )
    return totals.selectExpr("inline(counts)")


def graded_metrics(df: DataFrame, score_col: str, ks: Sequence[int]) -> DataFrame:
    """Compute each user's NDCG and recall at each k, ranking by `score_col` with `label` as gain.

    The ideal DCG uses only the user's own rows, and users without any gain score 0. It is derived
    from counts per grade, so only the top of each list has to be collected.
    """
    max_k = max(validate_ks(ks))
    grades = range(1, TOP_GRADE + 1)
    totals = df.groupBy("user_id").agg(
        F.expr("count(*) as list_size"),
        F.expr("sum(label) as total_gain"),
        *(
            F.expr(f"count_if(label >= {grade}) as reaching_{grade}")
            for grade in grades
        ),
    )
    top_hits = (
        top_ranked(df, score_col, max_k)
        .filter("label > 0")
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_list(struct(position, label))) as top"))
    )
    idcg_expr = " + ".join(
        _discount_sum_sql(f"least(k, reaching_{grade})", max_k) for grade in grades
    )
    gain_expr = "aggregate(hits, 0d, (total, hit) -> total + hit.label)"
    dcg_expr = "aggregate(hits, 0d, (total, hit) -> total + hit.label / log2(hit.position + 1))"
    return (
        totals.join(top_hits, "user_id", "left")
        .selectExpr("*", _explode_ks_sql(ks))
        .selectExpr("*", "filter(top, hit -> hit.position <= k) as hits")
        .selectExpr(
            "user_id",
            "k",
            "list_size",
            f"coalesce(try_divide({dcg_expr}, {idcg_expr}), 0) as ndcg",
            f"coalesce(try_divide({gain_expr}, total_gain), 0) as recall",
        )
    )
