"""DuckDB SQL equivalents of the queries in `reelrank.queries.ranking` that need no training."""

from reelrank.queries.candidates_sql import (
    DOT_PRODUCT,
    GENERATE_CANDIDATES,
    HOLDOUT_VIEWS,
)
from reelrank.queries.history_sql import (
    AFFINITY,
    HISTORY_VIEWS,
    MOVIE_HISTORY,
    USER_HISTORY,
    WHOLE_HISTORY_VIEWS,
    history_views_sql,
)
from reelrank.queries.preparation_sql import (
    CHRONOLOGICAL_SPLIT,
    COMPLETE_RATINGS,
    REQUEST_VIEWS,
    time_split_sql,
)
from reelrank.queries.scores_sql import grouped_auc_sql
from reelrank.queries.towers_sql import (
    MOVIE_EMBEDDINGS,
    USER_EMBEDDINGS,
    tower_candidates_sql,
    tower_scores_sql,
)
from reelrank.schema import SCALAR_FEATURES

_RELEVANCE_GRADE = "case when rating >= 5 then 3 when rating = 4 then 2 when rating = 3 then 1 else 0 end"
_VECTOR_FEATURE_EXPRS = """u.embedding::double[] as user_vector, m.embedding::double[] as movie_vector,
    [p[1] * p[2] for p in list_zip(user_vector, movie_vector)] as vector_product,
    [abs(p[1] - p[2]) for p in list_zip(user_vector, movie_vector)] as vector_abs_diff"""
_VECTOR_JOINS = (
    "join user_vectors u using (user_id) join movie_vectors m using (movie_id)"
)

EMBEDDING_CROSS_FEATURES = f"""
select user_id, movie_id, 1 / (1 + exp(-5 * {DOT_PRODUCT})) as candidate_score, {_VECTOR_FEATURE_EXPRS}
from (select distinct user_id, movie_id from ratings) {_VECTOR_JOINS}"""

_LABEL_VIEWS = f"""
timeline as materialized ({CHRONOLOGICAL_SPLIT}), {REQUEST_VIEWS},
observed as (
    select * from timeline qualify row_number() over (
        partition by split, user_id, movie_id order by rated_at desc, rating desc) = 1),
labelled as (
    select split, user_id, movie_id, candidate_score, retrieval_rank, rating,
           coalesce(rated_at, request_time) as event_time, {_RELEVANCE_GRADE} as label,
           case when rating is null then 'unobserved' when rating <= 2 then 'observed_negative'
                else 'rating_' || least(rating, 5) end as label_source,
           if(rating is null, 0.3, 1)::double as sample_weight
    from requests join ({GENERATE_CANDIDATES}) using (user_id)
    left join observed using (split, user_id, movie_id))"""

LABEL_CANDIDATES = f"with {_LABEL_VIEWS} select * from labelled"

RANKING_QUERY_GROUPS = f"""
with {_LABEL_VIEWS}
select split, user_id, count(*) as group_size,
       (sum(count(*)) over (partition by split order by user_id) - count(*))::bigint
           as group_offset,
       list(movie_id order by retrieval_rank) as movie_ids,
       list(label order by retrieval_rank) as labels,
       list(sample_weight order by retrieval_rank) as sample_weights
from labelled group by split, user_id"""

RANKING_DATA_SUMMARY = f"""
with {_LABEL_VIEWS}
select split, count(*) as row_count, count(distinct user_id) as user_count,
       sum(label)::bigint as graded_label_sum, count(rating) as observed_rows
from labelled group by split"""


def _feature_view_sql(pairs: str) -> str:
    """Build the `featured` CTE, adding all features to `pairs` (needs `split` and `event_time`)."""
    event_ts = "make_timestamp(event_time * 1000000)"
    return f"""
    featured as (
        select *, [{", ".join(SCALAR_FEATURES)}]::double[] || flags::double[] || user_vector
                  || movie_vector || vector_product || vector_abs_diff as features
        from (select *, user_avg_rating_before - movie_avg_rating_before
                            as user_avg_minus_movie_avg from (
            select c.*, {USER_HISTORY}, {MOVIE_HISTORY}, coalesce(release_year, 0) as release_year,
                   coalesce(hour({event_ts}), 0)::int as hour_of_day,
                   coalesce(isodow({event_ts}) - 1, 0)::int as day_of_week,
                   {AFFINITY} as user_genre_affinity, coalesce(genre_flags, {[0] * 19}) as flags,
                   {_VECTOR_FEATURE_EXPRS}
            from ({pairs}) c {_VECTOR_JOINS}
            left join user_last using (split, user_id) left join movie_last using (split, movie_id)
            left join priors using (split) left join tastes using (split, user_id)
            left join catalog using (movie_id))))"""


def _ranking_views_sql(split_filter: str) -> str:
    return f"{_LABEL_VIEWS}, {HISTORY_VIEWS}, {_feature_view_sql(f'from labelled where {split_filter}')}"


PREPARE_RANKING_DATA = f"""
with {_ranking_views_sql("true")}
select split, user_id, movie_id, label, label_source, sample_weight, {", ".join(SCALAR_FEATURES)}
from featured"""

_SCORING_PAIRS = """
select *, request_time as event_time,
       ((user_id, movie_id) in (select (user_id, movie_id) from positives))::double as label
from offered join requests using (user_id) where split = 'test'"""
_SCORING_VIEWS = f"{HOLDOUT_VIEWS}, {REQUEST_VIEWS}, {HISTORY_VIEWS}, {_feature_view_sql(_SCORING_PAIRS)}"

BUILD_SCORING_DATASET = f"""
with {_SCORING_VIEWS} select user_id, movie_id, request_time, label, features from featured"""

# Flatten all trees into shared lists. `outputs` holds the leaf value a row reaches in each tree.
_TREE_TRAVERSAL_VIEWS = """
forest as materialized (
    select flatten(list(split_feature order by tree_id)) as tests,
           flatten(list(threshold order by tree_id)) as cuts,
           flatten(list([if(c < 0, c - leaves, c + root) for c in left_child] order by tree_id))
               as lefts,
           flatten(list([if(c < 0, c - leaves, c + root) for c in right_child] order by tree_id))
               as rights,
           flatten(list(leaf_value order by tree_id)) as leaf_values,
           list(root order by tree_id) as roots
    from (select *, (sum(len(threshold)) over w - len(threshold) + 1)::int as root,
                 (sum(len(leaf_value)) over w - len(leaf_value))::int as leaves
          from ranker_trees window w as (order by tree_id))),
walk as (
    select user_id, movie_id, retrieval_rank, label, features, roots as nodes from featured, forest
    union all
    select user_id, movie_id, retrieval_rank, label, features,
           [if(n < 0, n, if(features[tests[n] + 1] <= cuts[n], lefts[n], rights[n])) for n in nodes]
    from walk, forest where list_max(nodes) > 0),
scored as materialized (
    select user_id, movie_id, retrieval_rank, label, [leaf_values[-n] for n in nodes] as outputs,
           list_sum(outputs) as ranker_score, 'all' as everyone
    from walk, forest where list_max(nodes) < 0),
reranked as (
    select *, row_number() over (partition by user_id order by ranker_score desc, movie_id)::int
                  as final_rank
    from (select * exclude (outputs) from scored))"""

_RANKER_AUC = (
    f"(select auc from ({grouped_auc_sql('everyone', 'reranked', 'ranker_score')}))"
)
_UNNEST_K_VALUES = "unnest([10, 20, 100]) as k"


def _graded_metrics_sql(relation: str, score_col: str) -> str:
    return f"""
    select user_id, k, count(*) as list_size,
           coalesce(sum(label / log2(place + 1)) filter (place <= k)
                    / nullif(sum(label / log2(ideal + 1)) filter (ideal <= k), 0), 0) as ndcg,
           coalesce(sum(label) filter (place <= k) / nullif(sum(label), 0), 0) as recall
    from (select *, {_UNNEST_K_VALUES} from (
        select user_id, label,
               row_number() over (partition by user_id order by {score_col} desc, movie_id) as place,
               row_number() over (partition by user_id order by label desc) as ideal
        from {relation}))
    group by user_id, k"""


GRADED_METRICS_PER_USER = _graded_metrics_sql(
    f"""(select user_id, movie_id, {_RELEVANCE_GRADE} as label, {DOT_PRODUCT} as dot
         from {COMPLETE_RATINGS} {_VECTOR_JOINS} qualify row_number() over (
             partition by user_id, movie_id order by rated_at desc, rating desc) = 1)""",
    "dot",
)

EVALUATE_RANKER = f"""
with recursive {_ranking_views_sql("split = 'test'")}, {_TREE_TRAVERSAL_VIEWS}
select k, avg(ndcg) as ndcg, avg(recall) as recall, {_RANKER_AUC} as auc
from (select {_UNNEST_K_VALUES}) left join ({_graded_metrics_sql("reranked", "ranker_score")}) using (k) group by k"""

RANKER_TRUNCATION_CURVE = f"""
with recursive {_ranking_views_sql("split = 'val'")}, {_TREE_TRAVERSAL_VIEWS},
staged as (
    select user_id, tree_count, min_by(2 ** label - 1, (-total, retrieval_rank), 20) as gains
    from (select *, list_sum(outputs[:tree_count]) as total
          from (select *, generate_subscripts(outputs, 1)::int as tree_count from scored))
    group by all),
ideal as (select user_id, max(2 ** label - 1, 20) as best from scored group by user_id),
per_user as (
    select user_id, tree_count, k,
           coalesce(list_sum([gains[p] / log2(p + 1) for p in range(1, k + 1)])
               / nullif(list_sum([best[p] / log2(p + 1) for p in range(1, k + 1)]), 0), 0) as ndcg
    from (select *, unnest([10, 20]) as k from staged join ideal using (user_id))),
curve as (
    select tree_count, avg(ndcg) filter (k = 10) as ndcg_at_10,
           avg(ndcg) filter (k = 20) as ndcg_at_20
    from per_user group by tree_count)
select *, tree_count = (
    select min(tree_count) from curve
    where ndcg_at_10 >= (select max(ndcg_at_10) from curve) - 1e-12) as is_best
from curve"""

RERANK_TOPK = f"""
with recursive {_SCORING_VIEWS}, {_TREE_TRAVERSAL_VIEWS}
select user_id, final_rank, movie_id, ranker_score, retrieval_rank, label
from reranked where final_rank <= 100"""


def _holdout_metrics_sql(order_by: str) -> str:
    return f"""
    select user_id, k, count(*) as wanted, count(*) filter (place <= k) as hits,
           hits / wanted as recall,
           coalesce(sum(1 / log2(place + 1)) filter (place <= k), 0)
               / sum(1 / log2(ideal + 1)) filter (ideal <= k) as ndcg
    from (select *, {_UNNEST_K_VALUES}
          from (select *, row_number() over (partition by user_id) as ideal from positives))
    left join (select *, row_number() over (partition by user_id order by {order_by}) as place
               from reranked) using (user_id, movie_id)
    group by user_id, k"""


EVALUATE_END_TO_END = f"""
with recursive {_SCORING_VIEWS}, {_TREE_TRAVERSAL_VIEWS}
select k, avg(ndcg) as ndcg, avg(recall) as recall, sum(hits) / sum(wanted) as micro_recall,
       avg((hits > 0)::int) as hit_rate,
       (select count(distinct movie_id) from reranked where final_rank <= k)
           as unique_recommendations,
       {_RANKER_AUC} as candidate_auc, count(*) as evaluated_users
from ({_holdout_metrics_sql("final_rank")}) group by k"""

RERANK_LIFT = f"""
with recursive {_SCORING_VIEWS}, {_TREE_TRAVERSAL_VIEWS}
select k, avg(a.ndcg) as retrieval_ndcg, avg(b.ndcg) as reranked_ndcg,
       avg(a.recall) as retrieval_recall, avg(b.recall) as reranked_recall,
       count(*) filter (b.hits > a.hits) as users_better,
       count(*) filter (b.hits < a.hits) as users_worse,
       count(*) filter (b.hits = a.hits) as users_same
from ({_holdout_metrics_sql("retrieval_rank")}) a
join ({_holdout_metrics_sql("final_rank")}) b using (user_id, k)
group by k"""


def _recommendations_sql(candidates: str) -> str:
    unseen_candidates = f"""
    select *, 'all' as split, 0 as label,
           coalesce(latest, (select max(rated_at) from past)) as event_time
    from (from ({candidates}) anti join past using (user_id, movie_id))
    left join (select user_id, max(rated_at) as latest from past group by all) using (user_id)"""
    return f"""
    with recursive {WHOLE_HISTORY_VIEWS}, {_feature_view_sql(unseen_candidates)}, {_TREE_TRAVERSAL_VIEWS}
    select user_id, final_rank, movie_id, title, ranker_score, retrieval_rank
    from reranked left join movies using (movie_id) where final_rank <= 10"""


RECOMMEND_ALL_USERS = _recommendations_sql(GENERATE_CANDIDATES)

PREVIEW_TOWER_SWITCH = f"""
with in_service as materialized ({RECOMMEND_ALL_USERS}),
switched as materialized (
    with user_vectors as materialized ({USER_EMBEDDINGS}),
         movie_vectors as materialized (select movie_id, embedding from ({MOVIE_EMBEDDINGS}))
    from ({_recommendations_sql(tower_candidates_sql("users"))})),
changes as materialized (
    select user_id, movie_id,
           case when o.final_rank is null then 'added' when n.final_rank is null then 'dropped'
                else 'kept' end as change_kind,
           o.final_rank as old_rank, n.final_rank as new_rank,
           o.ranker_score as old_ranker_score, n.ranker_score as new_ranker_score
    from in_service o full join switched n using (user_id, movie_id))
select changes.*, score as tower_score, user_vector, movie_vector
from changes join ({tower_scores_sql("changes")}) using (user_id, movie_id)"""


def _label_rules_summary_sql(
    name: str, like: int, neutral: int, observed_weight: float, unobserved_weight: float
) -> str:
    return f"""
    with {_LABEL_VIEWS}, {history_views_sql(like)}, {_feature_view_sql("from labelled")},
    examples as ({time_split_sql(f"{COMPLETE_RATINGS} where rating <> {neutral}")})
    select '{name}' as rule_set, split,
           (select count(*) from examples e where e.split = s.split) as example_count,
           (select count(*) from examples e where e.split = s.split and e.rating >= {like})
               as like_count,
           count(user_id) as ranking_rows,
           ({observed_weight} * count(rating) + {unobserved_weight} * (ranking_rows - count(rating)))::double
               as weight_sum,
           avg(user_like_rate_before) as mean_user_like_rate,
           avg(movie_like_rate_before) as mean_movie_like_rate,
           avg(user_genre_affinity) as mean_genre_affinity
    from (select unnest(['train', 'val', 'test']) as split) s left join featured using (split)
    group by split"""


COMPARE_LABEL_RULES = f"""
from ({_label_rules_summary_sql("default", 4, 3, 1, 0.3)})
union all from ({_label_rules_summary_sql("strict", 5, 4, 2, 0.1)})"""
