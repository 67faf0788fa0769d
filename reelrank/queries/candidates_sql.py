"""DuckDB reference SQL for `reelrank.queries.candidates`, using brute-force pairwise scoring."""

from reelrank.queries.preparation_sql import COMPLETE_RATINGS, LABELLED_SPLIT

DOT_PRODUCT = "list_dot_product(u.embedding::double[], m.embedding::double[])"


def _l2_norm_sql(table_alias: str) -> str:
    vector = f"{table_alias}.embedding::double[]"
    return f"sqrt(greatest(list_dot_product({vector}, {vector}), 1e-12))"


def _top_candidates_sql(similarity_expr: str, order_expr: str) -> str:
    return f"""
    select user_id, movie_id, 1 / (1 + exp(-5 * s)) as candidate_score,
           row_number() over (partition by user_id order by {order_expr} desc, movie_id)::int
               as retrieval_rank
    from (select user_id, movie_id, {similarity_expr} as s from user_vectors u, movie_vectors m)
    qualify retrieval_rank <= 1000"""


GENERATE_CANDIDATES = _top_candidates_sql(DOT_PRODUCT, "s")
TOPK_COSINE = _top_candidates_sql(
    f"{DOT_PRODUCT} / {_l2_norm_sql('u')} / {_l2_norm_sql('m')}", "round(s, 9)"
)

REUSE_CANDIDATE_CACHE = f"""
with recursive candidates as materialized ({GENERATE_CANDIDATES}),
served as (
    select 0 as request_no, 0 as k, false as reused, null::int as stored_depth
    union all
    select next_no, next_k, hit,
           if(hit, stored_depth,
              (select max(retrieval_rank) from candidates where retrieval_rank <= next_k))
    from (select request_no + 1 as next_no, [100, 50, 1000, 100, 100][next_no] as next_k,
                 coalesce(next_no < 5 and stored_depth >= next_k, false) as hit, stored_depth
          from served where request_no < 5))
select request_no, u.user_id, k, if(reused, 'reused', 'generated') as served_by, stored_depth,
       count(movie_id) as candidate_rows, arg_max(movie_id, retrieval_rank) as last_movie_id,
       arg_max(candidate_score, retrieval_rank) as last_score
from served join user_vectors u on request_no > 0
left join candidates c on c.user_id = u.user_id and retrieval_rank <= k
group by all"""

UNSEEN_CANDIDATES = f"""
select * from ({GENERATE_CANDIDATES}) anti join {COMPLETE_RATINGS} using (user_id, movie_id)"""

HOLDOUT_VIEWS = f"""
timeline as materialized ({LABELLED_SPLIT}),
positives as (select distinct user_id, movie_id from timeline where split = 'test' and label = 1),
seen as (select distinct user_id, movie_id from timeline where split <> 'test'),
retrieved as materialized (
    select * from ({GENERATE_CANDIDATES}) semi join positives using (user_id)),
offered as (select * from retrieved anti join seen using (user_id, movie_id))"""


def _hits_per_user_sql(ks: list[int]) -> str:
    return f"""
    select user_id, k, count(*) as positive_count, count(*) filter (hit) as hit_count,
           hit_count / positive_count as recall,
           coalesce(list(movie_id order by retrieval_rank) filter (hit), []) as hit_movie_ids,
           coalesce(list(retrieval_rank order by retrieval_rank) filter (hit), []) as hit_ranks
    from (select *, retrieval_rank <= k as hit
          from (select *, unnest({ks}) as k from positives)
          left join retrieved using (user_id, movie_id))
    group by user_id, k"""


_RECALL_AGGREGATES = """avg(recall) as recall, sum(hit_count) / sum(positive_count) as micro_recall,
              avg((hit_count > 0)::int) as hit_rate"""

RETRIEVAL_HITS_PER_USER = f"with {HOLDOUT_VIEWS} {_hits_per_user_sql([10, 50, 100])}"

EVALUATE_RETRIEVAL = f"""
with {HOLDOUT_VIEWS},
totals as (
    select k, {_RECALL_AGGREGATES}, list_avg(flatten(list(hit_ranks))) as mean_positive_rank,
           count(*) as evaluated_users, sum(positive_count)::bigint as positive_interactions,
           (select count(distinct movie_id) from retrieved where retrieval_rank <= k) as shown,
           (select count(*) from retrieved where retrieval_rank <= 100) as candidate_rows,
           (select count(*) from movies) as catalog_size
    from ({_hits_per_user_sql([10, 50, 100])}) group by k)
select k, recall, micro_recall, hit_rate, shown as unique_candidates,
       shown / nullif(catalog_size, 0) as candidate_coverage, mean_positive_rank, evaluated_users,
       positive_interactions, candidate_rows, catalog_size
from totals"""

COLD_START_RECALL = f"""
with {HOLDOUT_VIEWS}
select segment, k, count(*) as user_count, sum(positive_count)::bigint as positive_count,
       {_RECALL_AGGREGATES}
from (select *, case when user_id not in (select user_id from user_vectors) then 'no_vector'
                     when user_id in (select user_id from seen) then 'warm'
                     else 'cold' end as segment
      from ({_hits_per_user_sql([10, 50, 100, 1000])}))
group by segment, k"""

_EXPOSURE_AGGREGATES = ", ".join(
    f"count(*) filter (retrieval_rank <= {k}) as users_at_{k}"
    for k in (10, 50, 100, 1000)
)

CATALOG_EXPOSURE = f"""
select m.movie_id, {_EXPOSURE_AGGREGATES}, min(retrieval_rank) as best_rank,
       (select count(*) from {COMPLETE_RATINGS} r where r.movie_id = m.movie_id) as rating_count
from movies m left join ({GENERATE_CANDIDATES}) c on c.movie_id = m.movie_id
group by m.movie_id"""

CANDIDATE_FUNNEL = f"""
with {HOLDOUT_VIEWS}
select *, retrieved_positive_interactions / positive_interactions as retrieval_micro_recall from (
    select (select count(distinct user_id) from positives) as evaluated_users,
           (select count(*) from positives) as positive_interactions,
           (select count(*) from movies) as catalog_size,
           (select count(*) from retrieved) as retrieved_rows,
           count(*) as candidate_rows, count(distinct user_id) as candidate_users,
           count(distinct movie_id) as candidate_movies,
           (select count(*) from positives natural join offered) as retrieved_positive_interactions,
           (select count(*) from positives natural join retrieved natural join seen)
               as dropped_positives
    from offered)"""
