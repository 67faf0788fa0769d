"""DuckDB reference SQL for `reelrank.queries.history`."""

from reelrank.queries.deliveries_sql import INGEST_RATINGS
from reelrank.queries.preparation_sql import COMPLETE_RATINGS, MOVIE_FEATURES
from reelrank.schema import GENRES


def history_views_sql(like_threshold: int) -> str:
    """Build the CTEs that compute history features from a `past` view.

    `past` must contain ratings, each tagged with the `split` that uses it as history.
    """
    return f"""
    judged as (select *, rating >= {like_threshold} as liked from past),
    priors as (
        select split, avg(rating) as mean_rating, avg(liked::int) as first_rate,
               avg(liked::int) filter (liked or rating <= 2) as unseen_rate
        from judged group by split),
    running as materialized (
        select split, place, user_id, movie_id, rating, rated_at,
               coalesce(avg(rating) over u, mean_rating) as user_avg_rating_before,
               count(*) over u as user_rating_count_before,
               coalesce(avg(liked::int) over u, first_rate) as user_like_rate_before,
               coalesce(ln(1 + rated_at - max(rated_at) over u), 0) as user_activity_gap_log,
               coalesce(avg(rating) over m, mean_rating) as movie_avg_rating_before,
               count(*) over m as movie_rating_count_before,
               coalesce(avg(liked::int) over m, first_rate) as movie_like_rate_before,
               ln(1 + count(*) over m) as movie_popularity_before
        from (select *, row_number() over (order by rated_at, user_id, movie_id, rating) as place
              from judged) join priors using (split)
        window u as (partition by split, user_id order by place
                     rows between unbounded preceding and 1 preceding),
               m as (partition by split, movie_id order by place
                     rows between unbounded preceding and 1 preceding)),
    user_last as (
        select split, columns('^user_') from running
        qualify place = max(place) over (partition by split, user_id)),
    movie_last as (
        select split, columns('^movie_') from running
        qualify place = max(place) over (partition by split, movie_id)),
    catalog as materialized ({MOVIE_FEATURES}),
    genre_likes as (
        select split, user_id, genre_no, count(*) filter (genre_flags[genre_no] = 1) as like_count,
               coalesce(like_count / nullif(sum(like_count) over (partition by split, user_id), 0),
                        0) as preference
        from (select *, unnest(range(1, 20)) as genre_no
              from judged left join catalog using (movie_id) where liked)
        group by split, user_id, genre_no),
    tastes as (
        select split, user_id, list(like_count order by genre_no) as genre_counts,
               list(preference order by genre_no) as preferences
        from genre_likes group by all)"""


HISTORY_VIEWS = history_views_sql(4)
WHOLE_HISTORY_VIEWS = (
    f"past as (select 'all' as split, * from {COMPLETE_RATINGS}), {HISTORY_VIEWS}"
)


def _features_with_priors_sql(entity: str, extra_feature: str) -> str:
    return f"""
    coalesce({entity}_avg_rating_before, mean_rating, 0) as {entity}_avg_rating_before,
    coalesce({entity}_rating_count_before, 0) as {entity}_rating_count_before,
    coalesce({entity}_like_rate_before, unseen_rate, 0) as {entity}_like_rate_before,
    coalesce({extra_feature}, 0) as {extra_feature}"""


USER_HISTORY = _features_with_priors_sql("user", "user_activity_gap_log")
MOVIE_HISTORY = _features_with_priors_sql("movie", "movie_popularity_before")
AFFINITY = "coalesce(list_dot_product(preferences, genre_flags::double[]), 0)"

GLOBAL_PRIORS = f"""
select count(*) as row_count, count(*) filter (rating >= 4) as like_count,
       count(*) filter (rating <> 3) as labelled_count, avg(rating) as mean_rating,
       like_count / nullif(row_count, 0) as like_rate_all,
       like_count / nullif(labelled_count, 0) as like_rate_labelled
from {COMPLETE_RATINGS}"""

HISTORICAL_FEATURES = (
    f"with {WHOLE_HISTORY_VIEWS} select * exclude (split, place) from running"
)


def _snapshot_sql(entity: str, features_sql: str) -> str:
    return f"""
    with {WHOLE_HISTORY_VIEWS}
    select {entity}_id, {features_sql}
    from (select 'all' as split, {entity}_id from {entity}s
          union select split, {entity}_id from past)
    left join {entity}_last using (split, {entity}_id) left join priors using (split)"""


USER_SNAPSHOT = _snapshot_sql("user", USER_HISTORY)
MOVIE_SNAPSHOT = _snapshot_sql("movie", MOVIE_HISTORY)

GENRE_PREFERENCES = f"""
with {WHOLE_HISTORY_VIEWS}
select user_id, {list(GENRES)}[genre_no] as genre, like_count, preference from genre_likes"""

GENRE_AFFINITY = f"""
with {WHOLE_HISTORY_VIEWS}
select user_id, movie_id, {AFFINITY} as user_genre_affinity
from (select distinct user_id, movie_id from ratings)
left join tastes using (user_id) left join catalog using (movie_id)"""

MERGE_MOVIE_SNAPSHOT = f"""
with past as (
    select 'all' as split, *, false as delivered from {COMPLETE_RATINGS}
    union all
    select 'all', *, true from ({INGEST_RATINGS})
    where rating is not null and rated_at is not null),
{HISTORY_VIEWS}
select * exclude (split)
from (select movie_id, count(*) filter (delivered) as delivered_rows,
             max(rated_at) as last_rated_at
      from past group by movie_id)
join movie_last using (movie_id)"""
