"""Batch DuckDB SQL equivalents of `reelrank.queries.streams`, run over the full rating log."""

from reelrank.queries.candidates_sql import UNSEEN_CANDIDATES
from reelrank.queries.history_sql import WHOLE_HISTORY_VIEWS
from reelrank.queries.preparation_sql import PREPARE_RETRIEVAL_DATA
from reelrank.queries.scores_sql import SCORED_VIEWS

STREAM_LABELLED_EXAMPLES = f"select * exclude (split) from ({PREPARE_RETRIEVAL_DATA})"

STREAM_DAILY_MODEL_QUALITY = f"""
with {SCORED_VIEWS}
select make_timestamp(rated_at * 1000000)::date as rating_day, count(*) as example_count,
       count(*) - count(score) as unscored_count,
       count(*) filter (score > 0.5 and label = 1) as tp,
       count(*) filter (score > 0.5 and label = 0) as fp,
       count(*) filter (score <= 0.5 and label = 0) as tn,
       count(*) filter (score <= 0.5 and label = 1) as fn,
       avg(score) as mean_score, avg(label) filter (score is not null) as mean_label
from scored group by rating_day"""

STREAM_USER_SNAPSHOT = f"""
with {WHOLE_HISTORY_VIEWS}
select user_id, rated_at as last_rated_at, movie_id as last_movie_id,
       if(user_rating_count_before > 0, user_avg_rating_before, null) as user_avg_rating_before,
       user_rating_count_before,
       if(user_rating_count_before > 0, user_like_rate_before, null) as user_like_rate_before,
       user_activity_gap_log
from running qualify place = max(place) over (partition by user_id)"""

STREAM_GENRE_PREFERENCES = f"""
with {WHOLE_HISTORY_VIEWS}
select user_id, like_count, genre_counts, preferences
from (select user_id, count(*) as like_count from past where rating >= 4 group by user_id)
join tastes using (user_id)"""

STREAM_UNSEEN_CANDIDATES = f"""
select user_id, row_number() over (partition by user_id order by retrieval_rank)::int as list_rank,
       movie_id, retrieval_rank, candidate_score
from ({UNSEEN_CANDIDATES}) qualify list_rank <= 10"""
