"""DuckDB SQL equivalents of the queries in `reelrank.queries.profiles`."""

from reelrank.queries.preparation_sql import PREPARE_RETRIEVAL_DATA

DATASET_OVERVIEW = """
select count(*) as rating_rows, (select count(*) from users) as user_rows,
       (select count(*) from movies) as movie_rows, count(distinct user_id) as rating_users,
       count(distinct movie_id) as rated_movies, min(rated_at) as first_time,
       max(rated_at) as last_time
from ratings"""

PREVIEW_RATINGS = """
select row_number() over (
           order by rated_at nulls last, user_id, movie_id, rating nulls last)::int as row_no, *
from ratings qualify row_no <= 5"""

USER_ACTIVITY_PROFILE = """
select count(*) as user_count, avg(n) as mean_ratings, stddev_samp(n) as std_ratings,
       min(n) as min_ratings, quantile_cont(n, 0.25) as p25, quantile_cont(n, 0.5) as p50,
       quantile_cont(n, 0.75) as p75, max(n) as max_ratings
from (select count(*) as n from ratings group by user_id)"""

RATING_DISTRIBUTION = """
with counts as (
    select rating, count(*) as row_count,
           case when rating >= 4 then 1 when rating <= 2 then 0 end as label
    from ratings where rating is not null group by rating)
select rating, row_count, row_count / sum(row_count) over () as row_share, label,
       if(label is null, null, sum(row_count) over (partition by label))::bigint as label_count,
       label_count / (select sum(row_count) from counts where rating <> 3) as label_share
from counts"""

RATING_INTEGRITY_REPORT = """
select *, row_count / nullif((select count(*) from ratings), 0) as row_share from (
    select count(*) - count(rating) as null_rating, count(*) - count(rated_at) as null_time,
           count(*) filter (rating < 1 or rating > 5) as rating_out_of_range,
           count(*) filter (user_id not in (select user_id from users)) as unknown_user,
           count(*) filter (movie_id not in (select movie_id from movies)) as unknown_movie,
           count(*) filter (user_id not in (select user_id from user_vectors)) as no_user_vector,
           count(*) filter (movie_id not in (select movie_id from movie_vectors))
               as no_movie_vector,
           count(*) - (select count(*) from (select distinct * from ratings)) as repeated_row,
           count(*) - count(distinct (user_id, movie_id)) as repeated_pair
    from ratings) unpivot (row_count for check_name in (columns(*)))"""


def _unpivot_sql(sql_type: str, *features: str) -> str:
    union_sql = " union all ".join(
        f"select split, '{name}' as feature, {name}::{sql_type} as v from examples"
        for name in features
    )
    return (
        f"examples as materialized ({PREPARE_RETRIEVAL_DATA}), cells as ({union_sql})"
    )


_NUMERIC_COLUMNS = ("user_id", "movie_id", "age", "rated_at", "label")
_TEXT_COLUMNS = ("gender", "occupation", "genres")

COLUMN_QUALITY = f"""
with {_unpivot_sql("varchar", *_NUMERIC_COLUMNS, *_TEXT_COLUMNS)}
select feature as column_name, if(feature in {_TEXT_COLUMNS}, 'string', 'int') as data_type,
       count(split) as row_count, count(split) - count(v) as null_count,
       count(distinct v) as distinct_count
from (select unnest({[*_NUMERIC_COLUMNS, *_TEXT_COLUMNS]}) as feature) left join cells using (feature)
group by feature"""

_HISTOGRAM = ", ".join(f"count(v) filter (bucket = {bucket})" for bucket in range(10))

NUMERIC_FEATURE_STATISTICS = f"""
with {_unpivot_sql("hugeint", *_NUMERIC_COLUMNS)}
select split, feature, count(*) as row_count, count(*) - count(v) as missing_count,
       count(*) filter (v = 0) as zero_count, avg(v) as mean_value, stddev_pop(v) as std_value,
       min(v)::bigint as min_value, median(v::double) as median_value,
       max(v)::bigint as max_value, if(count(v) > 0, [{_HISTOGRAM}], null) as histogram
from (select *, least(10 * (v - min(v) over w) // greatest(max(v) over w - min(v) over w, 1), 9)
                    as bucket
      from cells window w as (partition by split, feature))
group by split, feature"""

TEXT_FEATURE_STATISTICS = f"""
with {_unpivot_sql("varchar", *_TEXT_COLUMNS)}
select split, feature, sum(n)::bigint as row_count,
       sum(if(v is null, n, 0))::bigint as missing_count, count(v) as distinct_count,
       sum(n * length(v)) / sum(n) filter (v is not null) as mean_length,
       coalesce(list(v order by n desc, v) filter (v is not null), [])[:20] as top_values,
       coalesce(list(n order by n desc, v) filter (v is not null), [])[:20] as top_counts
from (select *, count(*) as n from cells group by all)
group by split, feature"""
