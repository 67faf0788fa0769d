"""DuckDB SQL equivalents of the queries in `reelrank.queries.preparation`.

Names that end in `_VIEWS` hold common table expressions that other statements build on.
"""

from reelrank.queries.deliveries_sql import LOAD_EXAMPLE_SPLITS
from reelrank.schema import GENRE_FLAGS, GENRES

COMPLETE_RATINGS = (
    "(select * from ratings where rating is not null and rated_at is not null)"
)
LABELLED_RATINGS = f"""
(select *, (rating > 3)::int as label from {COMPLETE_RATINGS} where rating <> 3)"""


def _split_name_sql(order_by: str = "rated_at, user_id, movie_id, rating") -> str:
    row_num = f"row_number() over (order by {order_by})"
    total = "count(*) over ()"
    return f"""case when {row_num} <= 8 * {total} // 10 then 'train'
                    when {row_num} <= 8 * {total} // 10 + {total} // 10 then 'val' else 'test' end"""


def time_split_sql(ratings: str) -> str:
    """Return SQL that adds a chronological 80/10/10 `split` column to `ratings`."""
    return f"select *, {_split_name_sql()} as split from {ratings}"


CHRONOLOGICAL_SPLIT = time_split_sql(COMPLETE_RATINGS)
LABELLED_SPLIT = time_split_sql(LABELLED_RATINGS)

# Maps each target split to the splits used as its history.
HISTORY_SPLITS = """
(values ('train', 'train'), ('val', 'train'), ('test', 'train'), ('test', 'val'))
    history_splits(target, split)"""

_DATE_PATTERN = "[0-9]{1,2}(-[A-Za-z]{3}-|/[0-9]{1,2}/)[0-9]{4}"
_GENRE_FLAG_EXPRS = ", ".join(f"({flag} = 1)::int" for flag in GENRE_FLAGS)

MOVIE_FEATURES = f"""
select movie_id, title, coalesce(y, median(y) over ())::double as release_year,
       y is null as year_imputed, array_to_string(genre_list, '|') as genres, genre_list,
       genre_flags
from (select movie_id, title, [{_GENRE_FLAG_EXPRS}] as genre_flags,
             if(list_max(genre_flags) = 0, ['unknown'],
                list_where({list(GENRES)}, [flag = 1 for flag in genre_flags])) as genre_list,
             case when regexp_full_match(trim(release_date, ' '), '{_DATE_PATTERN}') then
                 nullif(year(try_strptime(trim(release_date, ' '), ['%d-%b-%Y', '%d/%m/%Y'])), 0)
             end as y
      from movies)"""

AGE_BAND = "if(age is null, null, len([cut for cut in [18, 25, 35, 45, 55] if cut <= age]))::int"

USER_FEATURES = f"select *, {AGE_BAND} as age_bucket from users"

ENRICH_RATINGS = f"""
select r.*, age, gender, occupation, zip_code, title, release_year, genres,
       case when rating >= 4 then 1 when rating <= 2 then 0 end as label,
       hour(make_timestamp(rated_at * 1000000))::int as hour_of_day,
       (isodow(make_timestamp(rated_at * 1000000)) - 1)::int as day_of_week
from ratings r left join users using (user_id) left join ({MOVIE_FEATURES}) using (movie_id)"""

SPLIT_SUMMARY = f"""
select split, count(*) as row_count, count(*) / sum(count(*)) over () as row_share,
       min(rated_at) as first_time, max(rated_at) as last_time, avg(label) as like_rate
from ({LABELLED_SPLIT}) group by split"""

SPLIT_POPULATION_OVERLAP = f"""
with numbered as (
    select *, row_number() over (order by rated_at, user_id, movie_id, rating) as place
    from {COMPLETE_RATINGS}),
for_ranking as (select *, {_split_name_sql("place")} as ranking_split from numbered),
for_both as (
    select *, {_split_name_sql("place")} as evaluation_split from for_ranking where rating <> 3)
select ranking_split, evaluation_split, count(*) as row_count,
       count(*) filter (rating >= 4) as like_count
from for_both group by all"""

HELDOUT_POSITIVES = f"""
with timeline as materialized ({LABELLED_SPLIT})
select distinct split, user_id, movie_id, exists (
    select 1 from timeline past join {HISTORY_SPLITS} using (split)
    where target = t.split and past.user_id = t.user_id and past.movie_id = t.movie_id
) as seen_in_history
from timeline t where label = 1 and split <> 'train'"""

# Requires a `timeline` CTE of ratings with a `split` column.
REQUEST_VIEWS = f"""
past as (
    select target as split, user_id, movie_id, rating, rated_at
    from timeline join {HISTORY_SPLITS} using (split)),
requests as (
    select split, user_id, coalesce(latest, earliest) as request_time,
           latest is not null as has_history
    from (select split, user_id, min(rated_at) as earliest from timeline group by all)
    left join (select split, user_id, max(rated_at) as latest from past group by all)
        using (split, user_id))"""

REQUEST_TIMES = f"""
with timeline as materialized ({CHRONOLOGICAL_SPLIT}), {REQUEST_VIEWS} select * from requests"""

PREPARE_RETRIEVAL_DATA = f"""
select split, user_id, movie_id, age, gender, occupation, coalesce(genres, 'unknown') as genres,
       rated_at, label
from ({LABELLED_SPLIT})
left join users using (user_id) left join ({MOVIE_FEATURES}) using (movie_id)"""

_VOCABULARY_VIEWS = f"""
examples as materialized ({PREPARE_RETRIEVAL_DATA}),
tokens as (
    select split, 'user_id' as feature, user_id::varchar as token from examples
    union all select split, 'movie_id', movie_id::varchar from examples
    union all select split, 'gender', nullif(gender, '') from examples
    union all select split, 'occupation', nullif(occupation, '') from examples
    union all select split, 'genres', unnest(string_split(genres, '|')) from examples),
vocabulary as materialized (
    select feature, token,
           row_number() over (partition by feature order by count(*) desc, token desc) - 1
               as token_id,
           count(*) as frequency
    from tokens where split = 'train' and token is not null group by feature, token)"""

FIT_VOCABULARIES = f"with {_VOCABULARY_VIEWS} select * from vocabulary"


def _token_id_sql(feature: str, value: str) -> str:
    from_vocab = f"from vocabulary where feature = '{feature}'"
    return f"coalesce((select token_id {from_vocab} and token = {value}), (select count(*) {from_vocab}))"


def _encode_examples_sql(relation: str) -> str:
    return f"""
    with {_VOCABULARY_VIEWS},
    given as (select * replace (coalesce(genres, '') as genres) from {relation}),
    ages as (
        select age, sum(count(*)) over (order by age) as up_to, sum(count(*)) over () as total
        from examples where split = 'train' and age is not null group by age),
    boundaries as (
        select min(age) as boundary from ages join range(1, 6) t(j) on 6 * up_to >= j * total
        group by j),
    genre_lists as (
        select genres, list({_token_id_sql("genres", "piece")} order by place) as genre_codes
        from (select genres, unnest(pieces) as piece, generate_subscripts(pieces, 1) as place
              from (select distinct genres, regexp_split_to_array(trim(genres, '|'), '[|]+') pieces
                    from given))
        group by genres)
    select split, user_id, movie_id, {_token_id_sql("user_id", "user_id::varchar")} as user_code,
           {_token_id_sql("movie_id", "movie_id::varchar")} as movie_code,
           case when age is null or not exists (from boundaries) then 6
                else (select count(*) from boundaries where boundary <= age) end as age_bucket,
           {_token_id_sql("gender", "gender")} as gender_code,
           {_token_id_sql("occupation", "occupation")} as occupation_code, genre_codes, label
    from given join genre_lists using (genres)"""


ENCODE_EXAMPLES = _encode_examples_sql("examples")
ENCODE_DELIVERED_EXAMPLES = _encode_examples_sql(f"({LOAD_EXAMPLE_SPLITS})")

OUT_OF_VOCABULARY_RATES = f"""
with {_VOCABULARY_VIEWS}
select split, feature, count(*) - count(token) as missing_rows, count(token) as token_count,
       count(token) filter (token_id is null) as unseen_count,
       count(distinct token) filter (token_id is null) as unseen_distinct,
       unseen_count / nullif(token_count, 0) as unseen_rate
from tokens left join vocabulary using (feature, token)
where split <> 'train' group by split, feature"""
