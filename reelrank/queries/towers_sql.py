"""DuckDB SQL equivalents of the `reelrank.queries.towers` queries that need no training."""

from reelrank.queries.candidates_sql import EVALUATE_RETRIEVAL
from reelrank.queries.deliveries_sql import ACCEPTED_USER_LINES
from reelrank.queries.preparation_sql import MOVIE_FEATURES


def _layer_weights_sql(layer: str) -> str:
    return f"(select weights::double[][] from tower_layers where layer = '{layer}')"


def _embedding_lookup_sql(layer: str, token_expr: str) -> str:
    tokens = f"(select tokens from tower_layers where layer = '{layer}')"
    return f"{_layer_weights_sql(layer)}[coalesce(list_position({tokens}, {token_expr}), -1)]"


def _tower_sql(entity: str, inputs: str) -> str:
    """Build SQL for each row's id and `embedding`, given the id and `side` features in `inputs`."""
    id_embedding = (
        f"coalesce(weights::double[], {_layer_weights_sql(entity + '_unseen')}[1])"
    )
    return f"""
    select {entity}_id, list(h / sqrt(greatest(squares, 1e-12)) order by j) as embedding from (
        select *, sum(h * h) over (partition by {entity}_id) as squares from (
            select {entity}_id, j, greatest(list_dot_product({id_embedding} || side, unit) + bias, 0) as h
            from ({inputs}) left join {entity}_weights using ({entity}_id),
                 (select j, [line[j] for line in dense] as unit,
                         {_layer_weights_sql(entity + "_bias")}[1][j] as bias
                  from (select {_layer_weights_sql(entity + "_dense")} as dense, unnest(range(1, 33)) as j))))
    group by {entity}_id"""


def _user_tower_sql(profiles: str) -> str:
    age_bucket = "if(age is null, -1, 1 + len([cut for cut in cuts if cut <= age]))"
    return _tower_sql(
        "user",
        f"""select user_id, {_layer_weights_sql("age")}[{age_bucket}] || {_embedding_lookup_sql("gender", "gender")}
                   || {_embedding_lookup_sql("occupation", "occupation")} as side
            from (select *, {_layer_weights_sql("age_cuts")}[1] as cuts from {profiles})""",
    )


def _pooled_genres_sql(movie_ids: str) -> str:
    return f"""
    select movie_id, list(mean order by j) as side from (
        select movie_id, j, avg(line[j]) as mean from (
            select movie_id, {_embedding_lookup_sql("genre", "genre")} as line, unnest(range(1, 13)) as j
            from (select movie_id, unnest(coalesce(genre_list, ['unknown'])) as genre
                  from (select distinct movie_id from {movie_ids})
                  left join ({MOVIE_FEATURES}) using (movie_id)))
        group by all)
    group by movie_id"""


USER_EMBEDDINGS = _user_tower_sql("users")

MOVIE_EMBEDDINGS = f"""
with pooled as ({_pooled_genres_sql("movies")})
select movie_id, side as pooled_genres, embedding
from pooled join ({_tower_sql("movie", "from pooled")}) using (movie_id)"""


def tower_scores_sql(pairs: str) -> str:
    """Build SQL for the `score` and both embeddings of each distinct user-movie pair in `pairs`."""
    profiles = f"(select distinct user_id from {pairs}) left join users using (user_id)"
    return f"""
    select user_id, movie_id, u.embedding as user_vector, m.embedding as movie_vector,
           1 / (1 + exp(-5 * list_dot_product(user_vector, movie_vector))) as score
    from (select distinct user_id, movie_id from {pairs})
    join ({_user_tower_sql(profiles)}) u using (user_id)
    join ({_tower_sql("movie", _pooled_genres_sql(pairs))}) m using (movie_id)"""


def tower_candidates_sql(profiles: str) -> str:
    """Build SQL that retrieves the top 1,000 movies for each user in `profiles`."""
    return f"""
    select user_id, movie_id, 1 / (1 + exp(-5 * dot)) as candidate_score,
           row_number() over (partition by user_id order by round(dot, 9) desc, movie_id)::int
               as retrieval_rank
    from (select user_id, movie_id, list_dot_product(u.embedding, m.embedding) as dot
          from ({_user_tower_sql(profiles)}) u, ({MOVIE_EMBEDDINGS}) m)
    qualify retrieval_rank <= 1000"""


SCORE_PAIRS = f"select user_id, movie_id, score from ({tower_scores_sql('ratings')})"

_LATEST_PROFILES = f"""(
    from ({ACCEPTED_USER_LINES}) qualify line_id = max(line_id) over (partition by user_id))"""

RETRIEVE_FOR_PROFILES = tower_candidates_sql(_LATEST_PROFILES)

_EMBEDDING_COLUMNS = ", ".join(
    f"embedding[{i + 1}] as vector_{i:02d}" for i in range(32)
)

EXPORT_EMBEDDINGS = f"""
select 'user' as entity, user_id as entity_id, null::varchar as title, {_EMBEDDING_COLUMNS}
from ({USER_EMBEDDINGS})
union all
select 'movie', movie_id, title, {_EMBEDDING_COLUMNS}
from ({MOVIE_EMBEDDINGS}) join movies using (movie_id)"""

EVALUATE_SAVED_TOWERS = f"""
with user_vectors as materialized ({USER_EMBEDDINGS}),
     movie_vectors as materialized (select movie_id, embedding from ({MOVIE_EMBEDDINGS}))
select * from ({EVALUATE_RETRIEVAL})"""

UPSERT_USER_EMBEDDINGS = f"""
with delivered as {_LATEST_PROFILES},
profiles as (
    select d.user_id, d.age, d.gender, d.occupation,
           case when u.user_id is null then 'inserted'
                when d.age is distinct from u.age or d.gender is distinct from u.gender
                     or d.occupation is distinct from u.occupation then 'updated'
                else 'unchanged' end as change_kind
    from delivered d left join users u on d.user_id = u.user_id
    union all
    select user_id, age, gender, occupation, 'unchanged'
    from users anti join delivered using (user_id))
select user_id, change_kind, embedding
from profiles join ({_user_tower_sql("profiles")}) using (user_id)"""
