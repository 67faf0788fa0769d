"""Column names, schemas and constants shared by all modules."""

from collections.abc import Mapping

# The catalog's genres, in the order of its flag columns.
GENRES = (
    "unknown",
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)
NO_GENRE = "unknown"
GENRE_FLAGS = tuple("genre_" + name.lower().replace("-", "_") for name in GENRES)

SPLITS = ("train", "val", "test")
PAIR_KEYS = ["user_id", "movie_id"]
PROFILE_COLUMNS = ["age", "gender", "occupation"]
TIME_ORDER = ["rated_at", "user_id", "movie_id", "rating"]

EMBEDDING_DIM = 32
CANDIDATE_DEPTH = 1000

TABLE_SCHEMAS = {
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "int",
        "rated_at": "bigint",
    },
    "users": {
        "user_id": "bigint",
        "age": "int",
        "gender": "string",
        "occupation": "string",
        "zip_code": "string",
    },
    "movies": {
        "movie_id": "bigint",
        "title": "string",
        "release_date": "string",
        "video_release_date": "string",
        "info_url": "string",
        **dict.fromkeys(GENRE_FLAGS, "int"),
    },
    "feed_lines": {"line_id": "bigint", "feed": "string", "raw_line": "binary"},
    "example_files": {"file_id": "bigint", "split": "string", "csv_text": "string"},
    "user_vectors": {"user_id": "bigint", "embedding": "array<float>"},
    "movie_vectors": {"movie_id": "bigint", "embedding": "array<float>"},
    "user_weights": {"user_id": "bigint", "weights": "array<float>"},
    "movie_weights": {"movie_id": "bigint", "weights": "array<float>"},
    "tower_layers": {
        "layer": "string",
        "tokens": "array<string>",
        "weights": "array<array<float>>",
    },
    "ranker_trees": {
        "tree_id": "bigint",
        "split_feature": "array<int>",
        "threshold": "array<double>",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "leaf_value": "array<double>",
    },
    "metric_reports": {
        "report_id": "bigint",
        "model_line": "string",
        "model_version": "string",
        "stage": "string",
        "report_json": "string",
    },
    "vocabularies": {
        "feature": "string",
        "token": "string",
        "token_id": "bigint",
        "frequency": "bigint",
    },
    "candidates": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "candidate_score": "double",
        "retrieval_rank": "int",
    },
}

EXAMPLE_COLUMNS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "age": "int",
    "gender": "string",
    "occupation": "string",
    "genres": "string",
    "rated_at": "bigint",
    "label": "int",
}

# Ranker input features. Saved trees reference them by index in RANKING_FEATURES.
USER_HISTORY_FEATURES = (
    "user_avg_rating_before",
    "user_rating_count_before",
    "user_like_rate_before",
    "user_activity_gap_log",
)
MOVIE_HISTORY_FEATURES = (
    "movie_avg_rating_before",
    "movie_rating_count_before",
    "movie_like_rate_before",
    "movie_popularity_before",
)
SCALAR_FEATURES = (
    "candidate_score",
    "retrieval_rank",
    *USER_HISTORY_FEATURES,
    *MOVIE_HISTORY_FEATURES,
    "release_year",
    "hour_of_day",
    "day_of_week",
    "user_avg_minus_movie_avg",
    "user_genre_affinity",
)
VECTOR_FEATURE_GROUPS = (
    "user_retrieval_vector",
    "movie_retrieval_vector",
    "retrieval_vector_product",
    "retrieval_vector_abs_diff",
)


def numbered_columns(prefix: str, dim: int = EMBEDDING_DIM) -> list[str]:
    """Return the column names for a flattened vector, one per dimension."""
    return [f"{prefix}_{i:02d}" for i in range(dim)]


VECTOR_FEATURES = tuple(
    name for group in VECTOR_FEATURE_GROUPS for name in numbered_columns(group)
)
RANKING_FEATURES = SCALAR_FEATURES + GENRE_FLAGS + VECTOR_FEATURES


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
