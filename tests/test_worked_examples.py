"""Check queries against hand-computed results on small tables.

Of the ten likes and dislikes, the first eight go to train, the ninth to val and the last to test.
They are followed by ten neutral ratings, which count only for ranker training.
"""

import math

import pytest

from reelrank.schema import GENRES
from tests import odd_tables

RATINGS = [
    *[(1, 10, 5), (1, 20, 4), (1, 30, 1)],
    *[(2, 30, 5), (2, 10, 2), (2, 99, 5)],
    *[(3, 10, 1), (3, 10, 1)],
    (4, 40, 5),
    (2, 20, 5),
    *[(3, 10, 3)] * 10,
]


def vector(*leading_values: float, width: int = 32) -> list[float]:
    return [*map(float, leading_values), *[0.0] * (width - len(leading_values))]


def movie(movie_id: int, *genres: str) -> tuple:
    return (
        movie_id,
        None,
        "1-Jan-2000",
        None,
        None,
        *(int(genre in genres) for genre in GENRES),
    )


def tower_layers() -> list[tuple]:
    """Build towers that pass ID embeddings through, adding a user's age bucket at index 1."""
    identity = [vector(*[0] * i, 1) for i in range(32)]
    layers = {
        "user_unseen": [vector(0, 0, 1)],
        "movie_unseen": [vector(0, 0, 1)],
        "age_cuts": [[20.0, 30.0, 40.0, 50.0, 60.0]],
        "age": [vector(bucket, width=8) for bucket in (0, 1, 2, 3, 4, 5, 0)],
        "gender": [vector(width=4)],
        "occupation": [vector(width=12)],
        "genre": [vector(width=12)],
        "user_dense": [*identity, vector(0, 1), *[vector()] * 23],
        "movie_dense": [*identity, *[vector()] * 12],
        "user_bias": [vector()],
        "movie_bias": [vector()],
    }
    return [(name, [], weights) for name, weights in layers.items()]


def tables(ratings: list[tuple]) -> dict[str, list[tuple]]:
    return {
        "ratings": [(*rating, rated_at) for rated_at, rating in enumerate(ratings)],
        "users": [
            (1, 55, "F", "a", ""),
            (2, 10, "M", "a", ""),
            (4, None, "M", "new", ""),
        ],
        "movies": [
            movie(10, "Action"),
            movie(20, "Action", "War"),
            movie(30, "Drama"),
            movie(40, "Action", "Western"),
        ],
        "user_vectors": [(1, vector(0, 1)), (2, vector(1))],
        "movie_vectors": [
            (10, vector(4, 1)),
            (20, vector(1, 2)),
            (30, vector(3)),
            (40, vector(2)),
        ],
        "user_weights": [(1, vector(3, 0, -7)), (2, vector(1))],
        "movie_weights": [(10, vector(1)), (20, vector(3, 4)), (30, vector(0, 1))],
        "tower_layers": tower_layers(),
        # A single tree that gives a higher score to candidates with retrieval_rank > 3.
        "ranker_trees": [(0, [1], [3.0], [-1], [-2], [0.0, 1.0])],
    }


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("worked"), tables(RATINGS))


@pytest.fixture(scope="module")
def four_held_out_dir(tmp_path_factory):
    """Write a dataset with four validation ratings and four test ratings.

    Validation dot products are 2, 1, 3, 4 for the stored vectors and 1, 0.6, 0, 1 for the towers.
    """
    val_rows = [(1, 20, 5), (1, 10, 1), (2, 30, 5), (2, 10, 1)]
    test_rows = [(1, 30, 5), (1, 99, 5), (2, 20, 5), (4, 10, 5)]
    return odd_tables.write(
        tmp_path_factory.mktemp("four"),
        tables([(3, 10, 1)] * 32 + val_rows + test_rows),
    )


def values(table, *columns: str, **filters) -> list[tuple]:
    rows = (row for row in table.to_pylist() if filters.items() <= row.items())
    return sorted(tuple(row[column] for column in columns) for row in rows)


@pytest.mark.query("genre_preferences", "worked_dir")
def test_genre_preferences_are_normalized_like_counts(answer):
    preferences = values(answer, "user_id", "genre", "preference")
    assert len(preferences) == 3 * len(GENRES)
    assert [row for row in preferences if row[2]] == [
        *[(1, "Action", 2 / 3), (1, "War", 1 / 3)],
        *[(2, "Action", 1 / 3), (2, "Drama", 1 / 3), (2, "War", 1 / 3)],
        *[(4, "Action", 1 / 2), (4, "Western", 1 / 2)],
    ]


@pytest.mark.query("genre_affinity", "worked_dir")
def test_affinity_sums_preferences_over_movie_genres(answer):
    affinities = values(answer, "user_id", "movie_id", "user_genre_affinity")
    assert len(affinities) == 9
    assert [row for row in affinities if row[2]] == [
        *[(1, 10, 2 / 3), (1, 20, 1)],
        *[(2, 10, 1 / 3), (2, 20, 2 / 3), (2, 30, 1 / 3)],
        (4, 40, 1),
    ]


@pytest.mark.query("split_population_overlap", "worked_dir")
def test_trailing_neutral_ratings_leak_all_evaluation_rows_into_ranker_train_split(
    answer,
):
    counts = values(
        answer, "ranking_split", "evaluation_split", "row_count", "like_count"
    )
    assert [row for row in counts if row[2]] == [
        ("train", "test", 1, 1),
        ("train", "train", 8, 4),
        ("train", "val", 1, 1),
    ]


@pytest.mark.query("out_of_vocabulary_rates", "worked_dir")
def test_new_user_and_movie_in_val_split_are_out_of_vocabulary(answer):
    assert dict(values(answer, "feature", "unseen_rate", split="val")) == {
        "gender": 0,
        "genres": 0.5,
        "movie_id": 1,
        "occupation": 1,
        "user_id": 1,
    }
    assert values(answer, "unseen_rate", split="test") == [(0,)] * 5


@pytest.mark.query("rerank_lift", "worked_dir")
def test_reranking_moves_liked_movie_from_second_to_first_among_unseen(answer):
    ((retrieval_ndcg, reranked_ndcg, num_unchanged),) = values(
        answer, "retrieval_ndcg", "reranked_ndcg", "users_same", k=10
    )
    assert (retrieval_ndcg, reranked_ndcg, num_unchanged) == pytest.approx(
        (1 / math.log2(3), 1, 1)
    )


@pytest.mark.query("cold_start_recall", "four_held_out_dir")
def test_recall_is_zero_for_users_and_movies_without_embeddings(answer):
    assert values(answer, "segment", "user_count", "recall", "micro_recall", k=10) == [
        ("no_vector", 1, 0, 0),
        ("warm", 2, 0.75, 2 / 3),
    ]


@pytest.mark.query("sliced_metrics", "four_held_out_dir")
def test_stored_vector_auc_differs_by_gender_slice(answer):
    columns = ("slice_value", "example_count", "auc", "precision")
    assert values(answer, *columns, slice_column="overall") == [("all", 4, 0.5, 0.5)]
    assert values(answer, *columns, slice_column="gender") == [
        ("F", 2, 1, 0.5),
        ("M", 2, 0, 0.5),
    ]
    assert values(answer, *columns, slice_value="Action") == [("Action", 3, 0.5, 1 / 3)]


@pytest.mark.query("sliced_baseline_comparison", "four_held_out_dir")
def test_towers_underperform_baseline_overall_but_outperform_on_one_genre(answer):
    deltas = dict(values(answer, "slice_value", "delta", metric="auc"))
    assert (deltas["all"], deltas["Action"], deltas["F"], deltas["War"]) == (
        -0.125,
        0.25,
        0,
        None,
    )
