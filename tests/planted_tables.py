"""Small synthetic tables with known user preferences, so models have a signal to learn."""

import random

from reelrank.schema import GENRES

START_TIMESTAMP = 1_600_000_000
NUM_PREFERENCE_GROUPS = 3


def build() -> dict[str, list[tuple]]:
    """Build tables where each occupation likes and mostly rates one genre. Vectors are pure noise.

    A guest account contributes a third of the ratings, most of them duplicates of one row.
    """
    rng = random.Random(11)
    users = [
        (
            user_id,
            15 + user_id,
            "FM"[user_id % 2],
            f"job {user_id % NUM_PREFERENCE_GROUPS}",
            "",
        )
        for user_id in range(1, 61)
    ]
    movies = [
        (movie_id, f"Movie {movie_id}", f"1-Jan-{1900 + movie_id}", None, None)
        + tuple(
            int(genre == 1 + movie_id % NUM_PREFERENCE_GROUPS)
            for genre in range(len(GENRES))
        )
        for movie_id in range(1, 91)
    ]
    ratings = [(1, 1, 5, START_TIMESTAMP)] * 900
    for user_id in range(1, 61):
        for movie_id in range(1, 91):
            is_preferred_genre = (
                user_id % NUM_PREFERENCE_GROUPS == movie_id % NUM_PREFERENCE_GROUPS
            )
            if rng.random() < (0.7 if is_preferred_genre else 0.2):
                is_positive = is_preferred_genre == (rng.random() < 0.95)
                stars = rng.choice([4, 5] if is_positive else [1, 2, 3])
                ratings.append(
                    (user_id, movie_id, stars, START_TIMESTAMP + rng.randrange(10**7))
                )

    def make_random_vectors(count: int) -> list[tuple]:
        return [
            (n, [rng.randrange(-4, 5) / 16 for _ in range(32)])
            for n in range(1, count + 1)
        ]

    return {
        "ratings": ratings
        + [(2, 2, None, START_TIMESTAMP), (99, 999, 5, START_TIMESTAMP + 10**7)],
        "users": users,
        "movies": movies,
        "user_vectors": make_random_vectors(60),
        "movie_vectors": make_random_vectors(90),
    }
