"""User genre preferences and user-movie genre affinity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import GENRE_BITS, genre_mask
from reelrank.functions.labels import LabelRules
from reelrank.functions.vectors import elements
from reelrank.operators.skew import join_lookup
from reelrank.runtime import checkpoint_with_size
from reelrank.schema import GENRES


def _select_genre_masks(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", genre_mask().alias("genre_mask"))


def genre_totals(rules: LabelRules | None = None) -> dict[str, str]:
    """Build SQL that counts ratings per genre in `genre_mask`, or only likes if given `rules`."""
    like_filter = f" filter (where {rules.is_like()})" if rules else ""
    count_exprs = [f"coalesce(sum({bit}){like_filter}, 0)" for bit in GENRE_BITS]
    return {
        "genre_counts": f"array({', '.join(count_exprs)})",
        "genre_total": " + ".join(count_exprs),
    }


def liked_genres(
    history: DataFrame,
    movies: DataFrame,
    rules: LabelRules = LabelRules(),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate likes per user into `like_count`, `genre_counts` (in flag order) and `genre_total`.

    Users without likes are omitted. Movies that have no genre flags or are missing from `movies`
    count toward no genre. `extra_aggs`, such as the `genre_totals` for stricter rules, are computed
    over the same likes.
    """
    genre_aggs = (
        F.expr(f"{agg_sql} as {name}") for name, agg_sql in genre_totals().items()
    )
    return (
        join_lookup(
            history.filter(rules.is_like()), _select_genre_masks(movies), "movie_id"
        )
        .groupBy("user_id")
        .agg(F.expr("count(*) as like_count"), *genre_aggs, *extra_aggs)
    )


def merge_liked_genres(one: DataFrame, other: DataFrame) -> DataFrame:
    """Merge the `liked_genres` aggregates of two batches of ratings."""
    count_exprs = (f"sum(genre_counts[{index}])" for index in range(len(GENRES)))
    return (
        one.unionByName(other)
        .groupBy("user_id")
        .agg(
            F.expr("sum(like_count) as like_count"),
            F.expr(f"array({', '.join(count_exprs)}) as genre_counts"),
            F.expr("sum(genre_total) as genre_total"),
        )
    )


def preferences() -> Column:
    """Normalize `genre_counts` to sum to 1, or return zeros if all counts are zero."""
    return F.expr("transform(genre_counts, likes -> likes / greatest(genre_total, 1))")


def genre_affinity_column() -> Column:
    """Sum the user's preferences over the genres in `genre_mask`; return 0 if either is null."""
    count_exprs = elements("genre_counts", len(GENRES))
    # A single null check instead of one per genre keeps the generated code small.
    mask = "coalesce(genre_mask, 0)"
    matched_likes_sql = " + ".join(
        f"if({mask} & {1 << i} > 0, {count}, 0d)" for i, count in enumerate(count_exprs)
    )
    return F.expr(f"coalesce(({matched_likes_sql}) / greatest(genre_total, 1), 0)")


def genre_preferences(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Return `like_count` and `preference` per user and genre, for users with at least one like."""
    genre_stats = F.arrays_zip(
        F.lit(list(GENRES)).alias("genre"),
        F.col("genre_counts").alias("like_count"),
        preferences().alias("preference"),
    )
    return liked_genres(history, movies).select("user_id", F.inline(genre_stats))


def with_genre_affinity(
    pairs: DataFrame, history: DataFrame, movies: DataFrame
) -> DataFrame:
    """Add `user_genre_affinity` to user-movie pairs."""
    genre_likes, size_bytes = checkpoint_with_size(
        liked_genres(history, movies), "8 * size(genre_counts) + 64"
    )
    return (
        join_lookup(pairs, _select_genre_masks(movies), "movie_id")
        .transform(join_lookup, genre_likes, "user_id", like=pairs, size=size_bytes)
        .select(*pairs.columns, genre_affinity_column().alias("user_genre_affinity"))
    )
