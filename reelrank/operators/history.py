"""Point-in-time rating statistics for users and movies.

A *summary* holds an entity's totals and its latest row. Summaries of separate batches merge
exactly, in any order. A *snapshot* holds the features as of that latest row, excluding the row.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.labels import IS_DISLIKE, LabelRules
from reelrank.operators.ordering import (
    SLICE,
    top_n_per_group,
    in_slices,
    with_running_aggregates,
)
from reelrank.operators.skew import find_hot_keys
from reelrank.runtime import run_concurrently
from reelrank.schema import (
    MOVIE_HISTORY_FEATURES,
    TABLE_SCHEMAS,
    TIME_ORDER,
    USER_HISTORY_FEATURES,
)


class Priors(NamedTuple):
    """Fallback statistics for an entity with no preceding rows.

    `like_rate_all` applies to an entity's first row, and `like_rate_labelled` to an entity with no
    rows at all. None leaves the statistic null.
    """

    mean_rating: float | None = None
    like_rate_all: float | None = None
    like_rate_labelled: float | None = None

    @classmethod
    def of(cls, history: DataFrame, rules: LabelRules = LabelRules()) -> "Priors":
        """Compute priors from `history`. A mean or rate over no rows defaults to 0."""
        priors_row = global_priors(history, rules).first()
        return cls(*(priors_row[name] or 0.0 for name in cls._fields))


def like_totals(rules: LabelRules) -> dict[str, str]:
    """Return SQL aggregates that count likes and labelled ratings (likes plus dislikes)."""
    # Avoid `count_if`: Spark would add a column to every row that the summary aggregation sorts.
    return {
        "like_count": f"count(*) filter (where {rules.is_like()})",
        "labelled_count": f"count(*) filter (where {rules.is_like()} or {IS_DISLIKE})",
    }


def global_priors(history: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return one row with the mean rating and the like rates over all rows and labelled rows.

    `history` may be raw ratings, or summaries of all ratings with the `like_totals` for `rules`.
    """
    count_exprs, mean_expr = {
        "row_count": "count(*)",
        **like_totals(rules),
    }, "avg(rating)"
    if "rating" not in history.columns:
        count_exprs = {name: f"coalesce(sum({name}), 0)" for name in count_exprs}
        mean_expr = "sum(rating_sum) / sum(row_count)"
    total_exprs = (f"{expr} as {name}" for name, expr in count_exprs.items())
    return history.selectExpr(*total_exprs, f"{mean_expr} as mean_rating").selectExpr(
        "*",
        "try_divide(like_count, row_count) as like_rate_all",
        "try_divide(like_count, labelled_count) as like_rate_labelled",
    )


def _history_feature_columns(
    entity: str, prev_totals: dict[str, str], gap_expr: str, priors: Priors
) -> dict[str, Column]:
    """Build the four history features from SQL for the preceding totals and a user's time gap.

    The totals are null for an entity with no rows.
    """
    prior_mean, first_row_rate, unseen_rate = (
        "null" if prior is None else f"{prior}d" for prior in priors
    )
    row_count = prev_totals["row_count"]
    feature_exprs = [
        f"coalesce(try_divide({prev_totals['rating_sum']}, {row_count}), {prior_mean})",
        f"coalesce({row_count}, 0)",
        f"""case when {row_count} > 0 then {prev_totals['like_count']} / {row_count}
                 when {row_count} = 0 then {first_row_rate} else {unseen_rate} end""",
        f"log1p(coalesce({gap_expr if entity == 'user' else row_count}, 0))",
    ]
    feature_names = (
        USER_HISTORY_FEATURES if entity == "user" else MOVIE_HISTORY_FEATURES
    )
    return dict(zip(feature_names, map(F.expr, feature_exprs)))


def _seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact `end - start`, falling back to double on 64-bit overflow."""
    return f"coalesce(try_subtract({end}, {start}), double({end}) - {start})"


def historical_features(
    history: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Add point-in-time user and movie features to each rating, using only preceding rows.

    Ratings are shuffled once by user and once by movie. To handle skew, only rows with hot keys are
    first range-partitioned into time slices, each seeded with the totals of the preceding slices.
    """
    hot_users, hot_movies, priors = run_concurrently(
        history.sparkSession,
        lambda: find_hot_keys(history, "user_id"),
        lambda: find_hot_keys(history, "movie_id"),
        lambda: Priors.of(history, rules),
    )
    hot_conditions = {
        "user": F.col("user_id").isin(hot_users),
        "movie": F.col("movie_id").isin(hot_movies),
    }
    has_hot_key = hot_conditions["user"] | hot_conditions["movie"]
    # IDs break ties between duplicate rows. Sorting first keeps them stable across task retries.
    numbered_df = history.filter(has_hot_key).sortWithinPartitions(*TIME_ORDER)
    numbered_df = numbered_df.withColumn("_copy", F.monotonically_increasing_id())
    sliced_df = in_slices(numbered_df, [*TIME_ORDER, "_copy"]).drop("_copy")
    df = history.filter(~has_hot_key).withColumn(SLICE, F.lit(0)).unionByName(sliced_df)
    df = df.withColumnRenamed(SLICE, "_period")

    order_by = [*TIME_ORDER, "_period"]
    features = {}
    increments = _increment_exprs(rules)
    gap_expr = _seconds_between("_previous_time", "rated_at")
    for entity, is_hot in hot_conditions.items():
        prev_totals = {name: f"_{entity}_{name}" for name in increments}
        running_aggs = {
            prev_totals[name]: ("sum", expr) for name, expr in increments.items()
        }
        if entity == "user":
            running_aggs["_previous_time"] = ("max", "rated_at")
        df = df.withColumn(SLICE, F.when(is_hot, F.col("_period")).otherwise(0))
        df = with_running_aggregates(
            df,
            [f"{entity}_id"],
            order_by,
            running_aggs,
            totals_from=sliced_df.filter(is_hot),
        )
        features |= _history_feature_columns(entity, prev_totals, gap_expr, priors)
        # Duplicate rows must have the same order in the movie window as in the user window.
        order_by = [*order_by, prev_totals["row_count"]]
    return df.withColumns(features).selectExpr(*TABLE_SCHEMAS["ratings"], *features)


def _increment_exprs(rules: LabelRules) -> dict[str, str]:
    """Return SQL expressions for each rating's contribution to an entity's totals."""
    return {
        "row_count": "1",
        "rating_sum": "rating",
        "like_count": f"int({rules.is_like()})",
    }


def _total_aggregates(rules: LabelRules) -> list[Column]:
    return [
        F.expr(f"sum({expr}) as {name}")
        for name, expr in _increment_exprs(rules).items()
    ]


def movie_summaries(
    history: DataFrame,
    rules: LabelRules = LabelRules(),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each movie's totals, any `extra_aggs` and its `last` row."""
    last_row = F.expr("max(struct(rated_at, user_id, rating)) as last")
    return history.groupBy("movie_id").agg(
        *_total_aggregates(rules), *extra_aggs, last_row
    )


def user_summaries(
    history: DataFrame,
    rules: LabelRules = LabelRules(),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate each user's totals, any `extra_aggs`, their `last` row and the `previous_time`.

    Each task shuffles only its partial totals and its two latest rows per user.
    """
    newest_first = "rated_at desc, movie_id desc, rating desc"
    latest_df = (
        top_n_per_group(history, ["user_id"], newest_first, 2, "recency")
        .groupBy("user_id")
        .agg(
            F.expr("max(struct(rated_at, movie_id, rating)) as last"),
            F.expr("max(if(recency = 2, rated_at, null)) as previous_time"),
        )
    )
    return (
        history.groupBy("user_id")
        .agg(*_total_aggregates(rules), *extra_aggs)
        .join(latest_df, "user_id")
    )


def merge_summaries(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Merge the summaries of two rating batches by `key`. Extra count columns are summed."""
    merge_exprs = {
        "last": "max(last)",
        "previous_time": "greatest(max(previous_time), if(count(*) = 2, min(last.rated_at), null))",
    }
    value_cols = (name for name in one.columns if name != key)
    aggregates = (
        F.expr(f"{merge_exprs.get(name, f'sum({name})')} as {name}")
        for name in value_cols
    )
    return one.unionByName(other).groupBy(key).agg(*aggregates)


def snapshot(
    summaries: DataFrame, entity: str, priors: Priors, rules: LabelRules = LabelRules()
) -> DataFrame:
    """Add the history features of a `user` or `movie` to its summary.

    Rows with a null summary, such as unmatched outer join rows, are entities without history.
    """
    prev_totals = {
        "row_count": "(row_count - 1)",
        "rating_sum": "(rating_sum - last.rating)",
        "like_count": f"(like_count - int({rules.is_like('last.rating')}))",
    }
    gap_expr = _seconds_between("previous_time", "last.rated_at")
    return summaries.withColumns(
        _history_feature_columns(entity, prev_totals, gap_expr, priors)
    )


def user_snapshot(history: DataFrame, users: DataFrame) -> DataFrame:
    """Return the history features of every user in `users` or `history`."""
    summaries = user_summaries(history).join(users.select("user_id"), "user_id", "full")
    return snapshot(summaries, "user", Priors.of(history)).select(
        "user_id", *USER_HISTORY_FEATURES
    )


def movie_snapshot(history: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the history features of every movie in `movies` or `history`."""
    summaries = movie_summaries(history).join(
        movies.select("movie_id"), "movie_id", "full"
    )
    features = snapshot(summaries, "movie", Priors.of(history))
    return features.select("movie_id", *MOVIE_HISTORY_FEATURES)
