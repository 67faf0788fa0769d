"""Labels for retrieved candidates: graded for training, binary for evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.labels import label_source, relevance_grade, sample_weight
from reelrank.operators.ordering import in_slices, with_running_aggregates
from reelrank.operators.packed_lists import pack_lists, unpack_lists
from reelrank.operators.split import TimeSplit, request_times
from reelrank.runtime import checkpoint, shuffle_partitions, spread
from reelrank.schema import PAIR_KEYS, SPLITS, TABLE_SCHEMAS


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs."""
    return ratings.select(*PAIR_KEYS).distinct()


def get_latest_ratings(
    ratings: DataFrame, keys: Sequence[str] = tuple(PAIR_KEYS)
) -> DataFrame:
    """Deduplicate ratings by `keys`, keeping the latest `rated_at` and its `rating`."""
    last_rating = F.expr("max(struct(rated_at, rating)) as last")
    return spread(ratings).groupBy(*keys).agg(last_rating).selectExpr(*keys, "last.*")


def join_pair_facts(
    candidates: DataFrame,
    facts: DataFrame,
    tasks: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Left-join `facts` (one row of numeric scalars per pair), partitioning the result by user.

    A regular join would shuffle by pair, but downstream steps need whole lists. Both sides are
    therefore joined as per-user arrays and exploded afterwards, so no task buffers the exploded
    rows. `candidates` may be rows or packed lists. Facts per user are bounded by the catalog size.
    If `counted`, add `most_known`, an upper bound on the matched candidates ranked above each row.
    """
    tasks = tasks or shuffle_partitions(facts.sparkSession)
    fact_cols = facts.drop(*PAIR_KEYS).columns
    user_facts = (
        facts.repartition(tasks, "user_id")
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("movie_id", *fact_cols)).alias("facts"))
        .selectExpr(
            "user_id",
            "facts.movie_id as _known",
            *(f"facts.{c} as {c}" for c in fact_cols),
        )
    )
    packed_df = pack_lists(candidates).repartition(tasks, "user_id")
    # Force a sort-merge join: Spark underestimates array sizes and would broadcast too much data.
    joined_df = packed_df.join(user_facts.hint("merge"), "user_id", "left")
    output_cols = [
        *TABLE_SCHEMAS["candidates"],
        *(f"get({name}, _at) as {name}" for name in fact_cols),
    ]
    if counted:
        last_rank = F.expr("first_rank - 1 + size(movie_ids)")
        unmatched_count = F.expr(
            "size(array_except(movie_ids, coalesce(_known, array())))"
        )
        joined_df = joined_df.withColumn("most_known", last_rank - unmatched_count)
        output_cols.append("most_known")
    return (
        unpack_lists(joined_df)
        .withColumn("_at", F.expr("int(array_position(_known, movie_id)) - 1"))
        .selectExpr(*output_cols)
    )


def label_candidates(
    candidates: DataFrame,
    time_split: TimeSplit,
    split: str | Sequence[str] | None = None,
    tasks: int | None = None,
    times_df: DataFrame | None = None,
) -> DataFrame:
    """Add relevance grades and sample weights for users with ratings in `split` (default: any).

    `event_time` is the time of the rating, or the user's request time for an unrated candidate.
    Rated movies that were not retrieved are not added. `split` may be a list. Pass the
    `request_times` of all splits as `times_df` to reuse them across calls.
    """
    if split and isinstance(split, str):
        ratings, splits = time_split.target(split), [split]
    else:
        splits = split or SPLITS
        ratings = time_split.covering(splits)
    latest_exprs = (
        f"max(if(split = '{s}', struct(rated_at, rating), null)) as {s}" for s in splits
    )
    flatten_exprs = (
        f"{s}.{column} as {s}_{column}"
        for s in splits
        for column in ("rated_at", "rating")
    )
    facts = (
        spread(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(*map(F.expr, latest_exprs))
        .selectExpr(*PAIR_KEYS, *flatten_exprs)
    )

    def get_split_value(column: str) -> Column:
        return F.coalesce(
            *(F.expr(f"if(split = '{s}', {s}_{column}, null)") for s in splits)
        )

    if times_df is None:
        times_df = request_times(time_split, splits)
    else:
        times_df = times_df.filter(F.col("split").isin(*splits))
    # Left-join one row per user: Spark cannot estimate retrieval's fan-out, so an inner join might
    # broadcast the candidates. Use a shuffle hash join because a sort-merge join would have to
    # sort them.
    requests_agg = F.expr("collect_list(struct(split, request_time)) as requests")
    user_requests = times_df.groupBy("user_id").agg(requests_agg)
    return (
        join_pair_facts(candidates, facts, tasks)
        .join(user_requests.hint("shuffle_hash"), "user_id", "left")
        .selectExpr("*", "inline_outer(requests)")
        .filter("split is not null")
        .withColumn("rating", get_split_value("rating"))
        .select(
            "split",
            *TABLE_SCHEMAS["candidates"],
            "rating",
            F.coalesce(get_split_value("rated_at"), "request_time").alias("event_time"),
            relevance_grade().alias("label"),
            label_source().alias("label_source"),
            sample_weight(time_split.rules).alias("sample_weight"),
        )
    )


def heldout_candidates(
    candidates: DataFrame,
    time_split: TimeSplit,
    split: str,
    tasks: int | None = None,
    counted: bool = False,
) -> DataFrame:
    """Add a binary `label` for likes in `split`, and a `seen` flag for pairs in its history."""
    likes = time_split.target(split).filter(time_split.rules.is_like())
    liked_pairs = likes.selectExpr(*PAIR_KEYS, "1d as label", "false as seen")
    seen_pairs = time_split.history(split).selectExpr(
        *PAIR_KEYS, "0d as label", "true as seen"
    )
    facts = (
        liked_pairs.union(seen_pairs)
        .groupBy(*PAIR_KEYS)
        .agg(F.expr("max(label) as label"), F.expr("bool_or(seen) as seen"))
    )
    return join_pair_facts(candidates, facts, tasks, counted).fillna(
        {"label": 0.0, "seen": False}
    )


def label_totals() -> list[Column]:
    """Return row, user, label and rated-row totals for one split's complete candidate lists.

    Each list has exactly one rank-1 row, so all four are additive and can be observed on write.
    """
    return [
        F.expr("count(*) as row_count"),
        F.expr("count_if(retrieval_rank = 1) as user_count"),
        F.expr("sum(label) as graded_label_sum"),
        F.expr("count(rating) as observed_rows"),
    ]


def label_summary(labelled_df: DataFrame) -> DataFrame:
    """Compute the `label_totals` of each non-empty split."""
    return labelled_df.groupBy("split").agg(*label_totals())


def build_query_groups(labelled_df: DataFrame) -> DataFrame:
    """Collect rows per split and user into arrays in retrieval order, bounded by candidate depth.

    `group_offset` is the group's starting row offset within its split when sorted by `user_id`.
    """
    group_keys = ["split", "user_id"]
    entries_expr = "sort_array(collect_list(struct(retrieval_rank, movie_id, label, sample_weight)))"
    groups = checkpoint(
        labelled_df.groupBy(*group_keys)
        .agg(F.expr("count(*) as group_size"), F.expr(f"{entries_expr} as entries"))
        .selectExpr(
            *group_keys,
            "group_size",
            "entries.movie_id as movie_ids",
            "entries.label as labels",
            "entries.sample_weight as sample_weights",
        )
    )
    sizes = in_slices(groups.select(*group_keys, "group_size"), group_keys)
    offsets = with_running_aggregates(
        sizes, ["split"], ["user_id"], {"group_offset": ("sum", "group_size")}
    )
    return groups.join(offsets.drop("group_size"), group_keys, "left").select(
        *group_keys,
        "group_size",
        "group_offset",
        "movie_ids",
        "labels",
        "sample_weights",
    )
