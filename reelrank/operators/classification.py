"""Classification metrics for a `score` between 0 and 1 and a binary `label`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_tokens
from reelrank.functions.numeric import age_band
from reelrank.operators.score_runs import ranked_bands
from reelrank.runtime import checkpoint

METRICS = ("auc", "precision", "recall", "accuracy", "log_loss")
SLICE_KEYS = ["slice_column", "slice_value"]

DECISION_THRESHOLD = 0.5
# Scores are clipped to [epsilon, 1 - epsilon] when computing log loss.
LOG_LOSS_EPSILON = 1e-7


def auc(
    df: DataFrame,
    keys: Sequence[str] = (),
    score: str = "score",
    totals: Mapping[str, str] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Compute the exact ROC AUC per group, treating rows with `label` above 0 as positive.

    Ties count as half, and a single-class group yields null. The result also includes `positives`,
    `negatives` and the sum of every SQL expression in `totals`, computed in the same pass.

    No task sorts a whole group. Rows are aggregated by score, range-partitioned and compared within
    each partition, and then only the partition totals are compared. If `packed`, scores are shuffled
    as sorted arrays, which is far cheaper when `keys` form a few large groups.
    """
    totals = {
        "positives": "int(label > 0)",
        "negatives": "int(label <= 0)",
        **(totals or {}),
    }
    sum_exprs = [F.expr(f"sum({name}) as {name}") for name in totals]

    def merge_partials(
        partials: DataFrame, group_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        partition_by = f"partition by {', '.join(group_cols)}" if group_cols else ""
        cumulative_negatives = f"sum(negatives) over ({partition_by} order by {order_col} rows unbounded preceding)"
        concordant_pairs = F.expr(
            "sum(wins + double(positives) * (up_to - negatives)) as wins"
        )
        return (
            partials.selectExpr("*", f"{cumulative_negatives} as up_to")
            .groupBy(*group_cols)
            .agg(*sum_exprs, concordant_pairs)
        )

    if packed:
        value_exprs = (f"{value} as {name}" for name, value in totals.items())
        range_totals = ranked_bands(
            df.selectExpr(*keys, f"{score} as level", *value_exprs), keys
        )
    else:
        score_totals = (
            df.groupBy(*keys, F.expr(f"{score} as level"))
            .agg(*(F.expr(f"sum({value}) as {name}") for name, value in totals.items()))
            .repartitionByRange(*keys, "level")
            .selectExpr(
                "*",
                "0.5d * positives * negatives as wins",
                "spark_partition_id() as band",
            )
        )
        range_totals = merge_partials(score_totals, [*keys, "band"], "level")
    return merge_partials(range_totals, keys, "band").selectExpr(
        *keys,
        *(f"coalesce({name}, 0) as {name}" for name in totals),
        "try_divide(wins, double(positives) * negatives) as auc",
    )


def approximate_auc(
    df: DataFrame, keys: Sequence[str], tolerance: float = 0.005, bins: int = 4096
) -> DataFrame:
    """Compute `auc_estimate` for a small number of groups from a histogram of `bins` score bins.

    Only pairs within the same bin are approximated, so the histogram itself bounds the error. While
    that bound exceeds `tolerance`, another pass subdivides the dense bins: those holding more than a
    `tolerance` fraction of both classes. There are at most 1 / `tolerance` of them, and they are
    split into `bins` new bins in total.
    """

    def build_histogram(scores: DataFrame, *bin_keys: str) -> DataFrame:
        return scores.groupBy(*keys, *map(F.expr, bin_keys)).agg(
            F.expr("count_if(label > 0) as hits"),
            F.expr("count_if(label <= 0) as misses"),
            F.expr("min(score) as low"),
            F.expr("max(score) as high"),
        )[[*keys, "hits", "misses", "low", "high"]]

    partition_by = f"partition by {', '.join(keys)}"
    histogram = build_histogram(df, f"floor(score * {bins})")
    while True:
        class_fractions = (
            f"try_divide({name}, sum({name}) over ({partition_by})) as {name}_share"
            for name in ("hits", "misses")
        )
        bin_stats = checkpoint(histogram.selectExpr("*", *class_fractions))
        error_bound = f"sum(if(low < high, hits_share * misses_share, 0)) over ({partition_by}) / 2 as guessed"
        needs_split = (
            f"low < high and least(hits_share, misses_share, guessed) > {tolerance}"
        )
        bins_with_error = bin_stats.selectExpr("*", error_bound).fillna(
            0, ["hits_share", "misses_share"]
        )
        bins_to_split = bins_with_error.filter(needs_split)
        if bins_to_split.isEmpty():
            break
        num_sub_bins = (
            f"greatest({bins} div count(*) over ({partition_by}), 2) as parts"
        )
        split_ranges = bins_to_split.selectExpr(
            f"struct({', '.join(keys)}) as owner", "low", "high", num_sub_bins
        )
        join_condition = F.expr(
            f"struct({', '.join(keys)}) = owner and score between low and high"
        )
        refined_bins = build_histogram(
            df.select(*keys, "label", "score").join(
                F.broadcast(split_ranges), join_condition
            ),
            "low as span",
            "floor((score - low) / (high - low) * (parts - 1))",
        )
        histogram = (
            bins_with_error.filter(f"not ({needs_split})")
            .select(refined_bins.columns)
            .union(refined_bins)
        )

    negatives_below = (
        f"sum(misses) over ({partition_by} order by low) - misses / 2 as below"
    )
    num_pairs = "double(sum(hits)) * sum(misses)"
    return (
        bin_stats.selectExpr("*", negatives_below)
        .groupBy(*keys)
        .agg(
            F.expr("sum(hits) as positives"),
            F.expr("sum(misses) as negatives"),
            F.expr(f"try_divide(sum(hits * below), {num_pairs}) as auc_estimate"),
        )
    )


def outcome_flags(threshold: float = DECISION_THRESHOLD) -> dict[str, str]:
    """Return SQL predicates for `tp`, `fp`, `tn` and `fn`. Scores above `threshold` predict 1."""
    return {
        "tp": f"score > {threshold}d and label = 1",
        "fp": f"score > {threshold}d and label = 0",
        "tn": f"score <= {threshold}d and label = 0",
        "fn": f"score <= {threshold}d and label = 1",
    }


def log_loss_sql() -> str:
    """Return the SQL expression for per-row log loss."""
    clipped = f"least(greatest(score, {LOG_LOSS_EPSILON}d), 1 - {LOG_LOSS_EPSILON}d)"
    return f"-ln(if(label = 1, {clipped}, 1 - {clipped}))"


def classification_metrics(
    df: DataFrame,
    keys: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    packed: bool = False,
) -> DataFrame:
    """Compute `example_count` and all `METRICS` per group in one pass. Undefined metrics are null.

    See `auc` for `packed`.
    """
    totals = {name: f"int({flag})" for name, flag in outcome_flags(threshold).items()}
    return auc(
        df, keys, totals={**totals, "loss": log_loss_sql()}, packed=packed
    ).selectExpr(
        *keys,
        "positives + negatives as example_count",
        "auc",
        "try_divide(tp, tp + fp) as precision",
        "try_divide(tp, tp + fn) as recall",
        "try_divide(tp + tn, positives + negatives) as accuracy",
        "try_divide(loss, positives + negatives) as log_loss",
    )


def with_slices(examples: DataFrame) -> DataFrame:
    """Explode each example into one row per slice: overall, gender, occupation, age band, genres."""
    slices_sql = """concat(
        array(named_struct('slice_column', 'overall', 'slice_value', 'all'),
              named_struct('slice_column', 'gender', 'slice_value', gender),
              named_struct('slice_column', 'occupation', 'slice_value', occupation),
              named_struct('slice_column', 'age', 'slice_value', string(_band))),
        transform(coalesce(_genres, array()),
                  name -> named_struct('slice_column', 'genres', 'slice_value', name)))"""
    return (
        examples.withColumns({"_band": age_band(), "_genres": genre_tokens()})
        .selectExpr(f"inline({slices_sql})", *examples.columns)
        .filter("slice_value is not null")
    )


def confusion_by_threshold(df: DataFrame, steps: int = 1000) -> DataFrame:
    """Compute the confusion matrix, precision, recall and F1 at thresholds 0, 1/steps, ... 1.

    Each row is counted once, at the lowest threshold greater than or equal to its score.
    """
    nearest_step = f"int(rint(score * {steps}))"
    ceiling_step = f"{nearest_step} + int(score > {nearest_step} / {steps})"
    binned = df.selectExpr(f"{ceiling_step} as threshold_no", "label")
    grid = df.sparkSession.range(steps + 1).selectExpr("int(id)", "int(null)")
    return (
        binned.union(grid)
        .groupBy("threshold_no")
        .agg(
            F.expr("count_if(label = 1) as likes"),
            F.expr("count_if(label = 0) as dislikes"),
        )
        .selectExpr(
            "threshold_no",
            f"threshold_no / {steps} as threshold",
            "sum(likes) over () - sum(likes) over (order by threshold_no) as tp",
            "sum(dislikes) over () - sum(dislikes) over (order by threshold_no) as fp",
            "sum(dislikes) over (order by threshold_no) as tn",
            "sum(likes) over (order by threshold_no) as fn",
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) as precision",
            "try_divide(tp, tp + fn) as recall",
            "try_divide(2 * tp, 2 * tp + fp + fn) as f1",
        )
    )


def calibration_bins(df: DataFrame, bins: int = 20) -> DataFrame:
    """Compute the mean score and label in `bins` equal-width score bins, including empty ones."""
    bin_index = f"int(least(floor({bins} * score), {bins - 1}))"
    binned = df.selectExpr(f"{bin_index} as bin_no", "score", "label")
    grid = df.sparkSession.range(bins).selectExpr(
        "int(id)", "double(null)", "int(null)"
    )
    return (
        binned.union(grid)
        .groupBy("bin_no")
        .agg(
            F.expr("count(score) as example_count"),
            F.expr("avg(score) as mean_score"),
            F.expr("avg(label) as mean_label"),
        )
    )
