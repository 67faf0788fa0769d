"""Operations over a global sort order that never send all rows, or a hot key, to a single task."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.runtime import run_concurrently, checkpoint

MAX_BANDS = 1 << 16
MAX_FETCHED_ROWS = 10_000
SLICE = "_slice"


class SortPosition(NamedTuple):
    """A position in a sort order: zero-based index `copy` among the `copies` rows sharing `key`."""

    key: tuple[int, ...]
    copy: int
    copies: int


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int


class OrderStatistics:
    """Finds the exact rows at given positions in a sort order over non-null integer columns.

    Spark sorts no rows and shuffles only counts. One pass builds a histogram of the first column
    with at most `MAX_BANDS` buckets of width `unit`. The bucket containing a position is subdivided
    recursively, by the next column once it spans a single value, until it has at most
    `MAX_FETCHED_ROWS` rows or one distinct key. Later passes push a range filter down to Parquet.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str], unit: int = 1):
        self._rows = rows
        self._columns = list(columns)
        bucket_expr = f"least(greatest({columns[0]} div {unit}, 0), {MAX_BANDS - 1})"
        self._bands = _count_buckets(rows, columns[0], bucket_expr)
        self.count = sum(bucket.rows for bucket in self._bands)

    def at(self, positions: Sequence[int]) -> list[SortPosition]:
        """Look up the zero-based `positions`, each of which must be less than `count`."""
        search = partial(_locate_position, self._rows, self._columns, self._bands)
        return run_concurrently(
            self._rows.sparkSession, *(partial(search, pos) for pos in positions)
        )


def _count_buckets(rows: DataFrame, column: str, bucket_expr: str) -> list[_Bucket]:
    bucket_stats = F.expr(f"struct(min({column}), max({column}), count(*)) as extent")
    return sorted(
        _Bucket(*row.extent)
        for row in rows.groupBy(F.expr(bucket_expr)).agg(bucket_stats).collect()
    )


def _locate_position(
    rows: DataFrame, columns: list[str], bands: list[_Bucket], position: int
) -> SortPosition:
    for bucket in bands:
        if position < bucket.rows:
            break
        position -= bucket.rows
    column, *remaining_cols = columns
    if bucket.low == bucket.high and not remaining_cols:
        return SortPosition((bucket.low,), position, bucket.rows)

    rows = rows.filter(f"{column} between {bucket.low}L and {bucket.high}L")
    if bucket.rows <= MAX_FETCHED_ROWS:
        keys = sorted(map(tuple, rows.selectExpr(*columns).collect()))
        first_index = bisect_left(keys, keys[position])
        return SortPosition(
            keys[position],
            position - first_index,
            bisect_right(keys, keys[position]) - first_index,
        )
    if bucket.low < bucket.high:
        sub_bucket_expr = f"{column} div {(bucket.high - bucket.low) // MAX_BANDS + 1}L"
        return _locate_position(
            rows, columns, _count_buckets(rows, column, sub_bucket_expr), position
        )
    sort_position = _locate_position(
        rows, remaining_cols, _count_buckets(rows, remaining_cols[0], column), position
    )
    return sort_position._replace(key=(bucket.low, *sort_position.key))


def in_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows into slices of about equal size, with the partition ID in `SLICE`.

    Spark samples the range boundaries, so the result is checkpointed: every consumer sees the same
    slices, even when retried after executor loss. `order_by` should uniquely identify each row.
    """
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )


_COMBINATIONS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, tuple[str, str]],
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same non-null `keys`.

    `aggregates` maps new column names to `sum`, `min` or `max` and the SQL expression to aggregate.
    With no preceding rows, a sum is 0 and the others are null. `sliced` comes from `in_slices`,
    ordered consistently with `order_by` for each key. Each window covers one slice of one key and
    is seeded with the totals of its preceding slices, so hot keys are spread across the cluster.
    If `sliced` was transformed after slicing, `totals_from` holds the same rows before those steps.
    """

    def build_preceding_window(partition_cols, sort_cols):
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    slice_keys = [*keys, SLICE]
    slice_window = build_preceding_window(keys, [SLICE])
    row_window = build_preceding_window(slice_keys, order_by)
    slice_aggs = []
    carry_cols = {}
    local_cols = {}
    combined_cols = {}
    for name, (agg_func, expr) in aggregates.items():
        carry_name = f"_carried_{name}"
        slice_aggs.append(F.expr(f"{agg_func}({expr}) as {carry_name}"))
        carry_cols[carry_name] = F.expr(f"{agg_func}({carry_name})").over(slice_window)
        local_cols[name] = F.expr(f"{agg_func}({expr})").over(row_window)
        combined_cols[name] = F.expr(_COMBINATIONS[agg_func].format(carry_name, name))
    carry_df = (
        (totals_from or sliced)
        .groupBy(*slice_keys)
        .agg(*slice_aggs)
        .withColumns(carry_cols)
    )
    joined_df = sliced.join(carry_df, slice_keys, "left")
    return (
        joined_df.withColumns(local_cols).withColumns(combined_cols).drop(*carry_cols)
    )


def exact_medians(sliced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's exact weighted `median_value` from `value` and `weight` columns.

    Assumes few groups. `sliced` comes from `in_slices`, ordered by `keys` and `value`. Per-slice
    totals identify the one or two slices that contain a group's median, and only those are sorted.
    """
    partition_clause = f"partition by {', '.join(keys)}"
    slice_keys = [*keys, SLICE]
    median_slices = (
        sliced.groupBy(*slice_keys)
        .agg(F.expr("sum(weight) as held"))
        .selectExpr(
            "*",
            f"sum(held) over ({partition_clause} order by {SLICE}) - held as skipped",
            f"(sum(held) over ({partition_clause}) - 1) div 2 as lower",
            f"sum(held) over ({partition_clause}) div 2 as upper",
        )
        .filter("held > 0 and skipped <= upper and lower < skipped + held")
    )
    lower_expr, upper_expr = (
        f"double(min(if(reached > {bound}, value, null)))"
        for bound in ("lower", "upper")
    )
    return (
        sliced.join(F.broadcast(median_slices), slice_keys)
        .selectExpr(
            "*",
            f"skipped + sum(weight) over ({partition_clause}, {SLICE} order by value) as reached",
        )
        .groupBy(*keys)
        .agg(F.expr(f"({lower_expr} + {upper_expr}) / 2 as median_value"))
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: str, limit: int, position: str
) -> DataFrame:
    """Return each group's first `limit` rows by the SQL `order_by`, numbered from 1 in `position`.

    For limits up to 1,000, Spark applies the group limit both before and after the shuffle.
    """
    row_number_expr = (
        f"row_number() over (partition by {', '.join(keys)} order by {order_by})"
    )
    return rows.selectExpr("*", f"{row_number_expr} as {position}").filter(
        f"{position} <= {limit}"
    )
