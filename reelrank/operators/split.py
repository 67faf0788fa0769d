"""Train, validation and test sets in exact time order, and what each may know of the past."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.clock import DAY
from reelrank.functions.labels import LabelRules
from reelrank.operators.ordering import SortPosition, OrderStatistics
from reelrank.runtime import run_concurrently
from reelrank.schema import PAIR_KEYS, SPLITS, TABLE_SCHEMAS, TIME_ORDER

# The splits that count as the past of each split. Train is its own past.
HISTORY_SPLITS_BY_TARGET = {
    "train": ("train",),
    "val": ("train",),
    "test": ("train", "val"),
}

DUPLICATES_PER_TASK = 500_000


@dataclass(frozen=True)
class SplitFractions:
    """The shares of the log that go to train and to validation; test gets the rest."""

    train_share: float = 0.8
    val_share: float = 0.1

    def __post_init__(self):
        test_share = round(1 - self.train_share - self.val_share, 12)
        if not (self.train_share > 0 and self.val_share > 0 and test_share > 0):
            raise ValueError(f"Every split needs a share above 0, but got {self}.")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """The rows without nulls. Ranking learns from these."""
    return ratings.filter(
        " and ".join(f"{column} is not null" for column in TIME_ORDER)
    )


def filter_labelled_ratings(
    ratings: DataFrame, rules: LabelRules = LabelRules()
) -> DataFrame:
    """The complete rows that are likes or dislikes. Retrieval and evaluation use these."""
    return filter_complete_ratings(ratings).filter(rules.is_labelled())


def validate_split_name(split: str) -> None:
    """Refuse anything but `train`, `val` and `test`."""
    if split not in SPLITS:
        raise ValueError(f"Unknown split {split!r}; choose from {', '.join(SPLITS)}.")


def _history_filter_sql(split: str) -> str:
    return "split in ({})".format(
        ", ".join(f"'{name}'" for name in HISTORY_SPLITS_BY_TARGET[split])
    )


class TimeSplit:
    """Complete ratings, ordered by time, user, movie and rating and cut at exact row counts.

    Only the two rows at the cuts are looked up. Every other row finds its split by comparing
    itself with them, so splitting needs no shuffle and reading one split is a time-range scan.
    `rules` say what the ratings mean to whatever is built from the splits.
    """

    def __init__(
        self,
        ratings: DataFrame,
        shares: SplitFractions = SplitFractions(),
        rules: LabelRules = LabelRules(),
    ):
        self.rules = rules
        order = OrderStatistics(ratings, TIME_ORDER, unit=DAY)
        train_rows = int(order.count * shares.train_share)
        val_rows = int(order.count * shares.val_share)
        if order.count:
            self.cuts = order.at([train_rows, train_rows + val_rows])
        else:
            self.cuts = [SortPosition((0,) * len(TIME_ORDER), 0, 0)] * 2
        self._numbered = _number_boundary_duplicates(ratings, self.cuts)
        self.rows = self._span("train", "test")

    def _span(self, first: str, last: str) -> DataFrame:
        rows = self._numbered
        if first != "train":
            start = self.cuts[SPLITS.index(first) - 1]
            rows = rows.filter(
                f"rated_at >= {start.key[0]}L and not {_before_boundary_sql(start)}"
            )
        if last != "test":
            end = self.cuts[SPLITS.index(last)]
            rows = rows.filter(
                f"rated_at <= {end.key[0]}L and {_before_boundary_sql(end)}"
            )
        return rows.withColumn("split", _split_name_column(self.cuts)).drop("_copy")

    def target(self, split: str) -> DataFrame:
        """The rows of one split."""
        validate_split_name(split)
        return self._span(split, split)

    def covering(self, splits: Sequence[str]) -> DataFrame:
        """The rows from the earliest of `splits` to the latest."""
        for split in splits:
            validate_split_name(split)
        return self._span(min(splits, key=SPLITS.index), max(splits, key=SPLITS.index))

    def history(self, split: str) -> DataFrame:
        """The rows from which the features of `split` may be computed."""
        validate_split_name(split)
        return self._span("train", HISTORY_SPLITS_BY_TARGET[split][-1])

    def summary(self) -> DataFrame:
        """Size, share, time range and like rate of each split that has rows."""
        totals = self.rows.groupBy("split").agg(
            F.expr("count(*) as row_count"),
            F.expr("min(rated_at) as first_time"),
            F.expr("max(rated_at) as last_time"),
            F.expr(f"avg(int({self.rules.is_like()})) as like_rate"),
        )
        share = "row_count / sum(row_count) over () as row_share"
        return totals.selectExpr("split", "row_count", share, *totals.columns[2:])

    def verify(self) -> dict[str, dict]:
        """Fail if a split reaches past the start of the next; return the summary by split."""
        found = {row["split"]: row.asDict() for row in self.summary().collect()}
        report = {split: found[split] for split in SPLITS if split in found}
        for earlier, later in pairwise(report.values()):
            if earlier["last_time"] > later["first_time"]:
                raise ValueError(
                    f"Split {earlier['split']} overlaps {later['split']} in time."
                )
        return report


def _before_boundary_sql(cut: SortPosition) -> str:
    """SQL that holds for the rows before `cut`."""
    test = f"_copy < {cut.copy}L"
    for column, value in reversed(list(zip(TIME_ORDER, cut.key))):
        test = f"({column} < {value}L or {column} = {value}L and {test})"
    return test


def _split_name_column(cuts: Sequence[SortPosition]) -> Column:
    cases = " ".join(
        f"when {_before_boundary_sql(cut)} then '{split}'"
        for cut, split in zip(cuts, SPLITS)
    )
    return F.expr(f"case {cases} else 'test' end")


def _number_boundary_duplicates(
    ratings: DataFrame, cuts: Sequence[SortPosition]
) -> DataFrame:
    """Add `_copy`, which tells equal rows apart where a cut falls between them.

    Equal rows are interchangeable, so they are rebuilt from a range of numbers. That is parallel
    and repeatable however many they are.
    """
    divided = {cut.key: cut.copies for cut in cuts if cut.copy > 0}
    columns = TABLE_SCHEMAS["ratings"]
    rows = ratings.selectExpr(*columns, "0L as _copy")
    for key, copies in divided.items():
        values = dict(zip(TIME_ORDER, key))
        others = rows.filter(
            " or ".join(f"{name} <> {value}L" for name, value in values.items())
        )
        constants = (
            f"cast({values[name]}L as {kind}) as {name}"
            for name, kind in columns.items()
        )
        numbers = ratings.sparkSession.range(
            copies, numPartitions=copies // DUPLICATES_PER_TASK + 1
        )
        rows = others.unionByName(numbers.selectExpr(*constants, "id as _copy"))
    return rows


def population_overlap(
    ratings: DataFrame,
    shares: SplitFractions = SplitFractions(),
    rules: LabelRules = LabelRules(),
) -> DataFrame:
    """Count labelled ratings by their split for ranking and their split for evaluation.

    The two differ near the cuts, because only evaluation drops neutral ratings before cutting.
    """
    ranking, evaluation = run_concurrently(
        ratings.sparkSession,
        lambda: TimeSplit(filter_complete_ratings(ratings), shares).cuts,
        lambda: TimeSplit(filter_labelled_ratings(ratings, rules), shares).cuts,
    )
    return (
        _number_boundary_duplicates(
            filter_complete_ratings(ratings), ranking + evaluation
        )
        .filter(rules.is_labelled())
        .groupBy(
            _split_name_column(ranking).alias("ranking_split"),
            _split_name_column(evaluation).alias("evaluation_split"),
        )
        .agg(
            F.expr("count(*) as row_count"),
            F.expr(f"count_if({rules.is_like()}) as like_count"),
        )
    )


def heldout_positives(timeline: TimeSplit) -> DataFrame:
    """The liked pairs of val and test, marked if the pair occurs in that split's history."""
    is_like = timeline.rules.is_like()
    facts = ", ".join(
        f"""struct('{split}' as split, bool_or(split = '{split}' and {is_like}) as liked,
                   bool_or({_history_filter_sql(split)}) as seen_in_history)"""
        for split in ("val", "test")
    )
    return (
        timeline.rows.groupBy(*PAIR_KEYS)
        .agg(F.expr(f"array({facts}) as facts"))
        .selectExpr(*PAIR_KEYS, "inline(facts)")
        .filter("liked")
        .select("split", *PAIR_KEYS, "seen_in_history")
    )


def request_times(
    timeline: TimeSplit, splits: Sequence[str] = SPLITS, latest: DataFrame | None = None
) -> DataFrame:
    """When each user of a split asks for recommendations.

    That is their latest time in the split's history, or else their earliest in the split. For a
    single split, `latest` may give the former as `user_id` and `rated_at`; then only the split's
    own time range is read.
    """
    if latest is None:
        rows = timeline.rows
    else:
        (split,) = splits
        past = latest.select(
            "user_id",
            "rated_at",
            F.lit(HISTORY_SPLITS_BY_TARGET[split][-1]).alias("split"),
        )
        rows = timeline.target(split).select(past.columns).union(past)
    times = ", ".join(
        f"""struct('{split}' as split, min(if(split = '{split}', rated_at, null)) as arrival,
                   max(if({_history_filter_sql(split)}, rated_at, null)) as last_seen)"""
        for split in splits
    )
    return (
        rows.groupBy("user_id")
        .agg(F.expr(f"array({times}) as times"))
        .selectExpr("user_id", "inline(times)")
        .filter("arrival is not null")
        .selectExpr(
            "split",
            "user_id",
            "coalesce(last_seen, arrival) as request_time",
            "last_seen is not null as has_history",
        )
    )


def leakage_report(examples: DataFrame) -> DataFrame:
    """For splits made elsewhere, count the rows that are older than the end of the split before."""
    times = examples.select("split", "rated_at")
    ends = ", ".join(
        f"max(if(split = '{split}', rated_at, null)) as {split}" for split in SPLITS
    )
    boundaries = ", ".join(
        f"""struct('{earlier}' as earlier_split, '{later}' as later_split,
                   max(if(split = '{earlier}', rated_at, null)) as earlier_last,
                   min(if(split = '{later}', rated_at, null)) as later_first,
                   count_if(split = '{later}' and rated_at < ends.{earlier}) as leaking_rows)"""
        for earlier, later in pairwise(SPLITS)
    )
    return (
        times.withColumn("ends", times.selectExpr(f"struct({ends})").scalar())
        .selectExpr(f"array({boundaries}) as boundaries")
        .selectExpr("inline(boundaries)")
        .selectExpr("*", "leaking_rows = 0 as passed")
    )
