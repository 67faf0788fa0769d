"""Streaming jobs that build training examples and model quality metrics from ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.clock import epoch_seconds_to_date
from reelrank.functions.labels import LabelRules, binary_label
from reelrank.models.loading import load_embeddings
from reelrank.operators.classification import outcome_flags
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.enrich import build_examples
from reelrank.operators.split import filter_labelled_ratings
from reelrank.schema import EXAMPLE_COLUMNS, PAIR_KEYS, to_ddl
from reelrank.sources.dataset import Dataset
from reelrank.sources.files import Folder
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.state_rules import save_or_validate_rules
from reelrank.sources.tables import table_path
from reelrank.streaming.ratings import TriggerSettings, read_rating_stream, start

EXAMPLES = "streamed_examples"
# The marker file created when a write completes, and the Hadoop option that enables it.
COMPLETE = "_SUCCESS"
MARK_COMPLETE = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def stream_examples(
    spark: SparkSession,
    source: str,
    input_dir: str,
    output_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    rules: LabelRules = LabelRules(),
) -> StreamingQuery:
    """Append each labelled rating exactly once, enriched with profile and genres from `input_dir`.

    Hot users and movies are detected per micro-batch, so skew that appears later is also handled.
    Each batch writes its own partition, which a replay overwrites only if it is incomplete.
    """
    save_or_validate_rules(spark, output_dir, rules)
    dataset = Dataset(spark, input_dir)
    table = Folder(spark, table_path(output_dir, EXAMPLES))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = Folder(spark, f"{table.path}/batch={batch_id:010d}")
        if not partition.has(COMPLETE):
            examples_df = build_examples(batch_df, dataset.users, dataset.movies, rules)
            examples_df.write.option(MARK_COMPLETE, True).parquet(
                partition.path, mode="overwrite"
            )

    rating_stream = filter_labelled_ratings(
        read_rating_stream(spark, source, pace), rules
    )
    return start(rating_stream.writeStream.foreachBatch(append_batch), output_dir, pace)


def read_streamed_examples(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the examples from all completed `stream_examples` batches."""
    table = Folder(spark, table_path(output_dir, EXAMPLES))
    batches = table.subfolders()
    if batches and not table.has(f"{batches[-1]}/{COMPLETE}"):
        batches.pop()
    paths = (f"{table.path}/{batch}" for batch in batches)
    return spark.read.schema(to_ddl(EXAMPLE_COLUMNS)).parquet(*paths)


def _open_daily_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{output_dir}/daily_quality", "rating_day")


def _aggregate_daily_totals(
    labelled_df: DataFrame, embeddings: Embeddings, rules: LabelRules
) -> DataFrame:
    """Aggregate daily totals, grouping repeated ratings of a user-movie pair before scoring."""
    counts_df = labelled_df.groupBy(
        epoch_seconds_to_date("rated_at").alias("rating_day"),
        *PAIR_KEYS,
        binary_label(rules).alias("label"),
    ).agg(F.expr("count(*) as copies"))
    metric_exprs = {
        "example_count": "1",
        "unscored_count": "int(score is null)",
        **{name: f"if({flag}, 1, 0)" for name, flag in outcome_flags().items()},
        "score_sum": "coalesce(score, 0)",
    }
    sums = (
        F.expr(f"sum(copies * {expr}) as {name}") for name, expr in metric_exprs.items()
    )
    return embeddings.score(counts_df, how="left").groupBy("rating_day").agg(*sums)


def _merge_daily_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return stored.union(arrived).groupBy("rating_day").sum().toDF(*stored.columns)


def stream_daily_quality(
    spark: SparkSession,
    source: str,
    vectors_dir: str,
    output_dir: str,
    pace: TriggerSettings = TriggerSettings(),
    rules: LabelRules = LabelRules(),
) -> StreamingQuery:
    """Score incoming ratings and maintain a confusion matrix per UTC day, including late data.

    Each micro-batch is scored as a batch job so that Spark can split skewed join keys. The batch ID
    is committed with the data, so replayed batches are skipped.
    """
    save_or_validate_rules(spark, output_dir, rules)
    embeddings = load_embeddings(spark, vectors_dir)
    table = _open_daily_table(spark, output_dir)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.fold(
            _aggregate_daily_totals(batch_df, embeddings, rules),
            _merge_daily_totals,
            ("batch", batch_id),
        )

    rating_stream = filter_labelled_ratings(
        read_rating_stream(spark, source, pace), rules
    )
    return start(rating_stream.writeStream.foreachBatch(merge_batch), output_dir, pace)


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `stream_daily_quality` counts, adding the mean score and label of scored rows."""
    scored_count = "example_count - unscored_count"
    return (
        _open_daily_table(spark, output_dir)
        .read()
        .selectExpr(
            "* except (score_sum)",
            f"try_divide(score_sum, {scored_count}) as mean_score",
            f"try_divide(tp + fn, {scored_count}) as mean_label",
        )
    )
