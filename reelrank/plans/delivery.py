"""Incrementally update the ratings, users and movies tables from raw deliveries."""

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.runtime import run_concurrently, checkpoint
from reelrank.schema import GENRE_FLAGS, TABLE_SCHEMAS
from reelrank.sources.dataset import Dataset, open_source_table
from reelrank.sources.feeds import FEEDS, ParsedLines, keep_latest_per_id, read_feeds
from reelrank.sources.files import content_digest
from reelrank.sources.keyed_table import KeyedTable
from reelrank.sources.tables import write_table


def start_dataset(spark: SparkSession, input_dir: str, tables_dir: str) -> None:
    """Copy the three source tables into keyed tables that deliveries can be applied to.

    `tables_dir` can then be passed to any job as its `input_dir`.
    """
    dataset = Dataset(spark, input_dir)

    def initialize_table(name: str) -> None:
        df = getattr(dataset, name).selectExpr(
            "*", "'' as delivery", "'unchanged' as change_kind"
        )
        open_source_table(spark, tables_dir, name).overwrite(df)

    run_concurrently(spark, *(partial(initialize_table, name) for name in FEEDS))


def apply_delivery(
    spark: SparkSession, tables_dir: str, source: str, delivery_id: str | None = None
) -> list[DataFrame]:
    """Append a delivery's ratings and upsert its users and movies, keeping the last line per ID.

    `source` is a directory with a `feed_lines` table or any of the three raw files. Only new and
    changed rows are written; malformed lines go to `rejected/<delivery>` with a reason. A delivery
    is identified by `delivery_id`, defaulting to a content hash. Writes are idempotent per table,
    so an interrupted run can be retried. Returns ratings, users and movies, with each row's
    `change_kind` for this delivery: `inserted`, `updated` or `unchanged`.
    """
    feeds = read_feeds(spark, source)
    if delivery_id is None:
        digest_jobs = (
            partial(content_digest, lines.select("raw_line"))
            for lines in feeds.values()
        )
        digests = dict(zip(feeds, run_concurrently(spark, *digest_jobs)))
        delivery_id = hashlib.sha256(repr(digests).encode()).hexdigest()[:16]

    def apply_feed(name: str) -> DataFrame:
        table = open_source_table(spark, tables_dir, name)
        if name in feeds:
            parsed = ParsedLines.of(feeds[name], name).pinned()
            write_table(parsed.rejected, f"{tables_dir}/rejected/{delivery_id}", name)
            merge = (
                _append_ratings if name == "ratings" else partial(_upsert_rows, name)
            )
            merge(
                table,
                parsed.accepted.withColumn("delivery", F.lit(delivery_id)),
                delivery_id,
            )
        change_kind = F.when(
            F.col("delivery") == delivery_id, F.col("change_kind")
        ).otherwise("unchanged")
        return table.read().select(
            *TABLE_SCHEMAS[name], change_kind.alias("change_kind")
        )

    return run_concurrently(spark, *(partial(apply_feed, name) for name in FEEDS))


def _append_ratings(table: KeyedTable, accepted: DataFrame, delivery_id: str) -> None:
    inserts = accepted.drop("line_id").withColumn("change_kind", F.lit("inserted"))
    table.append(inserts, (delivery_id, 0))


def _upsert_rows(
    name: str, table: KeyedTable, accepted: DataFrame, delivery_id: str
) -> None:
    key = FEEDS[name].key
    row_struct = f"struct({', '.join(TABLE_SCHEMAS[name])})"
    incoming = checkpoint(keep_latest_per_id(accepted, name))
    if name == "movies":
        incoming = incoming.fillna(0, list(GENRE_FLAGS))
    changes = checkpoint(
        incoming.join(
            table.lookup(incoming).selectExpr(key, f"{row_struct} as old"), key, "left"
        )
        .filter(f"not {row_struct} <=> old")
        .withColumn("change_kind", F.expr("if(old is null, 'inserted', 'updated')"))
        .drop("old")
    )
    # Record the delivery even if nothing changed; otherwise replaying it could revert a later one.
    if changes.isEmpty():
        return table.append(changes, (delivery_id, 0))
    table.update(changes, lambda existing: changes, (delivery_id, 0))
