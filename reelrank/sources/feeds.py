"""Read and parse the raw rating, user and movie feeds: headerless, unquoted Latin-1 lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.parsing import is_integer
from reelrank.runtime import checkpoint, spread
from reelrank.schema import TABLE_SCHEMAS
from reelrank.sources.files import Folder
from reelrank.sources.tables import read_table


@dataclass(frozen=True)
class FeedFormat:
    """The file format of a feed. Its fields match the columns of the table of the same name."""

    file_name: str
    separator_pattern: str
    required: tuple[str, ...]

    @property
    def key(self) -> str:
        """The key column, which is the first field of each line."""
        return self.required[0]


# The default file name, field separator and required fields of each feed.
FEEDS = {
    "ratings": FeedFormat("u.data", "\t", ("user_id", "movie_id")),
    "users": FeedFormat("u.user", r"\|", ("user_id",)),
    "movies": FeedFormat("u.item", r"\|", ("movie_id",)),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as rows of `line_id` and undecoded `raw_line`.

    `line_id` is a struct that sorts by file name and then by position in the file. Large files are
    read in parallel blocks.
    """
    return spark.read.text(path, lineSep="\n").selectExpr(
        """struct(_metadata.file_path as file, _metadata.file_block_start as block,
                  monotonically_increasing_id() as line) as line_id""",
        "cast(value as binary) as raw_line",
    )


def read_delivery(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Read one feed's lines from the `feed_lines` table in `source`, falling back to raw files."""
    if feed not in FEEDS:
        raise ValueError(f"Unknown feed {feed!r}; choose from {', '.join(FEEDS)}.")
    if Folder(spark, source).has("feed_lines.parquet"):
        lines = read_table(spark, source, "feed_lines").filter(f"feed = '{feed}'")
        return spread(lines.drop("feed"))
    return read_lines(spark, source)


def read_feeds(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read each feed's lines from a `feed_lines` table or from whichever raw files exist."""
    folder = Folder(spark, source)
    if folder.has("feed_lines.parquet"):
        return {feed: read_delivery(spark, source, feed) for feed in FEEDS}
    file_names = {feed: feed_format.file_name for feed, feed_format in FEEDS.items()}
    existing_files = {
        feed: name for feed, name in file_names.items() if folder.has(name)
    }
    feeds = {
        feed: read_lines(spark, f"{source}/{name}")
        for feed, name in existing_files.items()
    }
    if not feeds:
        raise FileNotFoundError(f"No delivery in {source}.")
    return feeds


def _field_sql(feed: str, name: str) -> str:
    return f"get(fields, {list(TABLE_SCHEMAS[feed]).index(name)})"


def _validate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Add each line's `fields` and its first rejection `reason`, which is null for valid lines."""
    columns = TABLE_SCHEMAS[feed]
    feed_format = FEEDS[feed]
    reject_rules = {
        "empty_line": "fields is null or fields = array('')",
        "wrong_field_count": f"size(fields) <> {len(columns)}",
    }
    for name in feed_format.required:
        reject_rules[f"missing_{name}"] = f"{_field_sql(feed, name)} = ''"
    for name, dtype in columns.items():
        if dtype != "string":
            field = _field_sql(feed, name)
            reject_rules[f"invalid_{name}"] = (
                f"{field} <> '' and not {is_integer(field, dtype)}"
            )
    when_clauses = " ".join(
        f"when {cond} then '{reason}'" for reason, cond in reject_rules.items()
    )
    trimmed = "substring(raw_line, 1, length(raw_line) - int(substring(raw_line, -1) = x'0D'))"
    fields = F.split(
        F.expr(f"decode({trimmed}, 'ISO-8859-1')"), feed_format.separator_pattern
    )
    # Exploding a one-element array keeps later filters from repeating the split for every field.
    tokenized = lines.withColumn("fields", F.explode_outer(F.array(fields)))
    return tokenized.selectExpr("*", f"case {when_clauses} end as reason")


@dataclass(frozen=True)
class ParsedLines:
    """Parsed feed lines, each with either typed columns or raw bytes and a rejection `reason`."""

    rows: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, feed: str) -> "ParsedLines":
        """Validate `lines` and cast them to the feed's schema. Empty fields become null."""
        cast_exprs = (
            f"try_cast(nullif({_field_sql(feed, name)}, '') as {dtype}) as {name}"
            for name, dtype in TABLE_SCHEMAS[feed].items()
        )
        raw_line_expr = "if(reason is null, null, raw_line) as raw_line"
        return cls(
            _validate_lines(lines, feed).selectExpr(
                "line_id", *cast_exprs, raw_line_expr, "reason"
            )
        )

    def pinned(self) -> "ParsedLines":
        """Return a checkpointed copy, so that reading `accepted` and `rejected` parses once."""
        return ParsedLines(checkpoint(self.rows))

    @property
    def accepted(self) -> DataFrame:
        """The valid lines, with `line_id` and typed columns."""
        return self.rows.filter("reason is null").drop("raw_line", "reason")

    @property
    def rejected(self) -> DataFrame:
        """The invalid lines, with their original bytes and rejection `reason`."""
        return self.rows.filter("reason is not null").select(
            "line_id", "raw_line", "reason"
        )


def keep_latest_per_id(accepted: DataFrame, feed: str) -> DataFrame:
    """Deduplicate `accepted` by user or movie id, keeping the row with the highest `line_id`."""
    latest = F.max_by(F.struct(*accepted.drop("line_id").columns), "line_id")
    return accepted.groupBy(FEEDS[feed].key).agg(latest.alias("last")).select("last.*")
