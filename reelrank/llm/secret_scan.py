"""Incremental secret scanning of all file versions, deduplicated by content and rule.

Each version's text is a blob identified by its SHA-256. A ledger records which rule versions have
scanned a blob and what they found, so a run scans only new blobs and applies only new or changed
rules to existing ones. The ledger stores offsets, never the secrets themselves. The scan uses only
built-in DataFrame functions.
"""

import hashlib
import operator
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.columns import text_or_empty
from reelrank.llm.frames import screen, store
from reelrank.llm.salting import HotKeys
from reelrank.runtime import create_small_df
from reelrank.sources.files import Folder

LEDGER_SCHEMA = (
    "blob string, rule_versions array<string>, "
    "findings array<struct<rule_version: string, start: bigint, end: bigint>>"
)
FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping matches are secrets of one `kind`.

    A match is dropped if its capture `group` is shorter than `min_length`. `clues` is an optional
    substring prefilter: texts containing none of them skip the regex. Every match must be
    non-empty and, if `clues` is set, contain at least one of them.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to credential-like names, cloud access key IDs and long hexadecimal strings.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        clues=("=", ":"),
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        clues=("-----",),
    ),
    Rule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}",
        clues=(".eyJ",),
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", clues=("_",)),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", clues=("xox",)),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", clues=("://",)),
)
RULES = GENERIC_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger (one row per scanned blob and run), or return an empty one if missing."""
    if Folder(spark, ledger_dir).has():
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return create_small_df(spark, [], LEDGER_SCHEMA)


def scan_secrets(
    versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[Rule] = RULES,
    location_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan `versions` incrementally, update the ledger and return the findings for each row.

    `versions` must have `text` and the `location_cols`, such as a path and a commit. The result has
    those columns as a `location` struct, the `blob` hash, and `findings` with `kind`, `start` and
    `end` (code point offsets, end exclusive), sorted by start and then by position in `rules`.

    The ledger is append-only and stores the applied rule versions and their findings in the same
    row, so interrupted or concurrent runs may rescan a blob but never lose a finding.

    Null text is treated as empty and has no findings. Long texts are not truncated. Duplicate rows
    and rows with null locations are preserved. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not rules:
        raise ValueError("Give at least one rule.")
    spark = versions.sparkSession
    blobs = versions.select(
        F.struct(*location_cols).alias("location"),
        F.sha2(text_or_empty(), 256).alias("blob"),
        F.xxhash64(*location_cols).alias("holder"),
        text_or_empty().alias("text"),
    )
    blob_locations = store(blobs.drop("text"))
    scan_plan = store(
        _plan_blob_scans(blob_locations, read_ledger(spark, ledger_dir), rules)
    )
    pending = scan_plan.filter(F.size("rule_versions") > 0)
    to_scan = HotKeys.of(pending, "holder", "blob").join(
        screen(blobs, pending, "holder"), pending
    )
    _scan_blobs(to_scan, rules).write.parquet(ledger_dir, mode="append")

    findings = store(_current_findings(read_ledger(spark, ledger_dir), rules))
    joined = HotKeys.of(scan_plan, "blob").join(blob_locations, findings, "left")
    return joined.select(
        "location",
        "blob",
        F.coalesce("findings", F.array().cast(FINDINGS_TYPE)).alias("findings"),
    )


def _plan_blob_scans(
    locations: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's row `count`, one source location hash (`holder`) and pending rules."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    required = F.lit([rule.version for rule in rules])
    missing = F.coalesce(F.array_except(required, "seen"), required)
    return (
        locations.groupBy("blob")
        .agg(F.min("holder").alias("holder"), F.count("*").alias("count"))
        .join(scanned, "blob", "left")
        .select("blob", "holder", "count", missing.alias("rule_versions"))
    )


def _extract_matches(rule: Rule) -> Column:
    """Return the rule's matches in `text`, each with its length and the preceding `gap` length."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    eligible = F.array_contains("rule_versions", rule.version)
    if rule.clues:
        eligible &= reduce(operator.or_, map(text.contains, rule.clues))
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def build_match(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            (F.length(part["value"]) >= rule.min_length).alias("valid"),
        )

    return F.when(
        eligible & text.rlike(rule.pattern), F.transform(parts, build_match)
    ).otherwise(F.array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Build new ledger rows. Spark regexes return no offsets, so use a running sum of lengths."""
    matches = F.inline_outer(F.concat(*map(_extract_matches, rules)))
    offset_window = Window.partitionBy("blob", "rule_version").orderBy("number")
    finding = F.expr(
        "if(valid, struct(rule_version, end - length as start, end), null)"
    )
    return (
        blobs.select("blob", "rule_versions", matches)
        .distinct()
        .repartition("blob")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(offset_window))
        .groupBy("blob", "rule_versions")
        .agg(F.collect_list(finding).alias("findings"))
    )


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return sorted findings per blob for these rule versions only, omitting blobs with none."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        return F.struct(kinds[finding["rank"] - 1], finding["start"], finding["end"])

    sorted_findings = F.array_sort(F.collect_set(F.struct("start", "rank", "end")))
    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("rank", rank.cast("int"))
        .filter("rank > 0")
        .groupBy("blob")
        .agg(
            F.transform(sorted_findings, resolve_kind)
            .cast(FINDINGS_TYPE)
            .alias("findings")
        )
    )
