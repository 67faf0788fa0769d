"""Queries that run each corpus operator on a directory of tables with the corpus build settings.

They return compact summaries, such as counts and digests, that are cheap to store and compare
across runs. Call the operators directly to get the texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.columns import text_or_empty
from reelrank.llm.exact_dedup import mark_duplicates
from reelrank.llm.jaccard_join import JaccardJoin
from reelrank.llm.language import fit_language_model
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.mixing import mix_sources
from reelrank.llm.packing import PackingSettings, pack_documents, explode_pieces
from reelrank.llm.quality import BASIC_RULES, apply_quality_rules
from reelrank.llm.secret_scan import GENERIC_RULES, scan_secrets
from reelrank.llm.sharding import assign_shards
from reelrank.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from reelrank.sources.files import create_scratch_folder
from reelrank.sources.tables import read_table

MIX_SETTINGS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
SHARDS = 8
BOILERPLATE_MIN_DOCUMENTS = 10
FOLDS = 5
PACKING_SETTINGS = PackingSettings(end_id=1)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the corpus tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    return mix_sources(read_table(spark, data_dir, "documents"), **MIX_SETTINGS).usage()


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash of generic ones."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    documents = read_table(spark, data_dir, "documents")
    return scan_secrets(documents, f"{create_scratch_folder(spark)}/ledger").select(
        "location.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_findings(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by row count, keeping identical texts adjacent."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(text_or_empty()).alias("content"),
    )
    return assign_shards(documents, SHARDS, key="content").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_lines(
        documents, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) as kept_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth `held_out` of training for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold == 0
    )
    model = fit_language_model(documents.filter("not held_out"))
    return model.predict(documents).select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    sequences = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(), PACKING_SETTINGS
    )
    return explode_pieces(sequences).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) as ids_crc32", "doc_tokens"),
        *("sequence_id", "offset"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, with flags for failing a basic rule and passing all rules."""
    basic_measures = F.lit([rule.measure for rule in BASIC_RULES])
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed", basic_measures).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on a URL rule or its host's reputation."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and size of each document's exact-duplicate group."""
    return mark_duplicates(read_table(spark, data_dir, "documents"), columns=["doc_id"])
