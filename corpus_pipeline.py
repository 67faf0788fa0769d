"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and returns a DataFrame, which is written as Parquet and
read back for the next stage. All but the last preserve the columns of the documents table,
including extra columns with arbitrary names. No stage truncates long texts, and empty input
produces empty output.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.columns import WORD, named
from reelrank.llm.jaccard_join import JaccardJoin
from reelrank.llm.language import UNDETERMINED, fit_language_model
from reelrank.llm.line_dedup import remove_repeated_lines
from reelrank.llm.mixing import mix_sources
from reelrank.llm.packing import pack_documents, explode_pieces
from reelrank.llm.queries import (
    BOILERPLATE_MIN_DOCUMENTS,
    MIX_SETTINGS,
    PACKING_SETTINGS,
    tokenizer_file,
)
from reelrank.session import build_session
from reelrank.sources.files import create_scratch_folder
from reelrank.sources.tables import read_table, write_table

MIN_LANGUAGE_SCORE = 0.65


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a corpus language, and fill in a null `lang`.

    Drops texts that are null, empty, contain no letters or tie between two languages. Duplicate
    rows are kept or dropped together. Nulls in other columns are preserved. If there are no
    labelled rows to train on, every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = model.predict(docs.select(F.struct("*").alias("row"), "text"))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    # A filter would be pushed below the projection, classifying each text twice.
    return predictions.select(F.inline(F.when(is_confident, F.array(labelled_row))))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all but the first occurrence of lines that appear in many documents.

    Documents left with null, empty or blank text are dropped. The first occurrence is the one in
    the lowest id (nulls last), and all duplicates of that row retain it. Nulls in other columns are
    preserved, but `n_chars` is recomputed.
    """
    nested_docs = docs.select(
        F.struct("*").dropFields("text").alias("row"), "doc_id", "text"
    )
    cleaned = remove_repeated_lines(nested_docs, BOILERPLATE_MIN_DOCUMENTS).select(
        "row.*", "text"
    )
    return _recompute_n_chars(cleaned.filter(F.col("text").rlike(WORD)), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster, as do duplicates of a row. Null ids sort last, and
    ties are broken by text hash. Nulls in other columns are preserved.
    """
    return JaccardJoin(docs).deduplicated()


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight, with one row per document per epoch.

    Rows are returned in training order. Texts with no words are never sampled. A null source counts
    as a separate source. Duplicate rows and rows with a null id are treated as ordinary documents.
    `n_chars` is recomputed.
    """
    return _recompute_n_chars(mix_sources(docs, **MIX_SETTINGS).documents(), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's token ids, sequence and offset.

    Rows are packed in stored order, so epochs of the same document rarely share a sequence. A null
    or empty text produces only the end token. Duplicate rows and rows with a null id are packed
    like any other. Columns other than `doc_id` and `text` are ignored.
    """
    return explode_pieces(
        pack_documents(docs, tokenizer_file(), PACKING_SETTINGS, in_order=True)
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the last stage's output.

    Each stage's output is written to `output_dir`, or by default to a scratch directory that lasts
    for the lifetime of the application.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), base_dir, name)
    return docs


def _recompute_n_chars(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` in `df` and select the same columns as `docs`."""
    with_n_chars = df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    return with_n_chars.select(*map(named, docs.columns))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), *sys.argv[1:])
