"""Test the corpus queries and pipeline on sample tables, edge cases and empty input."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm import queries, queries_sql
from reelrank.sources.tables import read_table, write_table
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD_PATTERN, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    sample_dir,
    run_duckdb_query,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pandas()


def test_boilerplate_lines_query_matches_sql(spark, data_dir):
    expected = run_duckdb_query(data_dir, queries_sql.BOILERPLATE_LINES)
    assert_same_rows(queries.boilerplate_lines(spark, data_dir), expected)


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, data_dir, documents
):
    result = queries.document_languages(spark, data_dir).toPandas().merge(documents)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98


def test_quality_verdicts_match_labels(spark, data_dir):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    result = queries.quality_verdicts(spark, data_dir).toPandas()
    base_failed = (result.n_words < 10) | (
        100 * result.n_repeat_words > 20 * result.n_words
    )
    assert result.base_failed.equals(base_failed) and not result.kept[base_failed].any()
    keep_rates = result[~base_failed].merge(labels).groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_shards_are_balanced_with_correct_sizes_and_checksums(
    spark, data_dir, documents
):
    sharded = queries.document_shards(spark, data_dir).toPandas().merge(documents)
    assert sharded["size"].tolist() == [len(text.encode()) + 1 for text in sharded.text]
    assert sharded.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in sharded.text
    ]
    assert sharded.shard.value_counts().to_dict() == dict.fromkeys(
        range(8), len(documents) // 8
    )


def test_piece_checksums_match_tokenizer_ids(spark, data_dir, documents):
    encoded = Tokenizer.from_file(queries.tokenizer_file()).encode_batch(
        documents.text.tolist(), add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*enc.ids, 1], "<u4")
        for doc_id, enc in zip(documents.doc_id, encoded)
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.secret_findings, queries.quality_verdicts]
)
def test_query_plan_has_no_python_udfs(spark, small_sample_dir, capsys, query):
    query(spark, small_sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    assert query is not queries.quality_verdicts or "Exchange" not in plan


def test_pipeline_applies_every_stage(spark, documents, tmp_path):
    rows = list(documents[:150].itertuples(index=False, name=None))
    longest = max(rows, key=lambda row: len(set(row[1].split())))
    rows += [(1001, *longest[1:]), (1002, longest[1] + " more", None, None, None)]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*EDGE_CASE_TEXTS, (1003, "12 34")]
    ]
    source = write_table(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)),
        tmp_path,
        "documents",
    )
    pieces = corpus_pipeline.run(spark, tmp_path, tmp_path / "out").toPandas()
    stages = [
        read_table(spark, tmp_path / "out", name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage.dtypes == source.dtypes for stage in stages)
    labelled, cleaned, deduped, mixed = (
        stage.toArrow().to_pandas() for stage in stages
    )

    assert {-1, -2, -3, 1003}.isdisjoint(
        labelled.doc_id
    ) and labelled.lang.notna().all()
    assert labelled.doc_id.between(0, 149).sum() >= 149
    before, after = (
        stage.text.str.split("\n").map(set).explode().value_counts().max()
        for stage in (labelled, cleaned)
    )
    assert before >= 10 > after
    duplicate_ids = {longest[0], 1001, 1002}
    assert duplicate_ids <= set(cleaned.doc_id) and duplicate_ids & set(
        deduped.doc_id
    ) == {longest[0]}
    before, after = (
        sum(len(t.encode().split()) for t in stage.text) for stage in (deduped, mixed)
    )
    assert after == pytest.approx(1.5 * before, abs=20)
    assert mixed.n_chars.equals(mixed.text.str.len())
    assert (pieces.start == 0).sum() == len(mixed)
    assert pieces.groupby("sequence_id").length.sum().max() == 2048


def test_sequences_rarely_contain_duplicate_pieces(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir, "documents")
    mixed = write_table(corpus_pipeline.mix(spark, docs, data_dir), tmp_path, "mixed")
    pieces = corpus_pipeline.pack(spark, mixed, data_dir).drop("ids").toPandas()
    assert pieces.duplicated(["doc_id", "start", "length"]).mean() > 0.25
    duplicates = pieces[pieces.duplicated(["sequence_id", "doc_id", "start", "length"])]
    assert duplicates.sequence_id.nunique() < 0.01 * pieces.sequence_id.nunique()


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_table(create_df(spark, DOCUMENT_SCHEMA, []), tmp_path, "documents")
    assert collect_sorted_rows(corpus_pipeline.run(spark, tmp_path)) == []


def edge_case_documents(spark, output_dir):
    """Write and return the edge-case documents. Only the longest has a language and a source."""
    rows = [
        (n, text, *(("en", "web") if n == -6 else (None, None)), None)
        for n, text in EDGE_CASE_TEXTS
    ]
    return write_table(
        with_conflicting_columns(create_df(spark, DOCUMENT_SCHEMA, rows)),
        output_dir,
        "documents",
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.identify_languages, [None, -7, -7, -7, -6, -5, -4]),
        (corpus_pipeline.remove_boilerplate, [None, -7, -7, -7, -6, -5, -4]),
        (corpus_pipeline.remove_near_duplicates, [None, -7, -7, -6, -5, -4, -3]),
    ],
)
def test_filter_stages_handle_edge_cases(spark, tmp_path, stage, kept):
    docs = edge_case_documents(spark, tmp_path)
    result = write_table(stage(spark, docs, tmp_path), tmp_path, "result")
    assert result.dtypes == docs.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id")] == kept
    assert set(collect_sorted_rows(result, "doc_id", "text")) <= set(EDGE_CASE_TEXTS)
    assert set(collect_sorted_rows(result, "key", "row", "score", "`with.dot`")) == {
        ("mine",) * 4
    }
    assert set(collect_sorted_rows(result, "`with``tick`")) == {("mine",)}


def test_mixing_and_packing_handle_edge_cases(spark, tmp_path):
    docs = edge_case_documents(spark, tmp_path)
    mixed = corpus_pipeline.mix(spark, docs, tmp_path)
    assert mixed.dtypes == docs.dtypes
    word_counts = [
        len(WORD_PATTERN.findall(text))
        for (text,) in collect_sorted_rows(mixed, "text")
    ]
    total_words = sum(
        len(WORD_PATTERN.findall(text or "")) for _, text in EDGE_CASE_TEXTS
    )
    assert min(word_counts) > 0 and sum(word_counts) == pytest.approx(
        1.5 * total_words, abs=2
    )
    first_pieces = corpus_pipeline.pack(spark, docs, tmp_path).where("start = 0")
    token_counts = collect_sorted_rows(first_pieces, "doc_id", "doc_tokens")
    assert len(token_counts) == len(EDGE_CASE_TEXTS) and {
        (-1, 1),
        (-2, 1),
        (None, 1),
    } <= set(token_counts)


def test_unlabelled_corpus_keeps_texts_containing_letters(spark, tmp_path):
    docs = edge_case_documents(spark, tmp_path).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result = corpus_pipeline.identify_languages(spark, docs, tmp_path)
    assert collect_sorted_rows(result, "doc_id", "lang") == [
        (n, None) for n in (None, -7, -7, -7, -6, -5, -4)
    ]
