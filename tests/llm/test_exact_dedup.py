"""Test exact deduplication against a dictionary-based reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reelrank import runtime
from reelrank.llm import queries, queries_sql
from reelrank.llm.exact_dedup import (
    mark_duplicates,
    remove_duplicates,
    flag_candidate_duplicates,
)
from reelrank.llm.frames import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    sample_dir,
    run_duckdb_query,
)

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b ",
    "A b",
    "a\xa0b",
    " ",
]
ROWS = [
    *EDGE_CASE_TEXTS,
    *enumerate(WHITESPACE_VARIANTS),
    *(
        (100 * size + n, f"one of {size}")
        for size in (1, 2, 3, 4, 5, 90)
        for n in range(size)
    ),
    *((20_000 + n, f"pair {n // 2}") for n in range(100)),
    (None, "one of 3"),
]


def reference_exact_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    marked = []
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = sha256(text.encode()).hexdigest()
        marked += (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return sort_rows(marked)


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 800, 1], ids=["whole", "in parts", "joined"]
)
def test_duplicate_groups_match_reference(spark, salted, monkeypatch, filter_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 2 * filter_bytes)
    marked = mark_duplicates(create_text_df(spark, ROWS), ["doc_id"], filter_bytes)
    assert collect_sorted_rows(marked) == reference_exact_dedup(ROWS)


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    content_expr = "if(id < 1500, int(sqrt(id + 4)), id)"
    df = spark.range(30_000).selectExpr(
        "id as serial", f"unhex(md5(string({content_expr}))) digest"
    )
    candidates = flag_candidate_duplicates(store(df), 1 << 20).where("suspect")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(serial < 1500)", "count(*) - 1500"
    ).first()
    assert true_positives == 1500 and false_positives < 28_500 / 25


def test_remove_duplicates_preserves_columns_without_python_udfs(spark, salted, capsys):
    tags = F.create_map(F.lit("made"), F.lit("up"))
    documents = with_conflicting_columns(create_text_df(spark, ROWS)).withColumn(
        "tags", tags
    )
    deduped = remove_duplicates(documents)
    assert deduped.columns == documents.columns
    assert collect_sorted_rows(deduped, "doc_id") == [
        row[:1] for row in reference_exact_dedup(ROWS) if row[3]
    ]
    assert set(collect_sorted_rows(deduped, "doc_id", "text")) < set(ROWS) and set(
        deduped.first()[2:-1]
    ) == {"mine"}
    deduped.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    assert mark_duplicates(documents).where("kept").count() == deduped.count()


def test_handles_empty_input(spark):
    assert mark_duplicates(create_text_df(spark, [])).count() == 0


def test_exact_copies_query_matches_sql(spark):
    data_dir = sample_dir("sf0.01")
    expected = run_duckdb_query(data_dir, queries_sql.EXACT_COPIES)
    assert_same_rows(queries.exact_copies(spark, data_dir), expected)
