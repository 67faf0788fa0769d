"""Check that every deterministic query matches the reference SQL in its sibling `_sql` module."""

from importlib import import_module

import pytest

from reelrank.queries.runner import named_queries
from tests.support import assert_same_rows, run_duckdb_query

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Together, these queries read every sample table and need top-k lists longer than the
# edge-case catalog.
SAMPLE_TABLE_QUERIES = (
    "ingest_movies",
    "validate_example_files",
    "promote_rankers",
    "encode_examples",
    "topk_cosine",
    "reuse_candidate_cache",
    "candidate_funnel",
    "recommend_all_users",
)

EMPTY_LOG_QUERIES = (
    "chronological_split",
    "prepare_retrieval_data",
    "encode_examples",
    "user_activity_profile",
    "rating_integrity_report",
    "column_quality",
    "user_snapshot",
    "classification_metrics",
    "compare_to_baseline",
    "evaluate_ranker",
    "recommend_all_users",
    "stream_user_snapshot",
    "stream_genre_preferences",
)

CASES = [
    pytest.param(name, dataset_fixture, marks=pytest.mark.query(name, dataset_fixture))
    for dataset_fixture, query_names in (
        ("odd_dir", SQL_STATEMENTS),
        ("small_sample_dir", SAMPLE_TABLE_QUERIES),
        ("empty_log_dir", EMPTY_LOG_QUERIES),
    )
    for name in query_names
]


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_reference_sql(request, answer, name, tables):
    assert_same_rows(
        answer, run_duckdb_query(request.getfixturevalue(tables), SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize(
    "name", ["evaluate_retrieval", "candidate_funnel", "evaluate_end_to_end"]
)
def test_evaluation_requires_positive_labels(spark, empty_log_dir, name):
    with pytest.raises(ValueError, match="no likes"):
        QUERIES[name](spark, empty_log_dir)
