"""Check that training queries with default settings learn the holdout's synthetic preferences."""

import math

import pytest

from reelrank.queries import ranking_sql
from tests.support import (
    assert_same_rows,
    mean_graded_ndcg,
    ndcg_at_10,
    pairwise_auc,
    run_duckdb_query,
)

EXAMPLE_COLUMNS = ["user_id", "movie_id", "rated_at", "label"]


def mark_training_query(name: str):
    return pytest.mark.query(name, "planted_dir")


def assert_has_rows(
    actual, columns: list[str], data_dir: str, from_clause: str
) -> None:
    expected = run_duckdb_query(
        data_dir, f"select {', '.join(columns)} from {from_clause}"
    )
    assert_same_rows(actual.select(columns), expected)


@mark_training_query("train_both_stages")
def test_two_stage_training_exceeds_ndcg_threshold(answer, planted_dir):
    rankings = answer.to_pandas()
    assert set(rankings.groupby(["stage", "user_id"]).size()) == {10}
    assert (
        ndcg_at_10(rankings[rankings.stage == "reranked"], "list_rank", planted_dir)
        > 0.4
    )


@mark_training_query("release_ranker")
def test_released_ranker_reports_correct_ndcg(answer, planted_dir):
    rankings = answer.to_pandas()
    scoring_subquery = f"({ranking_sql.BUILD_SCORING_DATASET})"
    assert_has_rows(
        answer, ["user_id", "movie_id", "label"], planted_dir, scoring_subquery
    )
    assert rankings.ndcg_at_10[0] == pytest.approx(
        ndcg_at_10(rankings, "final_rank", planted_dir)
    )
    assert rankings.ndcg_at_10[0] > 0.4 and set(rankings.verdict) == {"promoted"}


@mark_training_query("train_ranker")
def test_trained_ranker_outperforms_retrieval_on_test_split(answer, planted_dir):
    columns = ["user_id", "movie_id", "label", "candidate_score"]
    test_split_sql = f"({ranking_sql.LABEL_CANDIDATES}) where split = 'test'"
    assert_has_rows(answer, columns, planted_dir, test_split_sql)
    scored = answer.to_pandas()
    retrieval_auc, ranker_auc = (
        pairwise_auc(scored.label, scored[col])
        for col in ("candidate_score", "ranker_score")
    )
    assert ranker_auc > retrieval_auc + 0.15
    assert mean_graded_ndcg(scored, "ranker_score") > mean_graded_ndcg(
        scored, "candidate_score"
    )


@mark_training_query("ranker_training_history")
def test_early_stopping_triggers_50_rounds_after_best_round(answer):
    history = answer.sort_by("round_no").to_pandas()
    best_rounds = [history[f"val_ndcg_at_{k}"][1:].idxmax() for k in (10, 20)]
    assert history.round_no.tolist() == list(range(min(min(best_rounds) + 50, 500) + 1))
    assert history.index[history.is_best].tolist() == best_rounds[:1]
    assert history.train_ndcg_at_10[best_rounds[0]] > history.train_ndcg_at_10[0]
    assert history.val_ndcg_at_10[best_rounds[0]] > history.val_ndcg_at_10[0]


@pytest.mark.query("continue_ranker_training", "small_sample_dir")
def test_continued_training_adds_leaf_wise_trees_until_early_stopping(answer):
    trees = answer.sort_by("tree_no").to_pandas().set_index("tree_no")
    new_trees = trees[trees.is_new]
    best_round = min(new_trees[f"val_ndcg_at_{k}"].idxmax() for k in (10, 20))
    assert new_trees.index.tolist() == list(range(121, min(best_round + 50, 500) + 1))
    assert trees.index[trees.is_best].tolist() == [trees.val_ndcg_at_10.idxmax()]
    assert new_trees.train_ndcg_at_10.iloc[-1] > trees.train_ndcg_at_10[120]
    for tree in new_trees.itertuples():
        for parent, children in enumerate(zip(tree.left_child, tree.right_child)):
            for child in (child for child in children if child > 0):
                assert (
                    tree.split_gain[parent + 1 : child] >= tree.split_gain[child]
                ).all()
