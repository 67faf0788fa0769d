"""Tests for exact and approximate retrieval, the candidate store, and jobs using saved towers."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

from reelrank import runtime
from reelrank.functions.batches import to_matrix, normalize_rows
from reelrank.models.loading import load_embeddings
from reelrank.models.movie_index import MovieIndex
from reelrank.models.towers import Towers
from reelrank.operators import catalog_blocks, retrieval
from reelrank.operators.embeddings import Embeddings
from reelrank.operators.evaluation import Holdout, build_scoring_rows
from reelrank.operators.retrieval import exclude_seen, top_candidates
from reelrank.plans import updates
from reelrank.queries import candidates_sql
from reelrank.queries.candidates import approximate_topk
from reelrank.queries.ranking import rerank_from_index
from reelrank.sources.dataset import Dataset
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_df,
    ndcg_at_10,
    read_json,
    collect_sorted_rows,
    sample_dir,
    run_duckdb_query,
)


def make_embeddings(spark, user_rows, movie_rows) -> Embeddings:
    users_df = create_df(spark, "user_vectors", user_rows)
    return Embeddings(users_df, create_df(spark, "movie_vectors", movie_rows))


def first(sql: str, depth: int) -> str:
    return f"select * from ({sql}) where retrieval_rank <= {depth}"


@pytest.mark.parametrize("tiled", [False, True])
@pytest.mark.parametrize("cosine", [False, True])
def test_broadcast_and_tiled_top_k_match_brute_force(
    spark, odd_dir, monkeypatch, tiled, cosine
):
    monkeypatch.setattr(catalog_blocks, "SMALL_BLOCK", 1)
    monkeypatch.setattr(catalog_blocks, "LISTS_PER_BLOCK", 2)
    if tiled:
        monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(retrieval, "USERS_PER_TILE", 2)
        monkeypatch.setattr(retrieval, "MOVIES_PER_TILE", 20)
    candidates_df = top_candidates(load_embeddings(spark, odd_dir), 7, cosine=cosine)
    reference_sql = (
        candidates_sql.TOPK_COSINE if cosine else candidates_sql.GENERATE_CANDIDATES
    )
    assert_same_rows(candidates_df, run_duckdb_query(odd_dir, first(reference_sql, 7)))


def make_clustered_vectors(rng, count: int) -> np.ndarray:
    """Generate vectors in 24 clusters with widely varying norms, rounded for exact dot products."""
    directions = np.random.default_rng(0).normal(size=(24, 32))[
        rng.integers(24, size=count)
    ]
    scales = rng.lognormal(0, 0.5, (count, 1))
    return np.round(4 * scales * (directions + rng.normal(0, 0.2, (count, 32)))) / 16


@pytest.mark.parametrize("depth", [1, 9, 300, 5000])
@pytest.mark.parametrize("spread", ["clustered", "tied", "opposed"])
def test_block_pruning_preserves_top_k_and_tie_order(monkeypatch, depth, spread):
    rng = np.random.default_rng(depth)
    users, movies = (make_clustered_vectors(rng, count) for count in (40, 3000))
    if spread == "tied":
        users = np.sign(users[:, :7])
        movies = np.sign(movies[:, :7])
    if spread == "opposed":
        users, movies = -np.abs(users), np.abs(movies)
    users[0], movies[:3], movies[-1000:] = 0, 0, movies[3]
    movie_ids = rng.permutation(3000) + 2**62
    monkeypatch.setattr(catalog_blocks, "SMALL_BLOCK", 40)
    catalog = catalog_blocks.build_catalog_blocks(movie_ids, movies, depth)
    top_ids, top_scores, _ = catalog_blocks.find_top_matches(
        users, catalog, depth, np.positive
    )
    for ids, scores, dot_products in zip(top_ids, top_scores, users @ movies.T):
        top_indices = np.lexsort((movie_ids, -dot_products))[:depth]
        assert (ids == movie_ids[top_indices]).all() and (
            scores == dot_products[top_indices]
        ).all()


def test_zero_vector_retrieves_lowest_ids_and_seen_filter_keeps_ranks(spark):
    embeddings = make_embeddings(
        spark, [(1, [0.0] * 32)], [(n, [n / 8] * 32) for n in (40, 30, 20, 10)]
    )
    history_df = create_df(spark, "ratings", [(1, 20, 5, 1), (1, 20, 1, 2)])
    assert collect_sorted_rows(
        exclude_seen(top_candidates(embeddings, 3), history_df)
    ) == [
        (1, 10, 0.5, 1),
        (1, 30, 0.5, 3),
    ]


def test_empty_user_or_movie_table_returns_no_candidates(spark):
    vector_rows = [(1, [1.0] * 32)]
    assert top_candidates(make_embeddings(spark, vector_rows, [])).count() == 0
    assert top_candidates(make_embeddings(spark, [], vector_rows)).count() == 0


def test_dimension_mismatch_fails_retrieval_and_cross_features(spark):
    embeddings = make_embeddings(spark, [(1, [1.0] * 33)], [(2, [1.0] * 32)])
    with pytest.raises(PySparkException, match="width 32, found 33"):
        top_candidates(embeddings)
    with pytest.raises(PySparkException, match="width 32, found 33"):
        embeddings.cross_features(create_df(spark, "ratings", [(1, 2, 5, 0)])).collect()


def test_scoring_split_depth_and_seen_filter_are_configurable(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    embeddings = load_embeddings(spark, odd_dir)
    holdout = Holdout(dataset.ratings, "train")
    labelled_df = holdout.labelled(embeddings, depth=20)
    scoring_df = build_scoring_rows(
        labelled_df, holdout.features(dataset.movies, embeddings), keep_seen=True
    )
    assert scoring_df.count() == 20 * scoring_df.select("user_id").distinct().count()
    assert (
        labelled_df.where("label = 1").count()
        == labelled_df.where("label = 1 and seen").count()
        > 0
    )


def test_approximate_top_k_reaches_90_percent_recall(spark):
    data_dir = sample_dir("sf0.01")
    candidates = approximate_topk(spark, data_dir).toArrow()
    (stats,) = run_duckdb_query(
        data_dir,
        f"""select count(*) as rows, count(distinct (user_id, movie_id)) as pairs,
                   (select count(*) from user_vectors) as users,
                   count(*) filter (e.retrieval_rank <= 100) as right_rows,
                   max(abs(e.candidate_score - 1 / (1 + exp(-5 * cosine)))) as score_error
            from found left join ({candidates_sql.TOPK_COSINE}) e using (user_id, movie_id)""",
        found=candidates,
    ).to_pylist()
    assert stats["rows"] == stats["pairs"] == 100 * stats["users"]
    assert stats["right_rows"] >= 0.9 * stats["rows"]
    assert stats["score_error"] < 1e-12


def test_full_recall_index_is_exact_for_broadcast_and_tiled_search(
    spark, odd_dir, tmp_path, monkeypatch
):
    embeddings = load_embeddings(spark, odd_dir)
    MovieIndex.build(embeddings, tmp_path, recall=1.0)
    index = MovieIndex.load(spark, tmp_path)
    expected = run_duckdb_query(odd_dir, candidates_sql.TOPK_COSINE)
    assert_same_rows(
        index.search(embeddings, 200).select(expected.column_names), expected
    )

    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(retrieval, "USERS_PER_TILE", 4)
    monkeypatch.setattr(retrieval, "MOVIES_PER_TILE", 5)
    assert_same_rows(
        index.search(embeddings, 200).select(expected.column_names), expected
    )


def test_broadcast_and_tiled_search_match_when_index_prunes_cells(
    spark, tmp_path, monkeypatch
):
    embeddings = load_embeddings(spark, sample_dir("sf0.01"))
    MovieIndex.build(embeddings, tmp_path)
    index = MovieIndex.load(spark, tmp_path)
    user_vectors = normalize_rows(
        to_matrix(embeddings.users.toArrow()["user_vector"], 32)
    )
    num_scanned = index.cells.plan(user_vectors, 100, index.recall) @ index.cells.sizes
    assert (
        num_scanned.min() >= 100
        and num_scanned.mean() < embeddings.census.movies / 2
        and np.ptp(num_scanned) > 100
    )

    broadcast_result = index.search(embeddings).toArrow()
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_same_rows(index.search(embeddings), broadcast_result)
    with pytest.raises(ValueError, match="other movie vectors"):
        index.search(make_embeddings(spark, [], [(1, [1.0] * 32)]))


def test_index_retrieval_and_reranking_end_to_end(spark, small_sample_dir):
    reranked = rerank_from_index(spark, small_sample_dir).toArrow()
    (stats,) = run_duckdb_query(
        small_sample_dir,
        f"""with {candidates_sql.HOLDOUT_VIEWS}, exact as (
                from ({candidates_sql.TOPK_COSINE})
                semi join positives using (user_id) anti join seen using (user_id, movie_id))
            select count(r.label) / count(*) as recall,
                   max(abs(r.candidate_score - exact.candidate_score)) as score_error,
                   (select count(*) from found join seen using (user_id, movie_id)) as seen_rows,
                   (select count(*) from found r left join movies m using (movie_id)
                    left join users u using (user_id)
                    where (r.title, r.zip_code) is distinct from (m.title, u.zip_code)) as misnamed
            from exact left join found r using (user_id, movie_id)""",
        found=reranked,
    ).to_pylist()
    assert stats.pop("recall") >= 0.9 and max(stats.values()) < 1e-12
    rankings = reranked.to_pandas()
    assert rankings.ndcg_at_10[0] == pytest.approx(
        ndcg_at_10(rankings, "final_rank", small_sample_dir)
    )


def test_catalog_is_replicated_once_per_user_block(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "USERS_PER_TILE", 100)
    monkeypatch.setattr(retrieval, "MOVIES_PER_TILE", 100)
    users_df = spark.range(300).toDF("user_id")
    movies_df = spark.range(500).toDF("movie_id")
    users_df, movies_df, num_tiles = retrieval.assign_tiles(users_df, movies_df, 500)
    assert (users_df.count(), movies_df.count(), num_tiles) == (5 * 300, 3 * 500, 15)


def test_model_retains_genres_missing_from_catalog(spark, tmp_path):
    tables = odd_tables.build()
    non_genre_layers = [row for row in tables["tower_layers"] if row[0] != "genre"]
    tables["tower_layers"] = [
        *non_genre_layers,
        ("genre", ["Anime"], [[1.0] * 12, [0.0] * 12]),
    ]
    tables["tower_layers"] += [
        ("genre", [f"niche {n}"], [[2.0] * 12]) for n in range(5000)
    ]
    movies_df = create_df(
        spark, "movie_id bigint, genres string", [(1, "Anime|War"), (2, None)]
    )
    embedded_df = Towers.load(spark, odd_tables.write(tmp_path, tables)).embed_movies(
        movies_df
    )
    assert collect_sorted_rows(embedded_df, "movie_id", "pooled_genres") == [
        (1, [0.5] * 12),
        (2, [0.0] * 12),
    ]


def test_user_embedding_upsert_is_idempotent(spark, odd_dir, tmp_path):
    updates.start_user_embeddings(spark, odd_dir, odd_dir, tmp_path)
    first_run_df = updates.upsert_user_embeddings(spark, odd_dir, odd_dir, tmp_path)
    assert collect_sorted_rows(
        first_run_df.where("change_kind <> 'unchanged'"), "user_id", "change_kind"
    ) == [
        (3, "updated"),
        (200, "inserted"),
        (201, "inserted"),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    second_run_df = updates.upsert_user_embeddings(spark, odd_dir, odd_dir, tmp_path)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(second_run_df, "change_kind") == [("unchanged",)] * 12


def test_rating_merge_is_idempotent_and_does_not_require_rating_log(
    spark, odd_dir, tmp_path
):
    delivery_dir = odd_tables.write(
        tmp_path / "in", {"feed_lines": odd_tables.build()["feed_lines"]}
    )
    updates.start_movie_state(spark, odd_dir, tmp_path / "state")
    first_result = updates.merge_rating_delivery(
        spark, delivery_dir, tmp_path / "state"
    ).toArrow()
    assert_same_rows(
        updates.merge_rating_delivery(spark, delivery_dir, tmp_path / "state"),
        first_result,
    )
    next_merge_df = updates.merge_rating_delivery(
        spark, delivery_dir, tmp_path / "state", "another day"
    )
    assert sum(first_result["delivered_rows"].to_pylist()) == 5
    assert next_merge_df.selectExpr("sum(delivered_rows)").first()[0] == 10
