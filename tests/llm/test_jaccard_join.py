"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from reelrank.llm import chosen_path, jaccard_join
from reelrank.llm.chosen_path import JoinSettings
from reelrank.llm.components import connected_components
from reelrank.llm.frames import one_per_key
from reelrank.llm.jaccard_join import JaccardJoin
from reelrank.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    sort_rows,
    random_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def replace_words(text: str, *positions: int, mark: str = "") -> str:
    words = text.split()
    return " ".join(
        f"new{n}{mark}" if n in positions else word for n, word in enumerate(words)
    )


def corpus() -> list[tuple]:
    rng = random.Random(0)
    base = random_text("base", 150)
    passage = random_text("passage", 60)
    texts = [base] * 40 + [base.upper().replace(" ", " \n")]
    texts += [
        replace_words(base, *rng.sample(range(150), 1 + n % 5), mark=str(n))
        for n in range(120)
    ]
    texts += [f"{passage} {random_text(n, 4 + n)}" for n in range(130)]
    texts += [
        replace_words(random_text("chain", 200), *range(0, 15 * step, 5))
        for step in range(13)
    ]
    for n in range(60):
        # A pair sharing 40 of 50 shingles is exactly at the threshold; 39 is just below it.
        full_text = random_text(f"pair {n}", 54)
        texts += [full_text, " ".join(full_text.split()[: 44 - n % 2])]
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_jaccard_join(rows) -> tuple[list[tuple], list[tuple]]:
    shingles = {}
    for doc_id, text in rows:
        words = WORD_PATTERN.findall(text.lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    pairs = combinations(shingles.items(), 2)
    scores = (
        (a, b, len(left & right) / len(left | right)) for (a, left), (b, right) in pairs
    )
    edges = [edge for edge in scores if edge[2] >= 0.8]
    classes = {doc_id: {doc_id} for doc_id in shingles}
    for a, b, _ in edges:
        merged = classes[a] | classes[b]
        classes |= dict.fromkeys(merged, merged)
    canonical_ids = {
        a: min(b for b in shingles if shingles[a] == shingles[b]) for a in shingles
    }
    return (
        [
            (a, min(classes[a]), sum(a in edge[:2] for edge in edges), canonical_ids[a])
            for a in shingles
        ],
        [
            (a, b, score)
            for a, b, score in edges
            if canonical_ids[a] == a and canonical_ids[b] == b
        ],
    )


@pytest.mark.parametrize("bucket_size", [512, 24])
def test_classes_counts_and_pairs_match_reference(
    spark, monkeypatch, salted, bucket_size
):
    monkeypatch.setattr(chosen_path, "EXPECTED_DEPTH", 1)
    monkeypatch.setattr(chosen_path, "TASK_SETS", 4 * bucket_size)
    join = JaccardJoin(
        create_text_df(spark, corpus()), JoinSettings(bucket_size=bucket_size)
    )
    classes, pairs = reference_jaccard_join(corpus())
    assert sum(score == 0.8 for *_, score in pairs) >= 30
    assert collect_sorted_rows(join.pairs()) == pairs
    assert collect_sorted_rows(join.classes()) == classes
    assert collect_sorted_rows(join.deduplicated(), "doc_id") == sorted(
        {row[1:2] for row in classes}
    )


def test_query_matches_reference_on_sample_data(spark, small_sample_dir):
    documents = (
        pq.read_table(f"{small_sample_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    classes, _ = reference_jaccard_join(zip(documents["doc_id"], documents["text"]))
    assert (
        collect_sorted_rows(near_duplicate_classes(spark, small_sample_dir)) == classes
    )


def test_deduplicating_large_cluster_shuffles_each_text_about_once(spark, monkeypatch):
    def spy_compare(join, candidates, *args):
        shuffle_counts.append(candidates.selectExpr("explode(partners)").count())
        return original_compare(join, candidates, *args)

    base = random_text("base", 150)
    shuffle_counts = []
    original_compare = JaccardJoin._compare
    monkeypatch.setattr(JaccardJoin, "_compare", spy_compare)
    rows = [(n, replace_words(base, n % 150, mark=str(n))) for n in range(2000)]
    assert (
        collect_sorted_rows(JaccardJoin(create_text_df(spark, rows)).deduplicated())
        == rows[:1]
    )
    assert sum(shuffle_counts) < 1.1 * len(rows)


def test_dense_bucket_shuffles_each_sketch_about_once_and_keeps_all_edges(
    spark, monkeypatch, salted
):
    def spy_in_tiles(members):
        tiles = original_in_tiles(members)
        assert not members.filter("core_sets > 4 * 48 and not core").isEmpty()
        assert tiles.count() < 1.3 * members.count()
        return tiles

    base = random_text("base", 200)
    original_in_tiles = chosen_path._in_tiles
    monkeypatch.setattr(chosen_path, "_in_tiles", spy_in_tiles)
    monkeypatch.setattr(chosen_path, "TASK_SETS", 48)
    near_duplicates = [replace_words(base, n % 200, mark=str(n)) for n in range(260)]
    edit_chain = [replace_words(base, *range(0, 15 * step, 5)) for step in range(1, 13)]
    rows = list(enumerate(near_duplicates + edit_chain))
    join = JaccardJoin(create_text_df(spark, rows), JoinSettings(bucket_size=48))
    assert collect_sorted_rows(join.classes()) == reference_jaccard_join(rows)[0]


def test_few_unique_texts_are_shuffled(spark, monkeypatch):
    def spy_one_per_key(texts, key):
        shuffle_counts.append(texts.count())
        return one_per_key(texts, key)

    shuffle_counts = []
    monkeypatch.setattr(jaccard_join, "one_per_key", spy_one_per_key)
    unique = [(n, random_text(n, 60)) for n in range(1000)]
    duplicates = [
        (1000 + n, replace_words(text, 0)) for n, text in unique[:20]
    ] + unique[20:30]
    assert (
        collect_sorted_rows(
            JaccardJoin(create_text_df(spark, unique + duplicates)).deduplicated()
        )
        == unique
    )
    assert len(duplicates) <= max(shuffle_counts) < 0.15 * len(unique)


def test_handles_edge_cases_and_conflicting_columns(spark):
    longest = dict(EDGE_CASE_TEXTS)[-6]
    same_prefix = " ".join(longest.split()[:40_000]) + " " + random_text("end", 20_000)
    rows = [*EDGE_CASE_TEXTS, (1, replace_words(longest, 9)), (2, same_prefix)]
    documents = with_conflicting_columns(create_text_df(spark, rows))
    join = JaccardJoin(documents)
    blank = [(doc_id, -3, 3) for doc_id in (None, -1, -2, -3)]
    unmatched = [(doc_id, doc_id, 0) for doc_id in (None, -4, -5, -7, 2)]
    matched = [(-7, -7, 1), (-7, -7, 1), (-6, -6, 1), (1, -6, 1)]
    assert collect_sorted_rows(join.classes().drop("copy_of")) == sort_rows(
        blank + unmatched + matched
    )
    deduped = join.deduplicated()
    assert deduped.columns == documents.columns
    assert collect_sorted_rows(deduped, "doc_id") == [
        (None,),
        (-7,),
        (-7,),
        (-6,),
        (-5,),
        (-4,),
        (-3,),
        (2,),
    ]


def test_handles_empty_input(spark):
    join = JaccardJoin(create_text_df(spark, []))
    assert join.classes().collect() == join.deduplicated().collect() == []


def test_run_count_increases_with_recall_and_split_depth():
    assert (
        JoinSettings(recall=0.9).runs(3)
        < JoinSettings().runs(3)
        < JoinSettings().runs(12)
    )
    assert JoinSettings(threshold=1).runs(5) == 1
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1)


def test_connected_components_on_long_paths_and_star_graph(spark, salted):
    shuffled = random.Random(0).sample(range(200), 200)
    edges = [*zip(shuffled, shuffled[1:]), *((n, n + 1) for n in range(1000, 1200))]
    edges += [(2999, n) for n in range(2000, 2200)] + [(7, 7), (5000, 5000)]
    roots = connected_components(
        create_df(spark, "node bigint, other bigint", edges * 2)
    )
    nodes = {node for edge in edges for node in edge if node % 1000}
    assert collect_sorted_rows(roots) == [
        (node, node - node % 1000) for node in sorted(nodes)
    ]
