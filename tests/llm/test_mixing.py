"""Test source mixing against a water-filling reference and round-trip its output blocks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelrank.llm.mixing import mix_sources, permute_index
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
SOURCES = ["hot"] * 6 + ["Z", "a", "a", "é", "\uff5e", "🎬", None]
ROWS = [
    (n, SOURCES[n % 13], "\n ".join(f"{n}.{i}" for i in range(n * 7 % 90)))
    for n in range(260)
]


def reference_targets(sizes: dict, budget: float) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, remaining = {}, budget * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, share in shares.items() if share > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name], remaining = 2 * sizes[name], remaining - 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def mixture(spark):
    documents = create_df(spark, DOCUMENT_SCHEMA, ROWS)
    return mix_sources(documents, (5, 2, 1), 1.5, block_words=16, shard_blocks=100)


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mixture):
    usage = mixture.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    for row in usage:
        assert row.size == row.doc_id * 7 % 90 and 0 <= row.taken <= 2 * row.size
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes, 1.5)
    assert (
        len(usage) == len(ROWS)
        and {row.source: row.source_size for row in usage} == sizes
    )
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.5001)
    assert 0 < sum(targets[name] == 2 * sizes[name] for name in sizes) < len(sizes)


def test_block_and_document_word_counts_match_usage(mixture):
    blocks = mixture.blocks().collect()
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in text.split()
    )
    texts = [row.text for row in mixture.documents().collect()]
    assert (
        word_counts == Counter(" ".join(texts).split())
        and max(word_counts.values()) == 2
    )
    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(collect_sorted_rows(mixture.usage(), "doc_id", "taken"))
    )

    assert sorted(100 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    lengths = Counter(len(" ".join(block.texts).split()) for block in blocks)
    assert max(lengths) == 16 and len(blocks) - lengths[16] <= 2 * len(set(SOURCES))
    hot_fraction = sum(block.source == "hot" for block in blocks) / len(blocks)
    hot_counts = Counter(block.shard for block in blocks if block.source == "hot")
    full_shard_counts = [hot_counts[shard] for shard in range(len(blocks) // 100)]
    assert len(set(full_shard_counts)) > 1 and all(
        abs(n - 100 * hot_fraction) < 20 for n in full_shard_counts
    )


def swap_or_not(index: int, count: int) -> int:
    """Permute an index with key 0, using Spark's xxhash64 of two ints and an optional bigint."""

    def spark_xxhash64(*values: int) -> int:
        digest = 42
        for value, num_bytes in zip(values, (4, 4, 8)):
            digest = xxh64_intdigest(value.to_bytes(num_bytes, "little"), digest)
        return (digest + 2**63) % 2**64 - 2**63

    for round_num in range(1, 25):
        partner = (spark_xxhash64(0, round_num) - index) % count
        index = (
            partner if spark_xxhash64(0, round_num, max(index, partner)) < 0 else index
        )
    return index


def test_slot_sources_match_reference_permutation_and_documents_follow_slot_order(
    mixture,
):
    blocks = collect_sorted_rows(mixture.blocks(), "shard", "slot", "source", "texts")
    sorted_sources = sorted(
        (source for _, _, source, _ in blocks), key=lambda name: (name is None, name)
    )
    expected = [
        sorted_sources[swap_or_not(slot, len(sorted_sources))]
        for slot in range(len(sorted_sources))
    ]
    assert [source for _, _, source, _ in blocks] == expected
    first_words = (text.split()[0] for *_, texts in blocks for text in texts)
    assert all(
        row.text.split()[0] in first_words for row in mixture.documents().collect()
    )


def test_mixture_is_independent_of_partitioning_and_salting(spark, mixture, salted):
    documents = create_df(spark, DOCUMENT_SCHEMA, ROWS[::-1]).repartition(5)
    salted_mixture = mix_sources(
        documents, (5, 2, 1), 1.5, block_words=16, shard_blocks=100
    )
    assert salted_mixture.large_sources.parts and not mixture.large_sources.parts
    assert collect_sorted_rows(salted_mixture.usage()) == collect_sorted_rows(
        mixture.usage()
    )
    assert collect_sorted_rows(salted_mixture.documents()) == collect_sorted_rows(
        mixture.documents()
    )


def test_handles_edge_cases_named_weights_and_conflicting_columns(spark):
    rows = [(doc_id, None, text) for doc_id, text in EDGE_CASE_TEXTS] + [
        (1, "unlisted", "a b")
    ]
    documents = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*rows, (2, "wordless", " ")])
    )
    mixture = mix_sources(documents, {None: 1, "wordless": 9}, budget=5)
    sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes] + [
        (1, 2, 0),
        (2, 0, 0),
    ]
    assert collect_sorted_rows(mixture.usage(), "doc_id", "size", "taken") == sort_rows(
        expected
    )
    mixed = mixture.documents()
    assert mixed.columns == documents.columns
    non_blank_rows = [
        (*row, "mine") for row in EDGE_CASE_TEXTS if WORD_PATTERN.search(row[1] or "")
    ]
    assert collect_sorted_rows(mixed, "doc_id", "text", "epoch") == sort_rows(
        2 * non_blank_rows
    )


def test_handles_empty_input(spark):
    mixture = mix_sources(create_df(spark, DOCUMENT_SCHEMA, []), {None: 1})
    assert mixture.usage().isEmpty() and mixture.documents().isEmpty()
    with pytest.raises(ValueError, match="weights"):
        mix_sources(create_df(spark, DOCUMENT_SCHEMA, []), [])


@pytest.mark.parametrize("count", [1, 2, 97, 1000])
def test_permute_index_produces_a_permutation(spark, count):
    index_columns = (
        permute_index(F.col("id"), F.lit(count), F.lit(key)) for key in (1, 2)
    )
    first, second = zip(*spark.range(count).select(*index_columns).collect())
    assert sorted(first) == sorted(second) == list(range(count))
    assert sum(a == b for a, b in zip(first, second)) < 8
