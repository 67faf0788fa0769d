"""Spelling groups and the FM-index, checked against brute force. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelrank.llm import spelling
from reelrank.llm.fm_index import WordIndex, build_suffix_array
from reelrank.llm.spelling import group_spellings, extract_words, build_search_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def find_edit_neighbours(word: str, vocabulary, letters) -> set[str]:
    edits = product(range(len(word) + 1), ["", *letters], (0, 1))
    candidates = {
        word[:pos] + inserted + word[pos + deleted :]
        for pos, inserted, deleted in edits
    }
    return {
        candidate
        for candidate in candidates
        if candidate in vocabulary and candidate != word
    }


def reference_spelling_groups(occurrences, min_length: int = 5) -> list[tuple]:
    """Compute the expected `group_spellings` rows by enumerating every single edit of each word."""
    counts = {
        w: n for w, n in Counter(occurrences).items() if n >= 3 and len(w) >= min_length
    }
    letters = set("".join(counts))
    canonical_forms = {}
    rows = []
    for word in sorted(counts, key=counts.get, reverse=True):
        neighbours = find_edit_neighbours(word, counts, letters)
        best = min(
            neighbours,
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parent = best if neighbours and counts[best] >= 2 * counts[word] else None
        canonical_forms[word] = canonical_forms[parent] if parent else word
        rows.append(
            (
                word,
                parent,
                canonical_forms[word],
                counts[word],
                len(neighbours),
                counts.get(parent),
            )
        )
    return sort_rows(rows)


def random_words(seed: int, letters: str, count: int, max_length: int) -> list[str]:
    rng = random.Random(seed)
    lengths = (rng.randrange(max_length + 1) for _ in range(count))
    return sorted({"".join(rng.choices(letters, k=length)) for length in lengths})


@pytest.mark.parametrize(
    "ring", [[0], [0, 1], [0, 2, 1, 2, 1, 0, 2, 1], [0, *[1] * 99, 0, 1, 1]]
)
def test_suffix_array_sorts_rotations(ring):
    expected = sorted(range(len(ring)), key=lambda start: ring[start:] + ring[:start])
    assert build_suffix_array(np.array(ring)).tolist() == expected


@pytest.mark.parametrize(
    ("letters", "longest"), [("a", 90), ("ab", 9), ("\x00$aéÉ漢🎬", 4)]
)
@pytest.mark.parametrize("padding", ["", "xy" * 60])
def test_search_schemes_together_find_each_neighbour_once(letters, longest, padding):
    words, queries = (
        [
            word[:2] + padding + word[2:]
            for word in random_words(seed, alphabet, 400, longest)
        ]
        for seed, alphabet in enumerate([letters, letters * 9 + "z"])
    )
    index = WordIndex(words)
    matches = [
        (q, words[w])
        for scheme in (False, True)
        for q, w in index.search(queries, scheme)
    ]
    expected = (
        find_edit_neighbours(query, set(words), letters + "xy") for query in queries
    )
    assert sorted(matches) == sorted(
        (q, word) for q, neighbours in enumerate(expected) for word in neighbours
    )
    assert matches


@pytest.mark.parametrize("shard_letters", [spelling.SHARD_LETTERS, 700])
def test_groups_match_brute_force_reference(spark, salted, monkeypatch, shard_letters):
    rng = random.Random(3)
    shared_prefix_words = (
        "abab" + "".join(suffix) for suffix in product("abéd", repeat=4)
    )
    words = [*random_words(2, "abé", 700, 7), *shared_prefix_words]
    counts = {word: rng.choice([2, 3, 3, 6, 7, 40]) for word in words}
    chain_counts = {"q" * (1 + step): 3 << step for step in range(9)}
    occurrences = list(Counter(counts | chain_counts).elements())
    monkeypatch.setattr(spelling, "SHARD_LETTERS", shard_letters)
    monkeypatch.setattr(spelling, "QUERIES_PER_STEP", 50)
    words_df = with_conflicting_columns(
        create_df(spark, "word string", zip([*occurrences, None, None, None]))
    )
    assert collect_sorted_rows(
        group_spellings(words_df, min_length=1)
    ) == reference_spelling_groups(occurrences, 1)


def test_hot_prefix_is_split_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", 2000)
    words_df = spark.range(1000, 2000).selectExpr(
        "concat('common', id) as word", "id as n"
    )
    assert max(
        collect_sorted_rows(
            build_search_tiles(words_df, 33).groupBy("tile").count(), "count * 11"
        )
    ) < (6000,)


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "x" * 50_000 + "y" * 50_000
    variant = "x" * 50_000 + "y" * 49_999
    texts = [*EDGE_CASE_TEXTS, *[(1, "ÉTÉS-Étés_hello9HELLO halloĀ")] * 3]
    texts.append((2, " ".join([long_word] * 6 + [variant] * 3)))
    words_df = extract_words(with_conflicting_columns(create_text_df(spark, texts)))
    assert collect_sorted_rows(group_spellings(words_df, min_length=4)) == [
        ("hallo", "hello", "hello", 3, 1, 6),
        ("hello", None, "hello", 6, 1, None),
        (variant, long_word, long_word, 3, 1, 6),
        (long_word, None, long_word, 6, 1, None),
        ("ÉtÉs", None, "ÉtÉs", 3, 1, None),
        ("Étés", None, "Étés", 3, 1, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(extract_words(create_text_df(spark, []))).count() == 0
