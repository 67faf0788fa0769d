"""Test quality counts against a pure-Python reference, and each rule on text that violates it."""

import random
from collections import Counter

import pytest

from reelrank.llm.quality import Threshold, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    sort_rows,
    random_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_including_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r\n", "#🎬", "\u00a0", "<é>\t"]
    rows = [(n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)]
    rows += [
        *EDGE_CASE_TEXTS,
        (400, "a " * 5),
        (401, "a " * 6),
        (402, "same line\n" * 50_000),
    ]
    result = apply_quality_rules(with_conflicting_columns(create_text_df(spark, rows)))
    expected = [
        (doc_id, "mine", *reference_counts(text or "")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, "doc_id", "word", *COUNT_COLUMNS) == sort_rows(
        expected
    )
    assert apply_quality_rules(create_text_df(spark, [])).collect() == []


def test_each_rule_flags_violating_text(spark):
    lines = [f"The {random_text(n, 6)}." for n in range(12)]
    valid_text = "\n".join(lines)
    violations = {
        None: "words",
        "The text is short.": "words",
        f"{valid_text} {valid_text}": "repeated_word_share",
        valid_text.replace("w", "w" * 20): "mean_word_length",
        valid_text.replace(".", "###"): "symbols_per_word",
        valid_text.replace("The", "Item"): "stop_word_share",
        valid_text.replace("w", ""): "lettered_word_share",
        valid_text.replace("w", "WW"): "capital_word_share",
        "\n".join(
            ["a", "b", "a", "a", "b", "b", " ".join(lines)]
        ): "duplicate_line_share",
        valid_text.replace("The", "• The"): "bullet_line_share",
        valid_text.replace(".", "...\r"): "ellipsis_line_share",
    }
    result = apply_quality_rules(
        create_text_df(spark, enumerate([valid_text, *violations]))
    )
    expected = [([], True), *(([metric], False) for metric in violations.values())]
    assert [
        row[1:] for row in collect_sorted_rows(result, "doc_id", "failed", "kept")
    ] == expected


def test_thresholds_are_inclusive_and_rules_are_configurable(spark):
    repeated_text = "a b c d e " * 2
    documents = create_text_df(
        spark,
        [
            (1, repeated_text + random_text(1, 40)),
            (2, repeated_text + random_text(1, 39)),
            (3, None),
        ],
    )
    result = apply_quality_rules(
        documents, [Threshold("repeated_word_share", high=0.2)]
    )
    assert collect_sorted_rows(result.filter("kept"), "doc_id") == [(1,), (3,)]
    assert apply_quality_rules(documents, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="Unknown measures"):
        apply_quality_rules(documents, [Threshold("beauty", low=1)])
