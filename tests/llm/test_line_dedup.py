"""Test line deduplication against exact counts, with both unsaturated and saturated filters."""

import random
from collections import Counter

import pytest

from reelrank.llm import line_dedup
from reelrank.llm.columns import row_key
from reelrank.llm.line_dedup import remove_repeated_lines, find_candidate_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

SHARED_LINES = [
    "Home",
    " HOME\r",
    "home\u00a0",
    "É",
    "é",
    "",
    "\t",
    "ab",
    "🎬🎬",
    "x" * 50_000,
]


def corpus() -> list[tuple]:
    rng = random.Random(0)
    lines = SHARED_LINES + [f"line {n}" for n in range(300)]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randrange(15)))) for n in range(150)]
    rows += [(200, "only here\n" * 30), (201, "Home\nab\n" * 40_000), (None, "ab")]
    return rows + EDGE_CASE_TEXTS


def reference_line_dedup(
    rows, min_documents: int, min_length: int, keep_first: bool
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_freq = Counter(
        k for _, text in rows for k in set(map(normalize, (text or "").split("\n")))
    )
    results, seen = {}, set()
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        lines, kept_lines = (row[1] or "").split("\n"), []
        for line in lines:
            is_boilerplate = (
                doc_freq[normalize(line)] >= min_documents
                and len(normalize(line)) >= min_length
            )
            if not is_boilerplate or keep_first and normalize(line) not in seen:
                kept_lines.append(line)
            seen.add(normalize(line))
        results[row] = (
            row[0],
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize(
    ("settings", "line_bytes"),
    [
        ((2, 1, True), 1),
        ((5, 1, False), 3),
        ((3, 3, False), 1e-6),
        ((4, 2, True), 1e-6),
    ],
)
def test_remove_repeated_lines_matches_reference(
    spark, salted, monkeypatch, settings, line_bytes
):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES_PER_LINE", line_bytes)
    documents = with_conflicting_columns(create_text_df(spark, corpus()))
    cleaned = remove_repeated_lines(documents, *settings, max_filter_bytes=100_000)
    assert cleaned.columns == [*documents.columns, "n_dropped"]
    actual = collect_sorted_rows(
        cleaned.filter("key = dropped"), "doc_id", "text", "n_lines", "n_dropped"
    )
    assert actual == reference_line_dedup(corpus(), *settings)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 8000])
def test_few_unique_lines_are_shuffled(spark, broadcast_bytes):
    rows = [
        (n, f"pair {n // 2}" + "".join(f"\n{n} {k}" for k in range(20)))
        for n in range(500)
    ]
    texts = create_text_df(spark, rows).select(row_key().alias("key"), "text")
    candidates = find_candidate_lines(texts, 1, broadcast_bytes)
    counts = Counter(row.numbers == [0] for row in candidates.collect())
    assert counts[True] == 500 and counts[False] < 0.03 * 10_000


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_text_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two documents"):
        remove_repeated_lines(create_text_df(spark, []), 1)
