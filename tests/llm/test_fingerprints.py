"""Test quartile digests against a pure-Python reference and check their sensitivity to edits."""

import random
from itertools import combinations

from reelrank.llm import fingerprints
from reelrank.llm.fingerprints import difference, fingerprint, fingerprint_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def reference_counts(content: bytes) -> list[int]:
    padded, counts = bytes(4) + content, [0] * 128
    for start in range(len(content)):
        for offsets in combinations(range(4), 2):
            triplet = sum(
                padded[start + offset] << 8 * offset for offset in (*offsets, 4)
            )
            counts[triplet * fingerprints.HASH_MULTIPLIER % 2**64 >> 57] += 1
    return counts


def decode_digest(digest: str) -> list[int]:
    return [code for digit in digest[6:] for code in divmod(int(digit, 16), 4)]


def reference_distance(digest: str, other: str) -> int:
    distance = int(digest[:2] != other[:2])
    for field in (slice(2, 4), slice(4, 5), slice(5, 6)):
        diff = abs(int(digest[field], 16) - int(other[field], 16))
        distance += diff if diff <= 1 else 12 * (diff - 1)
    diffs = (abs(a - b) for a, b in zip(decode_digest(digest), decode_digest(other)))
    return min(distance + sum(6 if diff == 3 else diff for diff in diffs), 300)


def test_digest_encodes_bucket_quartiles_including_edge_cases(spark):
    documents = with_conflicting_columns(
        create_text_df(spark, [*EDGE_CASE_TEXTS, (1, random_text(1, 300))])
    )
    for text, digest in documents.select("text", fingerprint("text")).collect():
        counts = reference_counts((text or "").encode())
        quartiles = sorted(counts)[31:96:32]
        assert decode_digest(digest) == [
            sum(count > cutoff for cutoff in quartiles) for count in counts
        ]
        assert len(digest) == 70 and (digest == "0" * 70) == (not text)
    assert create_text_df(spark, []).select(fingerprint("text")).collect() == []


def test_difference_matches_reference_and_is_bounded(spark):
    rng = random.Random(0)
    pairs = [("0" * 70, "f" * 70)]
    for num_edits in range(70):
        digest = rng.randbytes(35).hex()
        other = list(digest)
        for position in rng.sample(range(70), num_edits):
            other[position] = rng.choice("0123456789abcdef")
        pairs.append((digest, "".join(other)))
    df = create_df(spark, "a string, b string", [*pairs, (None, "0" * 70)])
    distances = df.select("*", difference("a", "b"), difference("b", "a"))
    for digest, other, distance, reverse_distance in distances.collect():
        assert (
            distance
            == reverse_distance
            == (digest and reference_distance(digest, other))
        )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = random_text("a", 400)
    replacement = random_text("b", 400)
    rows = [
        (n, text, text[: len(text) - n] + replacement[:n])
        for n in (0, 20, 300, 1300, len(text))
    ]
    df = create_df(spark, "changed int, a string, b string", rows)
    similarity = fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    scores = [
        score for _, score in collect_sorted_rows(df.select("changed", similarity))
    ]
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and scores == sorted(set(scores), reverse=True)
    )
