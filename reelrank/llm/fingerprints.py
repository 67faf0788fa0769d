"""Fixed-length, locality-sensitive text fingerprints: similar texts get similar digests.

Based on Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but with a multiplicative
hash, so the digests are not compatible with TLSH. A five-byte window slides over the text, and six
triplets from each window are hashed into 128 buckets. The digest encodes the quartile of each
bucket's count. Its 70 hexadecimal digits are laid out as:

    checksum (2) | length on a log scale (2) | q1 / q3 (1) | q2 / q3 (1) | 2 bits per bucket (64)
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
WINDOW_BYTES = 5
WINDOWS_PER_STEP = 8192
# Little-endian masks selecting the window's last byte plus each pair of the four preceding bytes.
TRIPLETS = (
    0xFFFFFF0000,
    0xFFFF00FF00,
    0xFFFF0000FF,
    0xFF00FFFF00,
    0xFF00FF00FF,
    0xFF0000FFFF,
)
HASH_MULTIPLIER = 0x9E3779B97F4A7C15
LENGTH_STEP = 1.5
HEADER_DIGITS = 6
FAR_STEP_COST = 12
# Texts at or above this distance are considered unrelated.
MAX_DIFFERENCE = 300


def fingerprint(text: Column | str) -> Column:
    """Return the digest of each full text as a row-wise column expression, with no shuffle.

    Equal texts have equal digests. Null is treated as empty text, whose digest is all zeros. A
    window ends at every byte, so even a one-byte text has a digest, though digests are unreliable
    below about 50 bytes. Long texts are processed in chunks to bound memory use.
    """

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary())
        return pa.array(
            [_compute_digest(content.as_py() or b"") for content in contents],
            pa.string(),
        )

    return digests(text)


def difference(left: Column | str, right: Column | str) -> Column:
    """Return the distance between two digests, from 0 to `MAX_DIFFERENCE`, or null if either is null.

    Each bucket adds the difference between its two quartile codes, or 6 for lowest versus highest.
    The length and quartile ratios each add 1 for a one-step difference and much more for larger ones.
    """

    def parse_fields(start: int, num_digits: int) -> list[Column]:
        hex_fields = (
            F.substring(digest, start + 1, num_digits) for digest in (left, right)
        )
        return [F.conv(field, 16, 10).cast("long") for field in hex_fields]

    def compute_field_diff(start: int, num_digits: int) -> Column:
        left_value, right_value = parse_fields(start, num_digits)
        return F.abs(left_value - right_value)

    score = F.least(compute_field_diff(0, 2), F.lit(1))
    for diff in (
        compute_field_diff(2, 2),
        compute_field_diff(4, 1),
        compute_field_diff(5, 1),
    ):
        score += F.greatest(diff, (diff - 1) * FAR_STEP_COST)
    for start in range(HEADER_DIGITS, HEADER_DIGITS + BUCKETS // 2, 14):
        score += _bucket_distance(*parse_fields(start, 14))
    both_not_null = F.isnotnull(left) & F.isnotnull(right)
    return F.least(score, F.when(both_not_null, MAX_DIFFERENCE))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert `difference` to a similarity score between 0 and 1, where 1 means equal digests."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _bucket_distance(codes: Column, other: Column) -> Column:
    """Sum the distances between the two-bit codes packed in two integers, using bitwise operations."""
    low_bit_mask = F.lit(0x5555555555555555)
    diff_bits = codes.bitwiseXOR(other)
    low_diff = diff_bits.bitwiseAND(low_bit_mask)
    high_diff = F.shiftright(diff_bits, 1).bitwiseAND(low_bit_mask)
    both_diff = low_diff.bitwiseAND(high_diff)
    # When both bits differ, codes 0 and 3 cost 6, while codes 1 and 2 are adjacent and cost 1.
    adjacent = both_diff.bitwiseAND(codes.bitwiseXOR(F.shiftright(codes, 1)))
    weighted_bits = zip((1, 2, 3, -5), (low_diff, high_diff, both_diff, adjacent))
    return sum(weight * F.bit_count(bits) for weight, bits in weighted_bits)


def bucket_counts(content: bytes) -> np.ndarray:
    """Count the byte triplets that hash to each bucket, left-padding `content` with zero bytes."""
    padded = bytes(WINDOW_BYTES - 1) + content + bytes(8 - WINDOW_BYTES)
    windows = np.ndarray(len(content), "<u8", padded, strides=1)
    masks = np.array(TRIPLETS, np.uint64)[:, None]
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(content), WINDOWS_PER_STEP):
        hashes = windows[start : start + WINDOWS_PER_STEP].copy() & masks
        hashes *= np.uint64(HASH_MULTIPLIER)
        hashes >>= np.uint64(64 - BUCKET_BITS)
        counts += np.bincount(hashes.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _compute_digest(content: bytes) -> str:
    counts = bucket_counts(content)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    packed_codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1, q2, q3 = quartiles.tolist()
    ratios = 16 * (15 * q1 // max(q3, 1)) + 15 * q2 // max(q3, 1)
    log_length = int(math.log(len(content) + 1, LENGTH_STEP))
    return bytes(
        [zlib.crc32(content) & 0xFF, log_length, ratios, *packed_codes.tolist()]
    ).hex()
