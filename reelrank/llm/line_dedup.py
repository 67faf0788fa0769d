"""Line-level deduplication across documents, for boilerplate such as menus, footers and licences.

The first pass inserts each document's lines into two Bloom filters: one for bits set at least once,
and one for bits set at least twice. Only lines in the second filter can be duplicates. The second
pass shuffles the SHA-256 digests of these candidates to get exact document counts and find each
line's first occurrence. Filters too large for one broadcast are partitioned by hash range and
processed sequentially. Most documents with no lines to drop skip the final shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.columns import let, row_key, text_or_empty
from reelrank.llm.frames import (
    limit_arrow_batch_size,
    unique_column_name,
    screen,
    store,
)
from reelrank.llm.salting import HotKeys
from reelrank.runtime import BROADCAST_BYTES
from reelrank.sources.files import create_scratch_folder
from reelrank.sources.tables import write_table

# These settings give a false positive rate of about 1 in 70 unique lines.
FILTER_BYTES_PER_LINE = 2
PROBES = 2
# Number of filter segments, each merged independently.
SEGMENTS = 256
LINES_PER_STEP = 100_000

Batches = Iterable[pa.RecordBatch]


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 1,
    keep_first: bool = True,
    max_filter_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove from each `text` the lines that appear in at least `min_documents` rows.

    Lines are split on line feeds and compared after stripping ASCII whitespace and lower-casing A
    to Z. Normalised lines shorter than `min_length` code points are always kept. With `keep_first`,
    so is each line's first occurrence, in the document with the lowest `doc_id`. Adds `n_lines`,
    counted before removal, and `n_dropped`. At most `max_filter_bytes` are broadcast at a time.

    A null text counts as one empty line and becomes an empty string. Long texts and lines are not
    truncated. Duplicate rows are counted separately and get the same result. Null ids sort last.
    Existing columns with the output names are overwritten, and others are preserved. Empty input
    gives an empty result.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    candidates = find_candidate_lines(texts, min_length, max_filter_bytes)
    lines_to_drop = store(_find_lines_to_drop(candidates, min_documents, keep_first))

    key_col = unique_column_name(documents, "key")
    dropped_col = unique_column_name(documents, "dropped")

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_col
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    text = text_or_empty()
    output_cols = {
        "text": F.when(F.isnull(dropped_col), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        "n_lines": _line_count(text),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
    }
    keyed = documents.withColumn(key_col, row_key())
    lines_to_drop = lines_to_drop.toDF(key_col, dropped_col)
    num_keys = lines_to_drop.count()
    joined = screen(keyed, lines_to_drop, key_col, num_keys).join(
        lines_to_drop, key_col, "left"
    )
    unaffected = screen(keyed, lines_to_drop, key_col, num_keys, "left_anti")
    return (
        joined.unionByName(unaffected, True)
        .withColumns(output_cols)
        .drop(key_col, dropped_col)
    )


def find_candidate_lines(
    texts: DataFrame, min_length: int, max_bytes: int
) -> DataFrame:
    """Return the `digest` and line `numbers` of each candidate duplicate line, per document `key`.

    The texts are hashed once and the digests are written partitioned by hash range, so each range
    reads only its own partition.
    """
    (num_lines,) = texts.select(F.sum(_line_count(F.col("text")))).first()
    filter_bytes = (num_lines or 1) * FILTER_BYTES_PER_LINE
    ranges = math.ceil(filter_bytes / max_bytes)
    placeholder_cols = (
        "binary(null) digest",
        "cast(null as array<int>) numbers",
        "int(null) hash_range",
    )
    schema = texts.selectExpr("key", *placeholder_cols).schema
    hashed = texts.mapInArrow(partial(_hash_lines, min_length, ranges), schema)
    stored = write_table(
        hashed, create_scratch_folder(texts.sparkSession), "lines", by="hash_range"
    )
    partitions = (
        stored.filter(F.col("hash_range") == i).drop("hash_range")
        for i in range(ranges)
    )
    return reduce(
        DataFrame.union,
        (_filter_candidates(df, filter_bytes // ranges) for df in partitions),
    )


def _filter_candidates(lines: DataFrame, filter_bytes: int) -> DataFrame:
    broadcast_filter = lines.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(lines, filter_bytes)
    )

    @F.arrow_udf("boolean")
    def might_contain(digests: pa.Array) -> pa.Array:
        positions = _bloom_bit_positions(
            digests, 8 * len(bitmap := broadcast_filter.value)
        )
        return pa.array((bitmap[positions >> 3] >> (positions & 7) & 1).all(axis=1))

    candidates = store(lines.filter(might_contain("digest")))
    broadcast_filter.destroy()
    return candidates


def _build_duplicate_filter(lines: DataFrame, size: int) -> np.ndarray:
    """Build a bit-packed Bloom filter containing every duplicate `digest` in `lines`."""
    segment_bytes = max(int(size) // SEGMENTS, 1)
    segments = (
        lines.select("digest")
        .mapInArrow(
            partial(_build_partial_filters, 8 * segment_bytes),
            "segment int, once binary, twice binary",
        )
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(
            partial(_merge_filters, 8 * segment_bytes), "segment int, twice binary"
        )
    )
    bitmap = np.zeros((SEGMENTS, segment_bytes), np.uint8)
    for segment, bits in segments.collect():
        bitmap[segment] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _line_count(text: Column) -> Column:
    without_newlines = F.replace(text, F.lit("\n"))
    return (F.octet_length(text) - F.octet_length(without_newlines)).cast("long") + 1


def _iter_distinct_lines(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[list, list, list]]:
    """Yield each text's distinct lines in bounded chunks of row indices, digests and line numbers."""
    row_indices, digests, line_numbers = [], [], []
    for row_index, content in enumerate(texts.cast(pa.large_binary())):
        occurrences = defaultdict(list)
        for line_number, line in enumerate(
            map(bytes.strip, content.as_py().lower().split(b"\n"))
        ):
            if (
                len(line) >= 4 * min_length
                or len(line.decode(errors="replace")) >= min_length
            ):
                occurrences[sha256(line).digest()].append(line_number)
        row_indices += [row_index] * len(occurrences)
        digests += occurrences.keys()
        line_numbers += occurrences.values()
        if len(row_indices) >= LINES_PER_STEP:
            yield row_indices, digests, line_numbers
            row_indices, digests, line_numbers = [], [], []
    if row_indices:
        yield row_indices, digests, line_numbers


def _hash_lines(min_length: int, ranges: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_indices, digests, line_numbers in _iter_distinct_lines(
            batch["text"], min_length
        ):
            columns = {
                "key": batch["key"].take(row_indices),
                "digest": (digests := pa.array(digests)),
                "numbers": pa.array(line_numbers, pa.list_(pa.int32())),
                "hash_range": (_words(digests)[:, PROBES] % np.uint64(ranges)).astype(
                    np.int32
                ),
            }
            yield pa.record_batch(columns)


def _words(digests: pa.Array) -> np.ndarray:
    """Split each digest into four independent 64-bit hashes."""
    return np.frombuffer(
        b"".join(digests.to_numpy(zero_copy_only=False)), "<u8"
    ).reshape(-1, 4)


def _bloom_bit_positions(digests: pa.Array, num_bits: int) -> np.ndarray:
    """Return the Bloom filter bit positions, one row per digest."""
    return (_words(digests)[:, :PROBES] % np.uint64(num_bits)).astype(np.int64)


def _build_partial_filters(segment_bits: int, batches: Batches) -> Batches:
    """Build both filters per batch. They are sparse, so are shuffled as lists of bit positions."""
    schema = pa.schema(
        {"segment": pa.int32(), "once": pa.binary(), "twice": pa.binary()}
    )

    def split_by_segment(positions: np.ndarray) -> list[bytes]:
        offsets = np.searchsorted(positions, np.arange(1, SEGMENTS) * segment_bits)
        return [
            part.tobytes()
            for part in np.split((positions % segment_bits).astype("<u4"), offsets)
        ]

    for batch in batches:
        probes = _bloom_bit_positions(batch["digest"], SEGMENTS * segment_bits)
        positions, counts = np.unique(probes, return_counts=True)
        columns = [
            list(range(SEGMENTS)),
            split_by_segment(positions),
            split_by_segment(positions[counts > 1]),
        ]
        yield pa.record_batch(columns, schema=schema)


def _merge_filters(segment_bits: int, batches: Batches) -> Batches:
    """Merge the partial filters for each segment.

    A bit is set in the result if any partial filter has it in `twice`, or two have it in `once`.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for segment, segment_rows in groupby(rows, lambda row: row["segment"]):
        seen_once, seen_twice = np.zeros((2, segment_bits), bool)
        for row in segment_rows:
            positions = np.frombuffer(row["once"], "<u4")
            seen_twice[positions[seen_once[positions]]] = True
            seen_twice[np.frombuffer(row["twice"], "<u4")] = True
            seen_once[positions] = True
        bitmap = np.packbits(seen_twice, bitorder="little").tobytes()
        yield pa.record_batch(
            {"segment": pa.array([segment], pa.int32()), "twice": [bitmap]}
        )


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the line numbers to drop for each document `key` with confirmed duplicate lines."""
    duplicates = store(
        candidates.groupBy("digest")
        .agg(F.count("*").alias("documents"), F.min("key").alias("first"))
        .filter(F.col("documents") >= min_documents)
    )
    line_numbers = F.col("numbers")
    if keep_first:
        line_numbers = F.expr(
            "if(key = first, slice(numbers, 2, size(numbers)), numbers)"
        )
    confirmed = HotKeys.of(duplicates, "digest", count="documents").join(
        candidates, duplicates
    )
    return confirmed.groupBy("key").agg(
        F.flatten(F.collect_set(line_numbers)).alias("dropped")
    )
