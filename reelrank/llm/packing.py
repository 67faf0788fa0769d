"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece is in size class k if k pieces of its length fit into a sequence but k + 1 do not. A class-k
sequence holds any k pieces of that class, so a task needs only one open sequence per class and no
data from other tasks: texts are tokenized and packed within their partition, without a shuffle.
The shortest pieces share the last class, whose sequences are filled using next-fit.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.llm.columns import text_or_empty
from reelrank.llm.frames import limit_arrow_batch_size
from reelrank.llm.tokenizing import BatchEncoder, require_byte_level

NUM_SIZE_CLASSES = 24
ID_BYTES = 4
SEQUENCES_PER_BATCH = 128
# Larger tokenization batches contain a higher proportion of duplicate words.
BYTES_PER_ENCODING = 32 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Settings for packing documents, each ending in `end_id`, into `capacity`-token sequences.

    A document is split again if padding would exceed the `max_padding` fraction of its allotted
    space. At 0.5 or above, only documents longer than a sequence are split.
    """

    end_id: int
    capacity: int = 2048
    max_padding: float = 0.04

    def __post_init__(self):
        if self.capacity < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "The capacity must be at least 1, and the padding between 0 and 1."
            )


class Piece(NamedTuple):
    """A slice of `length` token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: Any
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    settings: PackingSettings,
    in_order: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full and pack every token into a sequence exactly once.

    Each output row has a `sequence_id`, its unpadded `ids` as little-endian 32-bit integers, and
    its `pieces`, contiguous from `offset` 0. Packing depends on the partitioning but not on row
    order within a partition, so a retried task produces the same sequences. Set `in_order` to
    preserve an input order that is intentional and deterministic, as in a stored mix.
    `tokenizer_file` is a byte-level BPE in the format of the `tokenizers` library and is read only
    on the driver.

    A null or empty text produces only the end id. A long text spans as many sequences as needed.
    Duplicate rows and rows with a null id are packed like any other. Extra columns are ignored.
    Empty input produces an empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    require_byte_level(definition)
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    piece_ddl = f"doc_id: {doc_id_type}, start: long, length: long, doc_tokens: long, offset: long"
    schema = StructType.fromDDL(
        f"sequence_id long, ids binary, pieces array<struct<{piece_ddl}>>"
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return (
        (texts if in_order else texts.sortWithinPartitions("doc_id", "text"))
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(
            partial(
                _pack_batches, broadcast_definition, settings, to_arrow_schema(schema)
            ),
            schema,
        )
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece of `sequences`, with its slice of `ids` and its `sequence_id`."""
    piece_ids_sql = (
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length)) as ids"
    )
    pieces = sequences.select(F.inline("pieces"), "sequence_id", "ids")
    return pieces.selectExpr("* except (ids)", piece_ids_sql)


def piece_lengths(num_tokens: int, settings: PackingSettings) -> list[int]:
    """Return the piece lengths to split a document of `num_tokens` tokens into.

    Full sequences come first. If the remainder would need too much padding in its size class, a
    piece that exactly fits the next class is split off, and the check repeats on what is left.
    """
    capacity = settings.capacity
    num_full_sequences, remainder = divmod(num_tokens, capacity)
    lengths = [capacity] * num_full_sequences
    while remainder:
        size_class = capacity // remainder
        within_padding_limit = (
            capacity - size_class * remainder <= settings.max_padding * capacity
        )
        lengths.append(
            remainder
            if within_padding_limit or size_class >= NUM_SIZE_CLASSES
            else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence as soon as it is full.

    Bins still open at the end are repacked using first-fit decreasing, so even a small partition
    wastes little space.
    """
    open_bins = defaultdict(list)
    token_counts = defaultdict(int)
    for piece in pieces:
        size_class = min(capacity // piece.length, NUM_SIZE_CLASSES)
        # For all but the last class, this is true exactly when the bin has `size_class` pieces.
        if token_counts[size_class] + piece.length > capacity:
            yield open_bins.pop(size_class)
            token_counts[size_class] = 0
        open_bins[size_class].append(piece)
        token_counts[size_class] += piece.length

    remaining_pieces = (piece for open_bin in open_bins.values() for piece in open_bin)
    merged_bins, free_space = [], []
    for piece in sorted(remaining_pieces, key=lambda piece: -piece.length):
        bin_index = next(
            (i for i, available in enumerate(free_space) if available >= piece.length),
            len(free_space),
        )
        if bin_index == len(free_space):
            merged_bins.append([])
            free_space.append(capacity)
        merged_bins[bin_index].append(piece)
        free_space[bin_index] -= piece.length
    yield from merged_bins


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= BYTES_PER_ENCODING:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_batches(
    definition: Broadcast,
    settings: PackingSettings,
    columns: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = BatchEncoder(definition.value)
    end_id_bytes = settings.end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(
        partition_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[Piece]:
        for table in _coalesce_batches(partition_batches):
            for doc_id, ids in zip(
                table["doc_id"].to_pylist(), encoder.encode(table["text"].chunks)
            ):
                doc_bytes = ids.tobytes() + end_id_bytes
                lengths = piece_lengths(len(ids) + 1, settings)
                for start, length in zip(accumulate(lengths, initial=0), lengths):
                    piece_bytes = doc_bytes[
                        ID_BYTES * start : ID_BYTES * (start + length)
                    ]
                    yield Piece(doc_id, start, length, len(ids) + 1, piece_bytes)

    def build_row(sequence_id: int, pieces: list[Piece]) -> dict:
        offsets = accumulate((piece.length for piece in pieces), initial=0)
        return {
            "sequence_id": sequence_id,
            "ids": b"".join(piece.ids for piece in pieces),
            "pieces": [(*piece[:-1], offset) for piece, offset in zip(pieces, offsets)],
        }

    for partition_id, partition_batches in groupby(
        batches, lambda batch: batch["partition"][0].as_py()
    ):
        sequences = enumerate(
            pack_harmonic_bins(
                tokenize_and_split(partition_batches), settings.capacity
            ),
            partition_id << 32,
        )
        for sequence_batch in batched(sequences, SEQUENCES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [build_row(*sequence) for sequence in sequence_batch], columns
            )
    # The worker is reused, and its allocators would otherwise retain memory freed by this task.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
