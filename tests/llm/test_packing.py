"""Test that packing round-trips token IDs exactly and produces the expected sequence layout."""

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.packing import (
    NUM_SIZE_CLASSES,
    PackingSettings,
    Piece,
    pack_harmonic_bins,
    pack_documents,
    piece_lengths,
    explode_pieces,
)
from reelrank.llm.queries import tokenizer_file
from reelrank.llm.tokenizing import BatchEncoder, require_byte_level
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    random_text,
    create_text_df,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows

SETTINGS = PackingSettings(end_id=1)
FRAGMENTS = [*" \n\t\r.,'as1é×\u00a0\u2028\x85\x1c漢🎬"]
FRAGMENTS += ["  ", "'ll", "word", "<|endoftext|>", "<|end"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(Path(tokenizer_file()).read_text())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_batch_encoder_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    column = pa.array(["skipped", *texts])
    assert [
        ids.tolist() for ids in encoder.encode([column[1:3], column[3:]])
    ] == expected


def test_rejects_tokenizer_with_normalizer():
    config = json.loads(Path(tokenizer_file()).read_text())
    with pytest.raises(ValueError, match="byte-level"):
        require_byte_level(json.dumps(config | {"normalizer": {"type": "NFC"}}))


def test_packed_sequences_round_trip_all_token_ids(spark, tokenizer):
    rows = [(n, random_text(n, n * 13 % 400)) for n in range(200)] + EDGE_CASE_TEXTS
    packed = pack_documents(
        with_conflicting_columns(create_text_df(spark, rows)),
        tokenizer_file(),
        SETTINGS,
    )
    sequences = dict(collect_sorted_rows(packed, "sequence_id", "ids"))
    lengths = Counter()
    actual = Counter()
    for piece in explode_pieces(packed).orderBy("offset").collect():
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
        token_ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        assert token_ids.tobytes() == piece.ids
        for position, token in enumerate(token_ids.tolist(), piece.start):
            actual[piece.doc_id, piece.doc_tokens, position, token] += 1
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), position, token) for position, token in enumerate(ids)
        )
    assert actual == expected
    assert lengths == {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    }
    assert max(lengths.values()) == 2048 and lengths.total() > 0.97 * 2048 * len(
        lengths
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(n // 2, random_text(n, 5 * n)) for n in range(60)]
    packed, packed_reversed = (
        pack_documents(
            create_df(spark, TEXT_SCHEMA, input_rows).coalesce(1),
            tokenizer_file(),
            SETTINGS,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert packed.collect() == packed_reversed.collect()


def test_sequences_have_fixed_piece_count_per_size_class_and_little_padding():
    rng = random.Random(0)
    sizes = [700 if n % 3 == 0 else rng.randrange(1, 3000) for n in range(6000)]
    pieces = (
        Piece(0, 0, n, 0, b"") for size in sizes for n in piece_lengths(size, SETTINGS)
    )
    sequences = [
        [piece.length for piece in sequence]
        for sequence in pack_harmonic_bins(pieces, 2048)
    ]
    for lengths in sequences[:-NUM_SIZE_CLASSES]:
        (size_class,) = {min(2048 // length, NUM_SIZE_CLASSES) for length in lengths}
        assert len(lengths) == size_class or size_class == NUM_SIZE_CLASSES
    assert max(map(sum, sequences)) == 2048
    assert sum(map(sum, sequences)) == sum(sizes) > 0.98 * 2048 * len(sequences)


def test_closed_bins_contain_consecutive_pieces_of_one_size_class():
    rng = random.Random(1)
    pieces = [Piece(n, 0, rng.randrange(100, 2049), 0, b"") for n in range(2000)]
    expected = []
    for size_class in range(1, NUM_SIZE_CLASSES):
        class_pieces = [
            piece
            for piece in pieces
            if 2048 / (size_class + 1) < piece.length <= 2048 / size_class
        ]
        expected += (
            class_pieces[i : i + size_class]
            for i in range(0, len(class_pieces) - size_class, size_class)
        )
    assert sorted(list(pack_harmonic_bins(pieces, 2048))[: len(expected)]) == sorted(
        expected
    )


@given(st.integers(1, 9000), st.integers(1, 3000))
def test_pieces_cover_document_and_extra_splits_can_be_disabled(num_tokens, capacity):
    lengths = piece_lengths(num_tokens, PackingSettings(1, capacity))
    assert sum(lengths) == num_tokens and 1 <= min(lengths) and max(lengths) <= capacity
    assert len(piece_lengths(num_tokens, PackingSettings(1, capacity, 0.5))) == -(
        -num_tokens // capacity
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(create_text_df(spark, []), tokenizer_file(), SETTINGS).collect()
        == []
    )
    with pytest.raises(ValueError, match="capacity"):
        PackingSettings(1, capacity=0)
