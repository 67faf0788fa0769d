"""Batch byte-level BPE tokenization that encodes each distinct word only once.

Byte-level BPE never merges across word boundaries, so a text's token IDs are the concatenation of
its words' IDs. Deduplication reduces the words in a typical batch by about a factor of ten.
"""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

WORDS_PER_CALL = 64
WORD_ENDS = b" \n.,"


def require_byte_level(tokenizer_json: str) -> None:
    """Raise ValueError if a word's token IDs could depend on the surrounding text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    crosses_word_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or set(token["content"].encode()) & set(WORD_ENDS)
        for token in config.get("added_tokens", [])
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or crosses_word_boundary
    ):
        raise ValueError(
            "The tokenizer must be a plain byte-level BPE, without a prefix space."
        )


class BatchEncoder:
    """A faster, batched equivalent of `Tokenizer.encode(text, add_special_tokens=False).ids`."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so tokenizer parallelism would only add thread contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, columns: Sequence[pa.Array]) -> Iterator[np.ndarray]:
        """Yield token IDs for each text in one or more `columns`, which must not contain nulls."""
        words, text_offsets = zip(*map(_split_words, columns))
        words = pc.dictionary_encode(
            pa.chunked_array(words), memory_pool=pa.system_memory_pool()
        )
        distinct_words = (
            words.chunk(0).dictionary if len(words) else pa.array([], pa.string())
        )
        ids, starts = self._encode_words(distinct_words)
        counts = np.diff(starts)
        chunks = (chunk.indices for chunk in words.chunks if len(chunk))
        for offsets in text_offsets:
            codes = next(chunks).to_numpy() if offsets[-1] else offsets[:0]
            for start, end in pairwise(offsets.tolist()):
                text_codes = codes[start:end]
                lengths = counts.take(text_codes)
                shifts = np.repeat(
                    starts.take(text_codes) - (np.cumsum(lengths) - lengths), lengths
                )
                yield ids.take(shifts + np.arange(len(shifts)))

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of `words` and the offsets delimiting each word's IDs.

        To reduce call overhead, adjacent words are joined where the tokenizer will split them anyway.
        """
        data, offsets = _to_buffers(words)
        split_mask = ~_word_breaks(data)[offsets]
        split_mask[::WORDS_PER_CALL] = True
        segments = (
            segment.as_py() for segment in _from_buffers(data, offsets[split_mask])
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([segment], add_special_tokens=False) for segment in segments
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for (encoding,) in encodings), "<u4"
        )
        token_ends = np.cumsum(self._token_bytes[ids], dtype=np.int32)
        return ids, np.searchsorted(token_ends, offsets, side="right")


def _to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets delimiting each text."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def _word_breaks(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets in `data` that no token can span.

    A break occurs before a space or line feed that follows visible ASCII or a two-byte character
    at or above U+00C0, and before a full stop or comma that follows a-z.
    """
    breaks = np.zeros(len(data) + 1, bool)
    before, after = data[:-1], data[1:]
    is_visible = (before > ord(" ")) & (before <= ord("~"))
    is_visible[1:] |= data[:-2] >= 0xC3
    breaks[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_lowercase = (before >= ord("a")) & (before <= ord("z"))
    breaks[1:-1] |= is_lowercase & ((after == ord(".")) | (after == ord(",")))
    return breaks


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words in `texts`, keeping leading whitespace, and each text's word offsets."""
    data, offsets = _to_buffers(texts)
    breaks = _word_breaks(data)
    breaks[offsets] = True
    starts = np.flatnonzero(breaks).astype(np.int32)
    return _from_buffers(data, starts), np.searchsorted(starts, offsets)
