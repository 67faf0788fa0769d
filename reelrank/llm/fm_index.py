"""A bidirectional FM-index over a word list, for use within a task (Lam et al., 2009).

The words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented
by its suffix array interval and an equally sized interval for the reversed pattern in the reversed
text. Patterns can be extended by one character on either side while the two intervals stay
synchronized. All searches in a batch are vectorized and advance one character at a time.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np

DELIMITER = 0
# Each search is an array column with these rows: query index, next position in the patterns, whether
# the one allowed edit is used, interval start in the forward and reversed text, and interval size.
QUERY, PLACE, ERRED, START, MIRROR_START, SIZE = range(6)
# Direct comparison is cheaper once at least this many characters remain per candidate word.
LETTERS_PER_COMPARISON = 32


def is_one_edit_apart(word: str, other: str) -> bool:
    """Return whether two words differ by exactly one code point insertion, deletion or substitution."""
    shorter, longer = sorted((word, other), key=len)
    if len(longer) - len(shorter) > 1 or shorter == longer:
        return False
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of an aperiodic cyclic text by prefix doubling (Manber and Myers, 1993)."""
    ranks = text.astype(np.int64)
    radix = int(text.max()) + 1
    prefix_len = 1
    while True:
        while radix * radix < 2**62 and prefix_len < len(text):
            ranks = ranks * radix + np.roll(ranks, -prefix_len)
            radix = radix * radix
            prefix_len = 2 * prefix_len
        order = np.argsort(ranks)
        ranks[order] = np.cumsum(np.diff(ranks[order], prepend=-1) > 0) - 1
        if (radix := int(ranks[order[-1]]) + 1) == len(text):
            return order


class _BwtWaveletMatrix:
    """The Burrows-Wheeler transform (BWT) stored as a wavelet matrix (Claude and Navarro, 2012)."""

    def __init__(self, symbols: np.ndarray, num_bits: int):
        counts = np.bincount(symbols, minlength=1 << num_bits)
        self._levels = []
        for bit in reversed(range(num_bits)):
            is_set = symbols & (1 << bit) > 0
            rank1 = np.concatenate(([0], is_set.cumsum()), dtype=np.int32)
            self._levels.append((bit, rank1, len(symbols) - int(rank1[-1])))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )
        # Equal symbols end up contiguous, but not in the order of the BWT matrix's first column.
        run_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._shifts = counts.cumsum() - counts
        self._shifts[symbols[run_starts]] -= run_starts

    def extend(
        self, searches: np.ndarray, start_row: int, other: int, target_symbols=None
    ) -> tuple:
        """Extend each search by its target symbol, or by every occurring symbol if none is given.

        `start_row` is the row of `searches` holding the interval start for this BWT. `other` is the
        row for the opposite direction, whose start advances past all smaller symbols. Returns the
        extended searches and their symbols.
        """
        source_indices = np.arange(searches.shape[1])
        symbols = (
            np.zeros(len(source_indices), np.int32)
            if target_symbols is None
            else target_symbols
        )
        start, size, mirror_start = searches[[start_row, SIZE, other]]
        for bit, rank1, num_zeros in self._levels:
            ones_before = rank1.take(start)
            ones_inside = rank1.take(start + size) - ones_before
            if target_symbols is None:
                zero_branches = np.flatnonzero(ones_inside < size)
                one_branches = np.flatnonzero(ones_inside)
                branches = np.concatenate((zero_branches, one_branches))
                (
                    source_indices,
                    symbols,
                    start,
                    size,
                    mirror_start,
                    ones_before,
                    ones_inside,
                ) = (
                    values.take(branches)
                    for values in (
                        source_indices,
                        symbols,
                        start,
                        size,
                        mirror_start,
                        ones_before,
                        ones_inside,
                    )
                )
                symbols[len(zero_branches) :] |= 1 << bit
            is_set = symbols & (1 << bit) > 0
            mirror_start = mirror_start + is_set * (size - ones_inside)
            start = np.where(is_set, num_zeros + ones_before, start - ones_before)
            size = np.where(is_set, ones_inside, size - ones_inside)
        nonempty = np.flatnonzero(size)
        extended, symbols = (
            searches.take(source_indices[nonempty], axis=1),
            symbols[nonempty],
        )
        extended[start_row] = start[nonempty] + self._shifts[symbols]
        extended[other], extended[SIZE] = mirror_start[nonempty], size[nonempty]
        return extended, symbols


class WordIndex:
    """An index over distinct `words` for finding those at edit distance 1 from a query."""

    def __init__(self, words: Sequence[str]):
        self._words = words
        self._letters = np.array(sorted(map(ord, set("".join(words)))), np.uint32)
        text, _ = self._delimited(words)
        suffix_array = build_suffix_array(text)
        reversed_text = text[::-1]
        num_bits = (len(self._letters) + 1).bit_length()
        self._owners = ((text == DELIMITER).cumsum(dtype=np.int32) - 1)[suffix_array]
        self._leftwards = _BwtWaveletMatrix(text[suffix_array - 1], num_bits)
        self._rightwards = _BwtWaveletMatrix(
            reversed_text[build_suffix_array(reversed_text) - 1], num_bits
        )

    def search(self, queries: Sequence[str], backwards: bool) -> set[tuple[int, int]]:
        """Return the (query index, word index) pairs found by one search scheme.

        In a forward search, the first half of the query (rounded down) must match exactly and the
        edit falls in the second half (Kucherov, Salikhov and Tsur, 2016). With `backwards`, the
        second half must match and the first must not. Together they find every pair exactly once.
        """
        patterns, starts = self._delimited(
            [*(q[::-1] if backwards else q for q in queries), ""]
        )
        ends = starts[1:] + 1
        lengths = np.diff(starts) - 1
        exact_match_ends = starts[:-1] + 1 + (lengths + backwards) // 2

        def extend(searches: np.ndarray, target_symbols=None) -> tuple:
            if backwards:
                return self._leftwards.extend(
                    searches, START, MIRROR_START, target_symbols
                )
            return self._rightwards.extend(
                searches, MIRROR_START, START, target_symbols
            )

        searches, pairs = np.zeros((6, len(queries)), np.int32), set()
        searches[QUERY], searches[PLACE] = np.arange(len(queries)), starts[:-1]
        searches[SIZE] = len(self._owners)
        while searches.size:
            can_edit = (searches[ERRED] == 0) & (
                searches[PLACE] >= exact_match_ends[searches[QUERY]]
            )
            edit_searches = searches.compress(can_edit, axis=1)
            edit_searches[ERRED] = 1
            matched, _ = extend(searches, patterns[searches[PLACE]])
            branches, branch_symbols = extend(edit_searches)
            # Within a run of identical characters, only delete the last one or insert at the end.
            is_mismatch = (branch_symbols != DELIMITER) & (
                branch_symbols != patterns[branches[PLACE]]
            )
            inserted = branches.compress(is_mismatch, axis=1)
            replaced = inserted.compress(patterns[inserted[PLACE]] != DELIMITER, axis=1)
            symbol, next_symbol = patterns.take(
                [edit_searches[PLACE], edit_searches[PLACE] + 1], mode="clip"
            )
            deleted = edit_searches.compress(
                (symbol != DELIMITER) & (symbol != next_symbol), axis=1
            )
            searches = np.hstack([inserted, matched, replaced, deleted])
            searches[PLACE, inserted.shape[1] :] += 1

            remaining = ends[searches[QUERY]] - searches[PLACE]
            is_done = remaining == 0
            compare_directly = searches[SIZE] <= remaining // LETTERS_PER_COMPARISON
            pairs.update(
                self._located(
                    searches.compress(is_done & (searches[ERRED] == 1), axis=1)
                )
            )
            candidates = self._located(searches.compress(compare_directly, axis=1))
            pairs.update(
                (q, w)
                for q, w in candidates
                if is_one_edit_apart(queries[q], self._words[w])
            )
            searches = searches.compress(~is_done & ~compare_directly, axis=1)

        if not backwards:
            return pairs
        prefixes = [query[: len(query) // 2] for query in queries]
        return {(q, w) for q, w in pairs if not self._words[w].startswith(prefixes[q])}

    def _delimited(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return `words` encoded as symbols, and the offset of each word's leading delimiter.

        Characters outside the index's alphabet map to a symbol that never matches.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = np.searchsorted(self._letters, code_points).astype(np.int32) + 1
        symbols[~np.isin(code_points, self._letters)] = len(self._letters) + 1
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths.cumsum() - lengths
        return np.insert(symbols, offsets, DELIMITER), offsets + np.arange(len(words))

    def _located(self, searches: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return a (query index, word index) pair for every word in each search's interval."""
        sizes = searches[SIZE]
        ranks = (searches[START] - sizes.cumsum() + sizes).repeat(sizes) + np.arange(
            sizes.sum()
        )
        return zip(searches[QUERY].repeat(sizes).tolist(), self._owners[ranks].tolist())
