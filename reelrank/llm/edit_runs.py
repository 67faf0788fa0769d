"""Find the minimum-cost edits that make a conversation's role sequence valid. Runs within a task.

Each turn is encoded as a symbol: its role's initial (`s`, `u` or `a`, or `o` for any other role),
uppercased if the turn is truncated, or `x` if it must be deleted. Each symbol has a matrix of
minimum transition costs between the states of the role grammar. Matrices compose by min-plus
multiplication, so a run of identical symbols takes one step per bit of its length.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

STATES = START, INSTRUCTED, ASKED, ANSWERED = range(4)
# The expected role and the next state, indexed by current state.
EXPECTED_ROLE = ("user", "user", "assistant", "user")
NEXT_STATE = (ASKED, ASKED, ANSWERED, ASKED)
UNUSABLE, END = "x", "$"
EDIT_COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATION_COST = 3
# Inserts needed to complete a conversation from each state. `END` then transitions to `START`.
CLOSING_EDITS = ("", "II", "I", "")

CostVector = Sequence[Sequence[float]]
"""For each state, the minimum cost to reach it and the ASCII-order rank of that edit sequence."""
CostMatrix = Sequence[CostVector]
"""One cost vector per start state."""


def _iter_transitions(symbol: str, state: int) -> Iterator[tuple[int, str]]:
    """Yield `(next_state, edits)` for each way to consume one turn from `state`."""
    if symbol == END:
        yield START, CLOSING_EDITS[state]
        return
    # Two inserts suffice: a third would reach the same state as the first.
    for inserts in ("", "I", "II"):
        yield state, inserts + "D"
        if symbol != UNUSABLE:
            yield NEXT_STATE[state], inserts + (
                "K" if symbol.lower() == EXPECTED_ROLE[state][0] else "R"
            )
        if symbol.lower() == "s" and state == START:
            yield INSTRUCTED, "K"
        state = NEXT_STATE[state]


def _build_cost_vector(costs: Iterable[float], sort_keys: Sequence) -> CostVector:
    return list(zip(costs, map(sorted(sort_keys).index, sort_keys)))


def _single_turn_costs(symbol: str, state: int) -> tuple[CostVector, Sequence[str]]:
    best = [(math.inf, "")] * len(STATES)
    for end, edits in _iter_transitions(symbol, state):
        penalty = TRUNCATION_COST * (symbol.isupper() and not edits.endswith("D"))
        best[end] = min(best[end], (sum(map(EDIT_COSTS.get, edits)) + penalty, edits))
    costs, edits = zip(*best)
    return _build_cost_vector(costs, edits), edits


def _min_plus_product(
    vector: CostVector, matrix: CostMatrix
) -> tuple[CostVector, Sequence[int]]:
    """Return the min-plus product and, for each end state, a backpointer to a state of `vector`.

    Edit sequences for the same turns are never prefixes of each other, so among equal-cost paths
    the one with the lower rank so far still ranks lower after being extended.
    """
    best_paths = (
        min(
            (cost + row[end][0], (rank, row[end][1]), prev_state)
            for prev_state, ((cost, rank), row) in enumerate(zip(vector, matrix))
        )
        for end in STATES
    )
    costs, sort_keys, backpointers = zip(*best_paths)
    return _build_cost_vector(costs, sort_keys), backpointers


def _forward_pass(
    matrices: Iterable[CostMatrix], start: int
) -> tuple[CostVector, list]:
    vector = [(0 if state == start else math.inf, 0) for state in STATES]
    backpointer_table = []
    for matrix in matrices:
        vector, backpointers = _min_plus_product(vector, matrix)
        backpointer_table.append(backpointers)
    return vector, backpointer_table


def find_min_cost_path(
    matrices: Iterable[CostMatrix], start: int, end: int
) -> tuple[float, list[int]]:
    """Return the minimum cost through `matrices` and the state path, including both endpoints."""
    (vector, backpointer_table), states = _forward_pass(matrices, start), [end]
    for backpointers in reversed(backpointer_table):
        states.append(backpointers[states[-1]])
    return vector[end][0], states[::-1]


class RunEditor:
    """Finds minimum-cost edits for symbol strings, caching cost matrix powers across calls."""

    def __init__(self):
        self._powers: dict[tuple[str, int], tuple] = {}

    def table(self, symbols: str) -> CostMatrix:
        """Return the min-plus product of the cost matrices of `symbols`."""
        matrices = [self._power(*step)[0] for step in _split_symbol_runs(symbols)]
        return [_forward_pass(matrices, start)[0] for start in STATES]

    def audit(
        self, symbols: str, start: int = START, end: int = START
    ) -> tuple[int, str]:
        """Return the minimum cost from `start` to `end` and its edits, breaking ties in ASCII order.

        For a complete conversation, `symbols` must end with `END`.
        """
        steps = list(_split_symbol_runs(symbols))
        cost, states = find_min_cost_path(
            (self._power(*step)[0] for step in steps), start, end
        )
        transitions = zip(steps, states, states[1:])
        return int(cost), "".join(
            self._unroll(*step, *endpoints) for step, *endpoints in transitions
        )

    def _power(self, symbol: str, exponent: int) -> tuple:
        """Return the cost matrix for 2^`exponent` identical turns, with its edits or midpoint states."""
        if (symbol, exponent) not in self._powers:
            if exponent:
                half_matrix, _ = self._power(symbol, exponent - 1)
                rows = (
                    _min_plus_product(vector, half_matrix) for vector in half_matrix
                )
            else:
                rows = (_single_turn_costs(symbol, state) for state in STATES)
            self._powers[symbol, exponent] = tuple(zip(*rows))
        return self._powers[symbol, exponent]

    def _unroll(self, symbol: str, exponent: int, start: int, end: int) -> str:
        choice = self._power(symbol, exponent)[1][start][end]
        if not exponent:
            return choice
        halves = ((start, choice), (choice, end))
        return "".join(
            self._unroll(symbol, exponent - 1, *endpoints) for endpoints in halves
        )


def _split_symbol_runs(symbols: str) -> Iterator[tuple[str, int]]:
    """Split runs of identical symbols into power-of-two lengths, yielding `(symbol, exponent)`."""
    for symbol, run in groupby(symbols):
        length = len(list(run))
        yield from (
            (symbol, bit) for bit in range(length.bit_length()) if length >> bit & 1
        )


def replay_edits(
    symbols: str, audit: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's source index (None if inserted) and new role (None if unchanged)."""
    source_index = 0
    for edit in audit:
        if edit != "D":
            yield None if edit == "I" else source_index, (
                None if edit == "K" else EXPECTED_ROLE[state]
            )
            state = (
                INSTRUCTED
                if edit == "K" and symbols[source_index] in "sS"
                else NEXT_STATE[state]
            )
        source_index += edit != "I"
