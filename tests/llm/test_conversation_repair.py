"""Test conversation repair against a turn-by-turn reference search. All chat data is synthetic."""

import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest

from reelrank.llm.conversation_repair import (
    FAULTS,
    repair_conversations,
    build_repair_report,
)
from reelrank.llm.edit_runs import END, RunEditor
from tests.llm.corpus import sort_rows, random_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(turns: list[tuple]) -> tuple[int, str, tuple]:
    """Find the cheapest valid repair of (role, text, fault) turns, breaking ties by audit string."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, index, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (index, initials[-1:]) in visited:
            continue
        visited.add((index, initials[-1:]))
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, repaired
        edits = [(3, "I", 0, [(new_role, "")]) for new_role in ("user", "assistant")]
        for role, text, fault in turns[index : index + 1]:
            edits.append((4, "D", 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = 3 * (fault == "truncated")
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += (
                    (3 + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                )
        for edit_cost, edit, step, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit, index + step, (*repaired, *added)),
            )


def reference_report(rows) -> list[tuple]:
    """Compute the expected repair report for `TURN_SCHEMA` rows in plain Python."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        classified, seen = [], set()
        for _, role, text in sort_rows(turns):
            content = text.strip(" \t\n\x0b\x0c\r")
            flags = (
                not content,
                (role, text) in seen,
                not content.endswith(tuple(".!?")),
            )
            classified.append(
                (role, text, FAULTS[flags.index(True)] if any(flags) else None)
            )
            seen.add((role, text))
        turn_numbers = {turn for turn, *_ in turns} - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = (
            [fault for *_, fault in classified].count(kind) for kind in FAULTS
        )
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in pairwise(classified)
        )
        cost, audit, repaired = find_min_cost_repair(classified)
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        report.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return sort_rows(report)


def make_turns(symbols: str) -> list[tuple]:
    faults = {"x": "blank", **dict.fromkeys("SUAO", "truncated")}
    return [(symbol.lower(), "", faults.get(symbol)) for symbol in symbols]


def test_edits_match_reference_for_all_short_conversations():
    editor = RunEditor()
    for symbols in (
        "".join(chars)
        for size in range(5)
        for chars in product("suaoSUAx", repeat=size)
    ):
        assert (
            editor.audit(symbols + END) == find_min_cost_repair(make_turns(symbols))[:2]
        )


def test_edits_match_reference_for_runs_of_repeated_symbols():
    editor, rng = RunEditor(), random.Random(0)
    for _ in range(150):
        runs = (
            rng.choice("suaoSUAOx") * rng.choice([1, 2, 3, 7, 16, 37]) for _ in range(5)
        )
        symbols = "".join(runs)
        assert (
            editor.audit(symbols + END) == find_min_cost_repair(make_turns(symbols))[:2]
        )
    assert editor.audit("u" * 100_000 + END) == (150_000, "KR" * 50_000)


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    endings = [".", "!", "? \n\x0b\x0c", ". ", "", ".\xa0", "…"]
    rows = [
        (conv_id, rng.choice([None, *range(-2, 2 * size)]), rng.choice(roles), text)
        for conv_id, size in [(None, 9), (0, 300), *((n, n % 12) for n in range(1, 60))]
        for text in (
            f"é{rng.randrange(size)}{rng.choice(endings)}" for _ in range(size)
        )
    ]
    blanks = [
        (conv_id, 3, "user", text)
        for conv_id in (0, 7, 70)
        for text in (None, "", " \t\r")
    ]
    long_turns = [
        (71, n, "user", f"{n % 2} {random_text(0, 50_000)}.") for n in range(3)
    ]
    return [*rows, *rows[::7], *blanks, *long_turns, *[(0, 5, "user", "Again!")] * 150]


@pytest.mark.parametrize("part_turns", [1024, 5])
def test_report_is_independent_of_chunk_size(spark, salted, part_turns):
    rows = make_edge_case_turns()
    turns_df = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, rows)
    ).repartition(3)
    repaired_df = repair_conversations(turns_df, part_turns)
    assert collect_sorted_rows(build_repair_report(repaired_df)) == reference_report(
        rows
    )
    assert max(collect_sorted_rows(repaired_df, "length(replace(audit, 'I'))")) <= (
        part_turns,
    )


def test_returns_repaired_turns(spark):
    messages = [
        ("system", "Be kind."),
        ("assistant", "Hi!"),
        ("user", ""),
        ("user", "Why?"),
    ]
    rows = [
        (1, 2 * index, *turn)
        for index, turn in enumerate([*messages, ("user", "Because.")])
    ]
    (repaired,) = repair_conversations(create_df(spark, TURN_SCHEMA, rows)).collect()
    assert (repaired.gaps, repaired.cost, repaired.audit) == (4, 10, "KIKDKR")
    assert list(map(tuple, repaired.turns)) == [
        (0, "system", "Be kind."),
        (None, "user", ""),
        (2, "assistant", "Hi!"),
        (6, "user", "Why?"),
        (8, "assistant", "Because."),
    ]


def test_empty_input_returns_no_rows_and_gap_overflow_returns_null(spark):
    assert (
        build_repair_report(
            repair_conversations(create_df(spark, TURN_SCHEMA, []))
        ).count()
        == 0
    )
    extremes_df = create_df(
        spark, TURN_SCHEMA, [(1, turn, "user", "") for turn in (-(2**63), 2**63 - 1)]
    )
    assert collect_sorted_rows(
        build_repair_report(repair_conversations(extremes_df)), "gaps", "audit"
    ) == [(None, "DD")]
