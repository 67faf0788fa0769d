"""Repair the structure of chat transcripts with minimum-cost edits.

Spark detects faults and applies the edits; Python chooses the edits from a one-character encoding
of each turn. Long conversations are split into parts of bounded size. Each part is reduced to a
4x4 cost matrix, the matrices determine each part's start and end state, and the parts are then
repaired independently. The result does not depend on how a conversation is split.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.llm.edit_runs import (
    END,
    START,
    UNUSABLE,
    RunEditor,
    find_min_cost_path,
    replay_edits,
)
from reelrank.llm.frames import limit_arrow_batch_size, store
from reelrank.llm.salting import HotKeys
from reelrank.runtime import broadcast_if_small

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
PART_KEYS = ["conversation", "part"]
# Ties on turn number and role are broken by a text prefix of this length, then by the text hash.
PREFIX_CHARS = 256
TURN_ORDER = ["turn", "role", "opening", "text_hash"]
PLAN_CACHE_SIZE = 1024

# SQL expressions for the fault and symbol of turn `t` at index `i` within its part.
FAULT_SQL = r"""case when t.ending = '' then 'blank'
                 when t.seen or array_position(said, said[i]) <= i then 'duplicate'
                 when t.ending not in ('.', '!', '?') then 'truncated' end"""
ROLE_INITIAL_SQL = "if(left(t.role, 1) in ('s', 'u', 'a'), left(t.role, 1), 'o')"
SYMBOL_SQL = f"""case when fault is null then {ROLE_INITIAL_SQL}
                  when fault = 'truncated' then upper({ROLE_INITIAL_SQL}) else '{UNUSABLE}' end"""


def repair_conversations(turns_df: DataFrame, max_part_turns: int = 1024) -> DataFrame:
    """Repair `turns_df` (`conv_id`, `turn`, `role`, `text`) into well-formed conversations.

    A well-formed conversation is empty, or has an optional system turn followed by user/assistant
    pairs. Roles are matched on their first letter. Each turn gets the first fault that applies:
    `blank` (only ASCII whitespace), `duplicate` (same role and text as an earlier turn) or
    `truncated` (does not end in `.`, `!` or `?`). Keeping a turn costs 0, relabeling its role 3,
    inserting an empty turn 3 and deleting a turn 4. Blanks and duplicates are always deleted.
    Retaining a truncated turn costs an extra 3.

    Returns one row per `conv_id` and `part`. Part ids increase in turn order, each part covers at
    most `max_part_turns` input rows, and `whole` is true if the conversation was not split. Each
    row has counts of each fault, of `gaps` in the turn numbers and of `illegal` role transitions,
    followed by the `cost`, the `audit` string (one letter per edit) and the repaired `turns`. Cost
    ties are broken by the smallest audit string in ASCII order.

    Null roles and texts are treated as empty, null turn numbers sort first, and null ids form one
    conversation. Ties on turn number are ordered by role and text, and repeated rows count as
    duplicates. Long texts are compared in full. Other columns are ignored. Empty input returns an
    empty result.
    """
    if max_part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    normalized_df = turns_df.selectExpr(
        "struct(conv_id) conversation",
        "bigint(turn)",
        "nvl(role, '') role",
        "nvl(text, '') text",
    )
    oversized_df = store(
        normalized_df.groupBy("conversation")
        .count()
        .where(F.col("count") > max_part_turns)
    )
    if not (num_oversized := oversized_df.count()):
        return _repair_parts(_build_single_parts(normalized_df))
    lookup_df = broadcast_if_small(oversized_df, num_oversized, 256)
    joined_df = HotKeys.of(oversized_df, "conversation").join(
        normalized_df, lookup_df, "left"
    )
    split_df = _split_into_parts(joined_df.where("count is not null"), max_part_turns)
    return _repair_parts(
        _build_single_parts(joined_df.where("count is null"))
    ).unionByName(_repair_parts(split_df))


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Summarize `repair_conversations` output per conversation: counts, `audit`, `repaired_sha256`.

    The digest covers all `role:text` strings joined by newlines. SHA-256 must be computed
    sequentially, so the parts of a long conversation stream through a single task, which buffers
    only the audit string.
    """
    limit_arrow_batch_size(repaired_df.sparkSession)
    transcript_sql = "array_join(transform(turns, t -> concat(t.role, ':', t.text)), chr(10)) as script"
    parts = repaired_df.selectExpr("* except (turns)", transcript_sql)
    digest = F.sha2("script", 256).alias("repaired_sha256")
    unsplit_df = parts.where("whole").select("conv_id", *COUNT_COLUMNS, "audit", digest)
    return unsplit_df.union(
        parts.where("not whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(
            partial(_merge_part_reports, to_arrow_schema(unsplit_df.schema)),
            unsplit_df.schema,
        )
    )


def _with_sort_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", f"left(text, {PREFIX_CHARS}) opening", "xxhash64(text) text_hash"
    )


def _aggregate_turns(df: DataFrame) -> DataFrame:
    """Collect each part's `turns` in order and derive their `faults` and `symbols`."""
    last_char_sql = r"right(trim(trailing ' \t\n\u000B\u000C\r' from t.text), 1)"
    turn_struct_sql = f"""struct(t.turn, t.role, left(t.text, {PREFIX_CHARS}) as opening,
                           xxhash64(t.text) as text_hash, t.text, t.seen, {last_char_sql} as ending)"""
    return (
        df.groupBy(*PART_KEYS)
        .agg(F.collect_list(F.struct("turn", "role", "text", "seen")).alias("turns"))
        .withColumn(
            "turns", F.expr(f"sort_array(transform(turns, t -> {turn_struct_sql}))")
        )
        .selectExpr(
            "*", "transform(turns, t -> struct(t.text_hash, t.role, t.text)) as said"
        )
        .selectExpr(
            *PART_KEYS, "turns", f"transform(turns, (t, i) -> {FAULT_SQL}) as faults"
        )
        .selectExpr(
            "*",
            f"array_join(zip_with(turns, faults, (t, fault) -> {SYMBOL_SQL}), '') symbols",
        )
    )


def _build_single_parts(df: DataFrame) -> DataFrame:
    return _aggregate_turns(
        df.selectExpr("*", "0L as part", "false as seen")
    ).selectExpr(
        *(
            "*",
            "true as whole",
            "true as closes",
            f"{START} as start",
            f"{START} as end",
        ),
        *("bigint(null) as last_turn", "string(null) as last_initial"),
    )


def _split_into_parts(df: DataFrame, max_part_turns: int) -> DataFrame:
    """Split long conversations into parts, with the context needed to repair each independently."""
    sort_keys = ["conversation", *TURN_ORDER]
    # Assigning ids after sorting distinguishes duplicate rows and is stable across task retries.
    row_id = F.monotonically_increasing_id()
    partitioned_df = store(
        _with_sort_keys(df)
        .sortWithinPartitions(*sort_keys)
        .withColumn("copy", row_id)
        .repartitionByRange(*sort_keys, "copy")
        .sortWithinPartitions(*sort_keys)
        .select("conversation", "turn", "role", "text", row_id.alias("serial"))
        .selectExpr(
            "*", f"serial div {max_part_turns} as part", "sha2(text, 256) as digest"
        )
    )
    dedup_keys = ["conversation", "role", "digest"]
    seen_sql = f"part > min(part) over (partition by {', '.join(dedup_keys)}) as seen"
    seen_flags_df = (
        partitioned_df.select(*dedup_keys, "part").distinct().selectExpr("*", seen_sql)
    )
    parts = store(
        _aggregate_turns(partitioned_df.join(seen_flags_df, [*dedup_keys, "part"]))
    )

    @F.arrow_udf("array<array<array<double>>>")
    def compute_cost_matrix(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        editor = RunEditor()
        arrow_type = pa.list_(pa.list_(pa.list_(pa.float64())))
        for symbols in batches:
            yield pa.array(map(editor.table, symbols.to_pylist()), arrow_type)

    last_turn = F.element_at("turns", -1)
    boundary_cols = (
        last_turn.turn.alias("last_turn"),
        F.left(last_turn.role, F.lit(1)).alias("last_initial"),
    )
    schema = (
        parts.select(*PART_KEYS, *boundary_cols)
        .selectExpr("*", "0 start", "0 end", "true closes")
        .schema
    )
    summaries_df = parts.select(
        *PART_KEYS, *boundary_cols, compute_cost_matrix("symbols").alias("table")
    )
    contexts_df = summaries_df.groupBy("conversation").applyInArrow(
        _compute_part_contexts, schema
    )
    return parts.join(contexts_df, PART_KEYS).withColumn("whole", F.lit(False))


def _compute_part_contexts(parts: pa.Table) -> pa.Table:
    """Compute the preceding turn and the start and end states for each part of one conversation."""
    parts = parts.sort_by("part")
    matrices = [*parts["table"].to_pylist(), RunEditor().table(END)]
    _, states = find_min_cost_path(matrices, START, START)
    prev_indices = pa.array([None, *range(len(parts) - 1)], pa.int64())
    return pa.table(
        {name: parts[name] for name in PART_KEYS}
        | {
            name: parts[name].take(prev_indices)
            for name in ("last_turn", "last_initial")
        }
        | {
            "start": pa.array(states[:-2], pa.int32()),
            "end": pa.array([*states[1:-2], START], pa.int32()),
            "closes": [False] * (len(parts) - 1) + [True],
        }
    )


def _repair_parts(parts: DataFrame) -> DataFrame:
    """Count each part's faults and apply the minimum-cost edits from its `start` to `end` state."""

    @F.arrow_udf(
        "cost long, audit string, turns array<struct<place: int, role: string>>"
    )
    def plan_repairs(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        editor = RunEditor()
        turn_type = pa.struct({"place": pa.int32(), "role": pa.string()})
        plan_type = pa.struct(
            {"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(turn_type)}
        )

        @lru_cache(PLAN_CACHE_SIZE)
        def plan_part_repair(symbols: str, start: int, end: int) -> tuple:
            cost, audit = editor.audit(symbols, start, end)
            return cost, audit, list(replay_edits(symbols, audit, start))

        for columns in batches:
            yield pa.array(
                map(plan_part_repair, *(column.to_pylist() for column in columns)),
                plan_type,
            )

    span_sql = "cast(array_max(numbers) as decimal(20)) - array_min(numbers) + 1"
    is_illegal_sql = (
        "(r, i) -> i > 0 and concat(get(initials, i - 1), r) not in ('su', 'ua', 'au')"
    )
    apply_edit_sql = """e -> struct(get(turns, e.place).turn as turn,
                            nvl(e.role, get(turns, e.place).role) as role,
                            nvl(get(turns, e.place).text, '') as text)"""
    return parts.select(
        "*",
        plan_repairs(
            F.expr(f"concat(symbols, if(closes, '{END}', ''))"), "start", "end"
        ).alias("plan"),
        F.expr("array_compact(array_prepend(turns.turn, last_turn)) as numbers"),
        F.expr(
            "array_prepend(transform(turns, t -> left(t.role, 1)), last_initial) as initials"
        ),
    ).selectExpr(
        *("conversation.conv_id", "part", "whole"),
        f"try_cast(nvl({span_sql} - size(array_distinct(numbers)), 0) as bigint) as gaps",
        *(
            f"bigint(size(filter(faults, f -> f = '{fault}'))) as {fault}"
            for fault in FAULTS
        ),
        f"bigint(size(filter(initials, {is_illegal_sql}))) as illegal",
        *(
            "plan.cost",
            "plan.audit",
            f"transform(plan.turns, {apply_edit_sql}) as turns",
        ),
    )


def _merge_part_reports(
    columns: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    for conv_id, conv_parts in groupby(parts, lambda part: part["conv_id"]):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            sha256(),
            b"",
        )
        for part in conv_parts:
            totals = {
                name: _try_add(total, part[name]) for name, total in totals.items()
            }
            audits.append(part["audit"])
            if part["script"]:
                digest.update(separator + part["script"].encode())
                separator = b"\n"
        string_fields = {
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | totals | string_fields], columns
        )


def _try_add(value: int | None, other: int | None) -> int | None:
    """Add like Spark's `try_add`, since gaps between extreme turn numbers can overflow 64 bits."""
    return None if None in (value, other) or value + other >= 2**63 else value + other
