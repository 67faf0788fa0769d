"""Candidate lists packed into arrays for efficient shuffles and joins by user.

A packed row has a `user_id`, the `movie_ids` and `scores` of consecutive ranks, and their
`first_rank`. Spark then sorts and joins one row per list instead of one per candidate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.schema import TABLE_SCHEMAS, to_ddl

PACKED_COLUMN_TYPES = {
    "user_id": "bigint",
    "movie_ids": "array<bigint>",
    "scores": "array<double>",
    "first_rank": "int",
}


def pack_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a task's (user, movie, score, rank) batch into one row per run of consecutive ranks."""
    user_ids, movie_ids, scores, ranks = batch.columns
    is_run_start = np.ones(len(batch), bool)
    is_run_start[1:] = (np.diff(user_ids.to_numpy()) != 0) | (
        np.diff(ranks.to_numpy()) != 1
    )
    run_starts = np.flatnonzero(is_run_start)
    offsets = pa.array(np.append(run_starts, len(batch)), pa.int32())
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values) for values in (movie_ids, scores)
    )
    return pa.record_batch(
        [user_ids.take(run_starts), *list_arrays, ranks.take(run_starts)],
        list(PACKED_COLUMN_TYPES),
    )


def pack_lists(candidates: DataFrame) -> DataFrame:
    """Pack candidates without a shuffle, unless already packed. A list may span several rows."""
    if "movie_ids" in candidates.columns:
        return candidates
    df = candidates.select(*TABLE_SCHEMAS["candidates"])
    return df.mapInArrow(
        lambda batches: map(pack_batch, batches), to_ddl(PACKED_COLUMN_TYPES)
    )


def unpack_lists(packed_df: DataFrame) -> DataFrame:
    """Explode packed lists into one row per candidate, keeping any extra columns at the end."""
    return packed_df.selectExpr(
        "*", "posexplode(movie_ids) as (_place, movie_id)"
    ).selectExpr(
        "user_id",
        "movie_id",
        "get(scores, _place) as candidate_score",
        "first_rank + _place as retrieval_rank",
        *packed_df.drop(*PACKED_COLUMN_TYPES).columns,
    )
