"""Shared test helpers."""

import json
import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelrank.queries.candidates_sql import HOLDOUT_VIEWS
from reelrank.runtime import create_small_df
from reelrank.schema import TABLE_SCHEMAS, to_ddl


def sample_dir(scale: str) -> str:
    """Return the sample data directory for scale factor `sf0.001`, `sf0.01` or `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb_query(data_dir, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir` and any `extra_tables`."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            files = table / "**" / "*.parquet" if table.is_dir() else table
            connection.execute(f"create view {table.stem} as select * from '{files}'")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def create_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples; `schema` is a DDL string or the name of a known table."""
    schema = to_ddl(TABLE_SCHEMAS[schema]) if schema in TABLE_SCHEMAS else schema
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def read_json(*path_parts):
    """Parse the JSON file at the path formed by joining `path_parts`."""
    return json.loads(Path(*path_parts).read_text())


def get_file_mtimes(*path_parts) -> dict[Path, int]:
    """Map every file under the joined `path_parts` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(*path_parts).rglob("*")
        if file.is_file()
    }


def pairwise_auc(labels, scores) -> float:
    """Compute a reference AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels > 0, None] - scores[labels == 0]
    return float((np.sign(margins).mean() + 1) / 2)


def ndcg_at_10(ranked_pdf, rank_col: str, data_dir: str) -> float:
    """Compute a reference mean NDCG@10 for a pandas DataFrame against all test-set positives."""
    query = f"with {HOLDOUT_VIEWS} select user_id, count(*) as n from positives group by all"
    user_ndcgs = []
    for user in run_duckdb_query(data_dir, query).to_pylist():
        hit_ranks = ranked_pdf[
            (ranked_pdf.user_id == user["user_id"]) & (ranked_pdf.label == 1)
        ][rank_col]
        ideal_dcg = sum(1 / math.log2(index + 2) for index in range(min(user["n"], 10)))
        user_ndcgs.append(
            sum(1 / math.log2(rank + 1) for rank in hit_ranks if rank <= 10) / ideal_dcg
        )
    return float(np.mean(user_ndcgs))


def mean_graded_ndcg(pdf, score_col: str) -> float:
    """Compute mean NDCG@10 for a pandas DataFrame ranked by `score_col`, using grades as gains."""

    def dcg(labels) -> float:
        return (labels[:10] / np.log2(np.arange(len(labels[:10])) + 2)).sum()

    ranked_pdf = pdf.sort_values([score_col, "movie_id"], ascending=[False, True])
    labels_per_user = (
        group.to_numpy() for _, group in ranked_pdf.groupby("user_id").label
    )
    return np.mean(
        [dcg(labels) / (dcg(-np.sort(-labels)) or 1) for labels in labels_per_user]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        _assert_same_values(
            name, pc.list_value_length(actual), pc.list_value_length(expected)
        )
        return _assert_same_values(name, actual.flatten(), expected.flatten())
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type} instead of {expected.type}"
    actual_values, expected_values = (
        np.asarray(array.drop_null()) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values, expected_values, 1e-10, 1e-12, equal_nan=False, err_msg=name
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
