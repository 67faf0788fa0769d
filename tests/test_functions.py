"""Column expressions and array helpers."""

import math
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelrank.functions.batches import (
    top_k_indices,
    to_list_array,
    to_matrix,
    normalize_rows,
    rebatch_by_key,
)
from reelrank.functions.clock import epoch_seconds_to_date, day_of_week, hour_of_day
from reelrank.functions.labels import (
    binary_label,
    label_source,
    relevance_grade,
    sample_weight,
)
from reelrank.functions.numeric import age_band
from reelrank.functions.parsing import parse_field, parse_year
from reelrank.functions.vectors import match_score
from reelrank.operators.ranking_features import sanitize_features
from tests.support import create_df


def evaluate_columns(spark, schema: str, values, *columns) -> dict:
    rows = (
        create_df(spark, schema, [(value,) for value in values])
        .select("*", *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_ratings_map_to_label_grade_source_and_weight(spark):
    expected = {
        None: (None, 0, "unobserved", 0.3),
        0: (0, 0, "observed_negative", 1.0),
        2: (0, 0, "observed_negative", 1.0),
        3: (None, 1, "rating_3", 1.0),
        4: (1, 2, "rating_4", 1.0),
        5: (1, 3, "rating_5", 1.0),
        10: (1, 3, "rating_5", 1.0),
    }
    label_columns = (binary_label(), relevance_grade(), label_source(), sample_weight())
    assert evaluate_columns(spark, "rating int", expected, *label_columns) == expected


def test_parse_year_accepts_only_valid_dates(spark):
    expected = {
        "01-Jan-1995": 1995,
        " 4-FEB-1971 ": 1971,
        "13/2/1971": 1971,
        "29-Feb-2000": 2000,
        **dict.fromkeys(
            ["29-Feb-1900", "2/13/1971", "4-Feb-71", "4-Feb-1971\n", "junk", "", None]
        ),
    }
    assert (
        evaluate_columns(spark, "day string", expected, parse_year("day")) == expected
    )


def test_integers_are_parsed_strictly(spark):
    expected = {
        "+007": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", " 1", "1\n", "1.0", "1e3", "-", "١", "", None]),
    }
    assert (
        evaluate_columns(spark, "text string", expected, parse_field("text", "int"))
        == expected
    )


def test_calendar_fields_use_utc(spark):
    utc_datetimes = {
        seconds: datetime.fromtimestamp(seconds, timezone.utc)
        for seconds in (-86_401, -1, 0, 86_399, 1_700_000_000)
    }
    fields = (hour_of_day("at"), day_of_week("at"), epoch_seconds_to_date("at"))
    assert evaluate_columns(spark, "at bigint", utc_datetimes, *fields) == {
        seconds: (utc.hour, utc.weekday(), utc.date())
        for seconds, utc in utc_datetimes.items()
    }


def test_boundary_age_falls_in_higher_band(spark):
    expected = {None: None, -1: 0, 17: 0, 18: 1, 54: 4, 55: 5, 999: 5}
    assert evaluate_columns(spark, "age int", expected, age_band()) == expected


def test_match_score_for_known_dot_products(spark):
    expected = {0.0: 0.5, 0.6: 0.952574, 1.0: 0.993307, -1e6: 0.0}
    scores = evaluate_columns(spark, "x double", expected, match_score("x"))
    assert scores == pytest.approx(expected, abs=1e-6)


def test_missing_and_non_finite_features_become_zero(spark):
    values = [(1.5,), (None,), (math.nan,), (math.inf,), (-math.inf,)]
    sanitized_df = sanitize_features(
        create_df(spark, "x double", values), ["x", "absent"]
    )
    assert list(map(tuple, sanitized_df.collect())) == [(1.5, 0.0)] + [(0.0, 0.0)] * 4


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=12),
        elements=st.integers(-2, 2),
    ),
    st.integers(1, 14),
)
def test_top_k_indices_match_stable_sort(scores, k):
    assert (top_k_indices(scores, k) == np.argsort(-scores, kind="stable")[:, :k]).all()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 5), st.integers(1, 9))
def test_rebatching_preserves_rows_and_never_splits_a_key(keys, batch_rows, table_rows):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_rows)
    chunks = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, "key", table_rows)
    ]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


def test_sliced_list_array_round_trip_and_row_normalization():
    matrix = np.array([[3.0, 4.0], [0.0, 0.0], [0.0, -2.0]])
    assert to_matrix(to_list_array(matrix).slice(1), 2).tolist() == matrix[1:].tolist()
    assert normalize_rows(matrix).tolist() == [[0.6, 0.8], [0.0, 0.0], [0.0, -1.0]]
