"""Tests for exact classification metrics computed from sorted runs of scores."""

import pytest
from reelrank.operators.classification import classification_metrics


@pytest.mark.parametrize("count", [0, 1, 30_000])
def test_packed_metrics_match_unpacked_metrics(spark, count):
    scores_df = spark.range(0, count, 1, 5).selectExpr(
        "if(id % 50 = 0, null, id % 3) as part",
        "case when id % 3 = 2 then 1 when id % 41 > 0 then int(id * 7 % 11 > 4) end as label",
        """case when id % 4 = 0 then 0.5d when id % 999 = 1 then double('nan')
                when id % 97 > 0 then id * 7919 % 5003 / 5003 end as score""",
    )
    unpacked, packed = (
        {
            row.part: row
            for row in classification_metrics(
                scores_df, ["part"], packed=is_packed
            ).collect()
        }
        for is_packed in (False, True)
    )
    assert packed.keys() == unpacked.keys()
    for group_key, row in unpacked.items():
        assert packed[group_key][:-1] == row[:-1]
        assert packed[group_key].log_loss == (
            row.log_loss and pytest.approx(row.log_loss, rel=1e-12)
        )
