"""Test salted joins against unsalted joins, with AQE and automatic broadcast joins disabled."""

import pytest
from pyspark.sql import functions as F

from reelrank.llm.salting import HotKeys
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def plain(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def rows(plain):
    """Return skewed rows: a third have key 0 (half of them identical), about 10% a null key."""
    return plain.range(30_000, numPartitions=24).selectExpr(
        "case when id % 3 = 0 then 0 when id % 7 > 0 then id % 499 + 1 end as key",
        "if(id % 6 = 0, -1, id) as value",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_known", [0, 1])
def test_salted_join_matches_unsalted_join(plain, rows, how, first_known):
    lookup = plain.range(first_known, 400).selectExpr("id as key", "-id as fact")
    hot_keys = HotKeys.of(rows.groupBy("key").count(), "key")
    assert len(hot_keys.parts) == 2
    assert collect_sorted_rows(hot_keys.join(rows, lookup, how)) == collect_sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_hot_key_is_spread_across_partitions(plain, rows):
    hot_keys = HotKeys.of(rows.groupBy("key").count(), "key")
    joined = hot_keys.join(rows, plain.range(400).toDF("key"))
    result = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert result[result.key == 0].task.value_counts().max() < 10_000 / 3


def test_salting_adds_at_most_two_lookup_rows_per_partition(plain):
    key_counts = plain.range(1, 5000).selectExpr(
        "id as key", "bigint(1e12 / id) as count"
    )
    salt_counts = HotKeys.of(key_counts, "key").parts
    assert 0 < sum(salt_counts.values()) - len(salt_counts) <= 2 * 16
    assert HotKeys.of(key_counts.where("false"), "key").parts == {}
