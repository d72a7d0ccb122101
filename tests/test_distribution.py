"""Test that broadcast and salted joins return the same rows, and that salting spreads a hot key across partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sensefinder.operators import ranking
from sensefinder.operators.distribution import (
    BROADCAST_LIMIT_SETTING,
    ROWS_PER_SALT_SETTING,
    run_concurrently,
    lookup_join,
)

NO_BROADCAST = {
    BROADCAST_LIMIT_SETTING: "-1",
    ROWS_PER_SALT_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_balances_partitions(
    spark, configure, how
):
    skewed_df = spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id DIV 2 AS key", "id AS value")
    expected = Counter(skewed_df.join(lookup_df, "key", how).collect())
    configure(NO_BROADCAST)
    joined_rows = (
        lookup_join(skewed_df, lookup_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined_rows) == expected
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 4


def test_top_n_row_numbers_are_unchanged_above_single_task_limit(spark, monkeypatch):
    df = spark.range(100).selectExpr("id * 37 % 100 AS value")
    for single_task_limit in (1000, 5):
        monkeypatch.setattr(ranking, "LONGEST_HEAD", single_task_limit)
        top_n_df = ranking.top_n_with_row_number(df, 20, "place").select(
            "place", "value"
        )
        assert sorted(top_n_df.collect()) == [(value + 1, value) for value in range(20)]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
