"""Tests for lookup joins with and without broadcasting."""

import pytest
from pyspark.sql import functions as F

from plyworks.llm.joins import BROADCAST_ROWS_SETTING, look_up
from plyworks.runtime.session import configured


@pytest.mark.parametrize("limit, is_broadcast", [("30000", True), ("10", False)])
def test_matches_hot_null_key_without_partition_skew(
    spark, capsys, limit, is_broadcast
):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, settings | {BROADCAST_ROWS_SETTING: limit}):
        joined_df = look_up(
            df, df.groupBy("key").count(), F.col("id"), key=F.col("key")
        )
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("match.count"))
            .collect()
        )
        joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert max(count for _, count, _ in partition_stats) < 30_000 / 4
    assert sum(total for _, _, total in partition_stats) == 10_000**2 + 20_000
