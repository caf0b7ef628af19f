"""Test that the DataFrame helpers restore session config and avoid partition skew on hot keys."""

from functools import partial

from tests.compare import to_multiset
from tierpay.llm.frames import skew_join_groups, settle
from tierpay.session import run_concurrently


def test_concurrent_writes_restore_session_config(spark):
    before = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    run_concurrently(
        spark, *(partial(settle, spark.range(10**power)) for power in range(1, 8))
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == before
    )


def test_skew_join_keeps_hot_key_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(
        "tierpay.llm.frames.broadcast_if_small", lambda large_df: large_df
    )
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = skew_join_groups(df, df.groupBy("key").count(), "key", "count", 30_000)
    assert to_multiset(joined_df.select("count")) == {(1,): 20_000, (10_000,): 10_000}
    assert (
        max(to_multiset(joined_df.selectExpr("spark_partition_id()")).values()) < 4_000
    )
