"""Repartition once so that subsequent joins and aggregations need no further shuffle.

Sampling estimates the partition count and detects hot keys. It affects only the partitioning:
every row is processed, and results don't depend on the sample.
"""

from collections.abc import Callable, Collection
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.operators.joins import is_broadcastable, join_null_safe, union_by_name

ROWS_PER_TASK = 300_000

_SAMPLE_FRACTION = 0.01
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
# A key is hot above the _BUSY fraction of a task's rows, and indicates skew at the _UNEVEN
# fraction of all rows.
_BUSY, _UNEVEN = 0.25, 0.02


class PartitionPlan(NamedTuple):
    """Partition count (``tasks``), hot keys (``busy``) and whether skew is ruled out (``even``)."""

    tasks: int = 1
    busy: Collection = ()
    even: bool = False


def plan_partitions(df: DataFrame, key: str, fan_out: int = 1) -> PartitionPlan:
    """Plan a repartition by ``key``, assuming each row expands to ``fan_out`` rows in its task.

    No Spark job is triggered for a small table.
    """
    if is_broadcastable(df):
        return PartitionPlan()
    sample_size, key_counts = _count_frequent_keys(drawn(df), key)
    sample_rows_per_task = ROWS_PER_TASK * _SAMPLE_FRACTION / max(fan_out, 1)
    hot_keys = [
        value
        for value, count in key_counts.items()
        if count > _BUSY * sample_rows_per_task
    ]
    is_balanced = (
        not hot_keys and max(key_counts.values(), default=0) < _UNEVEN * sample_size
    )
    return PartitionPlan(
        max(ceil(sample_size / sample_rows_per_task), 1), hot_keys, is_balanced
    )


def estimate_num_partitions(df: DataFrame, fan_out: int = 1) -> int:
    """Estimate the partition count for the given ``fan_out``. Small tables skip the row count."""
    if is_broadcastable(df):
        return 1
    return max(ceil(df.count() * fan_out / ROWS_PER_TASK), 1)


def drawn(df: DataFrame) -> DataFrame:
    """Return a fixed-seed sample for estimating the data distribution."""
    return df.sample(fraction=_SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample: DataFrame, key: str, num_partitions: int) -> list:
    """Return the key values that would cause skew across ``num_partitions`` partitions."""
    sample_size, key_counts = _count_frequent_keys(sample, key)
    return [
        value
        for value, count in key_counts.items()
        if count > _BUSY * sample_size / num_partitions
    ]


def isin_null_safe(key: str, values: Collection) -> Column:
    """Test whether ``key`` is in ``values``, which may include null. The result is never null."""
    non_null_values = [value for value in values if value is not None]
    return F.when(F.isnull(key), None in values).otherwise(
        F.col(key).isin(non_null_values)
    )


def dealt(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, setting ``num_partitions`` explicitly if Spark might use fewer.

    Adaptive query execution coalesces partitions by compressed size, down to about one per core.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_partitions = min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > default_partitions
        else df.repartition(*keys)
    )


def repartition_with_preaggregation(
    df: DataFrame,
    key: str,
    preaggregate: Callable[[DataFrame], DataFrame],
    load: PartitionPlan | None = None,
) -> DataFrame:
    """Apply ``preaggregate`` to rows with hot keys, then repartition all rows by ``key``.

    Pre-aggregating every row would add a shuffle and save little when most keys have few rows.
    """
    load = load or plan_partitions(df, key)
    if load.busy:
        # Split with joins because Spark would propagate a key filter to the other side of
        # downstream joins, preventing shuffle reuse for that side.
        hot_keys = F.broadcast(
            df.sparkSession.tvf.explode(F.lit(list(load.busy))).toDF(key)
        )
        regular_rows, hot_rows = (
            join_null_safe(df, hot_keys, [key], how) for how in ("anti", "semi")
        )
        df = union_by_name([regular_rows, preaggregate(hot_rows)])
    return dealt(df, load.tasks, key)


def _count_frequent_keys(sample: DataFrame, key: str) -> tuple[int, dict]:
    """Return the sample size and the row counts of its most frequent keys."""
    counts = sample.rollup(key).agg(
        F.count("*").alias("drawn"), F.grouping(key).alias("is_total")
    )
    top_rows = counts.orderBy(F.desc("is_total"), F.desc("drawn")).take(
        1 + _MAX_HOT_KEYS
    )
    return (top_rows[0].drawn if top_rows else 0), {
        row[key]: row.drawn for row in top_rows[1:]
    }
