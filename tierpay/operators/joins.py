"""Join and union helpers for large, skewed and dirty inputs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE
from tierpay.operators.keys import MONTH_KEYS

# Tens of megabytes for a lookup table with a few narrow columns.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, entries: str = "1"
) -> DataFrame:
    """Broadcast a narrow lookup if Spark's size estimate or, failing that, its row count is small.

    Spark overestimates the size of join results and would shuffle the fact table before learning
    the actual size. Larger lookups are returned unchanged and use a shuffle join. ``entries`` is
    a SQL expression giving each row's weight in the count, for rows that contain arrays.
    """
    if is_broadcastable(lookup):
        return F.broadcast(lookup)
    num_entries = lookup.selectExpr(f"coalesce(sum({entries}), 0)").collect()[0][0]
    return F.broadcast(lookup) if num_entries <= max_rows else lookup


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows to avoid join fan-out, recording each row's count in ``copies``."""
    return rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))


def scale_by_copies(measure: str) -> str:
    """Return SQL that multiplies ``measure`` by ``copies``, skipping the usual single-copy case."""
    return f"if(copies > 1, CAST({measure} * copies AS {AMOUNT_TYPE}), {measure})"


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate grouped by the same, possibly skewed, keys.

    Spark would reuse the aggregate's partitioning, which prevents skew join optimisation. Adding
    a hash of the keys as an extra join key reshuffles both sides, so Spark can split a hot key.
    """
    key_hash = F.xxhash64(*keys)
    rows, summary = (side.withColumn("key_hash", key_hash) for side in (rows, summary))
    return rows.join(summary, ["key_hash", *keys], how).drop("key_hash")


def join_within_month(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join on ``keys``, and also on the month if the left side has month columns.

    The month is matched with a range predicate to keep it out of the shuffle key. A side already
    partitioned by ``keys`` is therefore not reshuffled, and a key's near-identical monthly rows
    stay adjacent and compress to little more than one row. That compression can make large inputs
    look small enough to broadcast, so a sort-merge join is forced.
    """
    right_aliases = {
        name: f"their_{name}" for name in MONTH_KEYS if name in left.columns
    }
    conditions = [
        f"{name} >= {alias} AND {name} <= {alias}"
        for name, alias in right_aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_aliases).hint("merge"), list(keys)
    )
    return joined.filter(" AND ".join(["true", *conditions])).drop(
        *right_aliases.values()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"their_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda rows, df: rows.unionByName(df, allowMissingColumns=True), dfs)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark would auto-broadcast the DataFrame, without triggering a job."""
    threshold_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )
