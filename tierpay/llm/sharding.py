"""Hilbert curve sharding, so that filters on any clustering dimension can skip files.

Each dimension is quantised by rank, so skewed values still spread over its axis. The curve visits
the cells of that grid in a locality-preserving order. A contiguous segment therefore covers a
narrow range of every dimension, whereas a lexicographic sort narrows only the first.

The curve is split into *range partitions* of roughly equal byte size. Their bounds and row offsets
are computed from the sort keys alone. Full rows are therefore shuffled once with no intermediate
materialisation, and long texts that are adjacent on the curve don't overload a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierpay.llm.frames import settle, spare_name
from tierpay.operators.ordering import with_running_sums

# Every task holds one boundary key per partition. Beyond this limit, partitions grow instead.
_MAX_RANGE_PARTITIONS = 100_000
_SAMPLES_PER_PARTITION = 16
_BYTES_PER_VALUE = 8


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    tie_breakers: Sequence[Column | str] = ("doc_id",),
    bits: int = 8,
    task_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, a gapless 0-based position within the shard.

    Shard row counts differ by at most one. Dimensions may have any orderable type, and each is
    split into ``2 ** bits`` quantile buckets, with nulls in the lowest. Rows in the same cell are
    ordered by ``tie_breakers``, which also spreads a skewed cell over many tasks. Each task sorts
    about ``task_bytes``, which has no effect on the result. ``df`` must be deterministic, as it is
    evaluated more than once.

    Assignment depends only on the dimensions and tie breakers, so identical texts may land in
    different shards. Duplicate rows each get a slot, empty input gives empty output, and existing
    columns named like the three added ones are replaced.
    """
    if num_shards < 1 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "there must be a shard, and from 1 to 63 bits over all dimensions"
        )

    def compute_curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(np.array(coordinates), bits))

    coordinates = [_quantile_bucket(df, dimension, bits) for dimension in dimensions]
    indexed = df.withColumn(
        "curve_index", F.arrow_udf(compute_curve_index, "long")(*coordinates)
    )
    sort_columns = [
        F.col(column) if isinstance(column, str) else column
        for column in ("curve_index", *tie_breakers)
    ]
    sort_key = F.struct(
        *(column.alias(f"by_{i}") for i, column in enumerate(sort_columns))
    )
    keys = settle(
        indexed.select(sort_key.alias("key"), _estimate_row_bytes(df).alias("bytes"))
    )
    bounds, num_partitions = _sample_range_bounds(keys, task_bytes)

    partition_column = spare_name("stretch")
    offset_column = spare_name("offset")
    counts_df = keys.groupBy(
        _search_sorted(bounds, num_partitions, F.col("key")).alias(partition_column)
    ).count()
    sizes = counts_df.toArrow().sort_by(partition_column)
    counts = sizes["count"].to_numpy()
    offsets = pa.table(
        {
            partition_column: sizes[partition_column],
            offset_column: np.cumsum(counts) - counts,
        }
    )
    local_index = (
        F.row_number().over(Window.partitionBy(partition_column).orderBy(*sort_columns))
        - 1
    )
    ranked = (
        indexed.withColumn(
            partition_column, _search_sorted(bounds, num_partitions, sort_key)
        )
        .repartitionById(num_partitions, partition_column)
        .join(F.broadcast(df.sparkSession.createDataFrame(offsets)), partition_column)
        .withColumn(offset_column, F.col(offset_column) + local_index)
    )
    return ranked.withColumns(
        _assign_shard_slots(offset_column, int(counts.sum()), num_shards)
    ).drop(partition_column, offset_column)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new ``path``, partitioned by shard and sorted by slot; read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a pruning manifest with each shard's ``min``, ``max`` and ``nulls`` per dimension."""
    bounds = [
        F.struct(
            F.min(name).alias("min"),
            F.max(name).alias("max"),
            F.count_if(F.isnull(name)).alias("nulls"),
        ).alias(name)
        for name in dimensions
    ]
    return sharded.groupBy("shard").agg(*bounds)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one row of coordinates per axis.

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = coordinates.astype(np.int64)
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflected = axis >> level & 1 == 1
            swap_bits = np.where(reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(reflected, low_mask, swap_bits)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantile_bucket(df: DataFrame, dimension: str, bits: int) -> Column:
    """Return how many of the dimension's ``2 ** bits - 1`` exact quantiles are below each value."""
    values = df.select(F.col(dimension).alias("value")).dropna()
    total = max(values.count(), 1)
    num_buckets = 1 << bits
    ranked = with_running_sums(
        values.groupBy("value").count(), [], ["value"], reached="count"
    )
    quantiles = ranked.selectExpr(
        "value",
        "reached",
        f"reached * {num_buckets} DIV {total} - (reached - count) * {num_buckets} DIV {total} AS spanned",
    ).filter("spanned > 0")
    sorted_quantiles = sorted(quantiles.collect(), key=lambda row: row.reached)
    splits = [row.value for row in sorted_quantiles for _ in range(row.spanned)]
    bounds = F.lit(splits).cast(f"array<{values.dtypes[0][1]}>")
    return _search_sorted(bounds, num_buckets, F.col(dimension))


def _search_sorted(bounds: Column, num_buckets: int, value: Column) -> Column:
    """Count the entries of the sorted array ``bounds`` below ``value``, using binary search.

    The count must be less than ``num_buckets``.
    """

    def advance(index: Column, step: Column) -> Column:
        return index + F.when(F.get(bounds, index + step - 1) < value, step).otherwise(
            0
        )

    steps = [1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))]
    return F.aggregate(F.lit(steps).cast("array<int>"), F.lit(0), advance)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes from string and binary lengths and array and map sizes."""
    row_bytes = F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        if dtype.startswith(("string", "binary")):
            row_bytes += F.zeroifnull(F.octet_length(column))
        elif dtype.startswith(("array", "map")):
            row_bytes += (
                F.greatest(F.size(column), F.lit(0)).cast("long") * _BYTES_PER_VALUE
            )
    return row_bytes


def _sample_range_bounds(keys: DataFrame, task_bytes: int) -> tuple[Column, int]:
    """Return the sorted upper bounds of all partitions but the last, and the partition count.

    Keys are sampled in proportion to their row size. The sample only affects load balancing.
    """
    total_bytes = keys.agg(F.sum("bytes")).first()[0] or 1
    parallelism = keys.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(
        max(math.ceil(total_bytes / task_bytes), parallelism), _MAX_RANGE_PARTITIONS
    )
    sampled = keys.filter(
        F.rand(0) * total_bytes
        < F.col("bytes") * (target_partitions * _SAMPLES_PER_PARTITION)
    )
    sorted_keys = F.sort_array(F.collect_list("key"))
    bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_PARTITION == 0)
    # Serialise to JSON so that keys of any type can be passed back to Spark as a single literal.
    bounds_json, num_bounds = sampled.agg(F.to_json(bounds), F.size(bounds)).first()
    schema = f"array<{keys.dtypes[0][1]}>"
    return F.sort_array(F.from_json(F.lit(bounds_json), schema)), num_bounds + 1


def _assign_shard_slots(
    rank_column: str, num_rows: int, num_shards: int
) -> dict[str, Column]:
    """Return the ``shard`` and ``slot`` expressions for a global rank in ``[0, num_rows)``."""
    shard_expr = f"({rank_column} * {num_shards} DIV {max(num_rows, 1)})"
    return {
        "shard": F.expr(f"int({shard_expr})"),
        "slot": F.expr(
            f"{rank_column} - ({shard_expr} * {num_rows} + {num_shards - 1}) DIV {num_shards}"
        ),
    }
