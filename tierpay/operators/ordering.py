"""Running sums and ranks over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierpay.sources.scratch import materialize


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column | str
) -> DataFrame:
    """Add a running sum of each value per non-null ``keys``. Sum ``lit(1)`` for a row number.

    A plain window would sort each group in a single task. Instead, this range-partitions the rows
    evenly, sums within each partition and adds the preceding partitions' totals as an offset.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "range_no"]
    start = Window.unboundedPreceding
    offset_window = Window.partitionBy(*keys).orderBy("range_no").rowsBetween(start, -1)
    sum_window = (
        Window.partitionBy(range_keys)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    offsets = partitioned.groupBy(range_keys).agg(
        *(
            F.sum(F.sum(value)).over(offset_window).alias(name)
            for name, value in values.items()
        )
    )
    running_sums = {
        name: F.coalesce(name, F.lit(0)) + F.sum(value).over(sum_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_sums).drop("range_no")
    )
