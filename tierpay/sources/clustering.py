"""A clustered Parquet layout that enables data skipping for key lookups.

Each row is stored with the hash *bucket* of its key. Rows in a bucket are co-located, so a bucket
predicate pushed down to the scan skips row groups and pages with no matching buckets.
Unlike a list of keys, a list of buckets is bounded in size and also handles null keys.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tierpay.sources.scratch import COMPRESSION_CODEC

BUCKET_COLUMN = "key_bucket"
NUM_BUCKETS = 1 << 14
ROWS_PER_GROUP, ROWS_PER_PAGE = 20_000, 200

# Only IN lists this short are pushed down to Parquet as equality filters, which let it skip pages
# as well as row groups.
_SHORT_LIST, _MOST_SHORT_LISTS = 10, 32
# Above this many buckets, the filter costs more to plan and evaluate than it saves.
_MAX_FILTER_BUCKETS = NUM_BUCKETS // 8


def with_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``BUCKET_COLUMN``, the hash bucket of the ``keys`` columns."""
    return df.withColumn(BUCKET_COLUMN, _compute_bucket(keys))


def writer(
    df: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrameWriter:
    """Return a writer that adds ``BUCKET_COLUMN`` and clusters each partition by ``keys``.

    ``rebalance`` can be disabled if ``df`` is already partitioned by bucket.
    """
    sort_cols = [*partition_cols, BUCKET_COLUMN, *keys]
    bucketed_df = with_bucket(df, keys)
    if rebalance:
        # Rebalance by bucket only, so a key's similar rows from different months compress together.
        bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
    row_limits = {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
    }
    return bucketed_df.sortWithinPartitions(sort_cols).write.options(
        **row_limits, compression=COMPRESSION_CODEC
    )


def near(lookup_df: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL bucket predicate matching all keys in ``lookup_df``, and possibly others."""
    (buckets,) = lookup_df.agg(F.collect_set(_compute_bucket(keys))).first()
    if len(buckets) > _MAX_FILTER_BUCKETS:
        return "true"
    batch_size = (
        _SHORT_LIST if len(buckets) <= _SHORT_LIST * _MOST_SHORT_LISTS else len(buckets)
    )
    in_lists = (
        ", ".join(map(str, batch)) for batch in batched(sorted(buckets), batch_size)
    )
    predicate = " OR ".join(f"{BUCKET_COLUMN} IN ({in_list})" for in_list in in_lists)
    return f"({predicate or 'false'})"


def _compute_bucket(keys: Sequence[str]) -> Column:
    # Cast to string so that a key has the same hash regardless of its integer type.
    return F.pmod(
        F.hash(*(F.col(key).cast("string") for key in keys)), F.lit(NUM_BUCKETS)
    )
