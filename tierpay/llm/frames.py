"""DataFrame helpers shared by the operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.operators.joins import broadcast_if_small
from tierpay.sources.files import OwnedFolder
from tierpay.sources.scratch import materialize, get_shared_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of previous config values, with one entry for each write in progress.
_settings_to_restore: dict[SparkSession, list[str]] = {}
_settings_lock = Lock()

_MOST_HOT_KEYS, _LEAST_HOT_ROWS = 100_000, 100

Materializer = Callable[[DataFrame], DataFrame]


def settle(rows: DataFrame, under: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage, read them back and clean up their shuffle files.

    The shuffle files are no longer needed, but Spark would keep them until garbage collection.
    """
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, under)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``settle`` function whose temporary tables are deleted when the context exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark))
    try:
        yield partial(settle, under=folder.path)
    finally:
        folder.discard()


def spare_name(purpose: str) -> str:
    """Generate a unique temporary column name that won't collide with the caller's columns."""
    return f"{purpose}_{uuid.uuid4().int}"


def row_key(id_column: str, text_column: str) -> Column:
    """Build an (id, text hash) key that distinguishes documents with null or duplicate ids.

    Identical rows have the same key.
    """
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash")
    )


def required_block_count(load: Column, capacity: int) -> Column:
    """Return the number of blocks of size ``capacity`` needed to hold ``load``, at least one."""
    return F.greatest(F.ceil(load / capacity), F.lit(1)).cast("int")


def explode_block_ids(num_blocks: Column | int) -> Column:
    """Generate one row per block id, from 0 to ``num_blocks - 1``."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks) - 1))


def skew_join_groups(
    rows: DataFrame, groups: DataFrame, join_key: str, size_column: str, total_rows: int
) -> DataFrame:
    """Inner-join ``rows`` to ``groups``, broadcasting hot keys to avoid skew.

    ``groups`` must be narrow, with one row per ``join_key`` and the group size in ``size_column``.
    Only a few groups can exceed a fixed fraction of ``total_rows``, so those are safe to broadcast.
    The remaining groups are too small to overload a task.
    """
    is_hot = F.col(size_column) > max(_LEAST_HOT_ROWS, total_rows // _MOST_HOT_KEYS)
    hot_groups = F.broadcast(groups.filter(is_hot))
    cold_groups = broadcast_if_small(groups.filter(~is_hot))
    return rows.join(hot_groups, join_key).union(
        rows.join(hot_groups, join_key, "left_anti").join(cold_groups, join_key)
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    with _settings_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _settings_to_restore[spark].pop())
            if not _settings_to_restore[spark]:
                del _settings_to_restore[spark]
