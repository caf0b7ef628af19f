"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Parquet compression codec for tables with highly repetitive names and codes.
COMPRESSION_CODEC = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tierpay-"))
    return context.getCheckpointDir()


def make_scratch_path(
    spark: SparkSession, prefix: str, under: str | None = None
) -> str:
    """Return a unique path inside ``under``, which defaults to the shared folder."""
    return f"{under or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, under: str | None = None, codec: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch path and read them back, so they are computed only once.

    Parquet is preferred to ``checkpoint()`` because it allows column pruning and gives the
    optimizer the actual size, whereas a checkpoint keeps an estimate that every join inflates.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows", under)
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)
