"""Maintain the latest master record per customer from snapshot rows that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.scoping import rejection_reason
from tierpay.session import run_concurrently
from tierpay.sources.schemas import CUSTOMER_HISTORY_SCHEMA, CUSTOMERS_SCHEMA
from tierpay.sources.tables import PartitionedTable
from tierpay.streaming.batches import BatchTable
from tierpay.streaming.feeds import start_writer

_KEY_COLUMNS = ["entity", "customer_key"]


def latest_records(history: DataFrame) -> DataFrame:
    """Return the latest record per customer, breaking ties by greatest value in column order."""
    ordering_columns = [
        *MONTH_KEYS,
        *(name for name in CUSTOMERS_SCHEMA if name not in _KEY_COLUMNS),
    ]
    latest_df = history.groupBy(_KEY_COLUMNS).agg(
        F.max(F.struct(*ordering_columns)).alias("newest")
    )
    return latest_df.select(*_KEY_COLUMNS, "newest.*").select(*CUSTOMER_HISTORY_SCHEMA)


class CustomerUpsert:
    """Consumes a ``customer_history`` stream. ``result.read()`` returns one row per customer.

    Each micro-batch stores only its own latest records, which are merged on read. The merge takes
    a maximum, so it is idempotent under replay and independent of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.result = BatchTable(
            spark, f"{folder}/result", CUSTOMER_HISTORY_SCHEMA, latest_records
        )
        self.set_aside = PartitionedTable(
            spark,
            f"{folder}/set_aside",
            {**CUSTOMER_HISTORY_SCHEMA, "reason": "string", "batch_id": "bigint"},
            ["batch_id"],
        )

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the stream. See ``start_writer`` for trigger interval semantics."""
        writer = stream_df.writeStream.foreachBatch(self.apply)
        return start_writer(writer, f"{self._folder}/checkpoint", trigger_interval)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, upserting valid rows and quarantining invalid ones."""
        validated_df = batch_df.withColumns(
            {"reason": rejection_reason(), "batch_id": F.lit(batch_id)}
        )
        run_concurrently(
            self._spark,
            partial(
                self.set_aside.overwrite_partitions,
                validated_df.filter("reason IS NOT NULL"),
            ),
            partial(self.result.add, validated_df.filter("reason IS NULL"), batch_id),
        )
