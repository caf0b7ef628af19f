"""Ingest streaming sales into a table partitioned by month, and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierpay.functions.decimals import total
from tierpay.functions.months import month_number
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.scoping import rejection_reason
from tierpay.sources.schemas import MONTHLY_SALES_SCHEMA, to_ddl
from tierpay.streaming.feeds import start_writer


class SalesLanding:
    """Writes ``<folder>/sales`` and ``<folder>/quarantine`` using exactly-once file sinks.

    There is no watermark and no deduplication: corrections are accepted however late they arrive,
    and identical rows represent separate sales.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(
        self, sales_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start both sinks. See ``start_writer`` for trigger interval semantics."""
        validated_df = sales_df.withColumn("reason", rejection_reason())
        writers = {
            "sales": validated_df.filter("reason IS NULL")
            .drop("reason")
            .writeStream.partitionBy(*MONTH_KEYS),
            "quarantine": validated_df.filter("reason IS NOT NULL").writeStream,
        }
        return [
            start_writer(
                writer.format("parquet").option("path", f"{self._folder}/{name}"),
                f"{self._folder}/checkpoint/{name}",
                trigger_interval,
            )
            for name, writer in writers.items()
        ]

    def sales(self) -> DataFrame:
        """Return the rows ingested so far, with the ``monthly_sales`` schema."""
        landed_df = self._spark.read.schema(to_ddl(MONTHLY_SALES_SCHEMA)).parquet(
            f"{self._folder}/sales"
        )
        return landed_df.select(*MONTHLY_SALES_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined so far, with their rejection ``reason``."""
        schema_ddl = to_ddl({**MONTHLY_SALES_SCHEMA, "reason": "string"})
        return self._spark.read.schema(schema_ddl).parquet(f"{self._folder}/quarantine")

    def load_report(self, closing_day: int = 3) -> DataFrame:
        """Return row counts and the landed amount per load date and sales month.

        A month closes on ``closing_day`` of the next month; rows loaded on or after that are late.
        """
        shifted_load_date = F.date_sub(F.to_date("loaded_at"), closing_day - 1)
        is_late = (
            F.year(shifted_load_date) * 12 + F.month(shifted_load_date) - 1
            > month_number()
        )
        is_valid = F.isnull("reason")
        return (
            self.sales()
            .unionByName(self.quarantine(), allowMissingColumns=True)
            .groupBy(F.to_date("loaded_at").alias("load_date"), *MONTH_KEYS)
            .agg(
                F.count_if(is_valid).alias("landed_rows"),
                F.count_if(is_valid & is_late).alias("late_rows"),
                F.count("reason").alias("quarantined_rows"),
                total("if(reason IS NULL, net_amount, 0)").alias("landed_amount"),
            )
        )
