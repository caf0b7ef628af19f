"""Save the current master data as a monthly snapshot in the history tables."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tierpay.functions.months import Month, in_months
from tierpay.jobs.logbook import logged
from tierpay.operators.keys import MONTH_KEYS
from tierpay.run import HISTORY
from tierpay.session import run_concurrently
from tierpay.sources.inputs import Inputs
from tierpay.sources.schemas import (
    CUSTOMER_HISTORY_SCHEMA,
    DEPOTS_SCHEMA,
    PRODUCT_HISTORY_SCHEMA,
)
from tierpay.sources.tables import PartitionedTable


class MasterHistory:
    """The three snapshot tables, partitioned by month and named as ``Inputs`` expects."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.customers = PartitionedTable(
            spark,
            f"{base_dir}/customer_history.parquet",
            CUSTOMER_HISTORY_SCHEMA,
            MONTH_KEYS,
        )
        self.products = PartitionedTable(
            spark,
            f"{base_dir}/product_history.parquet",
            PRODUCT_HISTORY_SCHEMA,
            MONTH_KEYS,
        )
        self.depots = PartitionedTable(
            spark,
            f"{base_dir}/depots.parquet",
            DEPOTS_SCHEMA,
            ["position", *MONTH_KEYS],
            derived={"position": "is_current"},
        )

    def adopt(self, inputs: Inputs) -> None:
        """Initialize new history tables from the existing ones in ``inputs``."""
        inputs.check("customer_history", "product_history", "depots")
        run_concurrently(
            inputs.spark,
            partial(self.customers.create, inputs["customer_history"]),
            partial(self.products.create, inputs["product_history"]),
            partial(self.depots.create, inputs["depots"]),
        )

    def take_snapshot(self, inputs: Inputs, month: Month) -> None:
        """Snapshot both entities' current master data, overwriting any snapshot for ``month``.

        Runs look up the latest snapshot in the depot history, so depots are written last. This keeps
        a new month hidden from readers until its customers and products are fully written.
        """
        month_predicate = in_months([month.checked()])
        month_cols = {"year": F.lit(month.year), "month": F.lit(month.month)}
        with logged(f"master snapshot {month}"):
            inputs.check("customers", "products", "depots")
            run_concurrently(
                inputs.spark,
                partial(
                    self.customers.replace,
                    month_predicate,
                    inputs["customers"].withColumns(month_cols),
                ),
                partial(
                    self.products.replace,
                    month_predicate,
                    inputs["products"].withColumns(month_cols),
                ),
            )
            depots_df = inputs["depots"].filter("is_current")
            self.depots.replace(
                f"position = {HISTORY} AND {month_predicate}",
                depots_df.withColumns({**month_cols, "is_current": F.lit(False)}),
            )
