"""Month-to-date attainment per rep and product group, updated incrementally as sales arrive."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tierpay.functions.decimals import (
    AMOUNT_TYPE,
    PACKS_TYPE,
    to_amount,
    sum_packs_sql,
    totals,
)
from tierpay.functions.months import Month
from tierpay.operators.commissions import group_commission, with_attainment
from tierpay.operators.dealing import (
    dealt,
    repartition_with_preaggregation,
    estimate_num_partitions,
)
from tierpay.operators.joins import broadcast_if_small
from tierpay.operators.keys import EMPLOYEE_KEYS, MONTH_KEYS, RUN_KEYS
from tierpay.operators.targets import group_targets
from tierpay.sources.tables import PartitionedTable
from tierpay.streaming.monthly import MonthlyStream

_LINE_KEY_SCHEMA = {
    "year": "int",
    "month": "int",
    "region": "int",
    "employee_id": "string",
    "product_group": "string",
}
_RESULT_SCHEMA = _LINE_KEY_SCHEMA | dict.fromkeys(
    ["qty", "amount", "target", "attainment", "rate"], AMOUNT_TYPE
)


class StreamingGroupAttainment(MonthlyStream):
    """Consumes a ``monthly_sales`` stream. Packs are rounded once, on the month's running total."""

    keys = _LINE_KEY_SCHEMA | {"role": "string"}
    measures = {"packs": PACKS_TYPE, "amount": AMOUNT_TYPE}
    unread = ("monthly_sales", "receivables")

    @cached_property
    def result(self) -> PartitionedTable:
        """One row per employee and product group with credited sales, partitioned by month."""
        return PartitionedTable(
            self.inputs.spark, f"{self.folder}/result", _RESULT_SCHEMA, MONTH_KEYS
        )

    def summarise(self, batch_df: DataFrame, months: Sequence[Month]) -> DataFrame:
        portfolio_df = (
            self.holdings()
            .of_customers(months, batch_df)
            .filter("employee_id IS NOT NULL")
        )
        calculation = self.calculation(months, monthly_sales=batch_df).given(
            portfolio=portfolio_df
        )
        credited_sales_df = (
            calculation.credited_sales.filter("product_group IS NOT NULL")
            .withColumnRenamed("net_amount", "amount")
            .select(*self.keys, *self.measures)
        )
        return repartition_with_preaggregation(
            credited_sales_df, "employee_id", self._summed, calculation.holder_load
        )

    def refresh(
        self, batch_df: DataFrame, batch_id: int, months: Sequence[Month]
    ) -> None:
        targets_df = broadcast_if_small(group_targets(self.calculation(months).targets))
        partial_totals_df = self.totals.unmerged(months)
        group_totals_df = (
            dealt(
                partial_totals_df,
                estimate_num_partitions(partial_totals_df),
                *EMPLOYEE_KEYS,
            )
            .groupBy(*EMPLOYEE_KEYS, "product_group")
            .agg(to_amount(sum_packs_sql()).alias("qty"), *totals("amount"))
            .join(targets_df, [*RUN_KEYS, "product_group"], "left")
        )
        self.result.overwrite_partitions(
            group_commission(with_attainment(group_totals_df), self.scheme)
        )
