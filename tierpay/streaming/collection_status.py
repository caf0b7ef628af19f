"""Collection multiplier per rep, updated incrementally as receivables cutoffs arrive."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from tierpay.functions.decimals import AMOUNT_TYPE
from tierpay.functions.months import Month, in_months, month_from_date
from tierpay.operators import receivables
from tierpay.operators.joins import union_by_name
from tierpay.operators.keys import MONTH_KEYS
from tierpay.sources.tables import PartitionedTable
from tierpay.streaming.monthly import MonthlyStream

_CUTOFF_SCHEMA = {
    "year": "int",
    "month": "int",
    "region": "int",
    "employee_id": "string",
    "cutoff_date": "date",
}
_RESULT_SCHEMA = _CUTOFF_SCHEMA | dict.fromkeys(
    ["due", "paid", "collection_ratio", "multiplier"], AMOUNT_TYPE
)


class StreamingCollectionStatus(MonthlyStream):
    """Consumes a ``receivables`` stream. Only the latest cutoff date in each month is used."""

    keys = _CUTOFF_SCHEMA | {"role": "string"}
    measures = {"due": AMOUNT_TYPE, "paid": AMOUNT_TYPE}
    unread = (
        *("monthly_sales", "receivables", "targets"),
        *("products", "product_history", "item_groups"),
    )

    @cached_property
    def result(self) -> PartitionedTable:
        """One row per employee with receivables at each month's latest cutoff."""
        return PartitionedTable(
            self.inputs.spark, f"{self.folder}/result", _RESULT_SCHEMA, MONTH_KEYS
        )

    def relevant(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumns(month_from_date("cutoff_date"))

    def summarise(self, batch_df: DataFrame, months: Sequence[Month]) -> DataFrame:
        portfolio_df = self.holdings().of_customers(months, batch_df)
        balances_df = (
            self.calculation(months, receivables=batch_df)
            .given(portfolio=portfolio_df)
            .collections
        )
        # A cutoff supersedes earlier ones even if none of its rows is credited to an employee, so
        # also store a marker row with a null role for each cutoff.
        cutoffs_df = receivables.get_last_cutoffs(
            receivables.filter_receivables_by_months(batch_df, months)
        )
        return union_by_name([balances_df, cutoffs_df])

    def refresh(
        self, batch_df: DataFrame, batch_id: int, months: Sequence[Month]
    ) -> None:
        latest_df = receivables.filter_to_last_cutoff(self.totals.read(months))
        ratios_df = receivables.collection_ratio(latest_df.filter("role IS NOT NULL"))
        status_df = receivables.with_collection_multiplier(ratios_df, self.scheme)
        self.result.replace(in_months(months), status_df)
