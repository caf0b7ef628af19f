"""Master data selection for a calculation: current, latest snapshot, or as of each month."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.months import (
    Month,
    in_months,
    month_number,
    collect_distinct_months,
)
from tierpay.operators import masters
from tierpay.operators.keys import MONTH_KEYS, MONTHS_SERVED_COLUMN
from tierpay.run import CURRENT
from tierpay.sources.inputs import Inputs


class Masters(NamedTuple):
    """The customers and depots of both entities, and the products with their groups."""

    customers: DataFrame
    depots: DataFrame
    products: DataFrame


def get_masters_at_position(inputs: Inputs, position: int) -> Masters:
    """Return the current master data, or the latest snapshot for position 0."""
    if position == CURRENT:
        return Masters(
            inputs["customers"],
            inputs["depots"].filter("is_current").drop(*MONTH_KEYS),
            masters.build_product_dim_current(
                inputs["products"], inputs["item_groups"]
            ),
        )
    is_latest = masters.latest_snapshot_predicate(inputs["depots"])
    products = masters.build_product_dim_history(
        inputs["product_history"], inputs["item_groups"], is_latest
    )
    return Masters(
        inputs["customer_history"].filter(is_latest).drop(*MONTH_KEYS),
        inputs["depots"].filter(f"NOT is_current AND {is_latest}").drop(*MONTH_KEYS),
        products.drop(*MONTH_KEYS),
    )


def get_snapshots_as_of(
    inputs: Inputs, months: Collection[Month]
) -> dict[Month, Month]:
    """Map each month to the latest snapshot as of that month, omitting months that have none."""
    snapshots = collect_distinct_months(masters.get_snapshot_calendar(inputs["depots"]))
    snapshot_by_month = {
        month: max(
            (snapshot for snapshot in snapshots if snapshot <= month), default=None
        )
        for month in months
    }
    return {
        month: snapshot for month, snapshot in snapshot_by_month.items() if snapshot
    }


def get_masters_as_of(inputs: Inputs, snapshots: Mapping[Month, Month]) -> Masters:
    """Return point-in-time master data, keyed by the ``year`` and ``month`` it applies to.

    The customer table is large, so each row instead lists its months in ``MONTHS_SERVED_COLUMN``;
    see ``masters.explode_served_months``.
    """
    months_served = F.array_compact(
        F.array(
            F.lit(None).cast("int"),
            *(
                F.when(month_number() == snapshot.number, month.number)
                for month, snapshot in snapshots.items()
            ),
        )
    )

    def select_snapshot_rows(history: DataFrame) -> DataFrame:
        snapshot_rows = history.filter(in_months(snapshots.values()))
        return snapshot_rows.withColumn(MONTHS_SERVED_COLUMN, months_served).drop(
            *MONTH_KEYS
        )

    products = masters.explode_served_months(
        select_snapshot_rows(inputs["product_history"])
    )
    return Masters(
        select_snapshot_rows(inputs["customer_history"]),
        masters.explode_served_months(
            select_snapshot_rows(inputs["depots"].filter("NOT is_current"))
        ),
        masters.build_product_dim_current(products, inputs["item_groups"]),
    )
