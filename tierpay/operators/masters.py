"""Customer, depot and product master data, current or from a historical snapshot."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.months import Month, in_months, month_from_number
from tierpay.operators.keys import MONTHS_SERVED_COLUMN, get_master_join_keys
from tierpay.operators.scoping import filter_by_region_scope
from tierpay.run import MAIN
from tierpay.scheme import Scheme


def get_snapshot_calendar(depots: DataFrame) -> DataFrame:
    """Return the main entity's depot history, which defines the snapshots for all master tables."""
    return depots.filter(
        f"entity = '{MAIN}' AND NOT is_current AND year IS NOT NULL AND month IS NOT NULL"
    )


def latest_snapshot_predicate(depots: DataFrame) -> str:
    """Return a SQL predicate matching the latest snapshot's history rows, false if there is none.

    This is the latest snapshot overall, even if it is later than the payout month.
    """
    latest_month = (
        get_snapshot_calendar(depots).selectExpr("max(struct(year, month))").first()[0]
    )
    return in_months([Month(*latest_month)] if latest_month else [])


def explode_served_months(master: DataFrame) -> DataFrame:
    """Explode ``MONTHS_SERVED_COLUMN`` into one row per month, if the column is present."""
    if MONTHS_SERVED_COLUMN not in master.columns:
        return master
    return (
        master.withColumn(MONTHS_SERVED_COLUMN, F.explode(MONTHS_SERVED_COLUMN))
        .withColumns(month_from_number(MONTHS_SERVED_COLUMN))
        .drop(MONTHS_SERVED_COLUMN)
    )


def filter_creditable_customers(
    customers: DataFrame, regions: Collection[int] | None
) -> DataFrame:
    """Filter to customers in the selected regions that have a first transaction date."""
    return filter_by_region_scope(customers, regions).filter(
        "first_txn_date IS NOT NULL"
    )


def region_names(
    depots: DataFrame, regions: Collection[int] | None, scheme: Scheme
) -> DataFrame:
    """Return each entity's region names from enabled depots. A region may have several or none."""
    is_eligible = (F.col("depot_type") == scheme.depot_type) & (F.col("enabled") == 1)
    return (
        filter_by_region_scope(depots.filter(is_eligible), regions)
        .select(get_master_join_keys(depots, "entity", "region", "region_name"))
        .distinct()
    )


def build_product_dim_current(products: DataFrame, item_groups: DataFrame) -> DataFrame:
    """Join products to their groups, one row per item listing. Null pack factors default to 0."""
    return products.join(item_groups, "item_code", "left").fillna({"pack_factor": 0})


def build_product_dim_history(
    product_history: DataFrame, item_groups: DataFrame, latest_predicate: str
) -> DataFrame:
    """Build the product dimension from all snapshots, assigning groups only in the latest.

    Note that older snapshots are retained. A sale is credited once per snapshot containing its
    product, and the ungrouped duplicates add to the total commission and both outlet bonuses.
    """
    latest = build_product_dim_current(
        product_history.filter(latest_predicate), item_groups
    )
    older = product_history.filter(f"({latest_predicate}) IS NOT TRUE").fillna(
        {"pack_factor": 0}
    )
    return latest.unionByName(older, allowMissingColumns=True)
