"""Aggregate credited sales for several payout components in a single pass.

A ``customer_sales`` row can contribute to three aggregates: its product group's sales, its area
manager's active outlets and the employee's new outlets. Each contribution is an *entry* struct.
Aggregating all entries together lets a payout scan and credit the sales fact table only once,
without caching intermediate results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import totals
from tierpay.functions.tiers import BANDS, band
from tierpay.operators.keys import EMPLOYEE_KEYS, SHARE_COLUMN
from tierpay.scheme import OutletBonus, Scheme

GROUP, ACTIVE, NEW = "group", "active", "new"


def build_group_entry() -> Column:
    """Build an entry that adds the row's quantity and amount to its product group."""
    return F.expr(f"""struct('{GROUP}' AS tally, product_group, NULL AS aam_id,
                   NULL AS band, NULL AS outlet, qty, amount)""")


def build_active_outlet_entry(scheme: Scheme) -> Column:
    """Build an entry that counts the outlet in its active-outlet band, under its area manager."""
    return _build_outlet_entry(F.lit(ACTIVE), F.col("aam_id"), scheme.active_outlets)


def build_new_outlet_entry(scheme: Scheme) -> Column:
    """Build an entry that counts the outlet in its new-outlet band, if it is new."""
    return _build_outlet_entry(
        F.when(F.col("is_new"), NEW), F.lit(None), scheme.new_outlets
    )


def tally(customer_sales: DataFrame, *entries: Column) -> DataFrame:
    """Compute sums and band counts per employee, ``tally`` and product group or area manager.

    The first aggregation counts distinct outlets per salt bucket (``SHARE_COLUMN``) of a portfolio.
    Buckets are disjoint, so the counts are additive and no single task processes all of a large
    portfolio. The second leaves the data partitioned by employee, so each employee's rows can be
    combined into one before the next shuffle.
    """
    keys = [*EMPLOYEE_KEYS, "tally", "product_group", "aam_id"]
    distinct_counts = [
        F.expr(
            f"size(collect_set(if(band = '{name}', outlet, NULL))) AS {name}_outlets"
        )
        for name in BANDS
    ]
    total_counts = [
        F.expr(f"coalesce(sum({name}_outlets), 0) AS {name}_outlets") for name in BANDS
    ]
    return (
        customer_sales.select(*EMPLOYEE_KEYS, SHARE_COLUMN, F.inline(F.array(*entries)))
        .filter("tally IS NOT NULL")
        .groupBy(*keys, SHARE_COLUMN)
        .agg(
            F.sum("qty").alias("qty"), F.sum("amount").alias("amount"), *distinct_counts
        )
        .repartition(*EMPLOYEE_KEYS)
        .groupBy(keys)
        .agg(*totals("qty", "amount"), *total_counts)
    )


def _build_outlet_entry(
    tally_name: Column, manager_id: Column, bonus: OutletBonus
) -> Column:
    outlet_band = band(bonus)
    return F.struct(
        tally_name.alias("tally"),
        F.expr("string(NULL) AS product_group"),
        manager_id.cast("string").alias("aam_id"),
        outlet_band.alias("band"),
        F.when(outlet_band.isNotNull(), F.col("customer_code")).alias("outlet"),
        F.expr("decimal(NULL) AS qty"),
        F.expr("decimal(NULL) AS amount"),
    )
