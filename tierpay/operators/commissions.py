"""Product-group and total-sales commissions. Quantity sold sets the rate on the full amount.

Commissions are itemised for the detail ledger, with one line per employee and target even if there
are no sales. An employee with two spine rows gets each line twice and is paid for both.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import (
    to_amount_or_zero,
    safe_ratio,
    scale_amount,
    totals,
)
from tierpay.functions.tiers import role_rate
from tierpay.operators.joins import broadcast_if_small
from tierpay.operators.keys import EMPLOYEE_KEYS, RUN_KEYS
from tierpay.operators.targets import group_targets, total_targets
from tierpay.scheme import Scheme


def compute_group_commission(amount: Column, rate: Column) -> Column:
    """Compute a product group's commission, treating a negative amount (net returns) as zero."""
    return scale_amount(F.greatest(amount, F.lit(0)), rate)


def compute_total_commission(amount: Column, rate: Column) -> Column:
    """Compute the total-sales commission for one target. A negative amount gives negative pay."""
    return scale_amount(amount, rate)


def compute_group_attainment(
    spine: DataFrame, products: DataFrame, customer_sales: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute target attainment for each spine row and each product group in the catalogue."""
    product_groups = products.agg(F.collect_set("product_group")).scalar()
    group_sales = customer_sales.groupBy(*EMPLOYEE_KEYS, "product_group").agg(
        *totals("qty", "amount")
    )
    lines = (
        spine.withColumn("product_group", product_groups)
        .withColumn("product_group", F.explode("product_group"))
        .join(group_sales, [*EMPLOYEE_KEYS, "product_group"], "left")
        .join(
            broadcast_if_small(group_targets(targets)),
            [*RUN_KEYS, "product_group"],
            "left",
        )
    )
    return with_attainment(lines)


def compute_total_attainment(
    spine: DataFrame, customer_sales: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute each employee's attainment of each total target, including ungrouped products."""
    employee_sales = customer_sales.groupBy(EMPLOYEE_KEYS).agg(*totals("qty", "amount"))
    target_lookup = broadcast_if_small(total_targets(targets))
    return with_attainment(
        spine.join(employee_sales, EMPLOYEE_KEYS, "left").join(target_lookup, RUN_KEYS)
    )


def with_attainment(lines: DataFrame) -> DataFrame:
    """Fill null ``target``, ``qty`` and ``amount`` values with 0, and add ``attainment``."""
    filled = lines.withColumns(
        {name: to_amount_or_zero(name) for name in ("target", "qty", "amount")}
    )
    return filled.withColumn("attainment", safe_ratio(F.col("qty"), F.col("target")))


def group_commission(attainment: DataFrame, scheme: Scheme) -> DataFrame:
    """Add the ``rate`` and ``commission`` of each product-group line."""
    with_rate = attainment.withColumn(
        "rate", role_rate(scheme.group_rates, F.col("attainment"))
    )
    return with_rate.withColumn(
        "commission", compute_group_commission(F.col("amount"), F.col("rate"))
    )


def total_commission(attainment: DataFrame, scheme: Scheme) -> DataFrame:
    """Add the ``rate`` and ``commission`` of each total-sales line."""
    with_rate = attainment.withColumn(
        "rate", role_rate(scheme.total_rates, F.col("attainment"))
    )
    return with_rate.withColumn(
        "commission", compute_total_commission(F.col("amount"), F.col("rate"))
    )
