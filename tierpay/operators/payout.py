"""Compute the payout: two commissions and two outlet bonuses, times the collection multiplier.

The expensive stages produce a *scorecard*, one row per employee that is independent of the targets.
Evaluating it against a target sheet needs no further shuffle, so target scenarios are cheap to run.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import (
    AMOUNT_TYPE,
    to_amount,
    safe_ratio,
    scale_amount,
    totals,
)
from tierpay.functions.tiers import role_rate
from tierpay.operators import outlets, tallies
from tierpay.operators.commissions import (
    compute_group_commission,
    compute_total_commission,
)
from tierpay.operators.joins import broadcast_if_small, join_summary, union_by_name
from tierpay.operators.keys import EMPLOYEE_KEYS
from tierpay.scheme import Scheme

COMPONENTS = ("group", "total", "outlet", "new_outlet")
GROSS_COLUMNS = [f"{component}_gross" for component in COMPONENTS]
NET_COLUMNS = [f"{component}_net" for component in COMPONENTS]
COLLECTION_COLUMNS = ["multiplier", "due", "paid", "collection_ratio"]


def scorecards(
    spine: DataFrame, customer_sales: DataFrame, collections: DataFrame, scheme: Scheme
) -> DataFrame:
    """Aggregate sales, outlet bonuses and collections per employee, defaulting to 0.

    ``group_sales`` has one element per product group sold, so the catalogue bounds its length.
    Vacant posts match no metrics and get zeros.
    """
    sales_tallies = tallies.tally(
        customer_sales,
        tallies.build_group_entry(),
        tallies.build_active_outlet_entry(scheme),
        tallies.build_new_outlet_entry(scheme),
    )
    with_bonuses = outlets.new_outlet_bonus(
        outlets.outlet_tariffs(sales_tallies, scheme), scheme
    )
    metrics = union_by_name([with_bonuses, collections]).filter(
        "employee_id IS NOT NULL"
    )
    # Union the inputs and aggregate once to avoid a chain of outer joins.
    return (
        union_by_name([spine, metrics])
        .groupBy(EMPLOYEE_KEYS)
        .agg(
            F.expr("count(employee_name) AS spine_rows"),
            F.expr("min(employee_name) AS employee_name"),
            F.expr("""collect_list(struct(product_group, qty, amount))
                   FILTER (WHERE product_group IS NOT NULL) AS group_sales"""),
            outlets.aggregate_outlet_bonus(scheme).alias("outlet_gross"),
            *totals("qty", "amount", *COLLECTION_COLUMNS, new_outlet_gross="bonus"),
        )
    )


def compute_component_totals(
    scorecards: DataFrame, sheets: DataFrame, scheme: Scheme
) -> DataFrame:
    """Compute both commissions from the target sheets, completing the four gross components.

    Returns one row per employee and applicable sheet. Commissions are counted once per spine row,
    matching how the detail ledger itemises them.
    """

    def build_group_line(group_sale: Column) -> Column:
        target = F.col("group_targets")[group_sale["product_group"]]
        return _build_commission_line(
            safe_ratio(group_sale["qty"], target), group_sale["amount"]
        )

    def build_total_line(target: Column) -> Column:
        return _build_commission_line(safe_ratio(F.col("qty"), target), F.col("amount"))

    group_gross = _sum_commissions(
        F.transform("group_sales", build_group_line),
        lambda line: compute_group_commission(
            line["amount"], role_rate(scheme.group_rates, line["attainment"])
        ),
    )
    total_gross = _sum_commissions(
        F.transform("total_targets", build_total_line),
        lambda line: compute_total_commission(
            line["amount"], role_rate(scheme.total_rates, line["attainment"])
        ),
    )
    join_keys = [name for name in EMPLOYEE_KEYS if name in sheets.columns]
    sheets = broadcast_if_small(
        sheets, entries="1 + size(group_targets) + size(total_targets)"
    )
    return (
        join_summary(scorecards, sheets, join_keys, "left")
        .withColumns({"group_gross": group_gross, "total_gross": total_gross})
        .drop("group_targets", "total_targets")
    )


def final_payout(components: DataFrame) -> DataFrame:
    """Apply the collection multiplier to the gross components.

    ``payout`` is rounded once, so it may differ slightly from the sum of the net components.
    """
    multiplier = F.col("multiplier")
    gross = to_amount(" + ".join(GROSS_COLUMNS))
    net = {
        name: scale_amount(F.col(gross_name), multiplier)
        for name, gross_name in zip(NET_COLUMNS, GROSS_COLUMNS)
    }
    return components.withColumns(
        {**net, "gross": gross, "payout": scale_amount(gross, multiplier)}
    )


def _build_commission_line(attainment: Column, amount: Column) -> Column:
    return F.struct(attainment.alias("attainment"), amount.alias("amount"))


def _sum_commissions(
    lines: Column, commission_fn: Callable[[Column], Column]
) -> Column:
    subtotal = F.aggregate(
        lines,
        F.lit(0).cast(AMOUNT_TYPE),
        lambda acc, line: (acc + commission_fn(line)).cast(AMOUNT_TYPE),
    )
    return F.coalesce(subtotal * F.col("spine_rows"), F.lit(0)).cast(AMOUNT_TYPE)
