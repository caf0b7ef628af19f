"""Compute the active-outlet and new-outlet bonuses.

Bands apply to an outlet's amount per product group, not its total. An outlet can therefore count
in all three bands, and three times towards the minimum outlet count (``gate``), or in no band even
though its total across groups would qualify.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount, to_amount_or_zero, totals
from tierpay.functions.tiers import BANDS
from tierpay.operators.keys import EMPLOYEE_KEYS
from tierpay.operators.tallies import (
    ACTIVE,
    NEW,
    build_active_outlet_entry,
    build_new_outlet_entry,
    tally,
)
from tierpay.run import REGIONAL_MANAGER
from tierpay.scheme import OutletBonus, Scheme

BAND_COUNT_COLUMNS = [f"{name}_outlets" for name in BANDS]
BAND_PAY_COLUMNS = [f"{name}_pay" for name in BANDS]

_QUALIFYING_MANAGER_COUNT_EXPR = "count(aam_id) FILTER (WHERE tariff_total > 0)"


def count_active_outlets_by_band(
    customer_sales: DataFrame, scheme: Scheme
) -> DataFrame:
    """Count distinct active outlets in each band, per employee and area manager."""
    return tally(customer_sales, build_active_outlet_entry(scheme))


def count_new_outlets_by_band(customer_sales: DataFrame, scheme: Scheme) -> DataFrame:
    """Count distinct new outlets in each band, per employee."""
    return tally(customer_sales.filter("is_new"), build_new_outlet_entry(scheme))


def outlet_tariffs(tallies: DataFrame, scheme: Scheme) -> DataFrame:
    """Compute the active-outlet ``tariff_total``. The minimum count applies per area manager."""
    return _with_band_pay(
        tallies, scheme.active_outlets, f"tally = '{ACTIVE}'", "tariff_total"
    )


def new_outlet_bonus(tallies: DataFrame, scheme: Scheme) -> DataFrame:
    """Compute the new-outlet ``bonus``. Regional managers are not eligible."""
    is_eligible = f"tally = '{NEW}' AND role <> '{REGIONAL_MANAGER}'"
    return _with_band_pay(tallies, scheme.new_outlets, is_eligible, "bonus")


def outlet_bonus(tariffs: DataFrame, scheme: Scheme) -> DataFrame:
    """Compute each employee's active-outlet ``bonus`` and its breakdown."""
    return tariffs.groupBy(EMPLOYEE_KEYS).agg(
        F.expr(_QUALIFYING_MANAGER_COUNT_EXPR).alias("qualifying_aams"),
        *totals(*BAND_PAY_COLUMNS),
        aggregate_outlet_bonus(scheme).alias("bonus"),
    )


def aggregate_outlet_bonus(scheme: Scheme) -> Column:
    """Aggregate an employee's ``outlet_tariffs`` into their active-outlet bonus.

    Regional managers earn a flat amount per area manager who meets the minimum outlet count; all
    other roles earn the sum of their tariffs.
    """
    flat_pay = (
        f"{_QUALIFYING_MANAGER_COUNT_EXPR} * {scheme.pay_per_qualifying_manager:f}"
    )
    return to_amount_or_zero(
        f"if(role = '{REGIONAL_MANAGER}', {flat_pay}, sum(tariff_total))"
    )


def _with_band_pay(
    tallies: DataFrame, bonus: OutletBonus, is_eligible: str, total_column: str
) -> DataFrame:
    outlet_count = " + ".join(BAND_COUNT_COLUMNS)
    pay_exprs = {
        name: f"if({is_eligible} AND {outlet_count} >= {bonus.gate:d}, {count} * {tariff:f}, 0)"
        for name, count, tariff in zip(
            BAND_PAY_COLUMNS, BAND_COUNT_COLUMNS, bonus.tariffs
        )
    }
    pay_exprs[total_column] = " + ".join(pay_exprs.values())
    pay_columns = {name: to_amount(expr) for name, expr in pay_exprs.items()}
    return tallies.withColumns({"outlets": F.expr(outlet_count), **pay_columns})
