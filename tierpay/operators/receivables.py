"""Collection performance: the ratio of paid to due amounts, and the resulting payout multiplier."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import safe_ratio, totals
from tierpay.functions.months import (
    Month,
    date_in_month_range,
    in_months,
    month_from_date,
)
from tierpay.functions.tiers import tier_value
from tierpay.operators.dealing import (
    PartitionPlan,
    dealt,
    repartition_with_preaggregation,
)
from tierpay.operators.keys import CUSTOMER_KEYS, EMPLOYEE_KEYS, MONTH_KEYS
from tierpay.operators.territories import credit_to_portfolio
from tierpay.scheme import Scheme


def extract_invoice_number(scheme: Scheme) -> Column:
    """Strip the instalment suffix from ``invoice_no``."""
    return F.substring("invoice_no", 1, scheme.invoice_length).alias("invoice_no")


def filter_receivables_by_months(
    receivables: DataFrame, months: Collection[Month]
) -> DataFrame:
    """Filter to cutoffs in the given months and add each cutoff's ``year`` and ``month``."""
    in_range = receivables.filter(date_in_month_range("cutoff_date", months))
    return in_range.withColumns(month_from_date("cutoff_date")).filter(
        in_months(months)
    )


def get_last_cutoffs(receivables: DataFrame) -> DataFrame:
    """Return each month's latest ``cutoff_date``. One row per month is safe to broadcast."""
    return receivables.groupBy(MONTH_KEYS).agg(
        F.max("cutoff_date").alias("cutoff_date")
    )


def filter_to_last_cutoff(receivables: DataFrame) -> DataFrame:
    """Filter to each month's last cutoff, which determines the payout.

    The cutoff is computed over the whole table, so a territory that closed a day early has no rows.
    """
    return receivables.join(
        F.broadcast(get_last_cutoffs(receivables)), "cutoff_date", "left_semi"
    )


def with_final_cutoff_flag(df: DataFrame, receivables: DataFrame) -> DataFrame:
    """Add ``is_final``: whether a row's ``cutoff_date`` is its month's last in ``receivables``."""
    final_cutoffs = get_last_cutoffs(receivables).selectExpr(
        "cutoff_date", "true AS is_final"
    )
    return df.join(F.broadcast(final_cutoffs), "cutoff_date", "left").fillna(
        {"is_final": False}
    )


def aggregate_invoice_receivables(
    receivables: DataFrame,
    portfolio: DataFrame,
    scheme: Scheme,
    num_partitions: int = 1,
) -> DataFrame:
    """Sum instalments per employee, invoice and cutoff across ``num_partitions`` partitions."""
    measures = ("invoice_value", "due", "paid")
    label_columns = ("employee_name", "customer_code", "customer_name")
    invoice_keys = ("invoice_no", "due_date", "cutoff_date")
    # Invoices have few instalments, so pre-aggregating before the join isn't worth the shuffle.
    instalments = receivables.withColumn("invoice_no", extract_invoice_number(scheme))
    credited = credit_to_portfolio(instalments, portfolio, *measures)
    # Co-locate an invoice's rows regardless of employee to improve shuffle compression.
    partitioned = dealt(credited, num_partitions, "customer_code", *invoice_keys)
    return partitioned.groupBy(*EMPLOYEE_KEYS, *label_columns, *invoice_keys).agg(
        *totals(*measures)
    )


def compute_credited_balances(
    receivables: DataFrame, portfolio: DataFrame, load: PartitionPlan | None = None
) -> DataFrame:
    """Sum ``due`` and ``paid`` per cutoff and customer, and credit them to each assignee."""
    keys = [*CUSTOMER_KEYS, "cutoff_date"]
    measures = ("due", "paid")

    def sum_balances(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).agg(*totals(*measures))

    instalments = repartition_with_preaggregation(
        receivables.select(*keys, *measures), "customer_key", sum_balances, load
    )
    return credit_to_portfolio(sum_balances(instalments), portfolio, *measures)


def collection_ratio(credited: DataFrame) -> DataFrame:
    """Compute uncapped ``paid / due`` per employee and cutoff from credited invoices or balances."""
    balances = credited.groupBy(*EMPLOYEE_KEYS, "cutoff_date").agg(
        *totals("due", "paid")
    )
    return balances.withColumn(
        "collection_ratio", safe_ratio(F.col("paid"), F.col("due"))
    )


def with_collection_multiplier(ratios: DataFrame, scheme: Scheme) -> DataFrame:
    """Add the ``multiplier`` for each collection ratio's tier."""
    return ratios.withColumn(
        "multiplier", tier_value(scheme.multipliers, F.col("collection_ratio"))
    )
