"""Coaching reports on how reps can increase their payout before month end."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, to_amount, totals
from tierpay.functions.months import up_to_month
from tierpay.functions.tiers import band, next_tier, tier_value
from tierpay.operators.commissions import compute_group_commission
from tierpay.operators.joins import join_null_safe
from tierpay.operators.ordering import with_running_sums
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs

_REP_KEYS = ["region", "employee_id"]


def next_tier_gap(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the packs a rep needs for each group's next tier and the extra commission on current sales."""
    rate_tiers = scheme.group_rates[run.role]
    rate_increase = tier_value(rate_tiers, F.col("next_tier")) - F.col("rate")
    return (
        Calculation(Inputs(spark, data_dir), run, scheme)
        .group_commission.withColumn(
            "next_tier", next_tier(rate_tiers, F.col("attainment"))
        )
        .filter("employee_id IS NOT NULL AND target > 0 AND next_tier IS NOT NULL")
        .select(
            *_REP_KEYS,
            "product_group",
            "attainment",
            F.col("next_tier").cast(AMOUNT_TYPE),
            to_amount("next_tier * target - qty").alias("missing_qty"),
            compute_group_commission(F.col("amount"), rate_increase).alias(
                "extra_commission"
            ),
        )
        .distinct()
    )


def outlet_gate_prospects(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Rank past customers that don't yet qualify as active, for reps below the outlet threshold.

    Each rep and area manager pair gets its own list, ordered by past sales and limited to the shortfall.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme).keep(
        "customer_sales"
    )
    min_outlets = scheme.active_outlets.gate
    rep_manager_keys = [*_REP_KEYS, "aam_id"]
    outlet_keys = [*rep_manager_keys, "customer_code"]
    shortfall_df = calculation.outlet_tariffs.selectExpr(
        *rep_manager_keys, f"int({min_outlets} - outlets) AS shortfall"
    )
    qualifying_sales_df = calculation.customer_sales.filter(
        band(scheme.active_outlets).isNotNull()
    )
    past_sales_df = (
        calculation.inputs["monthly_sales"]
        .filter(up_to_month(run.period.plus(-1)))
        .groupBy("customer_key")
        .agg(F.sum("net_amount").alias("past_amount"))
    )
    past_customers_df = (
        calculation.portfolio.filter(
            "employee_id IS NOT NULL AND customer_code IS NOT NULL"
        )
        .select(*outlet_keys, "customer_key")
        .distinct()
        .join(past_sales_df, "customer_key")
        .groupBy(outlet_keys)
        .agg(*totals("past_amount"))
        .filter("past_amount > 0")
    )
    priority_window = Window.partitionBy(rep_manager_keys).orderBy(
        F.desc("past_amount"), "customer_code"
    )
    # The shortfall never exceeds min_outlets. Filtering on it lets each task shuffle only its top rows.
    prospects_df = (
        join_null_safe(
            past_customers_df,
            qualifying_sales_df.select(outlet_keys),
            outlet_keys,
            "left_anti",
        )
        .withColumn("priority", F.row_number().over(priority_window))
        .filter(F.col("priority") <= min_outlets)
    )
    return (
        join_null_safe(prospects_df, shortfall_df, rep_manager_keys)
        .filter("priority <= shortfall")
        .select(*outlet_keys, "past_amount", "shortfall", "priority")
    )


def collection_worklist(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the fewest open invoices a rep must collect to reach the next multiplier, largest first."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    collection_targets_df = (
        calculation.collections.withColumn(
            "next_tier", next_tier(scheme.multipliers, F.col("collection_ratio"))
        )
        .filter("due > 0 AND next_tier IS NOT NULL")
        .select(
            *_REP_KEYS,
            F.col("next_tier").cast(AMOUNT_TYPE),
            to_amount("next_tier * due - paid").alias("needed"),
        )
    )
    invoice_keys = ["customer_code", "invoice_no"]
    open_invoices_df = (
        calculation.invoices.groupBy(*_REP_KEYS, *invoice_keys)
        .agg(*totals(open_amount="due - paid"))
        .filter("open_amount > 0")
        .join(collection_targets_df, _REP_KEYS)
    )
    sort_order = [
        F.desc("open_amount"),
        *(F.asc_nulls_last(name) for name in invoice_keys),
    ]
    return (
        with_running_sums(
            open_invoices_df,
            _REP_KEYS,
            sort_order,
            priority=F.lit(1),
            running_amount="open_amount",
        )
        .filter("priority = 1 OR running_amount - open_amount < needed")
        .select(
            *(*_REP_KEYS, "priority", *invoice_keys, "open_amount"),
            F.col("running_amount").cast(AMOUNT_TYPE),
            "next_tier",
            "needed",
        )
    )
