"""Sales credit audits covering attribution to reps, duplicate credit and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount_or_zero, totals
from tierpay.functions.months import (
    VALID_MONTH,
    in_months,
    month_number,
    month_from_number,
)
from tierpay.operators.clusters import cluster_by_shared_links
from tierpay.operators.joins import join_summary
from tierpay.operators.keys import CUSTOMER_KEYS, EMPLOYEE_KEYS, MONTH_KEYS
from tierpay.operators.scoping import filter_by_region_scope
from tierpay.operators.territories import get_customer_holders
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize


def sales_credit_reconciliation(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Aggregate all sales by month and credit status: once, multiple, or the reason for no credit.

    ``sales_rows`` and ``amount`` reconcile to the fact table totals; ``credited_amount`` is the
    amount credited to reps.
    """
    inputs = Inputs(spark, data_dir)
    credits_df = (
        Calculation.of_all_months(inputs, run, scheme)
        .portfolio.filter("employee_id IS NOT NULL")
        .groupBy(CUSTOMER_KEYS)
        .agg(F.sum("copies").alias("credits"))
    )
    eligibility_df = (
        inputs["customers"]
        .filter(F.col("entity") == run.entity)
        .groupBy("customer_key")
        .agg(
            F.expr(
                "bool_or(region IS NOT NULL AND first_txn_date IS NOT NULL) AS eligible"
            )
        )
    )
    status_expr = f"""CASE WHEN NOT {VALID_MONTH} THEN 'bad_month'
                      WHEN eligible IS NULL THEN 'unknown_customer'
                      WHEN NOT eligible THEN 'ineligible'
                      WHEN credits IS NULL THEN 'unassigned'
                      WHEN credits = 1 THEN 'once' ELSE 'multiple' END AS status"""
    return (
        inputs["monthly_sales"]
        .groupBy(CUSTOMER_KEYS)
        .agg(F.count("*").alias("sales_rows"), *totals(sold="net_amount"))
        .join(credits_df, CUSTOMER_KEYS, "left")
        .join(eligibility_df, "customer_key", "left")
        .groupBy(*MONTH_KEYS, F.expr(status_expr))
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            *totals(amount="sold", credited_amount="sold * credits"),
        )
    )


def double_credit_audit(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return customers credited more than once in the run, with overcounted sales and dues."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    duplicate_credits_df = (
        calculation.portfolio.filter(
            "customer_key IS NOT NULL AND employee_id IS NOT NULL"
        )
        .groupBy("customer_key")
        .agg(
            F.sum("copies").alias("credits"),
            F.count_distinct("region", "employee_id").alias("employees"),
        )
        .filter("credits > 1")
    )
    sales_df = calculation.sales.groupBy("customer_key").agg(
        *totals(amount="net_amount")
    )
    receivables_df = calculation.receivables.groupBy("customer_key").agg(*totals("due"))
    measures = ("amount", "due")
    return (
        duplicate_credits_df.join(sales_df, "customer_key", "left")
        .join(receivables_df, "customer_key", "left")
        .withColumns(
            {name: to_amount_or_zero(name) for name in measures}
            | {
                f"excess_{name}": to_amount_or_zero(f"{name} * (credits - 1)")
                for name in measures
            }
        )
    )


def next_month_returns(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Report how much of each rep's monthly sales was returned the next month, for clawbacks."""
    calculation = Calculation.of_all_months(Inputs(spark, data_dir), run, scheme)
    return returned_sales(calculation).select(
        *MONTH_KEYS, "region", "employee_id", "sold", "returned", "return_share"
    )


def returned_sales(calculation: Calculation) -> DataFrame:
    """Compute ``sold``, ``returned`` and ``return_share`` per employee.

    Returns are matched to the previous month's sales for the same customer and product, and are
    capped at the amount sold.
    """
    months = {
        *calculation.scope.months,
        *(month.plus(1) for month in calculation.scope.months),
    }
    # Shift each return back one month so it is grouped with its sale, avoiding a self-join.
    selling_month = month_number() - F.expr("int(net_amount < 0)")
    customer_totals_df = (
        calculation.inputs["monthly_sales"]
        .filter(f"{in_months(months)} AND product_key IS NOT NULL")
        .filter("net_qty > 0 AND net_amount > 0 OR net_qty < 0 AND net_amount < 0")
        .withColumn("selling_month", selling_month)
        .withColumns(month_from_number("selling_month"))
        .groupBy(*CUSTOMER_KEYS, "product_key")
        .agg(*totals(sold="greatest(net_amount, 0)", back="greatest(-net_amount, 0)"))
        .filter("sold > 0")
        .groupBy(CUSTOMER_KEYS)
        .agg(*totals("sold", returned="least(sold, back)"))
    )
    return (
        customer_totals_df.join(
            get_customer_holders(calculation.portfolio), CUSTOMER_KEYS
        )
        .groupBy(EMPLOYEE_KEYS)
        .agg(*totals("sold", "returned"))
        .withColumn("return_share", F.expr("double(returned) / double(sold)"))
    )


def shared_territory_groups(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Find connected components of reps linked by shared or reassigned areas, across all months.

    A credit dispute affects the whole group. The group ID is its minimum employee ID.
    """
    assignments_df = materialize(
        filter_by_region_scope(Inputs(spark, data_dir)["assignments"], run.regions)
        .filter((F.col("division") == scheme.division) & (F.col("role") == run.role))
        .select("region", "employee_id", "area")
        .dropna()
        .distinct()
    ).withColumns(
        {"node": F.struct("region", "employee_id"), "link": F.struct("region", "area")}
    )
    labeled_df = materialize(
        assignments_df.join(
            cluster_by_shared_links(assignments_df), "node", "left"
        ).selectExpr(
            "region",
            "employee_id",
            "area",
            "coalesce(cluster, node).employee_id AS label",
        )
    )
    group_summary_df = labeled_df.groupBy("region", "label").agg(
        F.min("employee_id").alias("group_id"),
        F.count_distinct("employee_id").alias("group_employees"),
        F.count_distinct("area").alias("group_areas"),
    )
    return join_summary(
        labeled_df.drop("area").distinct(), group_summary_df, ["region", "label"]
    ).drop("label")
