"""Band migration and retention reports for measuring the long-term effect of outlet bonuses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount_or_zero, totals
from tierpay.functions.months import (
    VALID_MONTH,
    Month,
    date_in_month_range,
    in_months,
    month_number,
    month_from_date,
    month_from_number,
)
from tierpay.functions.tiers import band
from tierpay.operators.joins import scale_by_copies
from tierpay.operators.keys import CUSTOMER_KEYS, MONTH_KEYS
from tierpay.operators.sales import (
    repartition_by_customer,
    get_monthly_buyers,
    with_products,
)
from tierpay.operators.scoping import region_predicate
from tierpay.plans.masters import get_masters_at_position
from tierpay.run import CURRENT, DEFAULT_RUN, NEXT_MONTH, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs


def aggregate_outlet_amounts(inputs: Inputs) -> DataFrame:
    """Sum ``amount`` per month, customer and product group, the grain at which bonus bands apply."""
    sales_df = inputs["monthly_sales"].filter(
        f"{VALID_MONTH} AND customer_key IS NOT NULL"
    )
    return (
        with_products(
            repartition_by_customer(sales_df),
            get_masters_at_position(inputs, CURRENT).products,
        )
        .groupBy(*CUSTOMER_KEYS, "product_group")
        .agg(*totals(amount=scale_by_copies("net_amount")))
    )


def outlet_band_migration(
    spark: SparkSession, data_dir: str, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Count outlets for each month-over-month transition between active-outlet bands.

    An outlet's band is that of its top-selling product group. It is ``below`` if the amount is
    under the lowest band, and ``absent`` if the outlet has no sales rows.
    """
    # Each month's amount is both the end of one transition and the start of the next.
    transitions_expr = """inline(array(struct(number AS move, NULL AS before, amount AS after),
                                 struct(number + 1 AS move, amount AS before, NULL AS after)))"""
    band_columns = {
        name: F.when(F.isnull(amount_column), "absent").otherwise(
            F.coalesce(band(scheme.active_outlets, amount_column), F.lit("below"))
        )
        for name, amount_column in (("from_band", "before"), ("to_band", "after"))
    }
    month_has_sales = F.expr("bool_or(to_band <> 'absent')").over(
        Window.partitionBy(MONTH_KEYS)
    )
    return (
        aggregate_outlet_amounts(Inputs(spark, data_dir))
        .withColumn("number", month_number())
        .selectExpr("customer_key", transitions_expr)
        .groupBy("move", "customer_key")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .withColumns(month_from_number("move") | band_columns)
        .groupBy(*MONTH_KEYS, *band_columns)
        .agg(F.count("*").alias("customers"))
        .withColumn("month_has_sales", month_has_sales)
        .filter("month_has_sales")
        .drop("month_has_sales")
    )


def new_outlet_retention(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    month: Month = NEXT_MONTH,
    lookback_months: int = 7,
) -> DataFrame:
    """Compute retention after ``age`` months for each region's monthly cohort of new outlets.

    Covers ``month`` and the preceding ``lookback_months`` months, for the run's entity and regions.
    """
    observed_months = month.back(lookback_months)
    inputs = Inputs(spark, data_dir)
    cohort_keys = ["region", "cohort"]
    cohort_members_df = (
        inputs["customers"]
        .filter(F.col("entity") == run.entity)
        .dropna(subset=["customer_key", "region", "first_txn_date"])
        .groupBy("customer_key")
        .agg(F.min(F.struct("first_txn_date", "region")).alias("start"))
        .select("customer_key", "start.*")
        .filter(date_in_month_range("first_txn_date", observed_months))
        .filter(region_predicate(run.regions))
        .withColumns(month_from_date("first_txn_date"))
        .select("customer_key", "region", month_number().alias("cohort"))
    )
    cohort_activity_df = (
        get_monthly_buyers(inputs["monthly_sales"].filter(in_months(observed_months)))
        .join(cohort_members_df, "customer_key")
        .groupBy(*cohort_keys, (month_number() - F.col("cohort")).alias("age"))
        .agg(F.count("*").alias("buyers"), *totals("amount"))
    )
    return (
        cohort_members_df.groupBy(cohort_keys)
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("age", F.expr(f"explode(sequence(0, {month.number} - cohort))"))
        .join(cohort_activity_df, [*cohort_keys, "age"], "left")
        .fillna({"buyers": 0})
        .select(
            "region",
            *(
                column.alias(f"cohort_{name}")
                for name, column in month_from_number("cohort").items()
            ),
            *("age", "cohort_size", "buyers"),
            to_amount_or_zero("amount").alias("amount"),
            F.expr("buyers / cohort_size AS retention"),
        )
    )
