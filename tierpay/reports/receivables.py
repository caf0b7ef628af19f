"""Reports on invoice aging, settlement and the effect on reps' collection multipliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, totals
from tierpay.operators.keys import EMPLOYEE_KEYS
from tierpay.operators.receivables import extract_invoice_number
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs


def receivables_aging(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Aggregate each rep's open invoices by aging bucket, as of the month's last cutoff."""
    bucket_expr = """CASE WHEN age IS NULL THEN 'undated' WHEN age <= 0 THEN 'current'
                     WHEN age <= 30 THEN 'days_1_30' WHEN age <= 60 THEN 'days_31_60'
                     WHEN age <= 90 THEN 'days_61_90' ELSE 'over_90' END AS bucket"""
    return (
        Calculation(Inputs(spark, data_dir), run, scheme)
        .invoices.filter("due > paid")
        .withColumn("age", F.datediff("cutoff_date", "due_date"))
        .groupBy("region", "employee_id", F.expr(bucket_expr))
        .agg(
            F.count("*").alias("invoices"),
            F.count_distinct("customer_code").alias("customers"),
            *totals(open_amount="due - paid"),
        )
    )


def collection_trend(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each rep's collection ratio and multiplier per cutoff. ``is_final`` rows determine pay."""
    history_df = Calculation.of_all_months(
        Inputs(spark, data_dir), run, scheme
    ).collection_history
    previous_ratio = F.lag("collection_ratio").over(
        Window.partitionBy(EMPLOYEE_KEYS).orderBy("cutoff_date")
    )
    return history_df.filter("employee_id IS NOT NULL").select(
        *(
            "cutoff_date",
            "region",
            "employee_id",
            "due",
            "paid",
            "collection_ratio",
            "multiplier",
        ),
        (F.col("collection_ratio") - previous_ratio)
        .cast(AMOUNT_TYPE)
        .alias("ratio_change"),
        "is_final",
    )


def invoice_settlement(
    spark: SparkSession, data_dir: str, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Summarize each invoice across cutoffs: amount collected, settlement date and days late.

    ``paid`` resets to zero each month, so ``collected`` sums the last value of each month.
    An invoice is settled by the first payment after which it is never open again.
    """
    invoice_keys = ["customer_key", "invoice_no"]
    invoice_window = Window.partitionBy(invoice_keys)
    snapshots_df = (
        Inputs(spark, data_dir)["receivables"]
        .dropna(subset=[*invoice_keys, "cutoff_date"])
        .groupBy("customer_key", extract_invoice_number(scheme), "cutoff_date")
        .agg(*totals("due", "paid"), F.max("due_date").alias("due_date"))
        .withColumns(
            {
                "next_cutoff": F.lead("cutoff_date").over(
                    invoice_window.orderBy("cutoff_date")
                ),
                "last_open": F.expr("max(if(paid < due, cutoff_date, NULL))").over(
                    invoice_window
                ),
            }
        )
    )
    is_last_in_month = "next_cutoff IS NULL OR next_cutoff > last_day(cutoff_date)"
    is_settled = "paid > 0 AND (last_open IS NULL OR cutoff_date > last_open)"
    delay_days = F.datediff("settled_on", "due_date")
    return (
        snapshots_df.groupBy(invoice_keys)
        .agg(
            F.min("cutoff_date").alias("first_cutoff"),
            F.max("cutoff_date").alias("last_cutoff"),
            F.max("due_date").alias("due_date"),
            *totals(
                collected=f"if({is_last_in_month}, paid, NULL)",
                open_amount="if(next_cutoff IS NULL, due - paid, NULL)",
            ),
            F.expr(f"min(cutoff_date) FILTER (WHERE {is_settled}) AS settled_on"),
        )
        .withColumn("days_late", F.when(delay_days < 0, 0).otherwise(delay_days))
    )
