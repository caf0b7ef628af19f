"""Audits for overpayments and lost payouts caused by data issues rather than rep performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount, scale_amount
from tierpay.operators.keys import EMPLOYEE_KEYS
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs


def region_name_overpay(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Find reps with duplicated commissions and compute their payout without the duplicates.

    Commissions are earned once per region name in a portfolio, so a single customer with a
    different spelling of the region name doubles them.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    corrected_scorecards = (
        calculation.payouts.filter("employee_id IS NOT NULL AND spine_rows > 1")
        .withColumnsRenamed({"spine_rows": "region_names", "payout": "present_payout"})
        .withColumn("spine_rows", F.lit(1))
    )
    return (
        calculation.given(scorecards=corrected_scorecards)
        .payouts.withColumnRenamed("payout", "single_payout")
        .withColumnRenamed("present_payout", "payout")
        .select("region", "employee_id", "region_names", "payout", "single_payout")
        .withColumn("overpaid", to_amount("payout - single_payout"))
    )


def missed_cutoff_audit(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Find reps with no payout because their receivables end before the month's final cutoff.

    The ratio, multiplier and ``lost_payout`` are computed as of each rep's own latest cutoff.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    latest_cutoff = F.max("cutoff_date").over(Window.partitionBy(EMPLOYEE_KEYS))
    return (
        calculation.collection_history.withColumn("own_cutoff", latest_cutoff)
        .filter("cutoff_date = own_cutoff AND NOT is_final")
        .join(calculation.payouts.select(*EMPLOYEE_KEYS, "gross"), EMPLOYEE_KEYS)
        .select(
            "region",
            "employee_id",
            "own_cutoff",
            "collection_ratio",
            "multiplier",
            "gross",
        )
        .withColumn("lost_payout", scale_amount(F.col("gross"), F.col("multiplier")))
    )
