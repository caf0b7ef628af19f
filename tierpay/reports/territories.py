"""Reports on customer and area reassignments over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount_or_zero, totals
from tierpay.functions.months import VALID_MONTH, month_number, collect_distinct_months
from tierpay.operators.keys import CUSTOMER_KEYS, MONTH_KEYS
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize


def customer_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse customer snapshots into SCD Type 2 validity intervals per customer and territory.

    Months are encoded as ``yyyymm``. ``valid_to`` is the first snapshot after the interval, or null
    if the interval is still open. An interval also ends when a snapshot omits the customer.
    """
    history = Inputs(spark, data_dir)["customer_history"].filter(
        f"{VALID_MONTH} AND customer_key IS NOT NULL"
    )
    calendar = F.lit(
        [100 * year + month for year, month in collect_distinct_months(history)]
    ).cast("array<int>")
    territory_cols = ["region", "area", "branch", "depot"]
    state_cols = ["customer_key", "entity", *territory_cols]
    # Gaps and islands: calendar position minus row number is constant across consecutive snapshots.
    island_id = F.col("place") - F.row_number().over(
        Window.partitionBy(state_cols).orderBy("place")
    )
    return (
        history.withColumn(
            "place", F.array_position(calendar, F.expr("100 * year + month"))
        )
        .select(*state_cols, "place")
        .distinct()
        .withColumn("period", island_id)
        .groupBy("entity", "customer_key", *territory_cols, "period")
        .agg(
            F.element_at(calendar, F.min("place").cast("int")).alias("valid_from"),
            F.try_element_at(calendar, (F.max("place") + 1).cast("int")).alias(
                "valid_to"
            ),
            F.count("*").cast("int").alias("snapshots"),
        )
        .drop("period")
    )


def territory_handovers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Summarize handovers between reps with area counts, customer counts and that month's sales."""
    calculation = Calculation.of_all_months(Inputs(spark, data_dir), run, scheme)
    handover_keys = [*MONTH_KEYS, "region", "from_id", "to_id"]
    area_window = Window.partitionBy("area", "region").orderBy(*MONTH_KEYS)
    is_consecutive_month = F.lag(month_number()).over(area_window) == month_number() - 1
    handovers = materialize(
        calculation.hierarchy.filter("area IS NOT NULL")
        .withColumnRenamed("ae_id", "to_id")
        .withColumn(
            "from_id", F.when(is_consecutive_month, F.lag("to_id").over(area_window))
        )
        .filter("from_id <> to_id")
        .select(*handover_keys, "area")
    )
    customer_sales = calculation.sales.groupBy(CUSTOMER_KEYS).agg(
        F.sum("net_amount").alias("amount")
    )
    handover_totals = (
        handovers.join(calculation.customers, ["area", "region"])
        .select(*handover_keys, "customer_key")
        .distinct()
        .join(customer_sales, CUSTOMER_KEYS, "left")
        .groupBy(handover_keys)
        .agg(F.count("customer_key").alias("customers"), *totals("amount"))
    )
    return (
        handovers.groupBy(handover_keys)
        .agg(F.count("*").alias("areas"))
        .join(handover_totals, handover_keys, "left")
        .fillna({"customers": 0})
        .withColumn("amount", to_amount_or_zero("amount"))
    )
