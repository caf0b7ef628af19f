"""Employee payout queries for each type of run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.months import (
    month_number,
    month_from_number,
    collect_distinct_months,
)
from tierpay.operators import payout
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.targets import aggregate_run_targets
from tierpay.plans.calculation import Calculation
from tierpay.plans.masters import get_masters_as_of, get_snapshots_as_of
from tierpay.run import (
    ALTERNATE,
    AREA_MANAGER,
    CURRENT,
    DEFAULT_RUN,
    HISTORY,
    REGIONAL_MANAGER,
    Run,
)
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs

PAY_SLIP_COLUMNS = [
    "region",
    "employee_id",
    *payout.COLLECTION_COLUMNS,
    *payout.GROSS_COLUMNS,
    *payout.NET_COLUMNS,
    "payout",
]


def final_payout(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each employee's monthly payout, with its four components before and after the
    collection multiplier. Employees without receivables get a multiplier and payout of 0.
    """
    return (
        Calculation(Inputs(spark, data_dir), run, scheme)
        .for_payouts()
        .payouts.select(PAY_SLIP_COLUMNS)
    )


def payout_area_managers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return payouts for area managers, based on their own areas, targets and rates."""
    return final_payout(spark, data_dir, replace(run, role=AREA_MANAGER), scheme)


def payout_regional_managers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return payouts for regional managers, whose outlet bonus counts qualifying area managers."""
    return final_payout(spark, data_dir, replace(run, role=REGIONAL_MANAGER), scheme)


def payout_history_masters(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return payouts based on the latest master data snapshot.

    Sales count once per product snapshot; see ``operators.masters.build_product_dim_history``.
    """
    return final_payout(spark, data_dir, replace(run, position=HISTORY), scheme)


def payout_alternate_entity(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return payouts on the alternate legal entity's customers, for both master positions."""

    def compute_payouts_at(position: int) -> DataFrame:
        alternate_run = replace(run, entity=ALTERNATE, position=position)
        return final_payout(spark, data_dir, alternate_run, scheme).selectExpr(
            f"{position} AS position", "*"
        )

    return compute_payouts_at(CURRENT).unionByName(compute_payouts_at(HISTORY))


def payout_per_region_runs(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return payouts as if each region ran separately, plus a combined run's ``pooled_payout``.

    Only the targets differ between the two, so both payouts are computed from the same scorecards.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    region_targets = aggregate_run_targets(
        calculation.inputs["targets"], calculation.scope, scheme, per_region=True
    )
    pooled_payouts = calculation.payouts.withColumnRenamed("payout", "pooled_payout")
    region_payouts = calculation.given(
        scorecards=pooled_payouts, targets=region_targets
    ).payouts
    return region_payouts.select(*PAY_SLIP_COLUMNS, "pooled_payout")


def payout_as_of_masters(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return every month's payouts based on point-in-time master data snapshots, for audits."""
    inputs = Inputs(spark, data_dir)
    snapshots = get_snapshots_as_of(
        inputs, collect_distinct_months(inputs["assignments"])
    )
    masters = get_masters_as_of(inputs, snapshots)
    calculation = Calculation(inputs, run, scheme, months=snapshots).given(
        masters=masters
    )
    snapshot_months = F.lit(
        sorted({snapshot.number for snapshot in snapshots.values()})
    ).cast("array<int>")
    as_of_snapshot = F.array_max(
        F.filter(snapshot_months, lambda snapshot: snapshot <= month_number())
    )
    payouts = calculation.for_payouts().payouts
    return payouts.withColumn("snapshot", as_of_snapshot).select(
        *MONTH_KEYS,
        "region",
        "employee_id",
        *(
            column.alias(f"snapshot_{name}")
            for name, column in month_from_number("snapshot").items()
        ),
        "gross",
        "multiplier",
        "payout",
    )
