"""Reports on incentive costs, payout rankings and payout changes."""

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import (
    FACTOR_TYPE,
    AMOUNT_TYPE,
    to_amount,
    scale_amount,
    total,
    totals,
)
from tierpay.functions.months import month_number
from tierpay.operators.joins import join_summary, union_by_name
from tierpay.operators.keys import EMPLOYEE_KEYS, MONTH_KEYS, RUN_KEYS
from tierpay.operators.ordering import with_running_sums
from tierpay.operators.payout import COMPONENTS, GROSS_COLUMNS
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, ROLES, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_HAS_EMPLOYEE_PREDICATE = "employee_id IS NOT NULL"


def late_sales_true_up(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    closed_at: datetime | None = None,
) -> DataFrame:
    """Compute each rep's payout adjustment for late-arriving sales loaded after month close.

    Tiers, bands and thresholds are re-evaluated for both payouts, so one late sale can cause a large
    adjustment. ``closed_at`` defaults to 00:00 on the third day of the following month.
    """
    closed_at = closed_at or datetime.combine(
        run.period.last_day + timedelta(days=3), time()
    )
    current = Calculation(Inputs(spark, data_dir), run, scheme)
    at_close = current.given(
        sales=current.sales.filter(f"loaded_at < TIMESTAMP_NTZ '{closed_at}'")
    )
    return _compare_payouts("adjustment", payout_at_close=at_close, payout_now=current)


def payout_year_to_date(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each rep's monthly payout, year-to-date total and month-over-month change."""
    payouts_df = (
        Calculation.of_all_months(Inputs(spark, data_dir), run, scheme)
        .for_payouts()
        .payouts
    )
    employee_window = Window.partitionBy("employee_id", "region").orderBy("month_no")
    ytd_window = Window.partitionBy("employee_id", "region", "year").orderBy("month_no")
    previous_payout = F.max("payout").over(employee_window.rangeBetween(-1, -1))
    return (
        payouts_df.filter(_HAS_EMPLOYEE_PREDICATE)
        .withColumn("month_no", month_number())
        .withColumn("change", (F.col("payout") - previous_payout).cast(AMOUNT_TYPE))
        .withColumn("year_to_date", F.sum("payout").over(ytd_window).cast(AMOUNT_TYPE))
        .select(
            *MONTH_KEYS, "region", "employee_id", "payout", "year_to_date", "change"
        )
    )


def payout_change_causes(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Decompose each rep's month-over-month payout change into five additive effects.

    Each component's change is valued at the previous month's multiplier, and the residual is
    attributed to collections. Only reps with an assignment in both months are included.
    """
    payouts_df = Calculation(
        Inputs(spark, data_dir), run, scheme, months=run.period.back(1)
    ).payouts

    def build_previous_expr(name: str) -> str:
        return f"if(month = {run.month}, 0, {name})"

    def build_change_expr(name: str) -> str:
        return f"if(month = {run.month}, {name}, -{name})"

    effect_columns = {
        f"{component}_effect": scale_amount(F.col(gross_column), F.col("multiplier"))
        for component, gross_column in zip(COMPONENTS, GROSS_COLUMNS)
    }
    return (
        payouts_df.filter(_HAS_EMPLOYEE_PREDICATE)
        .groupBy("region", "employee_id")
        .agg(
            F.count("*").alias("months"),
            *totals(
                multiplier=build_previous_expr("multiplier"),
                payout_before=build_previous_expr("payout"),
            ),
            *totals(
                change=build_change_expr("payout"),
                **{name: build_change_expr(name) for name in GROSS_COLUMNS},
            ),
        )
        .filter("months = 2")
        .withColumns(effect_columns)
        .select("region", "employee_id", "payout_before", "change", *effect_columns)
        .withColumn(
            "collection_effect", to_amount(" - ".join(["change", *effect_columns]))
        )
    )


def scheme_comparison(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    proposal: Scheme | None = None,
) -> DataFrame:
    """Compare rep payouts under the current and proposed schemes, reusing credited sales if possible.

    ``proposal`` defaults to the current scheme with the active-outlet threshold removed.
    """
    proposal = proposal or replace(
        scheme, active_outlets=replace(scheme.active_outlets, gate=0)
    )
    inputs = Inputs(spark, data_dir)
    baseline = Calculation(inputs, run, scheme)
    proposed = Calculation(inputs, run, proposal)
    if (proposal.division, proposal.depot_type) == (scheme.division, scheme.depot_type):
        baseline = baseline.keep("spine", "customer_sales")
        proposed = proposed.given(
            spine=baseline.spine, customer_sales=baseline.customer_sales
        )
    return _compare_payouts("change", payout=baseline, proposed_payout=proposed)


def incentive_cost_rollup(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Aggregate the month's cost and pay forfeited to low collections by role and region, with subtotals."""
    payouts_df = (
        Calculation(Inputs(spark, data_dir), run, scheme, roles=ROLES)
        .for_payouts()
        .payouts
    )
    grouping_level = F.lit(["role_region", "role", "region", "all"])[
        F.grouping_id().cast("int")
    ]
    return (
        payouts_df.filter(_HAS_EMPLOYEE_PREDICATE)
        .cube("role", "region")
        .agg(
            grouping_level.alias("level"),
            F.count("*").alias("employees"),
            F.count_if(F.col("payout") > 0).alias("earners"),
            *totals("gross", "payout", forfeited="gross - payout"),
        )
        .select(
            "level",
            "role",
            "region",
            "employees",
            "earners",
            "gross",
            "payout",
            "forfeited",
        )
    )


def payout_leaderboard(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    top_n: int = 10,
) -> DataFrame:
    """Return the highest-paid reps in each region, with their overall rank. Ties share a rank."""
    payouts_df = Calculation(Inputs(spark, data_dir), run, scheme).payouts
    earners_df = materialize(
        payouts_df.select(*EMPLOYEE_KEYS, "employee_name", "payout")
    ).filter("payout > 0")
    payout_counts_df = earners_df.groupBy(*RUN_KEYS, "payout").agg(
        F.count("*").alias("reps")
    )
    running_counts_df = with_running_sums(
        payout_counts_df, RUN_KEYS, [F.desc("payout")], reps_so_far="reps"
    )
    region_totals_df = earners_df.groupBy("region").agg(
        F.sum("payout").alias("region_payout")
    )
    region_window = Window.partitionBy("region").orderBy(F.desc("payout"))
    return (
        earners_df.withColumn("place", F.rank().over(region_window))
        .filter(F.col("place") <= top_n)
        .join(running_counts_df, [*RUN_KEYS, "payout"])
        .join(region_totals_df, "region")
        .selectExpr(
            *("region", "employee_id", "employee_name", "payout"),
            "bigint(place) AS region_rank",
            "reps_so_far - reps + 1 AS overall_rank",
            "double(payout) / double(region_payout) AS region_share",
        )
    )


def commission_by_customer(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Attribute reps' net commissions to the customers whose sales generated them."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme).keep(
        "spine", "customer_sales"
    )
    group_rates_df = (
        calculation.group_commission.filter("amount > 0 AND rate <> 0")
        .groupBy(*EMPLOYEE_KEYS, "product_group")
        .agg(F.sum("rate").cast(FACTOR_TYPE).alias("group_rate"))
    )
    employee_rates_df = (
        union_by_name(
            [group_rates_df, calculation.total_commission, calculation.collections]
        )
        .groupBy(EMPLOYEE_KEYS)
        .agg(
            F.max("multiplier").cast(FACTOR_TYPE).alias("multiplier"),
            total("rate").cast(FACTOR_TYPE).alias("total_rate"),
            F.expr("""map_from_entries(collect_list(struct(product_group, group_rate))
                   FILTER (WHERE product_group IS NOT NULL)) AS group_rates"""),
        )
    )
    net_rate_expr = (
        "multiplier * (total_rate + coalesce(group_rates[product_group], 0))"
    )
    commission_expr = f"amount * CAST({net_rate_expr} AS decimal(15,12))"
    return (
        join_summary(
            calculation.customer_sales.filter(_HAS_EMPLOYEE_PREDICATE),
            employee_rates_df,
            EMPLOYEE_KEYS,
            "left",
        )
        .groupBy("region", "customer_code")
        .agg(*totals(credited_amount="amount", commission=commission_expr))
    )


def _compare_payouts(diff_column: str, **calculations: Calculation) -> DataFrame:
    """Return each rep's payout in two named calculations, and the difference (second minus first)."""
    first, second = calculations
    left_df, right_df = (
        calculation.payouts.selectExpr(*EMPLOYEE_KEYS, f"payout AS {name}")
        for name, calculation in calculations.items()
    )
    return left_df.join(right_df, EMPLOYEE_KEYS).select(
        "region",
        "employee_id",
        first,
        second,
        to_amount(f"{second} - {first}").alias(diff_column),
    )
