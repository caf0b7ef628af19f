"""Cost analysis of target scenarios. Fact tables are read once for any number of scenarios."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import total, totals
from tierpay.operators.keys import EMPLOYEE_KEYS
from tierpay.operators.targets import scale_targets
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_BASELINE_PERCENT = 100


def target_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    percents: tuple[int, ...] = (80, 90, 100, 110, 120),
) -> DataFrame:
    """Return the cost, gainers and losers per region with targets scaled to each percentage."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    scenarios = _compute_scenario_payouts(
        calculation, {_BASELINE_PERCENT, *percents}
    ).filter("employee_id IS NOT NULL")
    baseline_payout = _payout_at_percent(_BASELINE_PERCENT).over(
        Window.partitionBy(EMPLOYEE_KEYS)
    )
    return (
        scenarios.withColumn("gain", F.col("payout") - baseline_payout)
        .groupBy("target_percent", "region")
        .agg(
            *totals("payout", change="gain"),
            F.expr("count_if(gain > 0) AS gainers"),
            F.expr("count_if(gain < 0) AS losers"),
        )
    )


def budget_target_uplift(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    budget_share: Decimal = Decimal("0.85"),
    max_uplift: int = 200,
) -> DataFrame:
    """Return each rep's payout under the smallest uniform target uplift that meets the budget.

    The budget is ``budget_share`` of the baseline cost. If no integer percentage up to
    ``max_uplift`` meets it, ``max_uplift`` is used and ``budget_met`` is false.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    # Scorecards are small but expensive to price, so repartition them for parallelism.
    scorecards = calculation.scorecards.repartition(
        spark.sparkContext.defaultParallelism
    )
    calculation = calculation.given(scorecards=materialize(scorecards))
    min_uplift = _find_min_uplift(calculation, budget_share, max_uplift)
    uplift = max_uplift if min_uplift is None else min_uplift
    return (
        _compute_scenario_payouts(
            calculation, {_BASELINE_PERCENT, _BASELINE_PERCENT + uplift}
        )
        .filter("employee_id IS NOT NULL")
        .groupBy("region", "employee_id")
        .agg(
            F.lit(uplift).alias("uplift_percent"),
            F.lit(min_uplift is not None).alias("budget_met"),
            _payout_at_percent(_BASELINE_PERCENT).alias("payout_before"),
            _payout_at_percent(_BASELINE_PERCENT + uplift).alias("payout_after"),
        )
    )


def _find_min_uplift(
    calculation: Calculation, budget_share: Decimal, max_uplift: int
) -> int | None:
    # A higher target can cancel a negative commission, so cost is not monotonic and binary search
    # could miss the minimum. Evaluate uplifts in ascending order, in batches that double in size.
    costs: dict[int, Fraction] = {}
    while len(costs) <= max_uplift:
        batch = range(len(costs), min(2 * len(costs) + 16, max_uplift + 1))
        payouts = _compute_scenario_payouts(
            calculation, {_BASELINE_PERCENT + uplift for uplift in batch}
        )
        cost_by_percent = dict(
            payouts.groupBy("target_percent").agg(total("payout")).collect()
        )
        for uplift in batch:
            costs[uplift] = Fraction(cost_by_percent.get(_BASELINE_PERCENT + uplift, 0))
            if costs[uplift] <= costs[0] * Fraction(budget_share):
                return uplift
    return None


def _compute_scenario_payouts(
    calculation: Calculation, percents: set[int]
) -> DataFrame:
    return calculation.given(
        targets=scale_targets(calculation.targets, sorted(percents))
    ).payouts


def _payout_at_percent(percent: int) -> Column:
    return F.max(F.when(F.col("target_percent") == percent, F.col("payout")))
