"""Forecast next month's pack quantity per rep and product group, for use in target setting."""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount_or_zero, packs, sum_packs_sql, totals
from tierpay.functions.months import Month, month_number, up_to_month
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.sales import sales_by_pack
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_SERIES_KEYS = ["region", "employee_id", "product_group"]

# Exponentially weighted power means over the full history, as (monthly decay factor, power).
# Averaging square roots (power 0.5) is robust to a single large order.
_ESTIMATOR_PARAMS = {
    "last_month": (0.0, 1.0),
    "recent_mean": (0.6, 1.0),
    "long_mean": (0.9, 1.0),
    "long_typical": (0.9, 0.5),
}

# Candidate blend weights, in fifths. The noisy last-month estimator always gets less than half.
_BLEND_WEIGHT_GRID = [
    list(weights)
    for weights in product(range(6), repeat=len(_ESTIMATOR_PARAMS))
    if sum(weights) == 5 and weights[0] < 3
]
_WEIGHTED_SUM_EXPR = " + ".join(
    f"weights[{i}] * {name}" for i, name in enumerate(_ESTIMATOR_PARAMS)
)
_BLENDED_FORECAST_EXPR = f"greatest(({_WEIGHTED_SUM_EXPR}) / 5, 0D)"


def quantity_forecast(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the run month's quantity with the forecast and actual for the following month.

    Historical sales are attributed to the rep assigned to the customer in the forecast month, so
    a reassignment doesn't break a series. The forecast blends each series' last month with
    exponentially weighted means of its full history. Blend weights are selected by grid search
    to minimise absolute error on the run month.
    """
    forecast_month = run.period.plus(1)
    calculation = Calculation(
        Inputs(spark, data_dir), run, scheme, months=[forecast_month]
    )
    series = materialize(_build_monthly_series(calculation, forecast_month))
    active_counts = dict(series.filter("age > 0").groupBy("age").count().collect())
    backtest_errors = (
        _compute_estimates(series, active_counts, newest=2)
        .withColumn("weights", F.explode(F.lit(_BLEND_WEIGHT_GRID)))
        .groupBy("weights")
        .agg(
            F.expr(
                f"sum(CAST(abs({_BLENDED_FORECAST_EXPR} - qty_1) AS decimal(25,3))) AS error"
            )
        )
        .collect()
    )
    _, best_weights = min(
        ((row.error, row.weights) for row in backtest_errors),
        default=(0, _BLEND_WEIGHT_GRID[0]),
    )
    return (
        _compute_estimates(series, active_counts, newest=1)
        .withColumn("weights", F.lit(best_weights))
        .selectExpr(
            *_SERIES_KEYS,
            f"qty_1 AS {run.period.name}_qty",
            "qty_0 AS actual_qty",
            f"{_BLENDED_FORECAST_EXPR} AS forecast_qty",
        )
    )


def _build_monthly_series(calculation: Calculation, month: Month) -> DataFrame:
    """Sum ``qty`` by series and ``age`` (months before ``month``), for months with sales."""
    sales = calculation.inputs["monthly_sales"].filter(up_to_month(month))
    assignments = calculation.portfolio.filter("employee_id IS NOT NULL").drop(
        *MONTH_KEYS
    )
    return (
        sales_by_pack(sales, calculation.products)
        .filter("product_group IS NOT NULL")
        .join(assignments, "customer_key")
        .groupBy(
            *_SERIES_KEYS, (month.number - month_number()).alias("age"), "pack_factor"
        )
        .agg(F.expr("sum(net_qty * copies) AS net_qty"))
        .withColumn("packs", packs())
        .groupBy(*_SERIES_KEYS, "age")
        .agg(to_amount_or_zero(sum_packs_sql()).alias("qty"))
    )


def _compute_estimates(
    series: DataFrame, active_counts: Mapping[int, int], newest: int
) -> DataFrame:
    """Return each series' last two quantities and its estimates over ``age >= newest``.

    A month without sales counts as zero, weighted by its number of active series in
    ``active_counts``. This stops isolated corrections dated before the start of the history from
    adding months of zeros to every mean.
    """
    max_active_count = max(active_counts.values(), default=1)
    ages = sorted(age for age in active_counts if age >= newest)
    estimates = []
    for name, (decay, power) in _ESTIMATOR_PARAMS.items():
        total_weight = sum(decay ** (age - newest) * active_counts[age] for age in ages)
        term = f"pow({decay}, age - {newest}) * pow(greatest(qty, 0), {power})"
        # Sum as decimals so the result is independent of row order.
        weighted_sum = f"sum(CAST(if(age >= {newest}, {term}, 0) AS decimal(38,12)))"
        mean = f"pow(double({weighted_sum}) * {max_active_count / (total_weight or 1)}, {1 / power})"
        estimates.append(F.expr(mean).alias(name))
    quantities = totals(qty_0="if(age = 0, qty, 0)", qty_1="if(age = 1, qty, 0)")
    aggregated = series.groupBy(_SERIES_KEYS).agg(
        F.max("age").alias("oldest"), *quantities, *estimates
    )
    return aggregated.filter("oldest > 0")
