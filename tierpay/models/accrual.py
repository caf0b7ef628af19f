"""Forecast each employee's payout for the month in progress so that finance can accrue it.

Payouts jump at tier thresholds and targets change monthly, so last month's payout is a poor
predictor. Instead, two full-month projections are evaluated against the current month's targets:
month-to-date sales extrapolated at the historical run rate, and the employee's prior months scaled
to this month's sales volume. Snapshots of prior months as of the same day are used to fit the
weights of the two projections and to predict the multiplier from month-to-date collections.
"""

from collections.abc import Mapping
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, to_amount_or_zero
from tierpay.functions.months import (
    VALID_MONTH,
    in_months,
    month_number,
    collect_distinct_months,
)
from tierpay.operators.keys import EMPLOYEE_KEYS, MONTH_KEYS
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.session import run_concurrently
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_PAYEE_KEYS = ["region", "employee_id"]

# Feature expressions and their default coefficients, used where history doesn't determine them.
_GROSS_FEATURES = {"at_pace": 0.5, "coalesce(as_usual, at_pace)": 0.5}
_MULTIPLIER_FEATURES = {
    "1": 0.0,
    "int(due_so_far > 0)": 1.0,
    "least(ratio_so_far, 1)": 0.0,
    "int(usual_multiplier IS NULL)": 0.0,
    "coalesce(usual_multiplier, 0)": 0.0,
}


def mid_month_accrual(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    as_of: date | None = None,
) -> DataFrame:
    """Return ``estimate_accruals`` results with ``actual_payout``, as of the 16th by default."""
    inputs = Inputs(spark, data_dir)
    history = _build_history_calculation(inputs, run, scheme)
    actuals = history.narrowed([run.period], [run.role]).payouts
    accruals = _compute_accruals(history, as_of or run.period.first_day.replace(day=16))
    comparison = accruals.join(
        actuals.selectExpr(*_PAYEE_KEYS, "payout AS actual_payout"), _PAYEE_KEYS
    )
    return comparison.select(
        *_PAYEE_KEYS, "previous_payout", "actual_payout", "accrual"
    )


def estimate_accruals(
    inputs: Inputs, run: Run, as_of: date, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each employee's expected payout as ``accrual``, with ``previous_payout`` (0 if none).

    Reads only sales loaded and receivables cutoffs dated before ``as_of``. Vacant positions are
    excluded. Employees with no history are estimated from the current month alone, and those with
    no sales accrue 0.
    """
    return _compute_accruals(_build_history_calculation(inputs, run, scheme), as_of)


def _build_history_calculation(inputs: Inputs, run: Run, scheme: Scheme) -> Calculation:
    """Build a calculation for all months through the run's period.

    The portfolio is materialized for reuse, since it does not depend on the fact tables.
    """
    prior_months = [
        month
        for month in collect_distinct_months(inputs["assignments"])
        if month < run.period
    ]
    return Calculation(inputs, run, scheme, months=[*prior_months, run.period]).keep(
        "portfolio"
    )


def _compute_accruals(history: Calculation, as_of: date) -> DataFrame:
    inputs = history.inputs
    run = history.run
    scheme = history.scheme
    prior_months = history.scope.months[:-1]
    as_of_inputs = inputs.replacing(
        monthly_sales=inputs["monthly_sales"].filter(
            f"loaded_at < TIMESTAMP_NTZ '{as_of}'"
        ),
        receivables=inputs["receivables"].filter(f"cutoff_date < DATE '{as_of}'"),
    )
    mtd_inputs = _filter_inputs_to_day(
        as_of_inputs, (as_of - run.period.first_day).days
    )
    month_to_date = Calculation(
        mtd_inputs, run, scheme, months=history.scope.months
    ).given(portfolio=history.portfolio)
    settled = Calculation(as_of_inputs, run, scheme, months=prior_months).given(
        portfolio=month_to_date.portfolio.filter(in_months(prior_months))
    )
    examples = materialize(_cases(month_to_date, settled))
    training_set = examples.filter(in_months(prior_months))
    # Errors grow with payout size. Weight by its inverse so the top earner can't dominate the fit.
    payout_size = " + ".join(f"abs({feature})" for feature in _GROSS_FEATURES)
    gross = _fit_least_squares(
        training_set, _GROSS_FEATURES, "gross", weight=f"1 / (1 + {payout_size})"
    )
    multiplier = _fit_least_squares(
        training_set, _MULTIPLIER_FEATURES, "multiplier", weight="sqrt(abs(gross))"
    )
    max_multiplier = max(
        (float(tier.value) for tier in scheme.multipliers), default=0.0
    )
    accrual = F.round(
        gross * F.greatest(F.least(multiplier, F.lit(max_multiplier)), F.lit(0.0)), 2
    )
    previous_payouts = examples.filter(in_months([run.period.plus(-1)])).select(
        *_PAYEE_KEYS, "payout"
    )
    return (
        examples.filter(in_months([run.period]))
        .select(*_PAYEE_KEYS, accrual.alias("accrual"))
        .join(previous_payouts, _PAYEE_KEYS, "left")
        .select(
            *_PAYEE_KEYS,
            to_amount_or_zero("payout").alias("previous_payout"),
            "accrual",
        )
    )


def _filter_inputs_to_day(inputs: Inputs, days: int) -> Inputs:
    """Filter each month's facts to those available after its first ``days`` days."""
    load_day_offset = (
        f"if({VALID_MONTH}, datediff(date(loaded_at), make_date(year, month, 1)), NULL)"
    )
    return inputs.replacing(
        monthly_sales=inputs["monthly_sales"].filter(f"{load_day_offset} < {days}"),
        receivables=inputs["receivables"].filter(f"day(cutoff_date) <= {days}"),
    )


def _cases(month_to_date: Calculation, settled: Calculation) -> DataFrame:
    """Build month-to-date features per employee and month, with final outcomes for past months."""
    mtd_scorecards, final_payouts = run_concurrently(
        month_to_date.inputs.spark,
        lambda: materialize(month_to_date.scorecards.filter("employee_id IS NOT NULL")),
        lambda: materialize(settled.payouts.filter("employee_id IS NOT NULL")),
    )
    # Safe to broadcast: one row per month.
    sales_volume = F.broadcast(
        mtd_scorecards.groupBy(MONTH_KEYS).agg(
            F.expr("double(avg(greatest(qty, 0))) AS trade")
        )
    )
    mtd_scorecards, final_payouts = (
        df.join(sales_volume, MONTH_KEYS).withColumn("month_no", month_number())
        for df in (mtd_scorecards, final_payouts)
    )
    (run_rate_factor,) = final_payouts.selectExpr(
        "try_divide(sum(greatest(qty, 0)), sum(trade))"
    ).first()
    run_rate_payouts = _compute_scaled_payouts(
        month_to_date, mtd_scorecards, F.lit(round(run_rate_factor or 1.0, 6))
    )
    forecast_months = mtd_scorecards.selectExpr(
        *EMPLOYEE_KEYS, "month_no AS later_no", "trade AS later_trade"
    )
    prior_scorecards = (
        final_payouts.drop(*MONTH_KEYS, "role")
        .join(forecast_months, _PAYEE_KEYS)
        .filter("month_no < later_no")
    )
    baselines = (
        _compute_scaled_payouts(
            month_to_date,
            prior_scorecards.filter("trade > 0"),
            F.try_divide("later_trade", "trade"),
        )
        .groupBy(EMPLOYEE_KEYS)
        .agg(
            F.expr("double(avg(gross)) AS as_usual"),
            F.expr("double(avg(multiplier)) AS usual_multiplier"),
        )
    )
    mtd_features = [
        "double(gross) AS at_pace",
        "due AS due_so_far",
        "collection_ratio AS ratio_so_far",
    ]
    return (
        run_rate_payouts.selectExpr(*EMPLOYEE_KEYS, *mtd_features)
        .join(baselines, EMPLOYEE_KEYS, "left")
        .join(
            final_payouts.select(*EMPLOYEE_KEYS, "gross", "multiplier", "payout"),
            EMPLOYEE_KEYS,
            "left",
        )
    )


def _compute_scaled_payouts(
    calculation: Calculation, scorecards: DataFrame, factor: Column
) -> DataFrame:
    """Compute each scorecard's payout for its month with all sales multiplied by ``factor``."""

    def scale_value(value: Column) -> Column:
        return (value * factor).try_cast(AMOUNT_TYPE)

    def scale_line(line: Column) -> Column:
        return line.withField("qty", scale_value(line.qty)).withField(
            "amount", scale_value(line.amount)
        )

    scaled_columns = {name: scale_value(F.col(name)) for name in ("qty", "amount")}
    scaled_columns["group_sales"] = F.transform("group_sales", scale_line)
    return calculation.given(scorecards=scorecards.withColumns(scaled_columns)).payouts


def _fit_least_squares(
    training_set: DataFrame, features: Mapping[str, float], outcome: str, weight: str
) -> Column:
    """Return predictions from the weighted least-squares fit nearest the default coefficients."""
    terms = [f"double({term})" for term in (*features, outcome)]
    moment_exprs = [
        f"coalesce(sum({weight} * {a} * {b}), 0)" for a, b in product(terms[:-1], terms)
    ]
    moments = np.reshape(
        training_set.selectExpr(*moment_exprs).first(), (len(features), -1)
    )
    default_coefs = np.array(list(features.values()))
    delta = np.linalg.lstsq(
        moments[:, :-1], moments[:, -1] - moments[:, :-1] @ default_coefs, 1e-9
    )[0]
    # Round away floating-point differences from summation order so that reruns are reproducible.
    return sum(
        F.expr(term) * round(float(coef), 6)
        for term, coef in zip(terms, default_coefs + delta)
    )
