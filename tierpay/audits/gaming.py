"""Rank reps by how strongly their monthly results suggest incentive gaming."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.audits.credit import returned_sales
from tierpay.audits.outlets import find_suspect_new_outlets
from tierpay.functions.tiers import band
from tierpay.operators.joins import union_by_name
from tierpay.operators.keys import EMPLOYEE_KEYS, RUN_KEYS
from tierpay.operators.ordering import with_running_sums
from tierpay.operators.territories import get_customer_holders
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, TierSchedule, OutletBonus, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

# Maps each count-based signal to its (suspicious count, total count) column names.
_SIGNAL_COUNT_PAIRS = {
    "band_edges": ("edge_amounts", "banded_amounts"),
    "tier_edges": ("narrow_tiers", "tiers_reached"),
    "new_outlets": ("doubtful_outlets", "new_outlets"),
}
_COUNT_COLUMNS = [name for pair in _SIGNAL_COUNT_PAIRS.values() for name in pair]


def incentive_gaming_scores(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
    margin: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Rank all reps by descending anomaly score, with the supporting metrics.

    There are four signals: outlet amounts that exceed a band threshold by less than ``margin``,
    group and collection tiers reached within the same margin, new outlets with earlier records,
    and sales returned the next month. Each is converted to a z-score relative to all reps.
    ``score`` is the L2 norm of the positive z-scores, and ``main_signal`` names the largest.
    A high score flags a rep for review; it is not proof of gaming.
    """
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    evidence = materialize(
        _aggregate_evidence(
            calculation.keep("portfolio").keep("customer_sales"), margin
        )
    )
    z_scores = _compute_deviations(evidence)
    score = F.sqrt(sum(F.greatest(z, F.lit(0.0)) ** 2 for z in z_scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(z.alias("z"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    scored = evidence.withColumns(
        {
            "score": F.round(score, 6),
            "main_signal": F.when(score > 0, top_signal["name"]),
        }
    )
    sort_order = [F.desc("score"), "region", "employee_id"]
    return with_running_sums(scored, RUN_KEYS, sort_order, rank=F.lit(1)).select(
        "rank",
        "region",
        "employee_id",
        "score",
        "main_signal",
        *_COUNT_COLUMNS,
        "return_share",
    )


def _aggregate_evidence(calculation: Calculation, margin: Decimal) -> DataFrame:
    scheme = calculation.scheme
    is_new = F.col("is_new")
    banded_sales = calculation.customer_sales.filter(
        band(scheme.active_outlets).isNotNull()
        | is_new & band(scheme.new_outlets).isNotNull()
    )
    is_near_edge = _is_near_band_edge(scheme.active_outlets, margin) | (
        is_new & _is_near_band_edge(scheme.new_outlets, margin)
    )
    new_outlets = calculation.portfolio.filter(
        "year(first_txn_date) = year AND month(first_txn_date) = month"
    )
    suspect_outlets = find_suspect_new_outlets(calculation.inputs, calculation.run)
    group_lines = calculation.group_commission.drop("region_name").distinct()
    evidence_dfs = [
        calculation.spine.select(EMPLOYEE_KEYS),
        _cases(banded_sales, "band_edges", is_near_edge),
        _count_tier_edge_cases(
            group_lines, "attainment", scheme.group_rates[calculation.run.role], margin
        ),
        _count_tier_edge_cases(
            calculation.collections, "collection_ratio", scheme.multipliers, margin
        ),
        _cases(
            get_customer_holders(new_outlets).join(
                suspect_outlets, "customer_key", "left"
            ),
            "new_outlets",
            F.isnotnull("signs"),
        ),
        returned_sales(calculation).select(*EMPLOYEE_KEYS, "return_share"),
    ]
    return (
        union_by_name(evidence_dfs)
        .filter("employee_id IS NOT NULL")
        .groupBy(EMPLOYEE_KEYS)
        .agg(*(F.sum(name).alias(name) for name in [*_COUNT_COLUMNS, "return_share"]))
        .fillna(0)
    )


def _cases(df: DataFrame, signal: str, is_suspicious: Column) -> DataFrame:
    suspicious_col, total_col = _SIGNAL_COUNT_PAIRS[signal]
    return df.select(
        *EMPLOYEE_KEYS,
        is_suspicious.cast("int").alias(suspicious_col),
        F.lit(1).alias(total_col),
    )


def _count_tier_edge_cases(
    df: DataFrame, ratio_col: str, tiers: TierSchedule, margin: Decimal
) -> DataFrame:
    ratio = F.col(ratio_col)
    edge_conditions = [
        ratio.between(tier.start, tier.start * (1 + margin)) for tier in tiers
    ]
    return _cases(
        df.filter(ratio >= tiers[0].start), "tier_edges", reduce(or_, edge_conditions)
    )


def _is_near_band_edge(bonus: OutletBonus, margin: Decimal) -> Column:
    return ~band(bonus).eqNullSafe(band(bonus, f"amount * {1 - margin:f}"))


def _compute_deviations(evidence: DataFrame) -> dict[str, Column]:
    baseline = evidence.agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
        F.avg("return_share").alias("return_mean"),
        F.stddev_pop("return_share").alias("return_spread"),
    ).first()
    returns_z = F.try_divide(
        F.col("return_share") - baseline.return_mean, F.lit(baseline.return_spread)
    )
    z_scores = {"returns": F.coalesce(returns_z, F.lit(0.0))}
    for signal, (suspicious_col, total_col) in _SIGNAL_COUNT_PAIRS.items():
        rate = baseline[suspicious_col] / max(baseline[total_col], 1)
        # Binomial stddev. Add 1 to the variance so one case in a tiny portfolio doesn't rank first.
        stddev = F.sqrt(F.col(total_col) * rate * (1 - rate) + 1)
        z_scores[signal] = (F.col(suspicious_col) - F.col(total_col) * rate) / stddev
    return z_scores
