"""Stored ledger audits: reconciliation, diff against a new run, and sampling for manual review."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount_or_zero, total, totals
from tierpay.operators.joins import (
    deduplicate_with_counts,
    join_null_safe,
    union_by_name,
)
from tierpay.operators.keys import MONTH_KEYS, STORED_EMPLOYEE_KEYS
from tierpay.operators.ledgers import AMOUNTS_CODE, INVOICE, recap_value_expr
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs
from tierpay.sources.ledgers import SCHEME_CODE, run_slice

_STRATUM_COLUMNS = [*MONTH_KEYS, "role_code", "region", "kind"]
_AUDITED_COLUMNS = [
    *("letter_no", "employee_id", "customer_code", "product_group", "invoice_no"),
    *("value_1", "value_2", "value_3", "value_4"),
]


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each employee's due and paid invoice totals in the detail ledger with the recap."""
    inputs = Inputs(spark, data_dir)
    detail = inputs["stored_detail"].selectExpr(
        *STORED_EMPLOYEE_KEYS,
        "false AS in_recap",
        f"if(kind = {INVOICE}, value_3, NULL) AS due",
        f"if(kind = {INVOICE}, value_4, NULL) AS paid",
    )
    recap = inputs["stored_recap"].selectExpr(
        *STORED_EMPLOYEE_KEYS,
        "true AS in_recap",
        "incentive_code",
        "value_1",
        "value_2",
    )
    status_expr = """CASE WHEN NOT has_recap THEN 'no_recap' WHEN only_recap THEN 'no_detail'
                     WHEN detail_due <> recap_due OR detail_paid <> recap_paid THEN 'differs'
                     ELSE 'agrees' END"""
    return (
        union_by_name([detail, recap])
        .filter("employee_id IS NOT NULL")
        .groupBy(STORED_EMPLOYEE_KEYS)
        .agg(
            *totals(detail_due="due", detail_paid="paid"),
            to_amount_or_zero(recap_value_expr(AMOUNTS_CODE, "value_1")).alias(
                "recap_due"
            ),
            to_amount_or_zero(recap_value_expr(AMOUNTS_CODE, "value_2")).alias(
                "recap_paid"
            ),
            F.bool_or("in_recap").alias("has_recap"),
            F.bool_and("in_recap").alias("only_recap"),
        )
        .withColumn("status", F.expr(status_expr))
        .drop("has_recap", "only_recap")
    )


def recap_restatement(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the recap lines that publishing the run would add, remove or change (dry run)."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    stored_recap = calculation.inputs["stored_recap"].withColumn(
        "scheme_code", F.expr(SCHEME_CODE)
    )
    sides = {
        "old": stored_recap.filter(run_slice(calculation.scope, scheme)),
        "new": calculation.recap,
    }
    line_keys = ["region", "employee_id", "incentive_code"]
    aggregates = {
        f"{side}_rows": F.count_if(F.col("side") == side) for side in sides
    } | {
        f"{side}_{value_col}": total(f"if(side = '{side}', {value_col}, 0)")
        for side in sides
        for value_col in ("value_1", "value_2")
    }
    change_expr = """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                     WHEN old_rows <> new_rows OR old_value_1 <> new_value_1
                          OR old_value_2 <> new_value_2 THEN 'changed' END AS change"""
    return (
        union_by_name(df.withColumn("side", F.lit(side)) for side, df in sides.items())
        .groupBy(line_keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .selectExpr(*line_keys, change_expr, *aggregates)
        .filter("change IS NOT NULL")
    )


def ledger_audit_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of ``size`` detail rows per month, role, region and kind.

    Each row gets an exponential arrival time from a hash of its content and the seed, and the
    earliest arrivals in each stratum are selected, so the sample is independent of input order.
    Duplicate rows hash identically, so n copies are assigned the order statistics of n independent
    draws: each gap is exponential with a rate equal to the number of remaining copies. Each task
    keeps only its local top ``size`` rows per stratum before the shuffle.
    """
    detail = Inputs(spark, data_dir)["stored_detail"].select(
        *_STRATUM_COLUMNS, *_AUDITED_COLUMNS
    )
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in detail.columns)
    uniform_expr = "(shiftrightunsigned(xxhash64(lot, gap), 11) + 1) / pow(2, 53)"
    arrival_expr = f"""aggregate(sequence(1, copy), 0D,
                            (waited, gap) -> waited - ln({uniform_expr}) / (copies - gap + 1))"""
    stratum_window = Window.partitionBy(_STRATUM_COLUMNS).orderBy(
        "arrival", *_AUDITED_COLUMNS
    )
    sampled = (
        deduplicate_with_counts(detail)
        .withColumn("lot", F.expr(f"xxhash64({seed:d}L, {hash_inputs})"))
        .withColumn(
            "copy", F.expr(f"explode(sequence(1, int(least(copies, {size:d}))))")
        )
        .withColumn("arrival", F.expr(arrival_expr))
        .withColumn("draw_no", F.row_number().over(stratum_window))
        .filter(F.col("draw_no") <= size)
    )
    stratum_sizes = detail.groupBy(_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_rows")
    )
    return join_null_safe(sampled, stratum_sizes, _STRATUM_COLUMNS).select(
        *_STRATUM_COLUMNS, "draw_no", "stratum_rows", *_AUDITED_COLUMNS
    )
