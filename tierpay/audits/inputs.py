"""Data quality checks for input issues that would drop or duplicate credit, or fail a run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import totals
from tierpay.functions.months import VALID_MONTH, collect_distinct_months
from tierpay.operators.joins import (
    broadcast_if_small,
    deduplicate_with_counts,
    union_by_name,
    scale_by_copies,
)
from tierpay.operators.keys import AREA_KEYS, MONTH_KEYS
from tierpay.operators.sales import with_products
from tierpay.operators.scoping import filter_by_region_scope
from tierpay.operators.targets import group_targets
from tierpay.plans.calculation import Calculation
from tierpay.run import DEFAULT_RUN, ROLES, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per table and rule, scanning each fact table once for all its rules.

    Duplicate checks exclude the first occurrence from the count and treat nulls as equal.
    """
    inputs = Inputs(spark, data_dir)
    customers = (
        inputs["customers"].selectExpr("customer_key", "true AS known").distinct()
    )
    products = inputs["products"].selectExpr("product_key", "true AS known").distinct()

    def check_fact_table(df: DataFrame, **rules: str) -> DataFrame:
        per_customer = _faults(df, ["customer_key"], rules, "repeated_row")
        return (
            per_customer.join(customers, "customer_key", "left")
            .withColumn("unknown_customer", F.expr("if(known, 0, total_rows)"))
            .drop("customer_key", "known")
        )

    def check_reference_table(df: DataFrame, **rules: str) -> DataFrame:
        return _faults(deduplicate_with_counts(df), [], rules, "repeated_row")

    def check_dimension_table(
        df: DataFrame, keys: Sequence[str], **rules: str
    ) -> DataFrame:
        per_key = _faults(df.withColumn("copies", F.lit(1)), keys, rules)
        return per_key.withColumn("repeated_key", F.expr("total_rows - 1")).drop(*keys)

    sales = deduplicate_with_counts(inputs["monthly_sales"])
    violations = {
        "monthly_sales": check_fact_table(
            sales.join(broadcast_if_small(products), "product_key", "left"),
            bad_month=f"NOT {VALID_MONTH}",
            null_measure="net_qty IS NULL OR net_amount IS NULL",
            unknown_product="known IS NULL",
        ),
        "receivables": check_fact_table(
            deduplicate_with_counts(inputs["receivables"]),
            null_cutoff_date="cutoff_date IS NULL",
        ),
        "assignments": check_reference_table(
            inputs["assignments"], null_employee_id="employee_id IS NULL"
        ),
        "targets": check_reference_table(
            inputs["targets"], null_target="target IS NULL"
        ),
        "customers": check_dimension_table(
            inputs["customers"],
            ["entity", "customer_key"],
            null_first_txn_date="first_txn_date IS NULL",
        ),
        "products": check_dimension_table(
            inputs["products"],
            ["product_key"],
            bad_pack_factor="coalesce(pack_factor, 0) = 0",
        ),
        "item_groups": check_dimension_table(inputs["item_groups"], ["item_code"]),
    }
    return union_by_name(
        _count_rule_violations(table, df) for table, df in violations.items()
    )


def pack_factor_blockers(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return credited sales whose pack factor would block a pay run, for all months and roles."""
    inputs = Inputs(spark, data_dir)
    months = collect_distinct_months(inputs["assignments"])
    return Calculation(inputs, run, scheme, months=months, roles=ROLES).blockers


def assignment_conflicts(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Find unstaffed, shared or duplicated positions in any month, with their customer counts."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    assignments = calculation.inputs["assignments"].filter(
        F.col("division") == scheme.division
    )
    role_structs = ", ".join(
        f"""struct('{role}' AS role,
                   sum(if(role = '{role}', entries, 0)) AS entries,
                   count(employee_id) FILTER (WHERE role = '{role}') AS holders)"""
        for role in ROLES
    )
    problem_expr = """CASE WHEN holders = 0 THEN 'unstaffed' WHEN holders > 1 THEN 'shared'
                      WHEN entries > 1 THEN 'repeated' END"""
    customer_counts = calculation.customers.groupBy("region", "area").agg(
        F.count_distinct("customer_key").alias("customers")
    )
    return (
        filter_by_region_scope(assignments, run.regions)
        .dropna(subset=AREA_KEYS)
        .groupBy(*AREA_KEYS, "role", "employee_id")
        .agg(F.count("employee_id").alias("entries"))
        .groupBy(AREA_KEYS)
        .agg(F.expr(f"array({role_structs}) AS posts"))
        .selectExpr(*AREA_KEYS, "inline(posts)")
        .withColumn("problem", F.expr(problem_expr))
        .filter("problem IS NOT NULL")
        .join(customer_counts, ["area", "region"], "left")
        .fillna({"customers": 0})
        .select(
            *MONTH_KEYS,
            "region",
            "area",
            "role",
            "problem",
            "entries",
            "holders",
            "customers",
        )
    )


def target_coverage_audit(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Find product groups with unmatched targets or sales in any month, often due to a misspelling.

    A ``no_target`` group has sales but can't earn a commission; a ``no_sales`` group has a
    positive target but no matching sales.
    """
    calculation = Calculation.of_all_months(Inputs(spark, data_dir), run, scheme)
    group_keys = [*MONTH_KEYS, "product_group"]
    group_sales = (
        with_products(calculation.sales, calculation.products)
        .groupBy(group_keys)
        .agg(*totals(amount=scale_by_copies("net_amount")))
    )
    problem_expr = """CASE WHEN target > 0 AND amount IS NULL THEN 'no_sales'
                      WHEN coalesce(target, 0) <= 0 AND amount IS NOT NULL THEN 'no_target' END"""
    return (
        group_sales.join(group_targets(calculation.targets), group_keys, "full")
        .selectExpr(*group_keys, f"{problem_expr} AS problem", "target", "amount")
        .filter("problem IS NOT NULL")
    )


def _faults(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str],
    duplicate_rule: str | None = None,
) -> DataFrame:
    """Count total rows and violations of each rule per key, weighted by the ``copies`` column."""
    count_exprs = {
        name: f"if({predicate}, copies, 0)" for name, predicate in rules.items()
    }
    if duplicate_rule:
        count_exprs[duplicate_rule] = "copies - 1"
    return df.groupBy(*keys).agg(
        F.sum("copies").alias("total_rows"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()),
    )


def _count_rule_violations(table: str, violations: DataFrame) -> DataFrame:
    table_totals = violations.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in violations.columns)
    )
    return table_totals.unpivot("total_rows", None, "rule", "bad_rows").selectExpr(
        f"'{table}' AS table_name", "rule", "bad_rows", "total_rows"
    )
