"""Quantity targets, shared by all employees in a run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import scale_amount, totals
from tierpay.functions.months import month_from_number
from tierpay.operators.keys import RUN_KEYS
from tierpay.operators.scoping import filter_by_run_scope
from tierpay.run import RunScope
from tierpay.scheme import Scheme

GROUP_KIND, TOTAL_KIND = "KP", "T"


def aggregate_run_targets(
    targets: DataFrame, scope: RunScope, scheme: Scheme, per_region: bool = False
) -> DataFrame:
    """Sum targets by run, kind and label, combining the selected regions unless ``per_region``."""
    run_targets = filter_by_run_scope(targets, scope).filter(
        F.col("role").isin(*scope.roles) & F.col("kind").isin(GROUP_KIND, TOTAL_KIND)
    )
    if scheme.placeholder_label is not None:
        placeholders = _build_placeholder_targets(
            targets, scope, scheme.placeholder_label
        )
        run_targets = run_targets.unionByName(placeholders, allowMissingColumns=True)
    keys = [*RUN_KEYS, "region"] if per_region else RUN_KEYS
    return run_targets.groupBy(*keys, "kind", "label").agg(*totals("target"))


def group_targets(targets: DataFrame) -> DataFrame:
    """Return the targets for individual product groups."""
    return targets.filter(f"kind = '{GROUP_KIND}'").selectExpr(
        *RUN_KEYS, "label AS product_group", "target"
    )


def total_targets(targets: DataFrame) -> DataFrame:
    """Return the targets for an employee's total sales. Each label pays on the full amount."""
    return targets.filter(f"kind = '{TOTAL_KIND}'").drop("kind")


def scale_targets(targets: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Scale the targets by each percentage, producing one scenario per ``target_percent``."""
    scenarios = targets.withColumn("target_percent", F.explode(F.lit(list(percents))))
    return scenarios.withColumn(
        "target", scale_amount(F.col("target"), F.expr("target_percent * 0.01"))
    )


def build_target_sheets(targets: DataFrame) -> DataFrame:
    """Aggregate a run's targets into one row: a map by product group and an array of total targets.

    Extra columns, such as region or scenario, act as grouping keys and produce one sheet per value.
    """
    keys = [name for name in targets.columns if name not in ("kind", "label", "target")]
    return targets.groupBy(keys).agg(
        F.expr(
            f"""map_from_entries(collect_list(struct(label, target))
                FILTER (WHERE kind = '{GROUP_KIND}' AND label IS NOT NULL)) AS group_targets"""
        ),
        F.expr(
            f"collect_list(target) FILTER (WHERE kind = '{TOTAL_KIND}') AS total_targets"
        ),
    )


def _build_placeholder_targets(
    targets: DataFrame, scope: RunScope, label: str
) -> DataFrame:
    months = F.lit([month.number for month in scope.months]).cast("array<int>")
    return (
        targets.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(months).alias("number"))
        .withColumn("role", F.explode(F.lit(list(scope.roles))))
        .withColumns(month_from_number("number"))
        .withColumns({"kind": F.lit(TOTAL_KIND), "label": F.lit(label)})
    )
