"""Map employees to their assigned areas and to the customers they are credited with."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.operators.dealing import dealt, plan_partitions
from tierpay.operators.joins import (
    broadcast_if_small,
    deduplicate_with_counts,
    join_summary,
    join_within_month,
    union_by_name,
    scale_by_copies,
)
from tierpay.operators.keys import AREA_KEYS, EMPLOYEE_KEYS, get_master_join_keys
from tierpay.operators.masters import explode_served_months
from tierpay.operators.scoping import filter_by_run_scope
from tierpay.run import ROLES, RunScope
from tierpay.scheme import Scheme

MISSING_NAME = "N/A"
SPINE_COLUMNS = [*EMPLOYEE_KEYS, "region_name", "employee_name"]


def filter_division_assignments(
    assignments: DataFrame, scope: RunScope, scheme: Scheme
) -> DataFrame:
    """Filter assignments of any role to the scheme's division and selected months and regions."""
    return filter_by_run_scope(assignments, scope).filter(
        F.col("division") == scheme.division
    )


def role_assignments(assignments: DataFrame, roles: Collection[str]) -> DataFrame:
    """Filter assignments to the roles being paid."""
    return assignments.filter(F.col("role").isin(*roles)).drop("division")


def build_area_hierarchy(assignments: DataFrame) -> DataFrame:
    """Return the rep, area manager and regional manager for each area and month.

    If a role has several assignees, the maximum id and maximum name are selected independently.
    """
    return assignments.groupBy(AREA_KEYS).agg(
        *(
            F.expr(
                f"max(employee_{field}) FILTER (WHERE role = '{role}') AS {role.lower()}_{field}"
            )
            for role in ROLES
            for field in ("id", "name")
        )
    )


def with_canonical_names(assignments: DataFrame) -> DataFrame:
    """Replace each employee's name with the lexicographic minimum of their recorded names.

    Null names are treated as ``MISSING_NAME``. Vacant posts have no id and keep their own names.
    """
    filled = assignments.fillna({"employee_name": MISSING_NAME})
    canonical_names = filled.groupBy(EMPLOYEE_KEYS).agg(
        F.min("employee_name").alias("least_name")
    )
    return (
        join_summary(filled, canonical_names, EMPLOYEE_KEYS, "left")
        .withColumn("employee_name", F.coalesce("least_name", "employee_name"))
        .drop("least_name")
    )


def posts(
    assignments: DataFrame, hierarchy: DataFrame, region_names: DataFrame
) -> DataFrame:
    """Enrich assignments with canonical names, the area manager and each depot region name.

    These lookups run here, before the customer join fans out the rows.
    """
    managers = hierarchy.select(*AREA_KEYS, "aam_id", "aam_name")
    join_keys = get_master_join_keys(region_names, "region")
    region_lookup = region_names.selectExpr(
        *join_keys, "region_name AS depot_region_name"
    )
    return (
        join_summary(with_canonical_names(assignments), managers, AREA_KEYS, "left")
        .join(broadcast_if_small(region_lookup), join_keys, "left")
        .fillna({"aam_name": MISSING_NAME})
    )


def accounts(posts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each post to every customer in its area.

    Rows are not deduplicated: a duplicate assignment or customer, or a second depot name for the
    region, is credited again.
    """
    joined = join_within_month(customers, posts, ["area", "region"])
    return _with_region_name(joined).fillna({"customer_name": MISSING_NAME})


def folded_accounts(posts: DataFrame, customers: DataFrame) -> DataFrame:
    """Build ``accounts`` from deduplicated customers, scaling post ``copies`` by their row counts.

    A customer row that covers several months is shuffled and counted once for all of them.
    """
    partition_plan = plan_partitions(customers.filter("area IS NOT NULL"), "area")
    if partition_plan.even:
        # The count and the join then share one shuffle, but Spark couldn't split a skewed area.
        customers = dealt(customers, partition_plan.tasks, "area", "region")
    deduplicated = explode_served_months(
        deduplicate_with_counts(customers)
    ).withColumnRenamed("copies", "listings")
    return accounts(posts, deduplicated).withColumn(
        "copies", F.expr("copies * listings")
    )


def portfolio(accounts: DataFrame, posts: DataFrame, customers: DataFrame) -> DataFrame:
    """Union the accounts with a placeholder row for each post whose area has no customers.

    A left join is equivalent, but Spark can't split a skewed area on the right side of one.
    """
    join_keys = get_master_join_keys(customers, "area", "region")
    unmatched_posts = posts.join(
        customers.select(join_keys).distinct(), join_keys, "left_anti"
    )
    defaults = {
        "region_name": F.col("depot_region_name"),
        "customer_name": F.lit(MISSING_NAME),
    }
    return union_by_name([accounts, unmatched_posts.withColumns(defaults)])


def build_employee_spine(posts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every employee a run reports on, with one row per region name in their portfolio."""
    join_keys = get_master_join_keys(customers, "area", "region")
    region_lookup = customers.select(*join_keys, "region_name").distinct()
    return (
        _with_region_name(posts.join(region_lookup, join_keys, "left"))
        .select(SPINE_COLUMNS)
        .distinct()
    )


def get_customer_holders(portfolio: DataFrame) -> DataFrame:
    """Return distinct employee-customer pairs, excluding vacant posts."""
    assigned = portfolio.filter("employee_id IS NOT NULL AND customer_key IS NOT NULL")
    return assigned.select(*EMPLOYEE_KEYS, "customer_key").distinct()


def credit_to_portfolio(
    facts: DataFrame, portfolio: DataFrame, *measures: str
) -> DataFrame:
    """Credit facts in full to every portfolio row with the same customer and month.

    Measures are scaled by ``copies``, the number of identical rows a portfolio row represents.
    Facts already partitioned by ``customer_key`` aren't shuffled again.
    """
    return join_within_month(facts, portfolio, ["customer_key"]).withColumns(
        {measure: F.expr(scale_by_copies(measure)) for measure in measures}
    )


def _with_region_name(df: DataFrame) -> DataFrame:
    return df.withColumn("region_name", F.coalesce("region_name", "depot_region_name"))
