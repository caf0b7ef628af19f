"""Queries that expose the intermediate steps of a pay run, for auditing payouts.

Each reads the input tables from ``data_dir``. The business rules are documented with the operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.operators import masters, territories
from tierpay.operators.keys import MONTH_KEYS, RUN_KEYS
from tierpay.operators.outlets import BAND_COUNT_COLUMNS, BAND_PAY_COLUMNS
from tierpay.operators.sales import OUTLET_COLUMNS
from tierpay.plans.calculation import Calculation
from tierpay.plans.masters import get_masters_at_position
from tierpay.run import CURRENT, DEFAULT_RUN, HISTORY, ROLES, Run
from tierpay.scheme import DEFAULT_SCHEME, Scheme
from tierpay.sources.inputs import Inputs

_PRODUCT_COLUMNS = ["product_key", "item_code", "product_group", "pack_factor"]
_EMPLOYEE_KEYS = ["region", "employee_id"]
_EMPLOYEE_COLUMNS = ["region", "region_name", "employee_id", "employee_name"]
_COMMISSION_COLUMNS = ["target", "qty", "amount", "attainment", "rate", "commission"]


def customer_master(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return both entities' creditable customers from the current master and the latest snapshot."""
    inputs = Inputs(spark, data_dir)
    current_df, history_df = (
        get_masters_at_position(inputs, position).customers.selectExpr(
            f"{position} AS position", "*"
        )
        for position in (CURRENT, HISTORY)
    )
    return masters.filter_creditable_customers(
        current_df.unionByName(history_df), run.regions
    )


def region_names(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return both entities' depot region names from the current master and the latest snapshot."""
    inputs = Inputs(spark, data_dir)

    def get_names_at_position(position: int) -> DataFrame:
        names_df = masters.region_names(
            get_masters_at_position(inputs, position).depots, run.regions, scheme
        )
        return names_df.selectExpr(f"{position} AS position", "*")

    return get_names_at_position(CURRENT).unionByName(get_names_at_position(HISTORY))


def product_dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product dimension, with product group and pack factor."""
    inputs = Inputs(spark, data_dir)
    return masters.build_product_dim_current(
        inputs["products"], inputs["item_groups"]
    ).select(_PRODUCT_COLUMNS)


def product_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product snapshots for runs on history masters. Only the latest has product groups."""
    inputs = Inputs(spark, data_dir)
    return masters.build_product_dim_history(
        inputs["product_history"],
        inputs["item_groups"],
        masters.latest_snapshot_predicate(inputs["depots"]),
    ).select(*_PRODUCT_COLUMNS, *MONTH_KEYS)


def area_hierarchy(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the rep, area manager and regional manager of each sales area in the run's month."""
    return Calculation(Inputs(spark, data_dir), run, scheme).hierarchy.select(
        "region", "area", "ae_id", "ae_name", "aam_id", "aam_name", "rbm_id", "rbm_name"
    )


def portfolio(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return one row for each time a customer is credited to an employee."""
    calculation = Calculation(Inputs(spark, data_dir), run, scheme)
    assignments_df = calculation.posts_of(calculation.role_assignments)
    accounts_df = territories.accounts(assignments_df, calculation.customers)
    return territories.portfolio(
        accounts_df, assignments_df, calculation.customers
    ).select(
        *(
            "region",
            "region_name",
            "area",
            "employee_id",
            "employee_name",
            "aam_id",
            "aam_name",
        ),
        *(
            "customer_key",
            "customer_code",
            "customer_name",
            "branch",
            "depot",
            "first_txn_date",
        ),
    )


def employee_spine(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return every employee in the run, with their distinct area and customer counts."""
    return (
        Calculation(Inputs(spark, data_dir), run, scheme)
        .portfolio.groupBy(territories.SPINE_COLUMNS)
        .agg(
            F.count_distinct("area").alias("areas"),
            F.count_distinct("customer_key").alias("customers"),
        )
        .select(*_EMPLOYEE_COLUMNS, "areas", "customers")
    )


def run_targets(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the run's quantity targets, per product group and for total sales."""
    return Calculation(Inputs(spark, data_dir), run, scheme).targets.drop(*RUN_KEYS)


def customer_sales(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the pack quantity and amount credited to each employee, per outlet and product group."""
    return Calculation(Inputs(spark, data_dir), run, scheme).customer_sales.select(
        *_EMPLOYEE_KEYS, *OUTLET_COLUMNS, "product_group", "is_new", "qty", "amount"
    )


def group_commission(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return attainment, rate and commission per employee and product group."""
    return Calculation(Inputs(spark, data_dir), run, scheme).group_commission.select(
        *_EMPLOYEE_COLUMNS, "product_group", *_COMMISSION_COLUMNS
    )


def total_commission(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return attainment, rate and commission per employee and total sales target."""
    return Calculation(Inputs(spark, data_dir), run, scheme).total_commission.select(
        *_EMPLOYEE_COLUMNS, "label", *_COMMISSION_COLUMNS
    )


def outlet_tariffs(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return active-outlet counts and pay by band, per employee and area manager."""
    return Calculation(Inputs(spark, data_dir), run, scheme).outlet_tariffs.select(
        *_EMPLOYEE_KEYS,
        "aam_id",
        *BAND_COUNT_COLUMNS,
        "outlets",
        *BAND_PAY_COLUMNS,
        "tariff_total",
    )


def outlet_bonus(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the month's active-outlet bonus per employee with credited sales, for all three roles."""
    return Calculation(
        Inputs(spark, data_dir), run, scheme, roles=ROLES
    ).outlet_bonus.select(
        "role", *_EMPLOYEE_KEYS, "qualifying_aams", *BAND_PAY_COLUMNS, "bonus"
    )


def new_outlet_bonus(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return new-outlet counts and pay by band, for each employee with new-outlet sales."""
    return Calculation(Inputs(spark, data_dir), run, scheme).new_outlet_bonus.select(
        *_EMPLOYEE_KEYS, *BAND_COUNT_COLUMNS, "outlets", *BAND_PAY_COLUMNS, "bonus"
    )


def invoice_receivables(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return each employee's invoices as of the month's last cutoff."""
    return Calculation(Inputs(spark, data_dir), run, scheme).invoices.select(
        *(*_EMPLOYEE_KEYS, "employee_name", "customer_code", "customer_name"),
        *("invoice_no", "due_date", "invoice_value", "due", "paid"),
    )


def collection_multiplier(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the collection ratio and pay multiplier for each employee with receivables."""
    return Calculation(Inputs(spark, data_dir), run, scheme).collections.select(
        *_EMPLOYEE_KEYS, "due", "paid", "collection_ratio", "multiplier"
    )


def detail_ledger(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the sales, commission and invoice rows the run would publish to the detail ledger."""
    return Calculation(Inputs(spark, data_dir), run, scheme).for_ledgers().detail


def recap_ledger(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    scheme: Scheme = DEFAULT_SCHEME,
) -> DataFrame:
    """Return the ten coded line items per employee that the run would publish to the HR recap."""
    return Calculation(Inputs(spark, data_dir), run, scheme).for_payouts().recap
