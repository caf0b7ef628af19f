"""Aggregate sales and credit them to employees."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.functions.decimals import to_amount, packs, sum_packs_sql, totals
from tierpay.operators.dealing import (
    PartitionPlan,
    dealt,
    repartition_with_preaggregation,
    isin_null_safe,
)
from tierpay.operators.joins import (
    broadcast_if_small,
    deduplicate_with_counts,
    scale_by_copies,
)
from tierpay.operators.keys import (
    AREA_KEYS,
    CUSTOMER_KEYS,
    EMPLOYEE_KEYS,
    RUN_KEYS,
    SHARE_COLUMN,
    get_master_join_keys,
)
from tierpay.operators.territories import credit_to_portfolio

# An employee's customer keys that match on all of these columns count as one outlet.
OUTLET_COLUMNS = [
    "employee_name",
    "branch",
    "depot",
    "aam_id",
    "aam_name",
    "customer_code",
    "customer_name",
    "first_year",
    "first_month",
]
_MEASURES = ("net_qty", "net_amount")
# Enough salt buckets for hash partitioning to distribute a large portfolio evenly.
_SHARES_PER_TASK = 8
_HOLDER_KEYS = ("employee_id", "region", SHARE_COLUMN)
_TEAM_SHARE_COLUMN = "team_share"
_TEAM_KEYS = ("aam_id", "region", _TEAM_SHARE_COLUMN)


def with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join sales to deduplicated product listings, with each listing's row count in ``copies``.

    Unmatched products have a null group and pack factor.
    """
    join_keys = get_master_join_keys(products, "product_key")
    lookup = deduplicate_with_counts(
        products.select(*join_keys, "product_group", "pack_factor")
    )
    return sales.join(broadcast_if_small(lookup), join_keys, "left")


def scale_sales_by_listings(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Apply ``with_products`` and multiply quantity and amount by the listing's ``copies``."""
    scaled_measures = {name: F.expr(scale_by_copies(name)) for name in _MEASURES}
    return with_products(sales, products).withColumns(scaled_measures).drop("copies")


def repartition_by_customer(
    sales: DataFrame, load: PartitionPlan | None = None
) -> DataFrame:
    """Repartition sales by customer, pre-aggregating hot keys by month and product."""
    keys = [*CUSTOMER_KEYS, "product_key"]
    lines = sales.select(*keys, *_MEASURES)
    return repartition_with_preaggregation(
        lines, "customer_key", lambda df: _summed(df, *keys), load
    )


def sales_by_pack(
    sales: DataFrame, products: DataFrame, load: PartitionPlan | None = None
) -> DataFrame:
    """Sum sales by month, customer, product group and pack factor, partitioned by customer.

    The sums stay in base units, so they can be aggregated further without rounding.
    """
    scaled_sales = scale_sales_by_listings(
        repartition_by_customer(sales, load), products
    )
    return _summed(scaled_sales, *CUSTOMER_KEYS, "product_group", "pack_factor")


def credited_sales(pack_sales: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Credit ``sales_by_pack`` to each of the customer's assignees and add unrounded ``packs``."""
    return credit_to_portfolio(pack_sales, portfolio, *_MEASURES).withColumn(
        "packs", packs()
    )


def customer_sales(
    credited: DataFrame,
    tasks: int = 1,
    skewed_ids: Collection[str] = (),
    by_team: bool = False,
) -> DataFrame:
    """Aggregate pack quantity and sales amount per employee, outlet and product group.

    ``is_new`` flags outlets whose first transaction falls in the month. A product without a valid
    pack factor contributes its amount but no quantity, and flags the row as ``unconverted``. A sum
    over only nulls stays null.

    Rows are partitioned by employee, so ``tally`` needs no further large shuffle. Portfolios of
    vacant posts and of the employees in ``skewed_ids`` are salted across ``tasks`` partitions
    instead: each customer code maps to one salt bucket (``SHARE_COLUMN``).

    ``by_team`` partitions by area manager in the same way. This co-locates a sale's rows across
    roles and improves compression, which helps when rows are stored before being passed to ``tally``.
    """
    customer_hash = F.hash(F.coalesce("customer_code", "customer_name"))
    salt = F.pmod(customer_hash, F.lit(tasks * _SHARES_PER_TASK))
    salt_columns = {
        name: F.when(isin_null_safe(id_column, [None, *skewed_ids]), salt).otherwise(0)
        for name, id_column in (
            (SHARE_COLUMN, "employee_id"),
            (_TEAM_SHARE_COLUMN, "aam_id"),
        )
    }
    first_txn_columns = {
        "first_year": F.year("first_txn_date"),
        "first_month": F.month("first_txn_date"),
    }
    # Put columns that vary within a customer last, so the repeated prefix compresses well.
    group_keys = [
        *_HOLDER_KEYS,
        *([_TEAM_SHARE_COLUMN] if by_team else []),
        *OUTLET_COLUMNS,
        *RUN_KEYS,
        "product_group",
    ]
    per_customer = (
        credited.withColumns(first_txn_columns | salt_columns)
        .groupBy("customer_key", *group_keys)
        .agg(
            F.sum("packs").alias("packs"),
            F.sum("net_amount").alias("net_amount"),
            F.expr("bool_or(pack_factor = 0) AS unconverted"),
        )
    )
    return (
        dealt(per_customer, tasks, *(_TEAM_KEYS if by_team else _HOLDER_KEYS))
        .groupBy(group_keys)
        .agg(
            F.expr("first_year = year AND first_month = month AS is_new"),
            to_amount(sum_packs_sql()).alias("qty"),
            to_amount("sum(net_amount)").alias("amount"),
            F.bool_or("unconverted").alias("unconverted"),
        )
        .drop(_TEAM_SHARE_COLUMN)
    )


def select_outlet_sales(customer_sales: DataFrame) -> DataFrame:
    """Drop branch and depot from ``customer_sales`` without merging rows that differ only in them."""
    return customer_sales.drop("branch", "depot")


def get_monthly_buyers(sales: DataFrame) -> DataFrame:
    """Return customer-months with a positive net ``amount``, and their ``sales_rows`` count."""
    return (
        sales.filter("customer_key IS NOT NULL")
        .groupBy(CUSTOMER_KEYS)
        .agg(*totals(amount="net_amount"), F.count("*").alias("sales_rows"))
        .filter("amount > 0")
    )


def find_unconvertible_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales of products listed with a null or zero pack factor."""
    invalid_products = products.filter("coalesce(pack_factor, 0) = 0")
    join_keys = get_master_join_keys(products, "product_key")
    return sales.join(
        broadcast_if_small(invalid_products.select(join_keys)), join_keys, "left_semi"
    )


def find_pack_factor_blockers(
    sales: DataFrame, products: DataFrame, customers: DataFrame, posts: DataFrame
) -> DataFrame:
    """Aggregate credited sales that can't be converted to packs, per run, region and product.

    These sales are rare, so they are joined to posts without building the full portfolio.
    """
    customer_join_keys = get_master_join_keys(customers, "customer_key")
    return (
        find_unconvertible_sales(sales, products)
        .groupBy(*CUSTOMER_KEYS, "product_key")
        .agg(F.count("*").alias("sales_rows"), F.sum("net_amount").alias("amount"))
        .join(
            customers.select(*customer_join_keys, "region", "area"), customer_join_keys
        )
        .join(posts.select(*AREA_KEYS, "role").distinct(), AREA_KEYS)
        .drop("area")
        .distinct()
        .groupBy(*RUN_KEYS, "region", "product_key")
        .agg(
            F.sum("sales_rows").alias("sales_rows"),
            F.count("*").alias("customers"),
            *totals("amount"),
        )
    )


def _summed(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _MEASURES))
