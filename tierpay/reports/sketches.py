"""Approximate dashboard metrics. Each uses a mergeable sketch, so its aggregation shuffles only summaries."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE
from tierpay.functions.months import VALID_MONTH, month_number
from tierpay.operators.joins import join_null_safe
from tierpay.operators.keys import MONTH_KEYS
from tierpay.operators.sales import with_products
from tierpay.plans.masters import get_masters_at_position
from tierpay.reports.outlets import aggregate_outlet_amounts
from tierpay.run import CURRENT
from tierpay.sources.inputs import Inputs

_GROUP_KEYS = [*MONTH_KEYS, "product_group"]


def approx_buying_outlets(
    spark: SparkSession, data_dir: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct buying outlets per product group, monthly and over a rolling three months.

    A null group represents all sales. One HyperLogLog sketch is built per month and group, and the
    other estimates are unions of those. The default precision has a standard error of 0.8%.
    """
    inputs = Inputs(spark, data_dir)
    purchases_df = inputs["monthly_sales"].filter(
        f"{VALID_MONTH} AND customer_key IS NOT NULL AND net_amount > 0"
    )
    rolling_window = (
        Window.partitionBy("product_group").orderBy(month_number()).rangeBetween(-2, 0)
    )
    return (
        with_products(purchases_df, get_masters_at_position(inputs, CURRENT).products)
        .groupBy(_GROUP_KEYS)
        .agg(F.hll_sketch_agg("customer_key", precision).alias("buyers"))
        .withColumn(
            "product_group",
            F.expr("explode(array_distinct(array(product_group, NULL)))"),
        )
        .groupBy(_GROUP_KEYS)
        .agg(F.hll_union_agg("buyers").alias("buyers"))
        .select(
            *_GROUP_KEYS,
            F.hll_sketch_estimate("buyers").alias("outlets"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers").over(rolling_window)).alias(
                "outlets_3m"
            ),
        )
    )


def approx_outlet_amount_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of positive monthly outlet amounts per product group, to set band thresholds.

    Each result is an observed amount, with a relative rank error of at most ``1 / accuracy``.
    """
    amounts_df = aggregate_outlet_amounts(Inputs(spark, data_dir)).selectExpr(
        "*", "double(amount) AS estimate"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        amounts_df.filter("amount > 0")
        .groupBy(_GROUP_KEYS)
        .agg(
            F.count("*").alias("outlets"),
            F.lit(list(percentiles)).alias("percentile"),
            F.percentile_approx("estimate", probabilities, accuracy).alias("estimate"),
        )
        .selectExpr(*_GROUP_KEYS, "outlets", "inline(arrays_zip(percentile, estimate))")
    )
    # The sketch stores doubles (15 significant digits), so join back to recover large amounts exactly.
    large_amounts_df = (
        amounts_df.filter("amount >= 1000000000")
        .groupBy(*_GROUP_KEYS, "estimate")
        .agg(F.min("amount").alias("exact"))
    )
    return join_null_safe(
        estimates_df, large_amounts_df, [*_GROUP_KEYS, "estimate"], "left"
    ).selectExpr(
        *_GROUP_KEYS,
        "percentile",
        "outlets",
        f"coalesce(exact, CAST(estimate AS {AMOUNT_TYPE})) AS amount",
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: customers and products with at least ``min_share`` of a month's sales rows.

    The frequent-items sketch is accurate to within a tenth of ``min_share``, so there are no false
    negatives and no key with less than half that share is returned.
    """
    threshold = 0.75 * min_share
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(35 / min_share)
    top_k_columns = [
        F.expr(
            f"approx_top_k({dimension}_key, {top_k}, {max_items_tracked}) AS {dimension}"
        )
        for dimension in ("customer", "product")
    ]
    return (
        Inputs(spark, data_dir)["monthly_sales"]
        .filter(VALID_MONTH)
        .groupBy(MONTH_KEYS)
        .agg(F.count("*").alias("month_rows"), *top_k_columns)
        .unpivot([*MONTH_KEYS, "month_rows"], None, "dimension", "leaders")
        .selectExpr("*", "inline(leaders) AS (key_value, estimated_rows)")
        .filter(f"key_value IS NOT NULL AND estimated_rows >= {threshold} * month_rows")
        .select(*MONTH_KEYS, "dimension", "key_value", "estimated_rows", "month_rows")
    )
