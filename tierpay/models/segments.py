"""Outlet segmentation by purchasing behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import totals
from tierpay.functions.months import VALID_MONTH, month_number
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

_FEATURES = ("double(months)", "log1p(products)", "log1p(amount)")


def outlet_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Segment outlets with k-means on purchase frequency, product variety and total amount.

    The last two features are log-transformed, and all three are standardised for equal weight.
    """
    purchases = Inputs(spark, data_dir)["monthly_sales"].filter(
        f"{VALID_MONTH} AND customer_key IS NOT NULL AND net_amount > 0"
    )
    by_outlet = purchases.groupBy("customer_key")
    purchase_totals = by_outlet.agg(
        F.count_distinct(month_number()).alias("months"), *totals(amount="net_amount")
    )
    product_counts = by_outlet.agg(F.count_distinct("product_key").alias("products"))
    outlets = materialize(
        purchase_totals.join(product_counts, "customer_key").select(
            "customer_key", "months", "products", "amount"
        )
    )
    feature_stats = outlets.selectExpr(
        *(
            f"struct(avg({feature}), coalesce(stddev_pop({feature}), 0))"
            for feature in _FEATURES
        )
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev > 1e-12
    ]
    if not scaled_features:
        return outlets.withColumn("segment", F.lit(0))
    outlet_features = outlets.withColumn(
        "features", array_to_vector(F.array(scaled_features))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(outlet_features).transform(outlet_features).drop("features")
