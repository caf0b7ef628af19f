"""Product recommendations for each outlet.

Similar outlets buy similar products. Each best-selling product anchors a *taste profile*: the
distribution of purchases among the outlets that bought it. Each outlet is assigned the profile
that maximises the likelihood of its purchases, and is recommended that profile's top products.
With a fixed number of profiles, the cost is linear in the number of purchases; no product or
outlet pairs are generated.

Product arrays contain distinct values, so their length is bounded by the catalogue size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.months import Month, up_to_month
from tierpay.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, join_summary
from tierpay.run import NEXT_MONTH
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize

# Smooth each profile with this many pseudo-counts from the overall purchase distribution, so that
# a profile with few outlets doesn't give any product zero probability.
_SMOOTHING = 500


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    month: Month = NEXT_MONTH,
    top_k: int = 10,
    num_anchors: int = 24,
) -> DataFrame:
    """Recommend each past buyer's top unpurchased products, based on sales before ``month``.

    ``score`` is the product's share of all purchases in the outlet's taste profile.
    """
    inputs = Inputs(spark, data_dir)
    baskets = materialize(
        inputs["monthly_sales"]
        .filter(
            f"{up_to_month(month.plus(-1))} AND customer_key IS NOT NULL AND net_qty > 0"
        )
        .join(inputs["products"], "product_key", "left_semi")
        .groupBy("customer_key")
        .agg(F.collect_set("product_key").alias("bought"))
    )
    purchases = baskets.withColumn("product_key", F.explode("bought"))
    best_sellers = (
        purchases.groupBy("product_key").count().orderBy(F.desc("count"), "product_key")
    )
    anchors = [row.product_key for row in best_sellers.take(num_anchors)]
    profiles = materialize(_build_taste_profiles(baskets, anchors))
    ranked_products = (
        profiles.selectExpr("product_key", "posexplode(shares) AS (taste, score)")
        .groupBy("taste")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(score, product_key)), false) AS favourites"
            )
        )
    )
    # Take enough candidates to leave top_k even if all of the outlet's purchases rank highest.
    candidates = F.slice("favourites", 1, top_k + F.size("bought"))
    unpurchased_expr = (
        "filter(shortlist, offer -> NOT array_contains(bought, offer.product_key))"
    )
    return (
        baskets.join(
            _assign_most_likely_taste(purchases, profiles, len(anchors) + 1),
            "customer_key",
        )
        .transform(join_summary, ranked_products, ["taste"])
        .withColumn("shortlist", candidates)
        .selectExpr(
            "customer_key", f"posexplode(slice({unpurchased_expr}, 1, {top_k:d}))"
        )
        .selectExpr("customer_key", "pos + 1 AS rank", "col.product_key", "col.score")
    )


def _build_taste_profiles(baskets: DataFrame, anchors: Sequence[int]) -> DataFrame:
    """Return each product's purchase ``shares`` and log-likelihoods (``evidence``) by profile.

    Profile 0 is the baseline across all outlets.
    """
    membership_exprs = [
        "true",
        *(f"array_contains(bought, {anchor}L)" for anchor in anchors),
    ]
    flagged_baskets = baskets.selectExpr(
        "bought", *(f"{expr} AS in_{i}" for i, expr in enumerate(membership_exprs))
    )
    purchase_counts = flagged_baskets.selectExpr(
        *(
            f"coalesce(sum(int(in_{i}) * size(bought)), 1)"
            for i in range(len(membership_exprs))
        )
    ).first()
    overall_share = f"count(*) / {purchase_counts[0]}"
    shares = [
        f"(count_if(in_{i}) + {_SMOOTHING} * {overall_share}) / {count + _SMOOTHING}"
        for i, count in enumerate(purchase_counts)
    ]
    # Every outlet in a profile bought its anchor by definition, so use the anchor's overall share
    # to avoid biasing the likelihood towards that profile.
    log_likelihoods = [f"ln({overall_share})"] + [
        f"ln(if(product_key = {anchor}L, {overall_share}, {share}))"
        for anchor, share in zip(anchors, shares[1:])
    ]
    return (
        flagged_baskets.withColumn("product_key", F.explode("bought"))
        .groupBy("product_key")
        .agg(
            F.expr(f"array({', '.join(shares)}) AS shares"),
            F.expr(f"array({', '.join(log_likelihoods)}) AS evidence"),
        )
    )


def _assign_most_likely_taste(
    purchases: DataFrame, profiles: DataFrame, num_profiles: int
) -> DataFrame:
    log_likelihoods = ", ".join(
        f"round(sum(evidence[{i}]), 9)" for i in range(num_profiles)
    )
    lookup = broadcast_if_small(
        profiles.drop("shares"), MAX_BROADCAST_ROWS // num_profiles
    )
    return (
        purchases.join(lookup, "product_key")
        .groupBy("customer_key")
        .agg(F.expr(f"array({log_likelihoods}) AS fits"))
        .selectExpr(
            "customer_key", "int(array_position(fits, array_max(fits))) - 1 AS taste"
        )
    )
