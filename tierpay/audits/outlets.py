"""Check whether outlets that earn the new-outlet bonus are actually new."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.months import VALID_MONTH, date_in_month_range
from tierpay.operators.clusters import cluster_by_shared_links
from tierpay.operators.joins import broadcast_if_small, join_summary
from tierpay.operators.scoping import filter_by_regions_if_listed
from tierpay.run import DEFAULT_RUN, Run
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import materialize


def new_outlet_audit(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find outlets with a first transaction date in the run's month that have earlier records."""
    return find_suspect_new_outlets(Inputs(spark, data_dir), run)


def find_suspect_new_outlets(inputs: Inputs, run: Run) -> DataFrame:
    """Return suspect new outlets with their earliest sales, receivables and customer history dates.

    ``signs`` counts how many of the three dates precede the run's month.
    """
    entity_filter = F.col("entity") == run.entity
    new_outlets = (
        filter_by_regions_if_listed(inputs["customers"], run.regions)
        .filter(
            entity_filter & F.expr(date_in_month_range("first_txn_date", [run.period]))
        )
        .groupBy("customer_key")
        .agg(F.min("first_txn_date").alias("claimed_date"))
    )
    date_sources = {
        "first_sales_month": inputs["monthly_sales"]
        .filter(f"{VALID_MONTH} AND net_amount > 0")
        .withColumn("seen", F.expr("make_date(year, month, 1)")),
        "first_cutoff": inputs["receivables"].withColumnRenamed("cutoff_date", "seen"),
        "history_date": inputs["customer_history"]
        .filter(entity_filter)
        .withColumnRenamed("first_txn_date", "seen"),
    }
    new_outlet_keys = broadcast_if_small(new_outlets.select("customer_key"))
    for name, df in date_sources.items():
        matched = df.join(new_outlet_keys, "customer_key", "left_semi")
        earliest_dates = matched.groupBy("customer_key").agg(F.min("seen").alias(name))
        new_outlets = new_outlets.join(earliest_dates, "customer_key", "left")
    prior_count_expr = " + ".join(
        f"if({name} < DATE '{run.period.first_day}', 1, 0)" for name in date_sources
    )
    return new_outlets.withColumn("signs", F.expr(prior_count_expr)).filter("signs > 0")


def duplicate_outlet_clusters(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Assign each customer key to a cluster of duplicate registrations of the same outlet.

    Keys are linked if they share a customer code, or a normalized name within the same area.
    A cluster's earliest date is the outlet's actual first transaction date.
    """
    customers = filter_by_regions_if_listed(
        Inputs(spark, data_dir)["customers"], run.regions
    ).filter((F.col("entity") == run.entity) & F.isnotnull("customer_key"))
    code_links = customers.filter("customer_code <> ''").selectExpr(
        "customer_key AS node", "struct(int(NULL), '', customer_code) AS link"
    )
    name_links = (
        customers.withColumn("name", normalize_name("customer_name"))
        .filter("region IS NOT NULL AND area <> '' AND name <> ''")
        .selectExpr("customer_key AS node", "struct(region, area, name) AS link")
    )
    cluster_labels = cluster_by_shared_links(
        name_links.union(code_links)
    ).withColumnRenamed("node", "customer_key")
    members = materialize(
        customers.groupBy("customer_key")
        .agg(F.min("first_txn_date").alias("first_date"))
        .join(cluster_labels, "customer_key", "left")
        .withColumn("cluster", F.coalesce("cluster", "customer_key"))
    )
    summary = members.groupBy("cluster").agg(
        F.min("customer_key").alias("cluster_key"),
        F.count("*").alias("cluster_size"),
        F.min("first_date").alias("cluster_first_date"),
    )
    return join_summary(members, summary, ["cluster"]).drop("cluster", "first_date")


def normalize_name(name_col: str) -> Column:
    """Lowercase ASCII letters, collapse whitespace to single spaces, and trim the result."""
    lowercased = F.translate(name_col, ascii_uppercase, ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, "[ \t\r\n]+", " "))
