"""Test the physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import index_by_key
from tests.data import customer
from tierpay import Calculation, Inputs
from tierpay.audits.ledgers import ledger_audit_sample
from tierpay.operators.joins import broadcast_if_small, join_summary
from tierpay.plans.steps import employee_spine, portfolio
from tierpay.reports.coaching import outlet_gate_prospects
from tierpay.run import DEFAULT_RUN, ROLES
from tierpay.sources.inputs import get_table_paths


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def skewed(large):
    """Configure the ``large`` session so AQE treats a partition of a few kilobytes as skewed."""
    large.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    large.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    large.conf.set("spark.sql.shuffle.partitions", "64")
    return large


def test_payout_plan_scans_sales_once_without_python_udfs(large, sample_dir, plan_of):
    plan = plan_of(
        Calculation(Inputs(large, sample_dir), DEFAULT_RUN, roles=ROLES).payouts
    )
    (scan,) = re.findall(r"FileScan parquet \[[^]]*net_qty.*", plan)
    assert "EqualTo(year,2025), EqualTo(month,6)" in scan and "loaded_at" not in scan
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition|Window", plan
    )
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(?:key_hash\S+ )?(\w+)", plan)
    assert set(broadcast_keys) == {"cutoff_date", "product_key", "region", "year"}


@pytest.mark.parametrize("step", ["payouts", "group_commission", "total_commission"])
def test_shuffle_joins_include_high_cardinality_key(large, sample_dir, plan_of, step):
    plan = plan_of(getattr(Calculation(Inputs(large, sample_dir), DEFAULT_RUN), step))
    join_keys = re.findall(r"SortMergeJoin \[([^]]*)", plan)
    assert all(
        re.search("employee_id|area|customer_key|item_code", keys) for keys in join_keys
    )


@pytest.mark.parametrize("query", [portfolio, employee_spine])
def test_area_join_splits_skewed_partition_and_preserves_empty_area(
    skewed, stored, example, plan_of, query
):
    example.customers = [
        customer(n, area=f"B{n}" if n % 3 else "A1") for n in range(15_000)
    ]
    paths = get_table_paths(stored(**vars(example)))
    repartitioned_path = f"{paths['customers']}-in-parts"
    skewed.read.parquet(paths["customers"]).repartition(8).write.parquet(
        repartitioned_path
    )
    result_df = query(skewed, paths | {"customers": repartitioned_path})
    expected_e1_count = 5000 if query is portfolio else 1
    assert Counter(row.employee_id for row in result_df.collect()) == {
        "E1": expected_e1_count,
        "E2": 1,
    }
    assert re.search(r"Join\(skew=true\) \[area", plan_of(result_df))


def test_run_applies_partition_pruning(spark, stored, example, tmp_path, plan_of):
    unpartitioned_inputs = Inputs(spark, stored(**vars(example)))
    for name, partition_cols in {
        "monthly_sales": ["year", "month"],
        "receivables": "cutoff_date",
    }.items():
        unpartitioned_inputs[name].write.parquet(
            f"{tmp_path}/{name}.parquet", partitionBy=partition_cols
        )
    calculation = Calculation(Inputs(spark, str(tmp_path)), DEFAULT_RUN)
    calculation.inputs.check("monthly_sales", "receivables")
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ = 6", plan_of(calculation.sales)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2025-06-01", plan_of(calculation.receivables)
    )


def test_lookup_is_broadcast_only_within_row_limit(large, plan_of):
    fact_df = large.range(100)
    lookup_df = large.range(10)
    assert "Broadcast" in plan_of(
        fact_df.join(broadcast_if_small(lookup_df, max_rows=10), "id")
    )
    assert "Broadcast" not in plan_of(
        fact_df.join(broadcast_if_small(lookup_df, max_rows=9), "id")
    )


def test_join_summary_splits_skewed_partition(skewed, plan_of):
    df = skewed.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 20_000,
        10_000: 10_000,
    }
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("query", [ledger_audit_sample, outlet_gate_prospects])
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert re.search("WindowGroupLimit .*Partial", plan_of(query(spark, sample_dir)))


def test_duplicate_join_keys_are_counted_without_row_explosion(large, stored, example):
    inputs = Inputs(large, stored(**vars(example)))

    def duplicate_rows(table_name, predicate):
        return (
            inputs[table_name]
            .filter(predicate)
            .withColumn("copy", F.expr("explode(sequence(1, 1000))"))
        )

    inputs = inputs.replacing(
        monthly_sales=duplicate_rows("monthly_sales", "customer_key = 2"),
        customers=duplicate_rows("customers", "customer_key = 2"),
        products=duplicate_rows("products", "product_key = 1"),
        assignments=duplicate_rows("assignments", "employee_id = 'E1'"),
    )
    assert (
        index_by_key(Calculation(inputs, DEFAULT_RUN).payouts, "employee_id")["E1"].qty
        == 10**13
    )
