"""Tests for shuffle counts, storage and partition sizes."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import to_multiset
from tests.data import make_receivable, customer, depot, make_assignment, make_sale
from tierpay import Calculation, Inputs
from tierpay.functions.months import Month
from tierpay.jobs.sales_extract import HEADER, SalesExtracts
from tierpay.models import accrual
from tierpay.operators import sales, territories
from tierpay.operators.dealing import PartitionPlan, dealt, drawn
from tierpay.plans.masters import get_masters_as_of
from tierpay.reports.outlets import outlet_band_migration
from tierpay.run import DEFAULT_RUN, ROLES
from tierpay.sources.tables import PartitionedTable
from tierpay.streaming.attainment import StreamingGroupAttainment

JUNE = DEFAULT_RUN.period


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def shuffles(capsys):
    """Return a helper that lists the keys of each hash shuffle in a DataFrame's plan."""

    def get_shuffle_keys(df):
        df.explain()
        exchanges = re.findall(
            r"Exchange hashpartitioning\((.*)", capsys.readouterr().out
        )
        return [set(re.findall(r"(\w+)#\d", exchange)) for exchange in exchanges]

    return get_shuffle_keys


@pytest.fixture
def plan(capsys):
    """Return a helper that captures a DataFrame's physical plan as text."""

    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def tasks(plan):
    """Return a helper that lists the partition counts of shuffles whose keys include a column."""

    def get_partition_counts(df, key):
        exchanges = re.findall(
            r"Exchange hashpartitioning\((.*), (\d+)\), [A-Z]", plan(df)
        )
        return [int(count) for keys, count in exchanges if f"{key}#" in keys]

    return get_partition_counts


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that patches a function to record the arguments of each call."""

    def spy_on(target, name):
        call_args, original = [], getattr(target, name)
        monkeypatch.setattr(
            target, name, lambda *args: call_args.append(args) or original(*args)
        )
        return call_args

    return spy_on


def test_accrual_builds_portfolios_once(spark, stored, example, calls, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    build_calls = calls(territories, "folded_accounts")
    monkeypatch.setattr(accrual, "_cases", interrupt)
    with pytest.raises(InterruptedError):
        accrual.mid_month_accrual(
            spark, stored(**vars(example)), as_of=date(2025, 6, 21)
        )
    assert len(build_calls) == 1


def test_only_hot_customer_keys_are_preaggregated_before_shuffle(large, monkeypatch):
    monkeypatch.setattr("tierpay.operators.dealing.ROWS_PER_TASK", 5_000)
    sales_df = large.range(0, 90_000, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS customer_key",
        *(
            "2025 AS year",
            "6 AS month",
            "1 AS product_key",
            "1 AS net_qty",
            "2 AS net_amount",
        ),
    )
    repartitioned_df = sales.repartition_by_customer(sales_df)
    assert to_multiset(repartitioned_df.select("net_qty", "net_amount")) == {
        (1, 2): 30_000,
        (30_000, 60_000): 2,
    }
    partition_sizes = to_multiset(repartitioned_df.selectExpr("spark_partition_id()"))
    assert len(partition_sizes) > 8 and max(partition_sizes.values()) < 5_000


def test_snapshot_is_shuffled_by_area_once_for_all_months(
    large, stored, example, shuffles
):
    snapshot_month = {"year": 2025, "month": 4}
    example.repeat_in(5)
    example.depots.append(depot(is_current=False, **snapshot_month))
    history = [
        customer(key, area=f"A{key % 10_000}", **snapshot_month)
        for key in range(40_000)
    ]
    inputs = Inputs(
        large, stored(**vars(example), customer_history=history, product_history=[])
    )
    snapshots = dict.fromkeys(JUNE.back(1), Month(**snapshot_month))
    calculation = Calculation(inputs, DEFAULT_RUN, months=snapshots)
    accounts_df = calculation.given(
        masters=get_masters_as_of(inputs, snapshots)
    ).accounts
    shuffle_keys = shuffles(accounts_df)
    assert {"area", "region"} in shuffle_keys and not any(
        "customer_key" in keys for keys in shuffle_keys
    )
    assert to_multiset(accounts_df.select("month", "copies")) == {(5, 1): 8, (6, 1): 8}


def test_multi_month_sales_are_shuffled_by_customer_and_employee(
    large, stored, example, shuffles
):
    inputs = Inputs(large, stored(**vars(example)))
    shuffle_keys = shuffles(
        Calculation(inputs, DEFAULT_RUN, months=JUNE.back(2)).scorecards
    )
    assert {"customer_key"} in shuffle_keys and {
        "employee_id",
        "region",
        "portfolio_share",
    } in shuffle_keys
    sales_shuffle_keys = [
        keys for keys in shuffle_keys if not keys & {"product_key", "area"}
    ]
    assert not any(
        keys & {"pack_factor", "customer_code", "outlet"} for keys in sales_shuffle_keys
    )


def test_instalments_are_merged_in_one_shuffle(large, stored, example, shuffles):
    invoices_df = Calculation(
        Inputs(large, stored(**vars(example))), DEFAULT_RUN
    ).invoices
    assert sum("invoice_no" in keys for keys in shuffles(invoices_df)) == 1
    assert to_multiset(invoices_df.select("due", "paid")) == {
        (10_000_000, 9_200_000): 1
    }


def test_micro_batch_is_aggregated_after_customer_shuffle(
    large, stored, example, tmp_path, shuffles
):
    inputs = Inputs(large, stored(**vars(example)))
    job = StreamingGroupAttainment(inputs, str(tmp_path), DEFAULT_RUN)
    shuffle_keys = shuffles(job.summarise(inputs["monthly_sales"], [JUNE]))
    assert [keys for keys in shuffle_keys if "customer_key" in keys] == [
        {"customer_key"}
    ] * 2


def test_band_migration_shuffles_sales_once(large, stored, example, shuffles):
    migration_df = outlet_band_migration(large, stored(**vars(example)))
    assert [keys for keys in shuffles(migration_df) if "customer_key" in keys] == [
        {"customer_key"}
    ]
    assert to_multiset(migration_df.select("to_band", "customers")) == {
        ("low", 99): 1,
        ("middle", 1): 1,
    }


def test_materialized_sales_for_all_roles_are_aggregated_without_outlet_shuffle(
    large, stored, example, shuffles
):
    calculation = Calculation(
        Inputs(large, stored(**vars(example))), DEFAULT_RUN, roles=ROLES
    )
    tariffs_df = calculation.keep("customer_sales").outlet_tariffs
    assert not any("outlet" in keys for keys in shuffles(tariffs_df))
    assert to_multiset(tariffs_df.select("role", "outlets")) == {
        (role, 101): 1 for role in ROLES
    }


def test_large_portfolio_spans_partitions_without_double_counting_outlets(
    large, stored, example, monkeypatch
):
    monkeypatch.setattr("tierpay.operators.dealing.ROWS_PER_TASK", 2_000)
    example.customers = [
        customer(key, customer_code=f"C{key // 2}") for key in range(24_000)
    ]
    example.monthly_sales = [make_sale(key) for key in range(24_000)]
    calculation = Calculation(Inputs(large, stored(**vars(example))), DEFAULT_RUN)
    partition_sizes = to_multiset(
        calculation.customer_sales.selectExpr("spark_partition_id()")
    )
    assert partition_sizes.total() == 24_000 and max(partition_sizes.values()) < 6_000
    assert to_multiset(calculation.outlet_tariffs.select("employee_id", "outlets")) == {
        ("E1", 12_000): 1
    }


@pytest.mark.parametrize("own", [None, "1g"])
def test_advisory_partition_size_defaults_to_8m_unless_configured(large, own):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if own:
        large.conf.set(config_key, own)
    Inputs(large)
    assert large.conf.get(config_key) == (own or "8m")


def test_sales_and_balances_reuse_snapshot_exchange(large, stored, example, plan):
    large.conf.set("spark.sql.adaptive.enabled", "false")
    snapshot_month = {"year": 2025, "month": 4}
    example.repeat_in(5)
    history = [
        customer(key, area=f"A{key % 10_000}", **snapshot_month)
        for key in range(40_000)
    ]
    inputs = Inputs(large, stored(**vars(example), customer_history=history))
    snapshots = dict.fromkeys(JUNE.back(1), Month(**snapshot_month))
    calculation = Calculation(inputs, DEFAULT_RUN, months=snapshots).given(
        masters=get_masters_as_of(inputs, snapshots), sales_load=PartitionPlan(busy=[1])
    )
    reused_exchanges = re.findall(
        r"ReusedExchange \[(.*?)\]", plan(calculation.scorecards)
    )
    (customer_columns,) = (
        columns for columns in reused_exchanges if "customer_name" in columns
    )
    assert "month#" not in customer_columns


def test_sampling_for_shuffle_planning_is_deterministic(spark):
    df = spark.range(10_000)
    assert to_multiset(drawn(df)) == to_multiset(drawn(df))


def test_balances_are_aggregated_and_credited_after_one_shuffle(
    large, stored, example, shuffles
):
    example.repeat_in(5)
    example.receivables += [
        make_receivable(2, "INV-2025-00002", None, 5),
        make_receivable(None, None, 7, 7),
    ]
    inputs = Inputs(large, stored(**vars(example)))
    balances_df = (
        Calculation(inputs, DEFAULT_RUN, months=JUNE.back(1)).keep("portfolio").balances
    )
    assert [keys for keys in shuffles(balances_df) if "customer_key" in keys] == [
        {"customer_key"}
    ] * 2
    assert to_multiset(balances_df.select("month", "due", "paid")) == {
        (5, 10_000_000, 9_200_000): 1,
        (6, 10_000_000, 9_200_000): 1,
        (6, 0, 5): 1,
    }


def test_employee_aggregates_are_not_shuffled_by_product_group(
    large, stored, example, shuffles
):
    inputs = Inputs(large, stored(**vars(example)))
    shuffle_keys = shuffles(
        Calculation(inputs, DEFAULT_RUN, months=JUNE.back(2)).scorecards
    )
    assert not any("tally" in keys for keys in shuffle_keys)


def test_loaded_sales_use_zstd_and_dictionary_encoding(spark, tmp_path):
    lines = [
        f"2025,6,{key},1,{key % 5},1500.25,2025-06-20 08:30:00" for key in range(500)
    ]
    (tmp_path / "extract.csv").write_text("\n".join([HEADER, *lines]))
    extracts = SalesExtracts(spark, str(tmp_path / "sales"))
    extracts.load(str(tmp_path / "extract.csv"), "june")
    (path,) = tmp_path.rglob("*.parquet")
    columns = pq.read_metadata(path).row_group(0).to_dict()["columns"]
    (qty_metadata,) = (
        column for column in columns if column["path_in_schema"] == "net_qty"
    )
    assert (
        qty_metadata["compression"] == "ZSTD"
        and "RLE_DICTIONARY" in qty_metadata["encodings"]
    )
    assert to_multiset(extracts.sales().select("net_qty")) == {
        (qty,): 100 for qty in range(5)
    }


def test_streaming_attainment_partition_count_scales_with_data_size(
    large, stored, example, tmp_path, tasks, monkeypatch
):
    monkeypatch.setattr("tierpay.operators.dealing.ROWS_PER_TASK", 500)
    example.assignments = [
        make_assignment(f"A{key}", "AE", f"E{key}") for key in range(6_001)
    ]
    example.customers = [
        customer(key, area=f"A{min(key, 6_000)}") for key in range(9_000)
    ]
    example.monthly_sales = [make_sale(key) for key in range(9_000)]
    inputs = Inputs(large, stored(**vars(example)))
    job = StreamingGroupAttainment(inputs, str(tmp_path), DEFAULT_RUN)
    batch_df = inputs["monthly_sales"]
    summary_df = job.summarise(batch_df, [JUNE])
    written_dfs = []
    assert max(tasks(summary_df, "employee_id"), default=0) > 8
    job.totals.add(summary_df, 0, [JUNE])
    monkeypatch.setattr(
        PartitionedTable, "overwrite_partitions", lambda _, df: written_dfs.append(df)
    )
    job.refresh(batch_df, 0, [JUNE])
    assert tasks(written_dfs[0], "employee_id") == [13]
    assert to_multiset(written_dfs[0].select("qty")) == {(10,): 6_000, (30_000,): 1}


def test_month_close_colocates_rows_for_all_roles(
    spark, stored, example, calls, shuffles
):
    example.assignments += [
        make_assignment("A3", "AE", "E1"),
        make_assignment("A3", "RBM", "R1"),
    ]
    example.customers += [customer(1, area="A3", first_txn_date=date(2025, 6, 5))]
    example.customers += [
        customer(200, area="A2", customer_code="C20", customer_name="Shop 20")
    ]
    example.monthly_sales.append(make_sale(200))
    calculation = Calculation(
        Inputs(spark, stored(**vars(example))), DEFAULT_RUN, roles=ROLES
    )
    repartition_calls = calls(sales, "dealt")
    ledger_calculation = calculation.for_ledgers()
    ((_, _, *sales_keys),) = repartition_calls
    (invoice_keys,) = (
        keys for keys in shuffles(calculation.invoices) if "invoice_no" in keys
    )
    assert not {*sales_keys, *invoice_keys} & {"employee_id", "role"}
    assert to_multiset(ledger_calculation.customer_sales) == to_multiset(
        calculation.customer_sales
    )


def test_required_partitions_are_not_coalesced(large):
    num_partitions = large.sparkContext.defaultParallelism + 1
    large.conf.set("spark.sql.shuffle.partitions", 2 * num_partitions)
    assert (
        dealt(large.range(1_000), num_partitions, "id").rdd.getNumPartitions()
        == num_partitions
    )


def test_credited_sales_partition_count_scales_with_role_count(
    large, stored, example, tasks, monkeypatch
):
    monkeypatch.setattr("tierpay.operators.dealing.ROWS_PER_TASK", 2_000)
    example.monthly_sales = [make_sale(key) for key in range(24_000)]
    inputs = Inputs(large, stored(**vars(example)))
    single_role_partitions, all_roles_partitions = (
        max(
            tasks(
                Calculation(inputs, DEFAULT_RUN, roles=roles).credited_sales,
                "customer_key",
            )
        )
        for roles in (None, ROLES)
    )
    assert all_roles_partitions >= 3 * single_role_partitions - 2


def test_balance_join_partition_count_scales_with_account_count(
    large, stored, example, tasks, monkeypatch
):
    monkeypatch.setattr("tierpay.operators.dealing.ROWS_PER_TASK", 2_000)
    example.customers = [customer(key) for key in range(8_000)]
    calculation = Calculation(
        Inputs(large, stored(**vars(example))), DEFAULT_RUN, roles=ROLES
    )
    assert max(tasks(calculation.collections, "customer_key")) == 12
    assert to_multiset(calculation.collections.select("role", "paid")) == {
        (role, 9_200_000): 1 for role in ROLES
    }
