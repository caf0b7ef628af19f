"""Tests for sketch error bounds and for unbiased, deterministic audit sampling."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from statistics import mean, variance

import pytest

from tests.compare import to_multiset, connect_duckdb, index_by_key
from tests.data import make_ledger_row, read_table, make_sale
from tierpay.audits.ledgers import ledger_audit_sample
from tierpay.reports.sketches import (
    approx_buying_outlets,
    approx_heavy_keys,
    approx_outlet_amount_quantiles,
)
from tierpay.reports.sql import BUYING_OUTLETS_SQL, KEY_SHARES_SQL, OUTLET_AMOUNTS_SQL


def test_approx_buying_outlets_are_within_five_percent(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir).sql(BUYING_OUTLETS_SQL).fetchall()
    }
    estimates = index_by_key(
        approx_buying_outlets(spark, data_dir), "year", "month", "product_group"
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert (row.outlets, row.outlets_3m) == pytest.approx(
            exact[key], rel=0.05, abs=2
        )


def test_quantiles_are_input_values_within_rank_tolerance(spark, dirty_dir):
    amounts = connect_duckdb(dirty_dir).sql(OUTLET_AMOUNTS_SQL).filter("amount > 0")
    grouped_amounts = amounts.aggregate(
        "year, month, product_group, list(amount ORDER BY amount)"
    )
    exact = {row[:3]: row[3] for row in grouped_amounts.fetchall()}
    estimates = approx_outlet_amount_quantiles(spark, dirty_dir).collect()
    assert Counter(row[:3] for row in estimates) == dict.fromkeys(exact, 6)
    for row in estimates:
        sorted_amounts = exact[row[:3]]
        quantile = row.percentile / 100
        assert row.outlets == len(sorted_amounts) and row.amount in sorted_amounts
        assert (
            bisect_left(sorted_amounts, row.amount)
            <= (quantile + 0.005) * len(sorted_amounts) + 1
        )
        assert (
            bisect_right(sorted_amounts, row.amount)
            >= (quantile - 0.005) * len(sorted_amounts) - 1
        )


def test_quantiles_preserve_decimal_precision(spark, stored):
    amounts = {Decimal("123456789012345.678901"), Decimal("999999999.999999")}
    sales = [
        make_sale(key, amount=amount) for key, amount in enumerate([*amounts, None, -1])
    ]
    estimates = approx_outlet_amount_quantiles(
        spark, stored(monthly_sales=sales)
    ).collect()
    assert {row.amount for row in estimates} == amounts


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    exact = {
        row[:4]: row[4:]
        for row in connect_duckdb(data_dir).sql(KEY_SHARES_SQL).fetchall()
    }
    estimates = index_by_key(
        approx_heavy_keys(spark, data_dir), "year", "month", "dimension", "key_value"
    )
    assert {
        key
        for key, (key_rows, month_rows) in exact.items()
        if key_rows >= 0.01 * month_rows
    } <= estimates.keys()
    for key, row in estimates.items():
        key_rows, month_rows = exact[key]
        assert row.month_rows == month_rows and key_rows >= 0.005 * month_rows
        assert abs(row.estimated_rows - key_rows) <= 0.005 * month_rows


def test_null_keys_count_toward_total_but_are_not_heavy_hitters(spark, stored):
    sales = [
        make_sale(None, None),
        make_sale(None, None),
        make_sale(5, None),
        make_sale(5, None, month=13),
    ]
    heavy_keys_df = approx_heavy_keys(spark, stored(monthly_sales=sales))
    assert heavy_keys_df.collect() == [(2025, 6, "customer", 5, 1, 3)]


def test_audit_sample_has_exact_stratum_sizes_and_ignores_input_order(
    spark, dirty_dir, stored
):
    rows = read_table(dirty_dir, "stored_detail")
    sample_df = ledger_audit_sample(spark, dirty_dir)
    detail_df = sample_df.drop("draw_no", "stratum_rows")
    assert to_multiset(detail_df) <= to_multiset(
        [row[name] for name in detail_df.columns] for row in rows
    )
    stratum_sizes = to_multiset(
        [row[name] for name in sample_df.columns[:5]] for row in rows
    )
    assert to_multiset(row[:7] for row in sample_df.collect()) == to_multiset(
        (*stratum, draw_index + 1, size)
        for stratum, size in stratum_sizes.items()
        for draw_index in range(min(size, 25))
    )
    assert to_multiset(
        ledger_audit_sample(spark, stored(stored_detail=rows[::-1]))
    ) == to_multiset(sample_df)
    assert to_multiset(ledger_audit_sample(spark, dirty_dir, seed=2)) != to_multiset(
        sample_df
    )


def test_duplicates_are_sampled_as_separate_rows(spark, stored):
    employee_ids = 40 * ["COPY"] + [f"E{index}" for index in range(60)]
    rows = [
        make_ledger_row(region=region, employee_id=emp_id)
        for region in range(400)
        for emp_id in employee_ids
    ]
    sample_df = ledger_audit_sample(spark, stored(stored_detail=rows)).filter(
        "employee_id = 'COPY'"
    )
    counts_by_region = to_multiset(sample_df.select("region"))
    duplicate_counts = [counts_by_region[region,] for region in range(400)]
    # Sampling 25 of 100 rows without replacement, 40 of them duplicates: mean 10, variance 4.55.
    assert mean(duplicate_counts) == pytest.approx(10, abs=0.4)
    assert variance(duplicate_counts) == pytest.approx(4.55, rel=0.25)
