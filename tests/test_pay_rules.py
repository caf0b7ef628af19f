"""Test the scheme's payout rules on variations of a hand-calculated example month."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.compare import to_multiset, index_by_key
from tests.data import (
    make_receivable,
    customer,
    depot,
    make_assignment,
    product,
    make_sale,
    target,
)
from tierpay import Calculation, Inputs, Month, Run, Scheme
from tierpay.operators.payout import GROSS_COLUMNS
from tierpay.run import DEFAULT_RUN, HISTORY, ROLES
from tierpay.sources.schemas import DETAIL_SCHEMA, RECAP_SCHEMA


@pytest.fixture
def calculate(spark, stored, example):
    """Return a factory that builds a Calculation from the example dataset's state at call time."""

    def build(run=DEFAULT_RUN, scheme=Scheme(), **scope_overrides):
        return Calculation(
            Inputs(spark, stored(**vars(example))), run, scheme, **scope_overrides
        )

    return build


def get_employee_payout(calculation, employee_id="E1"):
    return index_by_key(calculation.payouts.filter("region = 1"), "employee_id")[
        employee_id
    ]


def gross(row):
    return [row[name] for name in GROSS_COLUMNS]


def test_payouts_match_hand_calculated_values_for_each_role(calculate):
    payouts = index_by_key(calculate(roles=ROLES).payouts, "employee_id")
    actual = {
        employee_id: (*gross(row), row.multiplier, row.payout)
        for employee_id, row in payouts.items()
    }
    assert actual == {
        "E1": (618_000, 168_000, 260_000, 150_000, Decimal("0.9"), 1_076_400),
        "E2": (0, 0, 0, 0, 0, 0),
        "M1": (312_000, 112_000, 260_000, 150_000, Decimal("0.9"), 750_600),
        "R1": (124_800, 44_800, 250_000, 0, Decimal("0.9"), 377_640),
    }


def test_detail_has_expected_schema_and_values(calculate):
    detail_df = calculate().keep("spine", "customer_sales").detail
    assert detail_df.dtypes == list(DETAIL_SCHEMA.items())
    rows = detail_df.collect()
    assert Counter(row.kind for row in rows) == {0: 101, 1: 8, 2: 1}
    values = {
        row.product_group
        or row.invoice_no: (row.value_1, row.value_2, row.value_3, row.value_4)
        for row in rows
        if row.employee_id == "E1" and row.kind > 0
    }
    assert values == {
        "G1": (1000, 1000, 100_000_000, Decimal("0.006")),
        "G2": (100, 85, 12_000_000, Decimal("0.0015")),
        "TOTAL": (1200, 1085, 112_000_000, Decimal("0.0015")),
        "0": (0, 1085, 112_000_000, 0),
        "INV-2025-00001": (None, None, 10_000_000, 9_200_000),
    }


def test_recap_has_ten_rows_per_employee_and_four_blank_rows_per_vacancy(
    calculate, example
):
    example.assignments.append(
        make_assignment("A3", "AE", None, employee_name="Vacant")
    )
    created_at = datetime(2025, 7, 3, 9, 30)
    recap_df = calculate(Run(2025, 6, user="clerk", created_at=created_at)).recap
    assert recap_df.dtypes == list(RECAP_SCHEMA.items())
    rows = recap_df.collect()
    assert Counter(row.area_name for row in rows) == {"E1": 10, "E2": 10, "Vacant": 4}
    assert {(row.created_by, row.created_at) for row in rows} == {("clerk", created_at)}
    filtered_rows = [row for row in rows if row.employee_id != "E2"]
    assert {
        row.incentive_code: (row.value_1, row.value_2) for row in filtered_rows
    } == {
        92600: (618_000, None),
        92601: (168_000, None),
        92602: (260_000, None),
        92603: (150_000, None),
        92999: (10_000_000, 9_200_000),
        2600: (556_200, None),
        2601: (151_200, None),
        2602: (234_000, None),
        2603: (135_000, None),
        2999: (Decimal("0.92"), Decimal("0.9")),
        None: (None, None),
    }


def test_history_run_uses_latest_snapshot_and_counts_sales_once_per_product_snapshot(
    calculate, example
):
    snapshots = [{"year": 2025, "month": 5}, {"year": 2025, "month": 7}]
    example.depots += [depot(is_current=False, **snapshot) for snapshot in snapshots]
    example.product_history = [
        row | snapshot for row in example.products for snapshot in snapshots
    ]
    example.customer_history = [row | snapshots[1] for row in example.customers]
    example.customers = []
    assert gross(get_employee_payout(calculate(Run(2025, 6, position=HISTORY))))[
        :2
    ] == [618_000, 672_000]


def test_history_run_without_snapshots_pays_zero(calculate):
    assert get_employee_payout(calculate(Run(2025, 6, position=HISTORY))).payout == 0


def test_sales_that_cannot_be_converted_to_packs_keep_their_amount(calculate, example):
    example.products += [product(3, None), product(4, 0)]
    example.monthly_sales = [
        make_sale(1, 3),
        make_sale(2, 4),
        make_sale(3, 99),
        make_sale(4, 1, None, None),
    ]
    calculation = calculate()
    assert to_multiset(
        calculation.customer_sales.select("customer_code", "qty", "amount")
    ) == to_multiset(
        [(code, None, 1_000_000) for code in ("C1", "C2", "C3")] + [("C4", None, None)]
    )
    assert index_by_key(calculation.blockers, "product_key").keys() == {3, 4}


def test_fractional_pack_totals_round_half_away_from_zero(calculate, example):
    example.products = [product(1, 3), product(2, 6), product(3, 12), product(4, 2)]
    example.item_groups = []
    qty_by_product = {
        1: Decimal(1),
        2: Decimal(2),
        3: Decimal(4),
        4: Decimal("0.000001"),
    }
    example.monthly_sales = [
        make_sale(customer_key, product_key, sign * qty)
        for customer_key, sign in ((1, 1), (2, -1))
        for product_key, qty in qty_by_product.items()
    ]
    sales = index_by_key(calculate().customer_sales, "customer_code")
    assert (sales["C1"].qty, sales["C2"].qty) == (
        Decimal("1.000001"),
        Decimal("-1.000001"),
    )


def test_targets_are_summed_across_selected_regions(calculate, example):
    example.targets += [row | {"region": 2} for row in example.targets]
    assert gross(get_employee_payout(calculate(Run(2025, 6, regions="01-1"))))[:2] == [
        618_000,
        168_000,
    ]
    assert gross(get_employee_payout(calculate(Run(2025, 6, regions="1-2"))))[:2] == [
        0,
        0,
    ]


def test_each_total_target_pays_on_the_full_amount(calculate, example):
    example.targets += [target("T", "SECOND", 1200), target("T", None, 1200)]
    assert get_employee_payout(calculate()).total_gross == 3 * 168_000


def test_only_the_total_commission_can_be_negative(calculate, example):
    for row in example.monthly_sales:
        row["net_amount"] *= -1
    payout_row = get_employee_payout(calculate())
    assert (*gross(payout_row), payout_row.payout) == (0, -168_000, 0, 0, -151_200)


def test_bands_apply_per_product_group_and_count_distinct_customer_codes(
    calculate, example
):
    example.customers.append(customer(101, customer_code=None))
    example.monthly_sales = [
        *(make_sale(1, group, amount=300_000) for group in (1, 2)),
        *(make_sale(2, group, amount=600_000) for group in (1, 2)),
        *(make_sale(3, 1, amount=600_000), make_sale(3, 2, amount=60_000_000)),
        make_sale(101),
    ]
    counts_df = calculate().outlet_tariffs.select(
        "low_outlets", "middle_outlets", "high_outlets"
    )
    assert counts_df.collect() == [(2, 0, 1)]


@pytest.mark.parametrize(("first", "active", "new"), [(1, 240_000, 100_000), (2, 0, 0)])
def test_outlet_gates_require_96_active_and_10_new_outlets(
    calculate, example, first, active, new
):
    example.monthly_sales = [make_sale(key) for key in range(first, 97)]
    assert gross(get_employee_payout(calculate()))[2:] == [active, new]


def test_active_outlet_gate_is_evaluated_per_area_manager(calculate, example):
    example.assignments += [
        make_assignment("A3", "AE", "E1"),
        make_assignment("A3", "AAM", "M2"),
    ]
    for row in example.customers[::2]:
        row["area"] = "A3"
    assert gross(get_employee_payout(calculate()))[2:] == [0, 150_000]


def test_area_without_manager_pays_rep_but_not_regional_manager(calculate, example):
    example.assignments = [row for row in example.assignments if row["role"] != "AAM"]
    bonuses = index_by_key(calculate(roles=ROLES).outlet_bonus, "employee_id")
    assert (bonuses["E1"].bonus, bonuses["R1"].bonus) == (260_000, 0)


def test_duplicate_assignments_credit_twice_and_shared_areas_credit_both_reps(
    calculate, example
):
    example.assignments += [
        make_assignment("A1", "AE", "E1"),
        make_assignment("A1", "AE", "E2"),
    ]
    payouts = index_by_key(calculate().payouts, "employee_id")
    assert (payouts["E1"].qty, payouts["E1"].amount) == (2170, 224_000_000)
    assert (payouts["E1"].due, payouts["E1"].paid) == (20_000_000, 18_400_000)
    assert payouts["E2"].payout == 1_076_400


def test_second_region_name_doubles_commissions_and_recap_rows(calculate, example):
    example.customers[50]["region_name"] = "NORTH"
    recap_df = calculate().recap.filter(
        "employee_id = 'E1' AND incentive_code BETWEEN 92600 AND 92603"
    )
    components = [(1_236_000,), (336_000,), (260_000,), (150_000,)]
    assert to_multiset(recap_df.select("value_1")) == to_multiset(2 * components)


def test_hierarchy_aggregates_id_and_name_independently(calculate, example):
    example.assignments = [
        make_assignment("A1", "AAM", "M1", employee_name="Zed"),
        make_assignment("A1", "AAM", "M2", employee_name="Abe"),
    ]
    (area,) = calculate().hierarchy.collect()
    assert (area.aam_id, area.aam_name, area.ae_id) == ("M2", "Zed", None)


def test_spine_uses_min_employee_name_and_preserves_vacancy_names(calculate, example):
    employees = [("E1", "Zed"), ("E1", None), ("E2", "abe"), ("E2", "Bo")]
    employees += [(None, "Open"), (None, "Gone")]
    example.assignments = [
        make_assignment("A2", "AE", employee_id, employee_name=name)
        for employee_id, name in employees
    ]
    assert to_multiset(
        calculate().spine.select("employee_id", "employee_name", "region_name")
    ) == to_multiset(
        (*employee, "North")
        for employee in [("E1", "N/A"), ("E2", "Bo"), (None, "Open"), (None, "Gone")]
    )


def test_commission_rows_are_duplicated_for_each_employee_name_across_regions(
    calculate, example
):
    example.assignments.append(
        make_assignment("A1", "AE", "E1", region=2, employee_name="Namesake")
    )
    commission_df = calculate().detail.filter(
        "kind = 1 AND region = 1 AND employee_id = 'E1'"
    )
    assert to_multiset(commission_df.select("employee_name")) == {
        ("E1",): 4,
        ("Namesake",): 4,
    }


def test_payout_is_zero_without_receivables_at_latest_cutoff_of_month(
    calculate, example
):
    example.receivables = [
        make_receivable(1, "EARLY", 100, 100, date(2025, 6, 29)),
        make_receivable(999, "OTHER", 100, 100),
        make_receivable(1, "JULY", 100, 100, date(2025, 7, 1)),
    ]
    payout_row = get_employee_payout(calculate())
    assert (payout_row.gross, payout_row.multiplier, payout_row.payout) == (
        1_196_000,
        0,
        0,
    )


def test_min_and_max_calendar_months_are_calculated_independently(calculate, example):
    example.repeat_in(1, year=1)
    example.repeat_in(12, year=9999)
    payouts_df = calculate(
        months=[Month(1, 1), Month(2025, 6), Month(9999, 12)]
    ).payouts
    payout_by_year = dict(
        payouts_df.filter("employee_id = 'E1'").select("year", "payout").collect()
    )
    assert payout_by_year == {1: 941_400, 2025: 1_076_400, 9999: 941_400}


def test_custom_scheme_overrides_only_specified_terms(calculate):
    scheme = Scheme.from_json(
        """{"group_rates": {"AE": {"0.5": 0.01}}, "active_outlets": {"gate": 200},
            "multipliers": {"0.92": 1.25}, "placeholder_label": null}"""
    )
    payout_row = get_employee_payout(calculate(scheme=scheme))
    assert (*gross(payout_row), payout_row.payout) == (
        1_120_000,
        168_000,
        0,
        150_000,
        1_797_500,
    )
