"""Tests for the load and export jobs: sales extracts, master data snapshots and payroll files."""

import csv
import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.compare import to_multiset, index_by_key
from tests.data import customer, depot, make_ledger_row, product
from tierpay import Calculation, Inputs, Month, Run
from tierpay.jobs.payroll import export_pay_lines, build_pay_lines
from tierpay.jobs.sales_extract import HEADER, SalesExtracts
from tierpay.jobs.snapshots import MasterHistory
from tierpay.jobs.statements import write_statements, statements
from tierpay.run import HISTORY
from tierpay.sources.inputs import SchemaError
from tierpay.sources.tables import PartitionedTable

GOOD_LINE = "2025,6,7,,-0.000001,1234567890123456789.123456,2025-06-02 02:19:43.503767"

# Synthetic invalid lines, mapped to their expected quarantine reasons.
BAD_LINES = {
    "2025,6,7,1,1,#ERR,2025-06-02 00:00:00": "unreadable",
    "2025,6,7,1,1,1,yesterday": "unreadable",
    '2025,6,7,1,1,"1,5",2025-06-02 00:00:00': "unreadable",
    '2025,6,7,1,1,"1.500,25",2025-06-02 00:00:00': "unreadable",
    "2025,6,7,1,1,0.1234567,2025-06-02 00:00:00": "unreadable",
    "2025,6,7,1,1,1,2025": "unreadable",
    "2025,6,7,1,1,1,2025-02-30 00:00:00": "unreadable",
    f"2025,6,7,1,1,{10**19},2025-06-02 00:00:00": "unreadable",
    "2025,6.5,7,1,1,1,2025-06-02 00:00:00": "unreadable",
    "2025,6,7": "unreadable",
    f"{GOOD_LINE},extra": "unreadable",
    "2025,13,,1,1,1,2025-06-02 00:00:00": "bad_month",
    ",6,7,1,1,1,2025-06-02 00:00:00": "bad_month",
    "2025,5,,1,1,1,2025-06-02 00:00:00": "no_customer",
}


@pytest.fixture
def extract(tmp_path_factory):
    def write_extract(*files):
        extract_dir = tmp_path_factory.mktemp("extract")
        for index, lines in enumerate(files):
            (extract_dir / f"{index}.csv").write_text("\n".join(lines) + "\n")
        return str(extract_dir)

    return write_extract


def test_extract_loads_exact_values_and_quarantines_raw_invalid_lines(
    spark, extract, tmp_path
):
    extracts = SalesExtracts(spark, str(tmp_path / "sales"))
    extract_dir = extract([HEADER, GOOD_LINE, GOOD_LINE], [HEADER, *BAD_LINES])
    extracts.load(extract_dir, "monday")
    extracts.load(extract_dir, "monday")
    measures = Decimal("-0.000001"), Decimal("1234567890123456789.123456")
    expected_row = (
        2025,
        6,
        7,
        None,
        *measures,
        datetime(2025, 6, 2, 2, 19, 43, 503767),
    )
    assert to_multiset(extracts.sales()) == {expected_row: 2}
    assert to_multiset(extracts.quarantine().select("line", "reason")) == to_multiset(
        BAD_LINES.items()
    )
    assert (
        spark.read.parquet(f"{tmp_path}/sales/outcome=loaded/year=2025/month=6").count()
        == 2
    )


def test_reload_overwrites_only_extract_with_same_name(spark, extract, tmp_path):
    extracts = SalesExtracts(spark, str(tmp_path / "sales"))
    extracts.load(extract([HEADER, *BAD_LINES]), "001")
    extracts.load(extract([HEADER, GOOD_LINE]), "1")
    extracts.load(extract([HEADER, GOOD_LINE]), "001")
    assert extracts.control_totals().select("outcome", "row_count").collect() == [
        ("loaded", 2)
    ]


def test_extract_with_mismatched_header_is_rejected(spark, extract, tmp_path):
    swapped_header = HEADER.replace("year,month", "month,year")
    with pytest.raises(SchemaError, match="1.csv"):
        SalesExtracts(spark, str(tmp_path)).load(
            extract([HEADER], [swapped_header, GOOD_LINE]), "monday"
        )


def test_history_run_on_fresh_snapshot_matches_current_run(
    spark, stored, example, tmp_path
):
    inputs = Inputs(spark, stored(**vars(example)))
    MasterHistory(spark, str(tmp_path)).take_snapshot(inputs, Month(2025, 7))
    snapshot_inputs = Inputs(spark, str(tmp_path))
    table_names = ("customer_history", "product_history", "depots")
    snapshot_inputs.check(*table_names)
    inputs = inputs.replacing(**{name: snapshot_inputs[name] for name in table_names})
    payouts_df = Calculation(inputs, Run(2025, 6, position=HISTORY)).payouts
    assert index_by_key(payouts_df, "employee_id")["E1"].payout == 1_076_400


def test_snapshot_overwrites_only_target_month(spark, stored, tmp_path):
    months = [{"year": 2025, "month": month} for month in (5, 7, None)]
    inputs = Inputs(
        spark,
        stored(
            customers=[customer(1), customer(1)],
            customer_history=[customer(2, **month) for month in months],
            product_history=[product(2, 1, **month) for month in months],
            depots=[depot(**months[1])]
            + [depot(depot=2, is_current=False, **m) for m in months],
        ),
    )
    history = MasterHistory(spark, str(tmp_path))
    history.adopt(inputs)
    history.take_snapshot(inputs, Month(2025, 7))
    history.take_snapshot(inputs, Month(2025, 7))
    unchanged_rows = {(2, 5): 1, (2, None): 1}
    assert to_multiset(
        history.customers.read().select("customer_key", "month")
    ) == unchanged_rows | {(1, 7): 2}
    assert (
        to_multiset(history.products.read().select("product_key", "month"))
        == unchanged_rows
    )
    depot_history_df = history.depots.read("NOT is_current")
    assert to_multiset(depot_history_df.select("depot", "month")) == unchanged_rows | {
        (1, 7): 1
    }
    assert history.depots.read("is_current").count() == 1


def test_partially_written_snapshot_is_not_visible(
    spark, stored, example, tmp_path, monkeypatch
):
    original_replace = PartitionedTable.replace

    def fail_on_product_write(table, where, df):
        if "product" in table.path:
            raise OSError("disk full")
        original_replace(table, where, df)

    monkeypatch.setattr(PartitionedTable, "replace", fail_on_product_write)
    history = MasterHistory(spark, str(tmp_path))
    with pytest.raises(OSError):
        history.take_snapshot(Inputs(spark, stored(**vars(example))), Month(2025, 7))
    assert history.depots.read().isEmpty()


def test_pay_lines_deduplicate_incentive_codes_and_flag_missing_codes(spark, stored):
    complete_recap = [
        make_ledger_row(incentive_code=code, value_2=1)
        for code in (2600, 2601, 2602, 2603, 2999)
    ]
    rows = [
        *complete_recap,
        make_ledger_row(incentive_code=2600, value_1=5),
        make_ledger_row(incentive_code=92600, value_1=70),
        make_ledger_row(incentive_code=2601, employee_id="PARTIAL"),
        make_ledger_row(incentive_code=2601, employee_id=None),
    ]
    pay_lines_df = build_pay_lines(
        Inputs(spark, stored(stored_recap=rows))["stored_recap"]
    )
    assert sorted(
        pay_lines_df.select("employee_id", "payout", "multiplier", "complete").collect()
    ) == [
        ("PARTIAL", 1, 0, False),
        ("STALE", 8, 1, True),
    ]


def test_payroll_export_round_trips_edge_cases_and_overwrites_previous_export(
    spark, stored, tmp_path
):
    # Synthetic names covering CSV quoting, escaping and encoding edge cases.
    names = [
        None,
        "",
        " ",
        " pad ",
        "a,b",
        '"',
        '""',
        'say "x"',
        "a\\",
        '\\"',
        "\\N",
        "null",
        "#1",
    ]
    names += ["a\tb", "a\nb", "a\rb", "a\r\nb", "\n", "Ünï 店 🙂", "\ufeffmark"]
    amount = Decimal("-1234567890123456.000001")
    rows = [
        make_ledger_row(
            letter_no=name, employee_id=name or str(index), employee_name=name
        )
        | {"incentive_code": 2600, "value_1": amount}
        for index, name in enumerate(names)
    ]
    rows += [make_ledger_row(region=9), make_ledger_row(region=None, month=None)]
    recap_df = Inputs(spark, stored(stored_recap=rows))["stored_recap"]
    (tmp_path / "notes.txt").write_text("Somebody else's file,\nwhich must survive.\n")
    assert to_multiset(export_pay_lines(recap_df, str(tmp_path)).read()) == to_multiset(
        build_pay_lines(recap_df)
    )

    (path,) = tmp_path.glob("year=2025/month=6/region=1/*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert {row["employee_name"] for row in csv.DictReader(csv_file)} == set(
            names
        ) - {None}

    subset_df = recap_df.filter("region = 9")
    assert to_multiset(
        export_pay_lines(subset_df, str(tmp_path)).read()
    ) == to_multiset(build_pay_lines(subset_df))
    assert (tmp_path / "notes.txt").exists()


def test_statement_export_uses_named_fields_and_overwrites_previous_export(
    spark, stored, tmp_path
):
    # Synthetic name covering JSON escaping and encoding edge cases.
    name = ' "店"\t🙂\n'
    amount = Decimal("1234567890123456789.000001")
    sales_row = make_ledger_row(
        kind=0, customer_name=name, value_1=None, value_2=amount
    )
    detail = [
        sales_row,
        sales_row,
        make_ledger_row(kind=2, invoice_no="A", value_3=5),
        make_ledger_row(kind=7),
    ]
    recap = [
        make_ledger_row(incentive_code=2600),
        make_ledger_row(incentive_code=2999, value_2=2),
    ]
    inputs = Inputs(
        spark,
        stored(stored_detail=detail, stored_recap=[*recap, make_ledger_row(month=5)]),
    )
    for predicate in ("true", "month = 6"):
        ledgers = inputs["stored_detail"], inputs["stored_recap"].filter(predicate)
        write_statements(*ledgers, str(tmp_path))
    (path,) = tmp_path.glob("year=2025/month=*/*.json")
    statement = json.loads(path.read_text(encoding="utf-8"), parse_float=Decimal)
    lines = [
        (line["customer_name"], line["qty"], line["amount"])
        for line in statement["sales"]
    ]
    assert lines == [(name, None, amount)] * 2
    assert [(line["invoice_no"], line["due"]) for line in statement["invoices"]] == [
        ("A", 5)
    ]
    assert {line["incentive_code"]: line["values"] for line in statement["recap"]} == {
        2600: {"group_net": 1},
        2999: {"collection_ratio": 1, "multiplier": 2},
    }
    assert (statement["commissions"], statement["payout"]) == ([], 1)


def test_long_statement_is_split_without_losing_or_duplicating_lines(
    spark, stored, tmp_path
):
    sales_rows = [
        make_ledger_row(kind=0, customer_code=f"C{n % 20}", region=None)
        for n in range(43)
    ]
    detail = [
        *sales_rows,
        make_ledger_row(kind=2, region=None),
        make_ledger_row(kind=1, employee_id="Other"),
    ]
    recap = [make_ledger_row(incentive_code=2600, region=None)]
    inputs = Inputs(spark, stored(stored_detail=detail, stored_recap=recap))
    ledgers = inputs["stored_detail"], inputs["stored_recap"]
    exported_df = (
        write_statements(*ledgers, str(tmp_path), part_lines=10).read().sort("part")
    )
    parts = exported_df.collect()
    array_columns = ("sales", "commissions", "invoices", "recap")
    part_sizes = {}
    for statement in statements(*ledgers).collect():
        statement_parts = [part for part in parts if part[:8] == statement[:8]]
        assert [(part.part, part.parts) for part in statement_parts] == [
            (n + 1, len(statement_parts)) for n in range(len(statement_parts))
        ]
        for name in array_columns:
            lines = [line for part in statement_parts for line in part[name]]
            assert sorted(map(repr, lines)) == sorted(map(repr, statement[name]))
        assert statement_parts[0].recap == statement.recap
        part_sizes[statement.payout] = [
            sum(len(part[name]) for name in array_columns) for part in statement_parts
        ]
    assert part_sizes == {1: [10, 10, 10, 10, 5], 0: [1]}
    assert statements(*(ledger.limit(0) for ledger in ledgers), part_lines=10).isEmpty()
