"""Small input tables for the tests. All names and figures are synthetic."""

import random
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierpay.functions.decimals import AMOUNT_TYPE
from tierpay.run import ROLES
from tierpay.sources.schemas import TABLE_SCHEMAS

JUNE = {"year": 2025, "month": 6}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    AMOUNT_TYPE: pa.decimal128(25, 6),
}
_NON_NULLABLE_COLUMNS = {"loaded_at", "entity", "is_current"}


def make_sale(customer, product=1, qty=100, amount=1_000_000, **other) -> dict:
    keys = {
        "customer_key": customer,
        "product_key": product,
        "loaded_at": datetime(2025, 6, 20),
    }
    return {**JUNE, **keys, "net_qty": qty, "net_amount": amount, **other}


def make_receivable(
    customer, invoice, due, paid, cutoff=date(2025, 6, 30), **other
) -> dict:
    keys = {"cutoff_date": cutoff, "customer_key": customer, "invoice_no": invoice}
    amounts = {"invoice_value": due, "due": due, "paid": paid}
    return {**keys, **amounts, "due_date": date(2025, 6, 20), **other}


def make_assignment(area, role, employee, **other) -> dict:
    assignee = {"role": role, "employee_id": employee, "employee_name": employee}
    return {**JUNE, "region": 1, "area": area, "division": "B2B", **assignee, **other}


def target(kind, label, packs, role="AE", **other) -> dict:
    target_fields = {"kind": kind, "label": label, "target": packs}
    return {**JUNE, "region": 1, "role": role, **target_fields, **other}


def customer(key, **other) -> dict:
    location = {
        "region": 1,
        "region_name": "North",
        "branch": 1,
        "depot": 1,
        "area": "A1",
    }
    identity = {
        "customer_key": key,
        "customer_code": f"C{key}",
        "customer_name": f"Shop {key}",
    }
    return {
        **location,
        **identity,
        "first_txn_date": date(2024, 1, 10),
        "entity": "main",
        **other,
    }


def depot(**other) -> dict:
    attributes = {
        "depot_type": "DPO",
        "enabled": 1,
        "entity": "main",
        "is_current": True,
    }
    return {"depot": 1, "region": 1, "region_name": "North", **attributes, **other}


def product(key, pack_factor, **other) -> dict:
    return {
        "product_key": key,
        "item_code": f"P{key}",
        "pack_factor": pack_factor,
        **other,
    }


def make_ledger_row(**other) -> dict:
    """Build a stale row, valid for either ledger, within the scope of a June run for field reps."""
    identity = {
        "role_code": 2,
        "letter_no": "001-OLD",
        "region": 1,
        "employee_id": "STALE",
    }
    return {**JUNE, **identity, "value_1": 1, **other}


class ExampleDataset:
    """One month of data, small enough to verify by hand. Each attribute is a table.

    Rep E1 covers 100 outlets, ten of them new, and E2 covers an empty area; both report to M1 and R1.
    Target attainment is 100% for group G1, 85% for G2 and 90.4% overall. The collection rate is 92%.
    """

    def __init__(self):
        self.depots = [depot()]
        self.assignments = [
            make_assignment(area, role, employee)
            for area, rep in (("A1", "E1"), ("A2", "E2"))
            for role, employee in zip(ROLES, (rep, "M1", "R1"))
        ]
        self.customers = [
            customer(key, first_txn_date=date(2025, 6, 5)) for key in range(1, 11)
        ]
        self.customers += [customer(key) for key in range(11, 101)]
        self.products = [product(1, 10), product(2, 4)]
        self.item_groups = [
            {"item_code": f"P{key}", "product_group": f"G{key}"} for key in (1, 2)
        ]
        self.monthly_sales = [make_sale(key) for key in range(1, 101)] + [
            make_sale(1, 2, 340, 12_000_000)
        ]
        self.targets = [
            target(*target_args, role=role)
            for role in ROLES
            for target_args in (
                ("KP", "G1", 1000),
                ("KP", "G2", 100),
                ("T", "TOTAL", 1200),
            )
        ]
        self.receivables = [
            make_receivable(1, "INV-2025-00001-A", 6_000_000, 6_000_000),
            make_receivable(1, "INV-2025-00001-B", 4_000_000, 3_200_000),
            make_receivable(1, "INV-2025-00001-A", 6_000_000, 0, date(2025, 6, 15)),
            make_receivable(1, "INV-2025-00001-B", 4_000_000, 0, date(2025, 6, 15)),
        ]

    def repeat_in(self, month: int, year: int = 2025) -> None:
        """Copy June's assignments, sales, targets and month-end receivables into another month."""
        for table in (self.assignments, self.monthly_sales, self.targets):
            table += [
                row | {"year": year, "month": month}
                for row in table
                if row["month"] == 6
            ]
        self.receivables += [
            row | {"cutoff_date": date(year, month, 28)} for row in self.receivables[:2]
        ]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's declared schema, filling missing columns with null."""

    def build_column(col_name: str, data_type: str) -> pa.Array:
        values = [row.get(col_name) for row in rows]
        if data_type == AMOUNT_TYPE:
            values = [None if value is None else Decimal(value) for value in values]
        return pa.array(values, _ARROW_TYPES[data_type])

    columns = {
        col: build_column(col, data_type)
        for col, data_type in TABLE_SCHEMAS[name].items()
    }
    pq.write_table(pa.table(columns), path)


def write_tables(output_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a complete set of input tables. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding duplicates: exact, or with one value nulled or taken from another row."""
    rng = random.Random(7)
    tables = {}
    for name, columns in TABLE_SCHEMAS.items():
        rows = read_table(source_dir, name)
        nullable_cols = [col for col in columns if col not in _NON_NULLABLE_COLUMNS]
        dirty_rows = []
        for row in rng.sample(rows, len(rows) // 16):
            col = rng.choice(nullable_cols)
            dirty_rows.append(
                row | {col: rng.choice([row[col], None, rng.choice(rows)[col]])}
            )
        tables[name] = rng.sample(rows + dirty_rows, len(rows) + len(dirty_rows))
    return write_tables(output_dir, tables)
