"""Table schemas, in column order. There are no key constraints, and all columns are nullable."""

from collections.abc import Mapping

from tierpay.functions.decimals import AMOUNT_TYPE

ColumnTypes = Mapping[str, str]

_MONTH_SCHEMA = {"year": "int", "month": "int"}

MONTHLY_SALES_SCHEMA = {
    **_MONTH_SCHEMA,
    "customer_key": "bigint",
    "product_key": "bigint",
    "net_qty": AMOUNT_TYPE,
    "net_amount": AMOUNT_TYPE,
    "loaded_at": "timestamp_ntz",
}

RECEIVABLES_SCHEMA = {
    "cutoff_date": "date",
    "customer_key": "bigint",
    "invoice_no": "string",
    "due_date": "date",
    "invoice_value": AMOUNT_TYPE,
    "due": AMOUNT_TYPE,
    "paid": AMOUNT_TYPE,
}

ASSIGNMENTS_SCHEMA = {
    **_MONTH_SCHEMA,
    "region": "int",
    "area": "string",
    "division": "string",
    "role": "string",
    "employee_id": "string",
    "employee_name": "string",
}

TARGETS_SCHEMA = {
    **_MONTH_SCHEMA,
    "region": "int",
    "role": "string",
    "kind": "string",
    "label": "string",
    "target": AMOUNT_TYPE,
}

CUSTOMERS_SCHEMA = {
    "customer_key": "bigint",
    "region": "int",
    "region_name": "string",
    "branch": "int",
    "depot": "int",
    "customer_code": "string",
    "customer_name": "string",
    "area": "string",
    "first_txn_date": "date",
    "entity": "string",
}
CUSTOMER_HISTORY_SCHEMA = {**CUSTOMERS_SCHEMA, **_MONTH_SCHEMA}

DEPOTS_SCHEMA = {
    "depot": "int",
    "region": "int",
    "region_name": "string",
    "depot_type": "string",
    "enabled": "int",
    "entity": "string",
    "is_current": "boolean",
    **_MONTH_SCHEMA,
}

PRODUCTS_SCHEMA = {"product_key": "bigint", "item_code": "string", "pack_factor": "int"}
PRODUCT_HISTORY_SCHEMA = {**PRODUCTS_SCHEMA, **_MONTH_SCHEMA}

ITEM_GROUPS_SCHEMA = {"item_code": "string", "product_group": "string"}

DETAIL_SCHEMA = {
    "letter_no": "string",
    "kind": "int",
    **_MONTH_SCHEMA,
    "period_type": "int",
    "week": "int",
    "region": "int",
    "branch": "int",
    "depot": "int",
    "site": "string",
    "role_code": "int",
    "role": "string",
    "employee_id": "string",
    "employee_name": "string",
    "customer_code": "string",
    "is_new": "boolean",
    "product_group": "string",
    "invoice_no": "string",
    "due_date": "date",
    "value_1": AMOUNT_TYPE,
    "value_2": AMOUNT_TYPE,
    "value_3": AMOUNT_TYPE,
    "value_4": AMOUNT_TYPE,
    "created_at": "timestamp_ntz",
    "customer_name": "string",
}

RECAP_SCHEMA = {
    "site": "string",
    "region": "int",
    "region_name": "string",
    "branch": "int",
    "branch_name": "string",
    "depot": "int",
    "depot_name": "string",
    "year": "int",
    "period_type": "int",
    "week": "int",
    "week_of_year": "int",
    "month": "int",
    "role_code": "int",
    "incentive_code": "int",
    "area": "string",
    "employee_id": "string",
    "area_name": "string",
    "employee_name": "string",
    "value_1": AMOUNT_TYPE,
    "letter_no": "string",
    "position": "int",
    "team": "int",
    "created_by": "string",
    "created_at": "timestamp_ntz",
    "day": "int",
    "value_2": AMOUNT_TYPE,
}

TABLE_SCHEMAS = {
    "monthly_sales": MONTHLY_SALES_SCHEMA,
    "receivables": RECEIVABLES_SCHEMA,
    "assignments": ASSIGNMENTS_SCHEMA,
    "targets": TARGETS_SCHEMA,
    "customers": CUSTOMERS_SCHEMA,
    "customer_history": CUSTOMER_HISTORY_SCHEMA,
    "depots": DEPOTS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "product_history": PRODUCT_HISTORY_SCHEMA,
    "item_groups": ITEM_GROUPS_SCHEMA,
    "stored_detail": DETAIL_SCHEMA,
    "stored_recap": RECAP_SCHEMA,
}


def to_ddl(schema: ColumnTypes) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
