"""Build the detail and recap ledgers.

The *detail* ledger itemises a payout. The meaning of its value columns depends on ``kind``:

====  ==========  =======  =======  =======  =======
kind  row         value_1  value_2  value_3  value_4
====  ==========  =======  =======  =======  =======
0     sale        packs    amount
1     commission  target   packs    amount   rate
2     invoice                       due      paid
====  ==========  =======  =======  =======  =======

The *recap* ledger gives HR ten coded lines per employee, where ``r`` is the role code:

===========  ================  ==========
code         value_1           value_2
===========  ================  ==========
9r600-9r603  gross components
9r999        due               paid
r600-r603    net components
r999         collection ratio  multiplier
===========  ================  ==========
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.operators.joins import union_by_name
from tierpay.operators.keys import EMPLOYEE_KEYS, RUN_KEYS
from tierpay.operators.payout import GROSS_COLUMNS, NET_COLUMNS
from tierpay.run import ROLE_CODES, Run
from tierpay.scheme import Scheme
from tierpay.sources.schemas import DETAIL_SCHEMA, RECAP_SCHEMA, ColumnTypes

SALE, COMMISSION, INVOICE = 0, 1, 2
MONTHLY_PERIOD_TYPE = 3

# Recap codes, before the role code is added as the thousands digit.
NET_CODES = (600, 601, 602, 603)
SCORE_CODE = 999
GROSS_CODES = (90600, 90601, 90602, 90603)
AMOUNTS_CODE = 90999

_EMPLOYEE_COLUMNS = [*EMPLOYEE_KEYS, "employee_name"]


def role_code() -> Column:
    """Map the ``role`` column to its ledger code."""
    when_clauses = " ".join(
        f"WHEN '{role}' THEN {code}" for role, code in ROLE_CODES.items()
    )
    return F.expr(f"CASE role {when_clauses} END")


def incentive_code(line_code: int) -> str:
    """Return a SQL expression that combines a recap line code with the row's ``role_code``."""
    return f"(role_code * 1000L + {line_code})"


def recap_value_expr(line_code: int, column: str) -> str:
    """Return a SQL aggregate for an employee's maximum value on a recap line, null if absent."""
    return f"max({column}) FILTER (WHERE incentive_code = {incentive_code(line_code)})"


def build_sales_details(outlet_sales: DataFrame) -> DataFrame:
    """Build a detail row for each credited outlet and product group."""
    return outlet_sales.selectExpr(
        *_EMPLOYEE_COLUMNS,
        f"{SALE} AS kind",
        "customer_code",
        "customer_name",
        "is_new",
        "product_group",
        "qty AS value_1",
        "amount AS value_2",
    )


def build_commission_details(
    group_lines: DataFrame, total_lines: DataFrame, spine: DataFrame
) -> DataFrame:
    """Build a detail row for each group or total commission line.

    The name lookup does not join on region, so an id used in two regions with different names
    has its lines duplicated under both names. Vacant posts produce no rows.
    """
    lines = group_lines.unionByName(
        total_lines.withColumnRenamed("label", "product_group")
    )
    employee_names = spine.select(*RUN_KEYS, "employee_id", "employee_name").distinct()
    return (
        lines.drop("employee_name")
        .join(employee_names, [*RUN_KEYS, "employee_id"])
        .selectExpr(
            *_EMPLOYEE_COLUMNS,
            f"{COMMISSION} AS kind",
            "product_group",
            "target AS value_1",
            "qty AS value_2",
            "amount AS value_3",
            "rate AS value_4",
        )
    )


def build_invoice_details(invoices: DataFrame) -> DataFrame:
    """Build a detail row for each credited invoice."""
    return invoices.selectExpr(
        *_EMPLOYEE_COLUMNS,
        f"{INVOICE} AS kind",
        "customer_code",
        "customer_name",
        "invoice_no",
        "due_date",
        "due AS value_3",
        "paid AS value_4",
    )


def build_detail_ledger(
    details: list[DataFrame], run: Run, scheme: Scheme
) -> DataFrame:
    """Union the detail rows, add run metadata and conform them to the ledger schema."""
    return _conform_to_schema(
        _with_run_metadata(union_by_name(details), run, scheme), DETAIL_SCHEMA
    )


def build_recap_ledger(
    spine: DataFrame, payouts: DataFrame, run: Run, scheme: Scheme
) -> DataFrame:
    """Build the recap lines for each spine row, including zero-valued lines.

    A vacant post gets one blank line for each of the four recap sections instead.
    """
    sections = {
        "gross": [
            _build_recap_line(code, column)
            for code, column in zip(GROSS_CODES, GROSS_COLUMNS)
        ],
        "collection amounts": [_build_recap_line(AMOUNTS_CODE, "due", "paid")],
        "net": [
            _build_recap_line(code, column)
            for code, column in zip(NET_CODES, NET_COLUMNS)
        ],
        "collection score": [
            _build_recap_line(SCORE_CODE, "collection_ratio", "multiplier")
        ],
    }
    lines = F.when(
        F.isnull("employee_id"), F.array_repeat(F.lit(None), len(sections))
    ).otherwise(F.array([line for section in sections.values() for line in section]))
    employees = _with_run_metadata(
        spine.join(payouts.drop("employee_name"), EMPLOYEE_KEYS, "left"), run, scheme
    )
    return _conform_to_schema(
        employees.select("*", F.expr("employee_name AS area_name"), F.inline(lines)),
        RECAP_SCHEMA,
    )


def _build_recap_line(code: int, value_1: str, value_2: str = "NULL") -> Column:
    return F.expr(
        f"struct({incentive_code(code)} AS incentive_code, {value_1} AS value_1, {value_2} AS value_2)"
    )


def _with_run_metadata(df: DataFrame, run: Run, scheme: Scheme) -> DataFrame:
    metadata = {
        "letter_no": scheme.letter_no,
        "period_type": MONTHLY_PERIOD_TYPE,
        "week": 0,
        "week_of_year": 0,
        "team": 0,
        "position": run.position,
        "created_by": run.user,
        # Pass the wall-clock time as a string to avoid time zone conversion.
        "created_at": run.created_at.replace(tzinfo=None).isoformat(),
    }
    return df.withColumns(
        {"role_code": role_code()}
        | {name: F.lit(value) for name, value in metadata.items()}
    )


def _conform_to_schema(df: DataFrame, schema: ColumnTypes) -> DataFrame:
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        )
    )
