"""Pivot the HR recap by incentive code into pay lines and export them for payroll."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, to_amount, to_amount_or_zero
from tierpay.jobs.logbook import logged
from tierpay.operators.keys import MONTH_KEYS, STORED_EMPLOYEE_KEYS
from tierpay.operators.ledgers import NET_CODES, SCORE_CODE, recap_value_expr
from tierpay.operators.payout import NET_COLUMNS
from tierpay.sources.inputs import Inputs
from tierpay.sources.ledgers import Ledgers
from tierpay.sources.scratch import make_scratch_path
from tierpay.sources.tables import PartitionedTable

PAY_LINE_SCHEMA = {
    "year": "int",
    "month": "int",
    "role_code": "int",
    "letter_no": "string",
    "region": "int",
    "employee_id": "string",
    "employee_name": "string",
    **dict.fromkeys([*NET_COLUMNS, "multiplier", "payout"], AMOUNT_TYPE),
    "complete": "boolean",
}

# RFC 4180 quoting. Nulls are written as empty fields and empty strings as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def build_pay_lines(recap_df: DataFrame) -> DataFrame:
    """Pivot the recap to one row per employee, month, role and letter number.

    ``complete`` is true if no recap value is missing. Duplicate recap rows resolve to their
    maximum value to prevent double payment.
    """
    value_exprs = {
        name: recap_value_expr(code, "value_1")
        for name, code in zip(NET_COLUMNS, NET_CODES)
    }
    value_exprs["multiplier"] = recap_value_expr(SCORE_CODE, "value_2")
    return (
        recap_df.filter("employee_id IS NOT NULL")
        .groupBy(STORED_EMPLOYEE_KEYS)
        .agg(
            F.min("employee_name").alias("employee_name"),
            *(
                F.expr(expression).alias(name)
                for name, expression in value_exprs.items()
            ),
        )
        .withColumn(
            "complete",
            F.expr(" AND ".join(f"{name} IS NOT NULL" for name in value_exprs)),
        )
        .withColumns({name: to_amount_or_zero(name) for name in value_exprs})
        .withColumn("payout", to_amount(" + ".join(NET_COLUMNS)))
        .select(*PAY_LINE_SCHEMA)
    )


def get_payroll_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the payroll export table: CSV files with headers, partitioned by month and region."""
    # Spark only distinguishes empty strings from nulls if nullValue is a sentinel absent from the data.
    read_options = {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    return PartitionedTable(
        spark,
        path,
        PAY_LINE_SCHEMA,
        [*MONTH_KEYS, "region"],
        file_format="csv",
        read_options=_CSV_OPTIONS | read_options,
        write_options=_CSV_OPTIONS,
    )


def export_pay_lines(recap_df: DataFrame, output_dir: str) -> PartitionedTable:
    """Write the pay lines for ``recap_df``, overwriting any previous export."""
    table = get_payroll_table(recap_df.sparkSession, output_dir)
    with logged("payroll export"):
        table.replace("true", build_pay_lines(recap_df))
    return table


def export_payroll(ledgers: Ledgers, output_dir: str) -> PartitionedTable:
    """Export the full recap as pay lines, locking the ledgers to avoid reading a partial publish."""
    with ledgers.exclusive():
        return export_pay_lines(ledgers.recap.read(), output_dir)


def payroll_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored recap's pay lines to a scratch directory and read them back."""
    inputs = Inputs(spark, data_dir)
    inputs.check("stored_recap")
    return export_pay_lines(
        inputs["stored_recap"], make_scratch_path(spark, "payroll")
    ).read()
