"""Build pay statements per employee, month and letter, with the payout and its line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE, to_amount
from tierpay.jobs.logbook import logged
from tierpay.operators.joins import union_by_name
from tierpay.operators.keys import MONTH_KEYS, STORED_EMPLOYEE_KEYS
from tierpay.operators.ledgers import (
    AMOUNTS_CODE,
    COMMISSION,
    GROSS_CODES,
    INVOICE,
    NET_CODES,
    SALE,
    SCORE_CODE,
    incentive_code,
    recap_value_expr,
)
from tierpay.operators.ordering import with_running_sums
from tierpay.operators.payout import GROSS_COLUMNS, NET_COLUMNS
from tierpay.sources.inputs import Inputs
from tierpay.sources.scratch import make_scratch_path
from tierpay.sources.tables import PartitionedTable

# Labels for (value_1, value_2) of a recap line, keyed by incentive code without the role prefix.
_RECAP_VALUE_NAMES = {
    **{
        code: (name, None)
        for code, name in zip(GROSS_CODES + NET_CODES, GROSS_COLUMNS + NET_COLUMNS)
    },
    AMOUNTS_CODE: ("due", "paid"),
    SCORE_CODE: ("collection_ratio", "multiplier"),
}

_CUSTOMER_COLUMNS = "customer_code, customer_name"
_DETAIL_LISTS = {
    "sales": (
        SALE,
        f"{_CUSTOMER_COLUMNS}, is_new, product_group, value_1 AS qty, value_2 AS amount",
    ),
    "commissions": (
        COMMISSION,
        "product_group, value_1 AS target, value_2 AS qty, value_3 AS amount, value_4 AS rate",
    ),
    "invoices": (
        INVOICE,
        f"{_CUSTOMER_COLUMNS}, invoice_no, due_date, value_3 AS due, value_4 AS paid",
    ),
}
# Recap lines have a null kind, so they sort first.
_LINE_SORT_COLUMNS = (
    "kind",
    "incentive_code",
    "customer_code",
    "product_group",
    "invoice_no",
)


def statements(
    detail_df: DataFrame, recap_df: DataFrame, part_lines: int | None = None
) -> DataFrame:
    """Group both ledgers into one row per employee, month, role and letter, with line item arrays.

    Duplicate ledger rows are kept in the arrays, but ``payout`` matches the payroll export. Each
    statement is a single record, so an employee's lines for the month must fit in task memory.

    Set ``part_lines`` for skewed keys, such as the manager of a large region. Each statement is then
    split into ``parts`` records of at most that many lines, each with a 1-based ``part`` number and
    the full statement's employee name and payout. No task has to hold all of an employee's lines.
    """
    if part_lines is not None and part_lines < 1:
        raise ValueError("a part needs at least one line")
    line_exprs = {
        name: F.when(F.col("kind") == kind, F.expr(f"struct({fields})"))
        for name, (kind, fields) in _DETAIL_LISTS.items()
    }
    line_exprs["recap"] = F.when(
        F.col("in_recap"), F.struct("incentive_code", _label_recap_values())
    )
    payout_sql = " + ".join(
        f"coalesce({recap_value_expr(code, 'value_1')}, 0)" for code in NET_CODES
    )
    header_aggs = [
        F.min("employee_name").alias("employee_name"),
        to_amount(payout_sql).alias("payout"),
    ]
    line_aggs = [F.collect_list(expr).alias(name) for name, expr in line_exprs.items()]
    lines_df = union_by_name([detail_df, recap_df.withColumn("in_recap", F.lit(True))])
    lines_df = lines_df.filter("employee_id IS NOT NULL")
    if part_lines is None:
        return lines_df.groupBy(STORED_EMPLOYEE_KEYS).agg(*header_aggs, *line_aggs)
    return _in_parts(lines_df, header_aggs, line_aggs, part_lines)


def write_statements(
    detail_df: DataFrame,
    recap_df: DataFrame,
    output_dir: str,
    part_lines: int | None = None,
) -> PartitionedTable:
    """Write the statements as JSON Lines partitioned by month, overwriting any previous output."""
    statements_df = statements(detail_df, recap_df, part_lines)
    json_options = {
        "file_format": "json",
        "write_options": {"ignoreNullFields": "false"},
    }
    table = PartitionedTable(
        statements_df.sparkSession,
        output_dir,
        dict(statements_df.dtypes),
        MONTH_KEYS,
        **json_options,
    )
    with logged("pay statements"):
        table.replace("true", statements_df)
    return table


def pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored ledgers' statements to scratch, read them back and return their control totals."""
    inputs = Inputs(spark, data_dir)
    inputs.check("stored_detail", "stored_recap")
    output_dir = make_scratch_path(spark, "statements")
    statements_df = write_statements(
        inputs["stored_detail"], inputs["stored_recap"], output_dir
    ).read()
    count_columns = zip(
        ("sales", "commission", "invoice", "recap"), (*_DETAIL_LISTS, "recap")
    )
    customer_names_sql = (
        "array_compact(array_union(sales.customer_name, invoices.customer_name))"
    )
    sum_columns = {
        "sales_amount": "sales.amount",
        "commission_base": "commissions.amount",
        "due": "invoices.due",
        "paid": "invoices.paid",
    }
    return statements_df.select(
        *STORED_EMPLOYEE_KEYS,
        *(
            F.size(column).cast("long").alias(f"{name}_lines")
            for name, column in count_columns
        ),
        F.expr(f"bigint(size({customer_names_sql})) AS customers"),
        *(_sum_array(column).alias(name) for name, column in sum_columns.items()),
        "payout",
    )


def _in_parts(
    lines_df: DataFrame,
    header_aggs: list[Column],
    line_aggs: list[Column],
    part_lines: int,
) -> DataFrame:
    """Compute ``line_aggs`` per part and join them to the statement-level ``header_aggs``."""
    # Wrapping the keys in a struct makes the join null-safe.
    keyed_df = lines_df.withColumn("statement", F.struct(*STORED_EMPLOYEE_KEYS))
    sort_keys = [
        *_LINE_SORT_COLUMNS,
        F.xxhash64(F.to_json(F.struct(*lines_df.columns))),
    ]
    numbered_df = with_running_sums(
        keyed_df, ["statement"], sort_keys, line_no=F.lit(1)
    )
    part_number = F.ceil(F.col("line_no") / part_lines).cast("int").alias("part")
    part_count = F.ceil(F.count("*") / part_lines).cast("int").alias("parts")
    headers_df = keyed_df.groupBy("statement").agg(*header_aggs, part_count)
    parts_df = numbered_df.groupBy("statement", part_number).agg(*line_aggs)
    joined_df = headers_df.join(parts_df.hint("merge"), "statement")
    return joined_df.select("statement.*", *joined_df.columns[1:])


def _label_recap_values() -> Column:
    """Build a recap row's ``values`` map, keyed by label or by column name for unknown codes."""
    entries = []
    for index, column in enumerate(("value_1", "value_2")):
        label_exprs = [
            F.when(
                F.col("incentive_code") == F.expr(incentive_code(code)), labels[index]
            )
            for code, labels in _RECAP_VALUE_NAMES.items()
        ]
        entries += [F.coalesce(*label_exprs, F.lit(column)), column]
    value_map = F.map_filter(
        F.create_map(*entries), lambda k, v: (k != "value_2") | v.isNotNull()
    )
    return value_map.alias("values")


def _sum_array(column: str) -> Column:
    zero = F.lit(0).cast(AMOUNT_TYPE)
    return F.aggregate(
        F.array_compact(column), zero, lambda acc, x: (acc + x).cast(AMOUNT_TYPE)
    )
