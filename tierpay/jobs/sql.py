"""DuckDB reference queries that define each job's expected output for the tests."""

from tierpay.plans.sql import (
    ALL_ROLES,
    JUNE_PREDICATE,
    PROPOSED_TERMS,
    calculation,
    decimal_sql,
    total,
)

RECAP_SUMMARY_COLUMNS = """year, month, role_code, letter_no, region, region_name, employee_id, employee_name,
    incentive_code, value_1, value_2, created_at"""
CONTROL_TOTALS = (
    f"count(*) AS row_count, {total('value_1')} AS sum_1, {total('value_2')} AS sum_2"
)

BLOCKED_RUNS = """
    SELECT DISTINCT year, month, role FROM credited
    WHERE product_key IN (SELECT product_key FROM products WHERE coalesce(pack_factor, 0) = 0)"""


def ledger_slice_predicate(
    month_predicate: str = JUNE_PREDICATE,
    role_codes: str = "2",
    regions: str = "IS NOT NULL",
) -> str:
    return f"""{month_predicate} AND role_code IN ({role_codes})
        AND region {regions} AND letter_no LIKE '001%'"""


def republished_ledger_sql(ledger: str, predicate: str) -> str:
    """Build SQL for the stored ledger with rows matching ``predicate`` replaced by recalculated rows."""
    return f"""(SELECT * FROM stored_{ledger} WHERE ({predicate}) IS NOT TRUE
        UNION ALL SELECT * FROM {ledger} WHERE {predicate})"""


def union_ledgers_sql(predicate: str) -> str:
    return f"""(SELECT 'detail' AS ledger, kind AS line, * FROM {republished_ledger_sql("detail", predicate)}
        UNION ALL BY NAME
        SELECT 'recap' AS ledger, incentive_code AS line, * FROM {republished_ledger_sql("recap", predicate)})"""


INCENTIVE_RUN_SQL = f"""{calculation()},
outcome AS (SELECT if(count(*) > 0, 'refused', 'published') AS status FROM ({BLOCKED_RUNS}))
SELECT ledger, year, month, role_code, letter_no, region, line, status, {CONTROL_TOTALS},
    {total("value_3")} AS sum_3, {total("value_4")} AS sum_4
FROM {union_ledgers_sql(f"{ledger_slice_predicate()} AND (SELECT status FROM outcome) = 'published'")}, outcome
GROUP BY ALL
"""

PUBLISH_DETAIL_SQL = f"{calculation()} SELECT * FROM {republished_ledger_sql('detail', ledger_slice_predicate())}"
PUBLISH_RECAP_SQL = f"{calculation()} SELECT * FROM {republished_ledger_sql('recap', ledger_slice_predicate())}"

RERUN_REGIONS_SQL = f"""{calculation(regions="IN (1, 3, 9)")}
SELECT {RECAP_SUMMARY_COLUMNS} FROM {republished_ledger_sql("recap", ledger_slice_predicate(regions="IN (1, 3, 9)"))}
"""

MONTH_CLOSE_ALL_ROLES_SQL = f"""{calculation(roles=ALL_ROLES)}
SELECT role_code, region, employee_id, incentive_code, {CONTROL_TOTALS},
    role_code IN (SELECT role_code FROM ({BLOCKED_RUNS}) JOIN stamp USING (role)) AS blocked
FROM recap GROUP BY role_code, region, employee_id, incentive_code
"""

SNAPSHOT_MASTERS_SQL = """
SELECT * FROM customer_history WHERE (year = 2025 AND month = 7) IS NOT TRUE
UNION ALL SELECT *, 2025, 7 FROM customers
"""


def pay_lines_sql(recap_relation: str) -> str:
    return f"""
WITH found AS (
    SELECT year, month, role_code, letter_no, region, employee_id,
        min(employee_name) AS employee_name,
        [max(value_1) FILTER (line = 600), max(value_1) FILTER (line = 601),
         max(value_1) FILTER (line = 602), max(value_1) FILTER (line = 603),
         max(value_2) FILTER (line = 999)] AS figures
    FROM (SELECT *, incentive_code - 1000::BIGINT * role_code AS line FROM {recap_relation})
    WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (figures),
    coalesce(figures[1], 0) AS group_net, coalesce(figures[2], 0) AS total_net,
    coalesce(figures[3], 0) AS outlet_net, coalesce(figures[4], 0) AS new_outlet_net,
    coalesce(figures[5], 0) AS multiplier,
    {decimal_sql("group_net + total_net + outlet_net + new_outlet_net")} AS payout,
    list_count(figures) = 5 AS complete
FROM found
"""


PAYROLL_EXPORT_SQL = pay_lines_sql("stored_recap")

NEW_SCHEME_RUN_SQL = f"""
SELECT role_code, region, employee_id, group_net, total_net, outlet_net, new_outlet_net, multiplier,
    payout, current_payout, {decimal_sql("payout - current_payout")} AS change
FROM ({pay_lines_sql(f"({calculation(roles=ALL_ROLES, terms=PROPOSED_TERMS)} FROM recap)")})
JOIN (SELECT role_code, region, employee_id, payout AS current_payout
      FROM ({pay_lines_sql(f"({calculation(roles=ALL_ROLES)} FROM recap)")}))
    USING (role_code, region, employee_id)
"""

PAY_STATEMENTS_SQL = f"""
SELECT year, month, role_code, letter_no, region, employee_id,
    count(*) FILTER (kind = 0) AS sales_lines, count(*) FILTER (kind = 1) AS commission_lines,
    count(*) FILTER (kind = 2) AS invoice_lines, count(in_recap) AS recap_lines,
    count(DISTINCT customer_name) FILTER (kind IN (0, 2)) AS customers,
    {total("if(kind = 0, value_2, 0)")} AS sales_amount,
    {total("if(kind = 1, value_3, 0)")} AS commission_base,
    {total("if(kind = 2, value_3, 0)")} AS due, {total("if(kind = 2, value_4, 0)")} AS paid,
    {total("payout")} AS payout
FROM (FROM stored_detail
      UNION ALL BY NAME SELECT *, true AS in_recap FROM stored_recap
      UNION ALL BY NAME FROM ({PAYROLL_EXPORT_SQL}))
WHERE employee_id IS NOT NULL GROUP BY ALL
"""
