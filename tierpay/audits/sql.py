"""DuckDB SQL reference implementations of the audits, used in tests to verify the Spark queries."""

from tierpay.jobs.sql import ledger_slice_predicate
from tierpay.plans.sql import (
    ALL_ROLES,
    JUNE_PREDICATE,
    PRODUCT_DIM_CURRENT_SQL,
    VALID_MONTH_PREDICATE,
    calculation,
    decimal_sql,
    total,
)


def _rule_check_sql(table: str, rule: str, violation_predicate: str) -> str:
    return f"""SELECT '{table}' AS table_name, '{rule}' AS rule,
        count(*) FILTER ({violation_predicate}) AS bad_rows, count(*) AS total_rows FROM {table}"""


def _duplicate_check_sql(table: str, rule: str, columns: str) -> str:
    distinct_count = f"(SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table}))"
    return f"SELECT '{table}', '{rule}', count(*) - {distinct_count}, count(*) FROM {table}"


def _orphan_key_predicate(key: str, dimension_table: str) -> str:
    return f"({key} IN (SELECT {key} FROM {dimension_table})) IS NOT TRUE"


INPUT_QUALITY_REPORT_SQL = "\nUNION ALL ".join(
    [
        _rule_check_sql("monthly_sales", "bad_month", f"NOT {VALID_MONTH_PREDICATE}"),
        _rule_check_sql(
            "monthly_sales", "null_measure", "net_qty IS NULL OR net_amount IS NULL"
        ),
        _rule_check_sql(
            "monthly_sales",
            "unknown_product",
            _orphan_key_predicate("product_key", "products"),
        ),
        _rule_check_sql(
            "monthly_sales",
            "unknown_customer",
            _orphan_key_predicate("customer_key", "customers"),
        ),
        _rule_check_sql(
            "receivables",
            "unknown_customer",
            _orphan_key_predicate("customer_key", "customers"),
        ),
        _rule_check_sql("receivables", "null_cutoff_date", "cutoff_date IS NULL"),
        _rule_check_sql("assignments", "null_employee_id", "employee_id IS NULL"),
        _rule_check_sql("targets", "null_target", "target IS NULL"),
        _rule_check_sql("customers", "null_first_txn_date", "first_txn_date IS NULL"),
        _rule_check_sql(
            "products", "bad_pack_factor", "pack_factor IS NULL OR pack_factor = 0"
        ),
        _duplicate_check_sql("monthly_sales", "repeated_row", "*"),
        _duplicate_check_sql("receivables", "repeated_row", "*"),
        _duplicate_check_sql("assignments", "repeated_row", "*"),
        _duplicate_check_sql("targets", "repeated_row", "*"),
        _duplicate_check_sql("customers", "repeated_key", "entity, customer_key"),
        _duplicate_check_sql("products", "repeated_key", "product_key"),
        _duplicate_check_sql("item_groups", "repeated_key", "item_code"),
    ]
)

PACK_FACTOR_BLOCKERS_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE, roles=ALL_ROLES)}
SELECT year, month, role, region, product_key, count(*) AS sales_rows,
    count(DISTINCT customer_key) AS customers, {total("net_amount")} AS amount
FROM monthly_sales
JOIN (SELECT DISTINCT year, month, role, region, customer_key FROM portfolio)
    USING (year, month, customer_key)
WHERE product_key IN (SELECT product_key FROM products WHERE coalesce(pack_factor, 0) = 0)
GROUP BY ALL
"""

ASSIGNMENT_CONFLICTS_SQL = f"""
WITH posts AS (
    SELECT year, month, region, area, post AS role,
        count(employee_id) FILTER (a.role = post) AS entries,
        count(DISTINCT employee_id) FILTER (a.role = post) AS holders
    FROM assignments a, (SELECT unnest([{ALL_ROLES}]) AS post)
    WHERE division = 'B2B'
        AND year IS NOT NULL AND month IS NOT NULL AND region IS NOT NULL AND area IS NOT NULL
    GROUP BY year, month, region, area, post)
SELECT year, month, region, area, role,
    CASE holders WHEN 0 THEN 'unstaffed' WHEN 1 THEN 'repeated' ELSE 'shared' END AS problem,
    entries, holders,
    (SELECT count(DISTINCT customer_key) FROM customers c
     WHERE entity = 'main' AND c.region = p.region AND c.area = p.area
         AND first_txn_date IS NOT NULL) AS customers
FROM posts p WHERE entries <> 1
"""

TARGET_COVERAGE_AUDIT_SQL = f"""
WITH sold AS (
    SELECT year, month, product_group, {total("net_amount")} AS amount
    FROM monthly_sales LEFT JOIN ({PRODUCT_DIM_CURRENT_SQL}) USING (product_key) GROUP BY ALL),
asked AS (
    SELECT year, month, label AS product_group, {total("target")} AS target FROM targets
    WHERE role = 'AE' AND kind = 'KP' AND region IS NOT NULL GROUP BY ALL)
SELECT * FROM (
    SELECT year, month, product_group, 'no_target' AS problem, target, amount
    FROM sold LEFT JOIN asked USING (year, month, product_group) WHERE (target > 0) IS NOT TRUE
    UNION ALL
    SELECT year, month, product_group, 'no_sales', target, NULL
    FROM asked ANTI JOIN sold USING (year, month, product_group) WHERE target > 0)
SEMI JOIN assignments USING (year, month) WHERE {VALID_MONTH_PREDICATE}
"""

REGION_NAME_OVERPAY_SQL = f"""{calculation()}
SELECT region, employee_id, region_names, payout,
    {decimal_sql("(commissions + outlet_gross + new_outlet_gross) * multiplier::DECIMAL(3,2)")}
        AS single_payout,
    {decimal_sql("payout - single_payout")} AS overpaid
FROM payouts
JOIN (SELECT region, employee_id, count(*) AS region_names, max(commissions) AS commissions
      FROM (SELECT region, employee_id, region_name, {total("commission")} AS commissions
            FROM (FROM group_commission UNION ALL FROM total_commission) GROUP BY ALL)
      GROUP BY ALL) USING (region, employee_id)
WHERE region_names > 1
"""

MISSED_CUTOFF_AUDIT_SQL = f"""{calculation()}
SELECT region, employee_id, cutoff_date AS own_cutoff, c.collection_ratio, c.multiplier, gross,
    {decimal_sql("gross * c.multiplier::DECIMAL(3,2)")} AS lost_payout
FROM all_collections c JOIN payouts USING (region, employee_id)
QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY region, employee_id) AND NOT is_final
"""

SALES_CREDIT_RECONCILIATION_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE)},
main AS (SELECT * FROM customers WHERE entity = 'main'),
eligible AS (SELECT * FROM main WHERE region IS NOT NULL AND first_txn_date IS NOT NULL)
SELECT year, month, status, count(*) AS sales_rows, {total("net_amount")} AS amount,
    {total("net_amount * credits::INT")} AS credited_amount
FROM (
    SELECT *, CASE WHEN NOT {VALID_MONTH_PREDICATE} THEN 'bad_month'
        WHEN {_orphan_key_predicate("customer_key", "main")} THEN 'unknown_customer'
        WHEN {_orphan_key_predicate("customer_key", "eligible")} THEN 'ineligible'
        WHEN credits = 1 THEN 'once' WHEN credits > 1 THEN 'multiple'
        ELSE 'unassigned' END AS status
    FROM monthly_sales
    LEFT JOIN (SELECT year, month, customer_key, count(employee_id) AS credits
               FROM portfolio GROUP BY ALL) USING (year, month, customer_key))
GROUP BY ALL
"""

DOUBLE_CREDIT_AUDIT_SQL = f"""{calculation()}
SELECT *, {decimal_sql("amount * (credits - 1)::INT")} AS excess_amount,
    {decimal_sql("due * (credits - 1)::INT")} AS excess_due
FROM (
    SELECT *,
        (SELECT {total("net_amount")} FROM monthly_sales
         WHERE {JUNE_PREDICATE} AND customer_key = p.customer_key) AS amount,
        (SELECT {total("due")} FROM dated
         WHERE {JUNE_PREDICATE} AND is_final AND customer_key = p.customer_key) AS due
    FROM (SELECT customer_key, count(*) AS credits,
              count(DISTINCT (region, employee_id)) AS employees
          FROM portfolio WHERE customer_key IS NOT NULL AND employee_id IS NOT NULL
          GROUP BY ALL HAVING credits > 1) p)
"""

NEXT_MONTH_RETURNS_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE)},
pairs AS (
    SELECT year, month, customer_key, product_key,
        sum(net_amount) FILTER (net_qty > 0 AND net_amount > 0) AS sold,
        -sum(net_amount) FILTER (net_qty < 0 AND net_amount < 0) AS back
    FROM monthly_sales WHERE {VALID_MONTH_PREDICATE} AND product_key IS NOT NULL GROUP BY ALL),
matched AS (
    SELECT s.year, s.month, s.customer_key, s.sold, least(s.sold, coalesce(n.back, 0)) AS returned
    FROM pairs s LEFT JOIN pairs n
      ON n.customer_key = s.customer_key AND n.product_key = s.product_key
     AND n.year * 12 + n.month = s.year * 12 + s.month + 1
    WHERE s.sold > 0)
SELECT *, returned::DOUBLE / sold::DOUBLE AS return_share
FROM (SELECT year, month, region, employee_id, {total("sold")} AS sold,
          {total("returned")} AS returned
      FROM matched
      JOIN (SELECT DISTINCT year, month, region, employee_id, customer_key FROM portfolio)
          USING (year, month, customer_key)
      WHERE employee_id IS NOT NULL GROUP BY ALL)
"""

NEW_OUTLET_AUDIT_SQL = f"""
SELECT *,
    len(list_filter([first_sales_month, first_cutoff, history_date],
                    lambda seen: seen < DATE '2025-06-01'))::INT AS signs
FROM (
    SELECT *,
        (SELECT min(make_date(year, month, 1)) FROM monthly_sales
         WHERE customer_key = c.customer_key AND {VALID_MONTH_PREDICATE} AND net_amount > 0
        ) AS first_sales_month,
        (SELECT min(cutoff_date) FROM receivables WHERE customer_key = c.customer_key
        ) AS first_cutoff,
        (SELECT min(first_txn_date) FROM customer_history
         WHERE customer_key = c.customer_key AND entity = 'main') AS history_date
    FROM (SELECT customer_key, min(first_txn_date) AS claimed_date FROM customers
          WHERE entity = 'main' AND last_day(first_txn_date) = DATE '2025-06-30' GROUP BY ALL) c)
WHERE signs > 0
"""

_REACHABILITY_CTES = """
pairs AS (SELECT DISTINCT a.node, b.node AS other FROM links a JOIN links b USING (link)),
reach(node, other) AS (
    SELECT node, node FROM links
    UNION SELECT r.node, p.other FROM reach r JOIN pairs p ON p.node = r.other)"""

DUPLICATE_OUTLET_CLUSTERS_SQL = rf"""
WITH RECURSIVE main AS (
    SELECT *, trim(regexp_replace(
        translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[ \t\r\n]+', ' ', 'g'), ' ') AS name
    FROM customers WHERE entity = 'main' AND customer_key IS NOT NULL),
links AS (
    SELECT customer_key AS node, CASE WHEN customer_code <> '' THEN [customer_code] END AS link
    FROM main
    UNION SELECT customer_key, [region::TEXT, area, name] FROM main
    WHERE region IS NOT NULL AND area <> '' AND name <> ''),
{_REACHABILITY_CTES}
SELECT node AS customer_key, min(other) AS cluster_key, count(DISTINCT other) AS cluster_size,
    min(first_txn_date) AS cluster_first_date
FROM reach JOIN main ON main.customer_key = other GROUP BY node
"""

SHARED_TERRITORY_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT struct_pack(region, employee_id) AS node, struct_pack(region, area) AS link
    FROM assignments WHERE division = 'B2B' AND role = 'AE'
        AND region IS NOT NULL AND area IS NOT NULL AND employee_id IS NOT NULL),
{_REACHABILITY_CTES}
SELECT r.node.region AS region, r.node.employee_id AS employee_id,
    min(other.employee_id) AS group_id, count(DISTINCT other) AS group_employees,
    count(DISTINCT link) AS group_areas
FROM reach r JOIN links l ON l.node = r.other GROUP BY ALL
"""

LEDGER_RECONCILIATION_SQL = f"""
WITH d AS (
    SELECT struct_pack(year, month, role_code, letter_no, region, employee_id) AS who,
        true AS found,
        sum(value_3) FILTER (kind = 2) AS due, sum(value_4) FILTER (kind = 2) AS paid
    FROM stored_detail WHERE employee_id IS NOT NULL GROUP BY ALL),
r AS (
    SELECT struct_pack(year, month, role_code, letter_no, region, employee_id) AS who,
        true AS found,
        max(value_1) FILTER (incentive_code = 90999 + 1000::BIGINT * role_code) AS due,
        max(value_2) FILTER (incentive_code = 90999 + 1000::BIGINT * role_code) AS paid
    FROM stored_recap WHERE employee_id IS NOT NULL GROUP BY ALL)
SELECT unnest(coalesce(d.who, r.who)),
    {decimal_sql("coalesce(d.due, 0)")} AS detail_due, {decimal_sql("coalesce(d.paid, 0)")} AS detail_paid,
    {decimal_sql("coalesce(r.due, 0)")} AS recap_due, {decimal_sql("coalesce(r.paid, 0)")} AS recap_paid,
    CASE WHEN r.found IS NULL THEN 'no_recap' WHEN d.found IS NULL THEN 'no_detail'
         WHEN detail_due = recap_due AND detail_paid = recap_paid THEN 'agrees'
         ELSE 'differs' END AS status
FROM d FULL JOIN r ON d.who IS NOT DISTINCT FROM r.who
"""

RECAP_RESTATEMENT_SQL = f"""{calculation()}
SELECT region, employee_id, incentive_code,
    CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
         ELSE 'changed' END AS change,
    old_rows, new_rows, old_value_1, old_value_2, new_value_1, new_value_2
FROM (
    SELECT region, employee_id, incentive_code, count(was) AS old_rows, count(now) AS new_rows,
        {total("was[1]")} AS old_value_1, {total("was[2]")} AS old_value_2,
        {total("now[1]")} AS new_value_1, {total("now[2]")} AS new_value_2
    FROM (SELECT *, [value_1, value_2] AS was FROM stored_recap WHERE {ledger_slice_predicate()}
          UNION ALL BY NAME SELECT *, [value_1, value_2] AS now FROM recap)
    GROUP BY ALL)
WHERE (old_rows, old_value_1, old_value_2) <> (new_rows, new_value_1, new_value_2)
"""
