"""DuckDB SQL reference implementation, used by the tests to validate the Spark queries.

It favours simplicity: duplicates stay as separate rows, every commission line is itemised, and
division uses integer arithmetic. The scheme's terms are intentionally duplicated here.
"""

from collections.abc import Sequence
from typing import NamedTuple

VALID_MONTH_PREDICATE = (
    "coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, false)"
)
JUNE_PREDICATE = "year = 2025 AND month = 6"
ALL_ROLES = "'AE', 'AAM', 'RBM'"
EMPLOYEE_KEYS_SQL = "year, month, role, region, employee_id"


def decimal_sql(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(25,6))"


def total(expr: str) -> str:
    return decimal_sql(f"coalesce(sum({expr}), 0)")


def millionths_sql(expr: str) -> str:
    return f"CAST({decimal_sql(expr)} * 1000000 AS HUGEINT)"


def quotient_sql(numerator: str, denominator: str) -> str:
    """Return SQL dividing integer millionths by a positive integer; ties round away from zero."""
    rounded = f"sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator}))"
    return decimal_sql(f"CAST({rounded} AS DECIMAL(30,0)) * 0.000001")


def ratio_sql(actual: str, target: str) -> str:
    quotient = quotient_sql(
        f"{millionths_sql(actual)} * 1000000", millionths_sql(target)
    )
    return decimal_sql(
        f"CASE WHEN {actual} > 0 AND {target} > 0 THEN {quotient} ELSE 0 END"
    )


def _tier_rate_sql(
    rates: str, thresholds: Sequence[float] = (0.8, 0.9, 1), factor: float = 1
) -> str:
    tier_index = " + ".join(
        ["1", *(f"(attainment >= {threshold})::INT" for threshold in thresholds)]
    )
    return decimal_sql(f"(MAP {{{rates}}})[role][{tier_index}] * {factor}")


_GROUP_RATES = """'AE': [0, 0.0015, 0.0035, 0.0060],
    'AAM': [0, 0.0010, 0.0020, 0.0030],
    'RBM': [0, 0.0004, 0.0008, 0.0012]"""
_TOTAL_RATES = """'AE': [0, 0.0007, 0.0015, 0.0030],
    'AAM': [0, 0.0005, 0.0010, 0.0015],
    'RBM': [0, 0.0002, 0.0004, 0.0006]"""
GROUP_RATE = _tier_rate_sql(_GROUP_RATES)
TOTAL_RATE = _tier_rate_sql(_TOTAL_RATES)


class SchemeTerms(NamedTuple):
    letter: str = "001-DEMO"
    group_rate: str = GROUP_RATE
    total_rate: str = TOTAL_RATE
    active_edges: Sequence[int] = (500000, 10000000, 50000000)
    active_tariffs: Sequence[int] = (2500, 10000, 20000)
    gate: int = 96
    per_manager: int = 250000
    new_edges: Sequence[int] = (1000000, 6000000, 10000000)
    new_tariffs: Sequence[int] = (10000, 20000, 50000)
    new_gate: int = 10
    multipliers: Sequence[tuple[float, float]] = ((0.95, 1), (0.9, 0.9), (0.8, 0.8))


CURRENT_TERMS = SchemeTerms()
PROPOSED_TERMS = SchemeTerms(
    letter="002-PROPOSED",
    group_rate=_tier_rate_sql(_GROUP_RATES, (0.7, 0.85, 1.05), 1.2),
    total_rate=_tier_rate_sql(_TOTAL_RATES, (0.7, 0.85, 1.05), 0.8),
    active_edges=(400000, 6000000, 40000000),
    active_tariffs=(3000, 9000, 25000),
    gate=80,
    per_manager=300000,
    new_edges=(500000, 5000000, 12000000),
    new_tariffs=(12000, 25000, 40000),
    new_gate=6,
    multipliers=((0.97, 1.1), (0.88, 0.85), (0.7, 0.5)),
)

# Use the least common multiple of all pack factors as the denominator so the sum is exact.
TOTAL_PACKS_EXPR = quotient_sql("sum(pack_parts)", "any_value(parts_per_pack)")

_SNAPSHOTS_SQL = (
    "SELECT year, month FROM depots WHERE entity = 'main' AND NOT is_current"
)
_LATEST_SNAPSHOT_PREDICATE = f"""year * 1000000::BIGINT + month =
    (SELECT max(year * 1000000::BIGINT + month) FROM ({_SNAPSHOTS_SQL}))"""

PRODUCT_DIM_CURRENT_SQL = """
SELECT product_key, item_code, product_group, coalesce(pack_factor, 0) AS pack_factor
FROM products LEFT JOIN item_groups USING (item_code)
"""

PRODUCT_DIM_HISTORY_SQL = f"""
SELECT product_key, p.item_code, product_group, coalesce(pack_factor, 0) AS pack_factor, year, month
FROM (SELECT *, CASE WHEN {_LATEST_SNAPSHOT_PREDICATE} THEN item_code END AS newest_code FROM product_history) p
LEFT JOIN item_groups g ON g.item_code = p.newest_code
"""

_MASTER_CTES = {
    "current": f"""
        month_customers AS (SELECT * FROM run_months, customers),
        month_depots AS (
            SELECT m.*, d.* EXCLUDE (year, month) FROM run_months m, depots d WHERE is_current),
        month_products AS (SELECT * FROM run_months, ({PRODUCT_DIM_CURRENT_SQL}))""",
    "history": f"""
        month_customers AS (
            SELECT * FROM run_months,
                (SELECT * EXCLUDE (year, month) FROM customer_history WHERE {_LATEST_SNAPSHOT_PREDICATE})),
        month_depots AS (
            SELECT * FROM run_months,
                (SELECT * EXCLUDE (year, month) FROM depots WHERE NOT is_current AND {_LATEST_SNAPSHOT_PREDICATE})),
        month_products AS (
            SELECT * FROM run_months,
                (SELECT * EXCLUDE (year, month) FROM ({PRODUCT_DIM_HISTORY_SQL})))""",
    "as_of": f"""
        held AS (
            SELECT m.year, m.month, s.year AS snapshot_year, s.month AS snapshot_month
            FROM run_months m JOIN ({_SNAPSHOTS_SQL} AND {VALID_MONTH_PREDICATE}) s
              ON s.year * 100 + s.month <= m.year * 100 + m.month
            QUALIFY row_number() OVER (
                PARTITION BY m.year, m.month ORDER BY s.year DESC, s.month DESC) = 1),
        month_customers AS (
            SELECT h.year, h.month, t.* EXCLUDE (year, month) FROM held h
            JOIN customer_history t ON t.year = snapshot_year AND t.month = snapshot_month),
        month_depots AS (
            SELECT h.year, h.month, t.* EXCLUDE (year, month) FROM held h
            JOIN depots t ON t.year = snapshot_year AND t.month = snapshot_month
            WHERE NOT is_current),
        month_products AS (
            SELECT h.year, h.month, product_key, product_group, pack_factor FROM held h
            JOIN product_history t ON t.year = snapshot_year AND t.month = snapshot_month
            LEFT JOIN item_groups USING (item_code))""",
}


def _outlet_counts_sql(low: int, middle: int, high: int) -> str:
    count_expr = "count(DISTINCT customer_code) FILTER"
    return f"""
        {count_expr} (amount >= {low} AND amount < {middle}) AS low_outlets,
        {count_expr} (amount BETWEEN {middle} AND {high}) AS middle_outlets,
        {count_expr} (amount > {high}) AS high_outlets"""


def _outlet_pay_sql(is_eligible: str, low: int, middle: int, high: int) -> str:
    return f"""
        low_outlets + middle_outlets + high_outlets AS outlets,
        {decimal_sql(f"({is_eligible})::INT * low_outlets * {low}")} AS low_pay,
        {decimal_sql(f"({is_eligible})::INT * middle_outlets * {middle}")} AS middle_pay,
        {decimal_sql(f"({is_eligible})::INT * high_outlets * {high}")} AS high_pay,
        {decimal_sql("low_pay + middle_pay + high_pay")}"""


def calculation(
    months: str = JUNE_PREDICATE,
    roles: str = "'AE'",
    regions: str = "IS NOT NULL",
    masters: str = "current",
    entity: str = "main",
    sales: str = "true",
    pooled: bool = True,
    percents: str = "[100]",
    terms: SchemeTerms = CURRENT_TERMS,
) -> str:
    """Build a ``WITH`` clause with a CTE for each step of the specified runs."""
    multiplier_cases = " ".join(
        f"WHEN collection_ratio >= {threshold} THEN {multiplier}"
        for threshold, multiplier in terms.multipliers
    )
    outlet_bonus_expr = (
        f"if(role = 'RBM', {terms.per_manager} * qualifying_aams, bonus)"
    )
    new_outlet_eligibility = f"outlets >= {terms.new_gate} AND role <> 'RBM'"
    return f"""
WITH sheet AS (
    SELECT * FROM assignments WHERE {months} AND region {regions} AND division = 'B2B'),
run_months AS (SELECT DISTINCT year, month FROM sheet),
{_MASTER_CTES[masters]},
hierarchy AS (
    SELECT year, month, region, area,
        max(employee_id) FILTER (role = 'AE') AS ae_id,
        max(employee_name) FILTER (role = 'AE') AS ae_name,
        max(employee_id) FILTER (role = 'AAM') AS aam_id,
        max(employee_name) FILTER (role = 'AAM') AS aam_name,
        max(employee_id) FILTER (role = 'RBM') AS rbm_id,
        max(employee_name) FILTER (role = 'RBM') AS rbm_name
    FROM sheet GROUP BY ALL),
creditable AS (
    SELECT * FROM month_customers WHERE entity = '{entity}' AND first_txn_date IS NOT NULL),
depot_names AS (
    SELECT DISTINCT year, month, region, region_name FROM month_depots
    WHERE entity = '{entity}' AND depot_type = 'DPO' AND enabled = 1),
portfolio AS (
    SELECT {EMPLOYEE_KEYS_SQL}, area, coalesce(c.region_name, d.region_name) AS region_name,
        CASE WHEN employee_id IS NULL THEN coalesce(s.employee_name, 'N/A')
             ELSE min(coalesce(s.employee_name, 'N/A')) OVER (PARTITION BY {EMPLOYEE_KEYS_SQL})
        END AS employee_name,
        aam_id, coalesce(aam_name, 'N/A') AS aam_name, customer_key, customer_code,
        coalesce(customer_name, 'N/A') AS customer_name, branch, depot, first_txn_date
    FROM sheet s
    LEFT JOIN creditable c USING (year, month, region, area)
    LEFT JOIN depot_names d USING (year, month, region)
    LEFT JOIN hierarchy USING (year, month, region, area)
    WHERE role IN ({roles})),
spine AS (SELECT DISTINCT {EMPLOYEE_KEYS_SQL}, region_name, employee_name FROM portfolio),
scenarios AS (SELECT unnest({percents})::INT AS target_percent),
run_regions AS (SELECT DISTINCT year, month, role, region FROM spine),
region_targets AS (
    SELECT year, month, role, region, kind, label, {total("target")} AS target
    FROM (
        SELECT r.*, kind, label, target FROM run_regions r JOIN targets t USING (year, month, role)
        WHERE t.region {regions if pooled else "= r.region"}
        UNION ALL SELECT *, 'T', '0', 0 FROM run_regions)
    GROUP BY ALL),
goals AS (
    SELECT * REPLACE ({decimal_sql("target * target_percent::DECIMAL(5,0) * 0.01")} AS target)
    FROM region_targets, scenarios),
common AS (
    SELECT list_reduce(list(DISTINCT abs(pack_factor)::HUGEINT), lambda a, b: lcm(a, b))
        AS parts_per_pack
    FROM month_products WHERE pack_factor <> 0),
credited AS (
    SELECT p.*, product_key, product_group, net_amount, parts_per_pack,
        {millionths_sql("net_qty")} * (parts_per_pack // nullif(pack_factor, 0)) AS pack_parts
    FROM monthly_sales
    JOIN portfolio p USING (year, month, customer_key)
    LEFT JOIN month_products USING (year, month, product_key), common
    WHERE {sales}),
customer_sales AS (
    SELECT {EMPLOYEE_KEYS_SQL}, employee_name, branch, depot, aam_id, aam_name, customer_code, customer_name,
        year(first_txn_date)::INT AS first_year, month(first_txn_date)::INT AS first_month,
        product_group, year(first_txn_date) = year AND month(first_txn_date) = month AS is_new,
        {TOTAL_PACKS_EXPR} AS qty, {decimal_sql("sum(net_amount)")} AS amount
    FROM credited GROUP BY ALL),
group_lines AS (
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, region_name, employee_name, product_group,
        {decimal_sql("coalesce(g.target, 0)")} AS target,
        {decimal_sql("coalesce(s.qty, 0)")} AS qty, {decimal_sql("coalesce(s.amount, 0)")} AS amount,
        {ratio_sql("s.qty", "g.target")} AS attainment
    FROM (SELECT * FROM spine, scenarios)
    JOIN (SELECT DISTINCT year, month, product_group FROM month_products) USING (year, month)
    LEFT JOIN (
        SELECT {EMPLOYEE_KEYS_SQL}, product_group, sum(qty) AS qty, sum(amount) AS amount
        FROM customer_sales GROUP BY ALL) s USING ({EMPLOYEE_KEYS_SQL}, product_group)
    LEFT JOIN (SELECT *, label AS product_group FROM goals WHERE kind = 'KP') g
        USING (year, month, role, region, target_percent, product_group)
    WHERE product_group IS NOT NULL),
group_commission AS (
    SELECT *, {terms.group_rate} AS rate,
        {decimal_sql("greatest(amount, 0) * rate::DECIMAL(7,6)")} AS commission
    FROM group_lines),
total_lines AS (
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, region_name, employee_name, label, target,
        {decimal_sql("coalesce(s.qty, 0)")} AS qty, {decimal_sql("coalesce(s.amount, 0)")} AS amount,
        {ratio_sql("s.qty", "target")} AS attainment
    FROM spine JOIN goals USING (year, month, role, region)
    LEFT JOIN (
        SELECT {EMPLOYEE_KEYS_SQL}, sum(qty) AS qty, sum(amount) AS amount
        FROM customer_sales GROUP BY ALL) s USING ({EMPLOYEE_KEYS_SQL})
    WHERE kind = 'T'),
total_commission AS (
    SELECT *, {terms.total_rate} AS rate, {decimal_sql("amount * rate::DECIMAL(7,6)")} AS commission
    FROM total_lines),
outlet_tariffs AS (
    SELECT *, {_outlet_pay_sql(f"outlets >= {terms.gate}", *terms.active_tariffs)} AS tariff_total
    FROM (SELECT {EMPLOYEE_KEYS_SQL}, aam_id, {_outlet_counts_sql(*terms.active_edges)}
          FROM customer_sales GROUP BY ALL)),
outlet_bonus AS (
    SELECT * REPLACE ({decimal_sql(outlet_bonus_expr)} AS bonus)
    FROM (SELECT {EMPLOYEE_KEYS_SQL}, count(DISTINCT aam_id) FILTER (tariff_total > 0) AS qualifying_aams,
              {total("low_pay")} AS low_pay, {total("middle_pay")} AS middle_pay,
              {total("high_pay")} AS high_pay, {total("tariff_total")} AS bonus
          FROM outlet_tariffs GROUP BY ALL)),
new_outlet_bonus AS (
    SELECT *, {_outlet_pay_sql(new_outlet_eligibility, *terms.new_tariffs)} AS bonus
    FROM (SELECT {EMPLOYEE_KEYS_SQL}, {_outlet_counts_sql(*terms.new_edges)}
          FROM customer_sales WHERE is_new GROUP BY ALL)),
dated AS (
    SELECT *, year(cutoff_date)::INT AS year, month(cutoff_date)::INT AS month,
        cutoff_date = max(cutoff_date) OVER (PARTITION BY last_day(cutoff_date)) AS is_final
    FROM receivables),
all_invoices AS (
    SELECT {EMPLOYEE_KEYS_SQL}, cutoff_date, is_final, employee_name, customer_code, customer_name,
        left(invoice_no, 14) AS invoice_no, due_date, {total("invoice_value")} AS invoice_value,
        {total("due")} AS due, {total("paid")} AS paid
    FROM dated JOIN portfolio USING (year, month, customer_key) GROUP BY ALL),
all_collections AS (
    SELECT *, {ratio_sql("paid", "due")} AS collection_ratio,
        {decimal_sql(f"CASE {multiplier_cases} ELSE 0 END")} AS multiplier
    FROM (SELECT {EMPLOYEE_KEYS_SQL}, cutoff_date, is_final, {total("due")} AS due, {total("paid")} AS paid
          FROM all_invoices GROUP BY ALL)),
invoices AS (SELECT * EXCLUDE (is_final) FROM all_invoices WHERE is_final),
collections AS (SELECT * EXCLUDE (is_final) FROM all_collections WHERE is_final),
pay_parts AS (
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, commission AS group_gross FROM group_commission
    UNION ALL BY NAME
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, commission AS total_gross FROM total_commission
    UNION ALL BY NAME
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, bonus AS outlet_gross FROM outlet_bonus, scenarios
    UNION ALL BY NAME
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, bonus AS new_outlet_gross FROM new_outlet_bonus, scenarios
    UNION ALL BY NAME
    SELECT * EXCLUDE (cutoff_date) FROM collections, scenarios),
components AS (
    SELECT {EMPLOYEE_KEYS_SQL}, target_percent, {total("multiplier")} AS multiplier, {total("due")} AS due,
        {total("paid")} AS paid, {total("collection_ratio")} AS collection_ratio,
        {total("group_gross")} AS group_gross, {total("total_gross")} AS total_gross,
        {total("outlet_gross")} AS outlet_gross, {total("new_outlet_gross")} AS new_outlet_gross
    FROM (SELECT DISTINCT {EMPLOYEE_KEYS_SQL}, target_percent FROM spine, scenarios)
    LEFT JOIN pay_parts USING ({EMPLOYEE_KEYS_SQL}, target_percent) GROUP BY ALL),
payouts AS (
    SELECT *,
        {decimal_sql("group_gross * multiplier::DECIMAL(3,2)")} AS group_net,
        {decimal_sql("total_gross * multiplier::DECIMAL(3,2)")} AS total_net,
        {decimal_sql("outlet_gross * multiplier::DECIMAL(3,2)")} AS outlet_net,
        {decimal_sql("new_outlet_gross * multiplier::DECIMAL(3,2)")} AS new_outlet_net,
        {decimal_sql("group_gross + total_gross + outlet_gross + new_outlet_gross")} AS gross,
        {decimal_sql("gross * multiplier::DECIMAL(3,2)")} AS payout
    FROM components),
stamp AS (
    SELECT *, '{terms.letter}' AS letter_no, 3 AS period_type, 0 AS week,
        TIMESTAMP '2025-09-01 08:00:00' AS created_at
    FROM (VALUES ('AE', 2), ('AAM', 3), ('RBM', 4)) codes(role, role_code)),
detail_rows AS (
    SELECT {EMPLOYEE_KEYS_SQL}, employee_name, 0 AS kind, customer_code, customer_name, is_new,
        product_group, qty AS value_1, amount AS value_2
    FROM customer_sales
    UNION ALL BY NAME
    SELECT {EMPLOYEE_KEYS_SQL}, n.employee_name, 1 AS kind, product_group,
        target AS value_1, qty AS value_2, amount AS value_3, rate AS value_4
    FROM (FROM group_commission UNION ALL FROM total_commission)
    JOIN (SELECT DISTINCT year, month, role, employee_id, employee_name FROM spine) n
        USING (year, month, role, employee_id)
    UNION ALL BY NAME
    SELECT {EMPLOYEE_KEYS_SQL}, employee_name, 2 AS kind, customer_code, customer_name, invoice_no,
        due_date, due AS value_3, paid AS value_4
    FROM invoices),
detail AS (
    SELECT letter_no, kind, year, month, period_type, week, region, NULL::INT AS branch,
        NULL::INT AS depot, NULL::TEXT AS site, role_code, role, employee_id, employee_name,
        customer_code, is_new, product_group, invoice_no, due_date,
        value_1, value_2, value_3, value_4, created_at, customer_name
    FROM detail_rows JOIN stamp USING (role)),
recap_rows AS (
    SELECT s.*,
        unnest([90600, 90601, 90602, 90603, 600, 601, 602, 603, 90999, 999]) AS line,
        unnest([group_gross, total_gross, outlet_gross, new_outlet_gross,
                group_net, total_net, outlet_net, new_outlet_net,
                due, collection_ratio]) AS value_1,
        paid, multiplier
    FROM spine s JOIN payouts USING ({EMPLOYEE_KEYS_SQL})
    UNION ALL BY NAME
    SELECT s.* FROM spine s, range(4) WHERE employee_id IS NULL),
recap AS (
    SELECT NULL::TEXT AS site, region, region_name, NULL::INT AS branch, NULL::TEXT AS branch_name,
        NULL::INT AS depot, NULL::TEXT AS depot_name, year, period_type, week, 0 AS week_of_year,
        month, role_code, line + 1000 * role_code AS incentive_code, NULL::TEXT AS area,
        employee_id, employee_name AS area_name, employee_name, value_1, letter_no,
        {int(masters == "current")} AS position, 0 AS team, 'payroll' AS created_by, created_at,
        NULL::INT AS day, CASE line WHEN 90999 THEN paid WHEN 999 THEN multiplier END AS value_2
    FROM recap_rows JOIN stamp USING (role))
"""


def pay_slips_sql(**run_options: object) -> str:
    """Build the payout query, forwarding ``run_options`` to ``calculation``."""
    return f"""{calculation(**run_options)}
    SELECT * EXCLUDE (year, month, role, target_percent, gross) FROM payouts"""


CUSTOMER_MASTER_SQL = f"""
SELECT * FROM (
    SELECT 1 AS position, * FROM customers
    UNION ALL SELECT 0, * EXCLUDE (year, month) FROM customer_history WHERE {_LATEST_SNAPSHOT_PREDICATE})
WHERE region IS NOT NULL AND first_txn_date IS NOT NULL
"""

REGION_NAMES_SQL = f"""
SELECT DISTINCT is_current::INT AS position, entity, region, region_name FROM depots
WHERE depot_type = 'DPO' AND enabled = 1 AND region IS NOT NULL AND (is_current OR {_LATEST_SNAPSHOT_PREDICATE})
"""

AREA_HIERARCHY_SQL = f"{calculation()} SELECT * EXCLUDE (year, month) FROM hierarchy"

PORTFOLIO_SQL = f"""{calculation()}
SELECT region, region_name, area, employee_id, employee_name, aam_id, aam_name,
    customer_key, customer_code, customer_name, branch, depot, first_txn_date
FROM portfolio
"""

EMPLOYEE_SPINE_SQL = f"""{calculation()}
SELECT region, region_name, employee_id, employee_name,
    count(DISTINCT area) AS areas, count(DISTINCT customer_key) AS customers
FROM portfolio GROUP BY ALL
"""

RUN_TARGETS_SQL = f"""
SELECT kind, label, {total("target")} AS target
FROM (SELECT kind, label, target FROM targets
      WHERE {JUNE_PREDICATE} AND role = 'AE' AND region IS NOT NULL AND kind IN ('KP', 'T')
      UNION ALL SELECT 'T', '0', 0)
GROUP BY ALL
"""

CUSTOMER_SALES_SQL = (
    f"{calculation()} SELECT * EXCLUDE (year, month, role) FROM customer_sales"
)

GROUP_COMMISSION_SQL = f"""{calculation()}
SELECT region, region_name, employee_id, employee_name, product_group,
    target, qty, amount, attainment, rate, commission
FROM group_commission
"""

TOTAL_COMMISSION_SQL = f"""{calculation()}
SELECT region, region_name, employee_id, employee_name, label,
    target, qty, amount, attainment, rate, commission
FROM total_commission
"""

OUTLET_TARIFFS_SQL = (
    f"{calculation()} SELECT * EXCLUDE (year, month, role) FROM outlet_tariffs"
)

OUTLET_BONUS_SQL = f"""{calculation(roles=ALL_ROLES)}
SELECT * EXCLUDE (year, month) FROM outlet_bonus
"""

NEW_OUTLET_BONUS_SQL = (
    f"{calculation()} SELECT * EXCLUDE (year, month, role) FROM new_outlet_bonus"
)

INVOICE_RECEIVABLES_SQL = f"""{calculation()}
SELECT * EXCLUDE (year, month, role, cutoff_date) FROM invoices
"""

COLLECTION_MULTIPLIER_SQL = f"""{calculation()}
SELECT * EXCLUDE (year, month, role, cutoff_date) FROM collections
"""

DETAIL_LEDGER_SQL = f"{calculation()} SELECT * FROM detail"
RECAP_LEDGER_SQL = f"{calculation()} SELECT * FROM recap"

FINAL_PAYOUT_SQL = pay_slips_sql()
PAYOUT_AREA_MANAGERS_SQL = pay_slips_sql(roles="'AAM'")
PAYOUT_REGIONAL_MANAGERS_SQL = pay_slips_sql(roles="'RBM'")
PAYOUT_HISTORY_MASTERS_SQL = pay_slips_sql(masters="history")

PAYOUT_ALTERNATE_ENTITY_SQL = f"""
SELECT 1 AS position, * FROM ({pay_slips_sql(entity="alternate")})
UNION ALL SELECT 0, * FROM ({pay_slips_sql(entity="alternate", masters="history")})
"""

PAYOUT_PER_REGION_RUNS_SQL = f"""
SELECT alone.*, {decimal_sql("coalesce(pooled.payout, 0)")} AS pooled_payout
FROM ({pay_slips_sql(pooled=False)}) alone LEFT JOIN ({pay_slips_sql()}) pooled USING (region, employee_id)
"""

PAYOUT_AS_OF_MASTERS_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE, masters="as_of")}
SELECT year, month, region, employee_id, snapshot_year, snapshot_month, gross, multiplier, payout
FROM payouts JOIN held USING (year, month)
"""
