"""DuckDB SQL reference implementations of the reports, used in tests to validate the Spark queries."""

from tierpay.plans.sql import (
    ALL_ROLES,
    PRODUCT_DIM_CURRENT_SQL,
    VALID_MONTH_PREDICATE,
    SchemeTerms,
    calculation,
    decimal_sql,
    pay_slips_sql,
    total,
)

LATE_SALES_TRUE_UP_SQL = f"""
SELECT region, employee_id, c.payout AS payout_at_close, n.payout AS payout_now,
    {decimal_sql("n.payout - c.payout")} AS adjustment
FROM ({pay_slips_sql()}) n
JOIN ({pay_slips_sql(sales="loaded_at < TIMESTAMP '2025-07-03'")}) c USING (region, employee_id)
"""

PAYOUT_YEAR_TO_DATE_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE)}
SELECT p.year, p.month, region, employee_id, p.payout,
    {decimal_sql("sum(o.payout) FILTER (o.year = p.year AND o.month <= p.month)")} AS year_to_date,
    {decimal_sql("max(p.payout - o.payout) FILTER (o.year * 12 + o.month + 1 = p.year * 12 + p.month)")}
        AS change
FROM payouts p JOIN payouts o USING (region, employee_id) GROUP BY ALL
"""

_EFFECT_COLUMNS_SQL = ", ".join(
    decimal_sql(
        f"(n.{component}_gross - b.{component}_gross) * b.multiplier::DECIMAL(3,2)"
    )
    + f" AS {component}_effect"
    for component in ("group", "total", "outlet", "new_outlet")
)

PAYOUT_CHANGE_CAUSES_SQL = f"""{calculation(months="year = 2025 AND month IN (5, 6)")}
SELECT region, employee_id, b.payout AS payout_before, {decimal_sql("n.payout - b.payout")} AS change,
    {_EFFECT_COLUMNS_SQL},
    {decimal_sql("change - group_effect - total_effect - outlet_effect - new_outlet_effect")}
        AS collection_effect
FROM payouts n JOIN payouts b USING (region, employee_id) WHERE n.month = 6 AND b.month = 5
"""

SCHEME_COMPARISON_SQL = f"""
SELECT region, employee_id, n.payout, p.payout AS proposed_payout,
    {decimal_sql("p.payout - n.payout")} AS change
FROM ({pay_slips_sql()}) n JOIN ({pay_slips_sql(terms=SchemeTerms(gate=0))}) p USING (region, employee_id)
"""

INCENTIVE_COST_ROLLUP_SQL = f"""{calculation(roles=ALL_ROLES)}
SELECT CASE grouping(role, region) WHEN 0 THEN 'role_region' WHEN 1 THEN 'role'
        WHEN 2 THEN 'region' ELSE 'all' END AS level,
    role, region, count(*) AS employees, count(*) FILTER (payout > 0) AS earners,
    {total("gross")} AS gross, {total("payout")} AS payout, {total("gross - payout")} AS forfeited
FROM payouts WHERE employee_id IS NOT NULL GROUP BY CUBE (role, region) HAVING count(*) > 0
"""

PAYOUT_LEADERBOARD_SQL = f"""{calculation()}
SELECT region, employee_id, employee_name, payout,
    rank() OVER (PARTITION BY region ORDER BY payout DESC) AS region_rank,
    rank() OVER (ORDER BY payout DESC) AS overall_rank,
    payout::DOUBLE / (sum(payout) OVER (PARTITION BY region))::DOUBLE AS region_share
FROM payouts
JOIN (SELECT DISTINCT region, employee_id, employee_name FROM spine) USING (region, employee_id)
WHERE payout > 0 QUALIFY region_rank <= 10
"""

COMMISSION_BY_CUSTOMER_SQL = f"""{calculation()}
SELECT region, customer_code, {total("amount")} AS credited_amount,
    {total("amount * multiplier::DECIMAL(3,2) * (total_rate + group_rate)::DECIMAL(7,4)")}
        AS commission
FROM (
    SELECT *,
        (SELECT {total("rate")} FROM total_commission t
         WHERE t.region = s.region AND t.employee_id = s.employee_id) AS total_rate,
        (SELECT {total("rate")} FROM group_commission g
         WHERE g.region = s.region AND g.employee_id = s.employee_id
             AND g.product_group = s.product_group AND g.amount > 0) AS group_rate
    FROM customer_sales s)
JOIN payouts USING (region, employee_id) GROUP BY ALL
"""

TARGET_SENSITIVITY_SQL = f"""{calculation(percents="[80, 90, 100, 110, 120]")}
SELECT p.target_percent, region, {total("p.payout")} AS payout,
    {total("p.payout - b.payout")} AS change, count(*) FILTER (p.payout > b.payout) AS gainers,
    count(*) FILTER (p.payout < b.payout) AS losers
FROM payouts p JOIN payouts b USING (region, employee_id)
WHERE b.target_percent = 100 GROUP BY ALL
"""

BUDGET_TARGET_UPLIFT_SQL = f"""{calculation(percents="range(100, 301)")},
costs AS (SELECT target_percent, {total("payout")} AS cost FROM payouts GROUP BY ALL),
chosen AS (
    SELECT coalesce(min(target_percent), 300) - 100 AS uplift_percent, count(*) > 0 AS budget_met
    FROM costs WHERE cost * 100 <= 85 * (SELECT cost FROM costs WHERE target_percent = 100))
SELECT region, employee_id, uplift_percent, budget_met,
    b.payout AS payout_before, a.payout AS payout_after
FROM (FROM payouts WHERE target_percent = 100) b JOIN payouts a USING (region, employee_id)
JOIN chosen ON a.target_percent = 100 + uplift_percent
"""

NEXT_TIER_GAP_SQL = f"""{calculation()}
SELECT region, employee_id, product_group, attainment, {decimal_sql("tier")} AS next_tier,
    {decimal_sql("tier * target - qty")} AS missing_qty,
    {decimal_sql("(tier_rate - rate)::DECIMAL(5,4) * greatest(amount, 0)")} AS extra_commission
FROM group_commission
JOIN (VALUES (0.8, 0.0015), (0.9, 0.0035), (1.0, 0.0060)) tiers(tier, tier_rate)
    ON tier > attainment
WHERE employee_id IS NOT NULL AND target > 0
QUALIFY row_number() OVER (PARTITION BY region, employee_id, product_group ORDER BY tier) = 1
"""

OUTLET_GATE_PROSPECTS_SQL = f"""{calculation()},
uncounted AS (
    SELECT DISTINCT region, employee_id, p.aam_id, customer_code, customer_key,
        (96 - outlets)::INT AS shortfall
    FROM portfolio p JOIN outlet_tariffs t USING (region, employee_id)
    WHERE p.aam_id IS NOT DISTINCT FROM t.aam_id AND customer_code IS NOT NULL AND NOT EXISTS (
        FROM customer_sales s
        WHERE s.region = p.region AND s.employee_id = p.employee_id AND s.amount >= 500000
            AND s.aam_id IS NOT DISTINCT FROM p.aam_id AND s.customer_code = p.customer_code))
SELECT *, (row_number() OVER (
    PARTITION BY region, employee_id, aam_id
    ORDER BY past_amount DESC, customer_code))::INT AS priority
FROM (SELECT region, employee_id, aam_id, customer_code,
          {total("net_amount")} AS past_amount, shortfall
      FROM uncounted JOIN monthly_sales USING (customer_key)
      WHERE {VALID_MONTH_PREDICATE} AND (year, month) < (2025, 6) GROUP BY ALL)
WHERE past_amount > 0 QUALIFY priority <= shortfall
"""

COLLECTION_WORKLIST_SQL = f"""{calculation()},
behind AS (
    SELECT region, employee_id,
        CASE WHEN collection_ratio < 0.8 THEN 0.80 WHEN collection_ratio < 0.9 THEN 0.90
             ELSE 0.95 END AS tier,
        {decimal_sql("tier * due - paid")} AS needed
    FROM collections WHERE due > 0 AND collection_ratio < 0.95),
queue AS (
    SELECT region, employee_id, row_number() OVER largest AS priority, customer_code, invoice_no,
        open_amount, {decimal_sql("sum(open_amount) OVER largest")} AS running_amount,
        {decimal_sql("tier")} AS next_tier, needed
    FROM (SELECT region, employee_id, customer_code, invoice_no,
              {total("due - paid")} AS open_amount
          FROM invoices GROUP BY ALL)
    JOIN behind USING (region, employee_id) WHERE open_amount > 0
    WINDOW largest AS (
        PARTITION BY region, employee_id
        ORDER BY open_amount DESC, customer_code NULLS LAST, invoice_no NULLS LAST))
SELECT * FROM queue
QUALIFY (priority > min(priority) FILTER (running_amount >= needed)
         OVER (PARTITION BY region, employee_id)) IS NOT TRUE
"""

RECEIVABLES_AGING_SQL = f"""{calculation()}
SELECT region, employee_id,
    CASE WHEN due_date IS NULL THEN 'undated' WHEN cutoff_date - due_date > 90 THEN 'over_90'
         WHEN cutoff_date - due_date > 60 THEN 'days_61_90'
         WHEN cutoff_date - due_date > 30 THEN 'days_31_60'
         WHEN cutoff_date > due_date THEN 'days_1_30' ELSE 'current' END AS bucket,
    count(*) AS invoices, count(DISTINCT customer_code) AS customers,
    {total("due - paid")} AS open_amount
FROM invoices WHERE due > paid GROUP BY ALL
"""

COLLECTION_TREND_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE)}
SELECT cutoff_date, region, employee_id, due, paid, collection_ratio, multiplier,
    {decimal_sql("collection_ratio - lag(collection_ratio) OVER in_month")} AS ratio_change, is_final
FROM all_collections WHERE employee_id IS NOT NULL
WINDOW in_month AS (PARTITION BY year, month, region, employee_id ORDER BY cutoff_date)
"""

INVOICE_SETTLEMENT_SQL = f"""
WITH states AS (
    SELECT customer_key, left(invoice_no, 14) AS invoice, cutoff_date,
        {total("due")} AS due, {total("paid")} AS paid, max(due_date) AS due_date
    FROM receivables
    WHERE cutoff_date IS NOT NULL AND customer_key IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY ALL),
traced AS (
    SELECT *,
        cutoff_date = max(cutoff_date) OVER (
            PARTITION BY customer_key, invoice, last_day(cutoff_date)) AS ends_month,
        bool_and(paid >= due) OVER (
            PARTITION BY customer_key, invoice ORDER BY cutoff_date DESC) AS stays_paid
    FROM states)
SELECT *, CASE WHEN settled_on < due_date THEN 0 ELSE settled_on - due_date END::INT AS days_late
FROM (SELECT customer_key, invoice AS invoice_no, min(cutoff_date) AS first_cutoff,
          max(cutoff_date) AS last_cutoff, max(due_date) AS due_date,
          {total("if(ends_month, paid, 0)")} AS collected,
          {decimal_sql("arg_max(due - paid, cutoff_date)")} AS open_amount,
          min(cutoff_date) FILTER (paid > 0 AND stays_paid) AS settled_on
      FROM traced GROUP BY ALL)
"""

CUSTOMER_HISTORY_INTERVALS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT struct_pack(entity, customer_key, region, area, branch, depot) AS state,
        100 * year + month AS snapshot
    FROM customer_history WHERE {VALID_MONTH_PREDICATE} AND customer_key IS NOT NULL),
grid AS (
    SELECT state, snapshot, list_contains(present, snapshot) AS held,
        min(snapshot) FILTER (NOT held) OVER (PARTITION BY state ORDER BY snapshot DESC) AS valid_to
    FROM (SELECT state, list(snapshot) AS present FROM seen GROUP BY ALL),
        (SELECT DISTINCT snapshot FROM seen))
SELECT unnest(state), valid_from, valid_to, snapshots
FROM (SELECT state, valid_to, min(snapshot) AS valid_from, count(*)::INT AS snapshots
      FROM grid WHERE held GROUP BY ALL)
"""

TERRITORY_HANDOVERS_SQL = f"""{calculation(months=VALID_MONTH_PREDICATE)},
handed AS (
    SELECT n.year, n.month, region, b.ae_id AS from_id, n.ae_id AS to_id, area
    FROM hierarchy n JOIN hierarchy b USING (region, area)
    WHERE n.year * 12 + n.month = b.year * 12 + b.month + 1 AND n.ae_id <> b.ae_id)
SELECT year, month, region, from_id, to_id, areas, count(DISTINCT customer_key) AS customers,
    {total("net_amount")} AS amount
FROM (SELECT DISTINCT year, month, region, from_id, to_id, areas, customer_key
      FROM (SELECT *, count(*) OVER (PARTITION BY year, month, region, from_id, to_id) AS areas
            FROM handed)
      LEFT JOIN creditable USING (year, month, region, area))
LEFT JOIN monthly_sales USING (year, month, customer_key) GROUP BY ALL
"""

NEW_OUTLET_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_key, region, date_trunc('month', first_txn_date)::DATE AS cohort FROM customers
    WHERE entity = 'main'
        AND customer_key IS NOT NULL AND region IS NOT NULL AND first_txn_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY first_txn_date, region) = 1),
ages AS (
    SELECT *, cohort + to_months(age) AS seen, year(seen) AS year, month(seen) AS month
    FROM members, (SELECT unnest(range(8))::INT AS age)
    WHERE cohort >= DATE '2024-12-01' AND seen <= DATE '2025-07-01')
SELECT *, buyers / cohort_size AS retention
FROM (SELECT region, year(cohort)::INT AS cohort_year, month(cohort)::INT AS cohort_month, age,
          count(*) AS cohort_size, count(bought) AS buyers, {total("bought")} AS amount
      FROM ages
      LEFT JOIN (SELECT year, month, customer_key, sum(net_amount) AS bought FROM monthly_sales
                 GROUP BY ALL HAVING bought > 0) USING (year, month, customer_key)
      GROUP BY ALL)
"""

OUTLET_AMOUNTS_SQL = f"""
    SELECT year, month, customer_key, product_group, {total("net_amount")} AS amount
    FROM monthly_sales LEFT JOIN ({PRODUCT_DIM_CURRENT_SQL}) USING (product_key)
    WHERE {VALID_MONTH_PREDICATE} AND customer_key IS NOT NULL GROUP BY ALL"""

OUTLET_BAND_MIGRATION_SQL = f"""
WITH banded AS (
    SELECT year, month, year * 12 + month AS number, customer_key,
        CASE WHEN max(amount) > 50000000 THEN 'high' WHEN max(amount) >= 10000000 THEN 'middle'
             WHEN max(amount) >= 500000 THEN 'low' ELSE 'below' END AS band
    FROM ({OUTLET_AMOUNTS_SQL}) GROUP BY ALL)
SELECT year, month, coalesce(was, 'absent') AS from_band, coalesce(band, 'absent') AS to_band,
    count(*) AS customers
FROM (SELECT number, customer_key, band FROM banded)
FULL JOIN (SELECT number + 1 AS number, customer_key, band AS was FROM banded)
    USING (number, customer_key)
JOIN (SELECT DISTINCT year, month, number FROM banded) USING (number)
GROUP BY ALL
"""

BUYING_OUTLETS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT year, month, unnest([product_group, NULL]) AS product_group, customer_key
    FROM monthly_sales LEFT JOIN ({PRODUCT_DIM_CURRENT_SQL}) USING (product_key)
    WHERE {VALID_MONTH_PREDICATE} AND customer_key IS NOT NULL AND net_amount > 0)
SELECT m.*, count(DISTINCT customer_key) AS outlets_3m
FROM (SELECT year, month, product_group, count(*) AS outlets FROM bought GROUP BY ALL) m
JOIN bought b ON b.product_group IS NOT DISTINCT FROM m.product_group
    AND (m.year - b.year) * 12 + m.month - b.month BETWEEN 0 AND 2
GROUP BY ALL
"""

KEY_SHARES_SQL = f"""
SELECT year, month, dimension, key_value, count(*) AS key_rows,
    sum(count(*)) OVER (PARTITION BY year, month, dimension) AS month_rows
FROM (SELECT year, month, unnest(['customer', 'product']) AS dimension,
          unnest([customer_key, product_key]) AS key_value
      FROM monthly_sales WHERE {VALID_MONTH_PREDICATE})
GROUP BY year, month, dimension, key_value QUALIFY key_value IS NOT NULL
"""
