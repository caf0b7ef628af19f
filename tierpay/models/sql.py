"""DuckDB reference queries for testing the exactly reproducible parts of the model outputs."""

from tierpay.plans.sql import (
    VALID_MONTH_PREDICATE,
    calculation,
    millionths_sql,
    pay_slips_sql,
    quotient_sql,
    total,
)

OPEN_INVOICES_SQL = f"""
WITH july AS (
    SELECT customer_key, left(invoice_no, 14) AS invoice, cutoff_date,
        {total("coalesce(due, 0) - coalesce(paid, 0)")} AS balance
    FROM receivables
    WHERE last_day(cutoff_date) = DATE '2025-07-31'
        AND customer_key IS NOT NULL AND invoice_no IS NOT NULL
    GROUP BY ALL)
SELECT customer_key, invoice AS invoice_no,
    max(balance) FILTER (cutoff_date = (SELECT min(cutoff_date) FROM july)) AS open_amount,
    arg_max(balance, cutoff_date) > 0 AS unpaid
FROM july GROUP BY customer_key, invoice HAVING open_amount > 0
"""

JUNE_BUYERS_SQL = f"""
SELECT customer_key, {total("if(month = 6, net_amount, 0)")} AS june_amount,
    {total("if(month = 7, net_amount, 0)")} <= 0 AS lapsed
FROM monthly_sales WHERE year = 2025 AND customer_key IS NOT NULL
GROUP BY ALL HAVING june_amount > 0
"""

OUTLET_MEASURES_SQL = f"""
SELECT customer_key, count(DISTINCT (year, month)) AS months,
    count(DISTINCT product_key) AS products, {total("net_amount")} AS amount
FROM monthly_sales WHERE {VALID_MONTH_PREDICATE} AND customer_key IS NOT NULL AND net_amount > 0 GROUP BY ALL
"""

PURCHASES_SQL = f"""
SELECT DISTINCT customer_key, product_key, (year, month) < (2025, 7) AS is_past FROM monthly_sales
WHERE {VALID_MONTH_PREDICATE} AND (year, month) <= (2025, 7) AND customer_key IS NOT NULL AND net_qty > 0
    AND product_key IN (SELECT product_key FROM products)
"""


def _monthly_packs_sql(year_month: int) -> str:
    total_parts_sql = f"coalesce(sum(pack_parts) FILTER (sold_in = {year_month}), 0)"
    return quotient_sql(total_parts_sql, "any_value(parts_per_pack)")


FORECAST_SERIES_SQL = f"""{calculation(months="year = 2025 AND month = 7")}
SELECT region, employee_id, product_group,
    {_monthly_packs_sql(202506)} AS june_qty, {_monthly_packs_sql(202507)} AS actual_qty
FROM (SELECT *, {millionths_sql("net_qty")} * (parts_per_pack // nullif(pack_factor, 0)) AS pack_parts
      FROM (SELECT year * 100 + month AS sold_in, customer_key, product_key, net_qty
            FROM monthly_sales WHERE {VALID_MONTH_PREDICATE})
      JOIN portfolio USING (customer_key)
      JOIN month_products USING (year, month, product_key), common)
WHERE employee_id IS NOT NULL AND product_group IS NOT NULL
GROUP BY ALL HAVING min(sold_in) < 202507
"""

REP_LOADS_SQL = f"""{calculation()}
SELECT region, employee_id, max(qty) AS qty, coalesce(max(outlets), 0) AS outlets
FROM total_commission LEFT JOIN outlet_tariffs USING (region, employee_id)
WHERE employee_id IS NOT NULL GROUP BY ALL ORDER BY ALL
"""

_KNOWN_MAY_PAYOUTS_SQL = pay_slips_sql(
    months="year = 2025 AND month = 5", sales="loaded_at < DATE '2025-06-16'"
)

ACCRUAL_BASELINES_SQL = f"""
SELECT region, employee_id, coalesce(may.payout, 0) AS previous_payout, june.payout AS actual_payout
FROM ({pay_slips_sql()}) june LEFT JOIN ({_KNOWN_MAY_PAYOUTS_SQL}) may USING (region, employee_id)
WHERE employee_id IS NOT NULL
"""
