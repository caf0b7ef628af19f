"""Key columns for joins and aggregations.

Every intermediate result includes the month and role of its run, so a single plan can compute
multiple runs.
"""

from pyspark.sql import DataFrame

MONTH_KEYS = ["year", "month"]
RUN_KEYS = [*MONTH_KEYS, "role"]

# Put the highest-cardinality column first, because Spark sorts on a prefix of the first key before
# comparing full rows.
AREA_KEYS = ["area", "region", *MONTH_KEYS]
CUSTOMER_KEYS = ["customer_key", *MONTH_KEYS]
EMPLOYEE_KEYS = ["employee_id", "region", *RUN_KEYS]

# Identifies a shard of an employee's customer codes that is small enough for one task.
SHARE_COLUMN = "portfolio_share"

# The month numbers for which a row in a master data snapshot is valid.
MONTHS_SERVED_COLUMN = "months_served"

# The ledgers store the role as a code and contain rows for multiple policy letters.
STORED_REGION_KEYS = [*MONTH_KEYS, "role_code", "letter_no", "region"]
STORED_EMPLOYEE_KEYS = [*STORED_REGION_KEYS, "employee_id"]


def get_master_join_keys(master: DataFrame, *keys: str) -> list[str]:
    """Return the join keys for a master table, including its month columns if present."""
    return [*keys, *(name for name in MONTH_KEYS if name in master.columns)]
