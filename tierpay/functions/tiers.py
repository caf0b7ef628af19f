"""Column expressions for the scheme's tier schedules and amount bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierpay.functions.decimals import AMOUNT_TYPE
from tierpay.scheme import TierSchedule, OutletBonus

BANDS = ("low", "middle", "high")


def tier_value(schedule: TierSchedule, metric: Column) -> Column:
    """Return the value of the highest tier that ``metric`` reaches, or 0 if it reaches none."""
    tier_cases = [
        F.when(metric >= tier.start, tier.value) for tier in reversed(schedule)
    ]
    return F.coalesce(*tier_cases, F.lit(0)).cast(AMOUNT_TYPE)


def role_rate(schedules: Mapping[str, TierSchedule], attainment: Column) -> Column:
    """Look up ``tier_value`` in the tier schedule for each row's ``role``."""
    role = F.col("role")
    return F.coalesce(
        *(
            F.when(role == name, tier_value(schedule, attainment))
            for name, schedule in schedules.items()
        )
    )


def next_tier(schedule: TierSchedule, metric: Column) -> Column:
    """Return the next tier threshold above ``metric``, or null once the top tier is reached."""
    return F.coalesce(*(F.when(metric < tier.start, tier.start) for tier in schedule))


def band(bonus: OutletBonus, amount_col: str = "amount") -> Column:
    """Return the band name for an amount, or null if it is null or below the lowest band."""
    return F.expr(f"""CASE WHEN {amount_col} > {bonus.middle_to:f} THEN 'high'
                 WHEN {amount_col} >= {bonus.middle_from:f} THEN 'middle'
                 WHEN {amount_col} >= {bonus.low_from:f} THEN 'low' END""")
