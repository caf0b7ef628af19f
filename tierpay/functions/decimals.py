"""Exact decimal arithmetic for quantities and monetary amounts.

Every published amount is a ``decimal(25,6)``. Casting to this type rounds half away from zero
(HALF_UP), and each helper ensures that no other rounding affects its result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(25,6)"

# Rates and multipliers use low precision so Spark can multiply them by an amount without loss.
FACTOR_TYPE = "decimal(9,6)"

# Pack quantities keep the largest scale that fits until they have been summed.
PACKS_TYPE = "decimal(38,19)"


def to_amount(expression: str) -> Column:
    """Cast a SQL expression to ``AMOUNT_TYPE``."""
    return F.expr(f"CAST({expression} AS {AMOUNT_TYPE})")


def to_amount_or_zero(expression: str) -> Column:
    """Cast a SQL expression to ``AMOUNT_TYPE``, replacing null with 0."""
    return to_amount(f"coalesce({expression}, 0)")


def total(expression: str) -> Column:
    """Sum a SQL expression and cast to ``AMOUNT_TYPE``, or return 0 if it has no non-null values."""
    return to_amount_or_zero(f"sum({expression})")


def totals(*columns: str, **expressions: str) -> list[Column]:
    """Apply ``total`` to each column and expression, aliased by column name or keyword."""
    exprs_by_alias = {name: name for name in columns} | expressions
    return [
        total(expression).alias(name) for name, expression in exprs_by_alias.items()
    ]


def scale_amount(amount: Column, factor: Column) -> Column:
    """Multiply an amount by a rate or multiplier."""
    return (amount * factor.cast(FACTOR_TYPE)).cast(AMOUNT_TYPE)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` to six decimal places, or 0 unless both are positive."""
    # A maximum-precision numerator makes Spark divide directly at scale 6. Lower precision gives a
    # quotient with scale 13, which the cast would round a second time.
    quotient = numerator.cast("decimal(38,6)") / denominator
    return (
        F.when((numerator > 0) & (denominator > 0), quotient)
        .otherwise(0)
        .cast(AMOUNT_TYPE)
    )


def packs() -> Column:
    """Convert ``net_qty`` to packs, returning null where ``pack_factor`` is null or 0."""
    return F.expr(f"try_divide(CAST(net_qty AS {PACKS_TYPE}), pack_factor)")


def sum_packs_sql(packs_expr: str = "packs") -> str:
    """Build a SQL expression that sums pack quantities, ready to be cast to ``AMOUNT_TYPE``."""
    # Thirds of a pack sum to 0.999...9. Rounding off the last five digits removes this error, so
    # the final cast rounds ties the same way as exact arithmetic.
    return f"round(sum({packs_expr}), 14)"
