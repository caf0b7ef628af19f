"""Filters that restrict a table to the regions and months of a payout run."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.functions.months import VALID_MONTH, in_months
from tierpay.run import RunScope


def region_predicate(regions: Collection[int] | None) -> str:
    """Return a SQL predicate matching ``regions``, or any non-null region if it is ``None``."""
    if regions is None:
        return "region IS NOT NULL"
    return f"region IN ({', '.join(f'{region:d}' for region in regions)})"


def filter_by_region_scope(df: DataFrame, regions: Collection[int] | None) -> DataFrame:
    """Filter to the selected regions."""
    return df.filter(region_predicate(regions))


def filter_by_regions_if_listed(
    df: DataFrame, regions: Collection[int] | None
) -> DataFrame:
    """Filter to ``regions`` if given; otherwise keep all rows, even those with a null region."""
    return df if regions is None else filter_by_region_scope(df, regions)


def filter_by_run_scope(df: DataFrame, scope: RunScope) -> DataFrame:
    """Filter to the selected months and regions."""
    return df.filter(f"{in_months(scope.months)} AND {region_predicate(scope.regions)}")


def rejection_reason() -> Column:
    """Return an incoming row's rejection reason (invalid month or no customer), null if valid."""
    return F.expr(f"""CASE WHEN NOT {VALID_MONTH} THEN 'bad_month'
                 WHEN customer_key IS NULL THEN 'no_customer' END""")
