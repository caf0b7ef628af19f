"""Calendar month helpers for Python values and for ``year`` and ``month`` columns."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_MONTH = "coalesce(year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12, false)"


class Month(NamedTuple):
    """A calendar month. Instances compare chronologically."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def number(self) -> int:
        """The sequential month index. Consecutive months differ by one."""
        return self.year * 12 + self.month - 1

    @property
    def name(self) -> str:
        return calendar.Month(self.month).name.lower()

    @property
    def first_day(self) -> date:
        return date(self.year, self.month, 1)

    @property
    def last_day(self) -> date:
        return date(
            self.year, self.month, calendar.monthrange(self.year, self.month)[1]
        )

    def plus(self, num_months: int) -> Month:
        year, offset = divmod(self.number + num_months, 12)
        return Month(year, offset + 1)

    def back(self, num_months: int) -> list[Month]:
        """Return this month and the preceding ``num_months`` months, oldest first."""
        return [self.plus(offset) for offset in range(-num_months, 1)]

    def checked(self) -> Month:
        """Return this month, raising ``ValueError`` if the year or month is out of range."""
        if self.year not in range(1, 10000) or self.month not in range(1, 13):
            raise ValueError(
                f"not a calendar month: year {self.year!r}, month {self.month!r}"
            )
        return self


def month_number() -> Column:
    """Compute ``Month.number`` for each row, or null if its month is invalid."""
    return F.expr(f"CASE WHEN {VALID_MONTH} THEN year * 12 + month - 1 END")


def month_from_number(index_col: str) -> dict[str, Column]:
    """Derive ``year`` and ``month`` columns from a column of ``Month.number`` indexes."""
    return {
        "year": F.expr(f"int({index_col} div 12)"),
        "month": F.expr(f"int({index_col} % 12 + 1)"),
    }


def month_from_date(date_col: str) -> dict[str, Column]:
    """Derive ``year`` and ``month`` columns from a date column."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def in_months(months: Collection[Month]) -> str:
    """Build a SQL predicate for the given months that supports partition and file pruning."""
    if not months:
        return "false"
    years = {month.year for month in months}
    predicate = f"year IN ({_to_sql_list(years)}) AND month IN ({_to_sql_list({m.month for m in months})})"
    if len(years) > 1:
        predicate += f" AND year * 12L + month - 1 IN ({_to_sql_list({m.number for m in months})})"
    return predicate


def up_to_month(end: Month) -> str:
    """Build a SQL predicate for valid months up to and including ``end``."""
    on_or_before = f"year < {end.year} OR year = {end.year} AND month <= {end.month}"
    return f"{VALID_MONTH} AND ({on_or_before})"


def date_in_month_range(date_col: str, months: Collection[Month]) -> str:
    """Build a SQL predicate for dates from the earliest to the latest month, for file pruning."""
    if not months:
        return "false"
    return f"{date_col} BETWEEN DATE '{min(months).first_day}' AND DATE '{max(months).last_day}'"


def collect_distinct_months(df: DataFrame) -> list[Month]:
    """Collect the distinct valid months, oldest first. The valid range bounds the result size."""
    rows = df.filter(VALID_MONTH).select("year", "month").distinct().collect()
    return sorted(Month(*row) for row in rows)


def _to_sql_list(numbers: Collection[int]) -> str:
    return ", ".join(str(number) for number in sorted(numbers))
