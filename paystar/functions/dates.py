"""Month and year helpers.

Year filters are written as half-open date ranges rather than ``year(col) = y``
so that Parquet row-group statistics and partition pruning can use them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_range(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(col: str | Column, year: int) -> Column:
    """``col`` falls in calendar ``year``, as a prunable range predicate."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = year_range(year)
    return (c >= F.lit(start)) & (c < F.lit(end))


def month_start(col: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def months_between_months(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def month_index(col: str | Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")
