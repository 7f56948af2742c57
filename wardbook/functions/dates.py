"""Date arithmetic in whole days, as the ward's reports define it."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.config import DAYS_PER_YEAR


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO string."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; negative when reversed."""
    return F.datediff(later, earlier)


def age_years(as_of, birth: Column) -> Column:
    """Fractional age in years on ``as_of``: days divided by 365.242199."""
    return days_between(as_of_col(as_of), birth) / F.lit(DAYS_PER_YEAR)


def as_of_col(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else as_date(as_of)


def month_start(d: Column) -> Column:
    """First day of the calendar month of ``d``."""
    return F.trunc(d, "month")


def year_range(d: Column, year: int) -> Column:
    """``d`` falls in the calendar year, written as a half-open date range.

    A range, unlike ``year(d) = y``, can be pushed down to a Parquet scan.
    """
    return (d >= as_date(_dt.date(year, 1, 1))) & (d < as_date(_dt.date(year + 1, 1, 1)))
