"""Calendar rules of the weekly release cycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def release_friday(d: Column | str) -> Column:
    """The Friday on or after a date; a Friday maps to itself.

    ``next_day`` is strictly after its argument, so it is applied to the day
    before.
    """
    c = F.col(d) if isinstance(d, str) else d
    return F.next_day(F.date_sub(c, 1), "FRI")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.datediff(a, b)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
