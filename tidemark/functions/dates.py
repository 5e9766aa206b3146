"""Date expressions for vendor date texts and forecast calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(text: Column | str) -> Column:
    """Read a ``yyyy-MM-dd`` text as a date; anything else (or an invalid day) is NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def trading_date(text: Column | str) -> Column:
    """Local trading date of a vendor date text.

    Vendors send ``2024-01-02`` or ``2024-01-02T00:00:00-05:00``.  The wall-clock
    date is the first ten characters; the offset is dropped, never applied, so a
    late-evening bar keeps its own session date.
    """
    c = F.col(text) if isinstance(text, str) else text
    return iso_date(F.substring(c, 1, 10))


def next_weekdays(start: Column | str, count: int) -> Column:
    """The ``count`` weekdays (Monday to Friday) after ``start``, as an array of dates.

    Holidays are not skipped.  Any span of ``count + count // 5 * 2 + 2`` calendar
    days holds at least ``count`` weekdays, so the candidate range is fixed size.
    """
    c = F.col(start) if isinstance(start, str) else start
    span = count + (count // 5 + 1) * 2 + 2
    days = F.sequence(F.date_add(c, 1), F.date_add(c, span))
    weekdays = F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))
    return F.slice(weekdays, 1, count)
