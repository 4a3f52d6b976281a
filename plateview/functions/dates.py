"""Day-first date parsing and the two display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plateview.functions.text import col_of

DAY_FIRST = "dd-MM-yyyy"
ISO = "yyyy-MM-dd"


def parse_day_first(c: str | Column, fmt: str = DAY_FIRST) -> Column:
    """A date only from exactly two-digit day, month and four-digit year naming a real day.

    Unpadded, ISO, impossible ('31-02-2024', year 0000) or token values give
    null; the row is kept and no error is raised.
    """
    c = col_of(c)
    if fmt != DAY_FIRST:
        return F.try_to_date(c, fmt)
    # Year 0000 names no calendar day (the era goes from 1 BC to AD 1).
    shaped = c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z") & ~c.endswith("-0000")
    return F.when(shaped, F.try_to_date(c, fmt))


def format_day_first(c: str | Column) -> Column:
    """A date as dd-MM-yyyy text, as the result list shows it."""
    return F.date_format(col_of(c), DAY_FIRST)


def format_iso(c: str | Column) -> Column:
    """A date as yyyy-MM-dd text, as the detail page shows it."""
    return F.date_format(col_of(c), ISO)
