"""Date parsing for hand-typed order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLASH_SHORT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"
_SLASH_LONG = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})\z"
_ORDER_DATE = r"^(?:[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2})|[0-9]{4}-[0-9]{2}-[0-9]{2})\z"


def to_date(c: Column | str, fmt: str | None = None) -> Column:
    """Text to a date (ISO form by default); null instead of failing on bad text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, fmt) if fmt else F.try_to_date(col)


def parse_order_date(c: Column | str, pivot: int = 50) -> Column:
    """Parse ``M/d/yy``, ``M/d/yyyy`` or ``yyyy-MM-dd`` text (trimmed) to a date.

    A two-digit year below ``pivot`` is in the 2000s, otherwise in the 1900s. Text
    in none of these forms, or naming no real calendar day (``2/30/96``,
    ``13/1/01``), gives null instead of failing the job.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    year_first = F.regexp_replace(t, _SLASH, "$3-$1-$2")
    short_year = F.when(F.substring(year_first, 3, 1) == "-", F.substring(year_first, 1, 2).try_cast("int"))
    century = F.when(short_year < pivot, "20").when(short_year >= pivot, "19").otherwise("")
    return F.when(t.rlike(_ORDER_DATE), F.try_to_date(F.concat(century, year_first), "y-M-d"))


def parse_slash_date(c: Column | str, century_start: int = 1950) -> Column:
    """Parse ``M/d/yy`` or ``M/d/yyyy``; two-digit years fall in the hundred years
    starting at ``century_start``. Anything else gives null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    yy = F.regexp_extract(t, _SLASH_SHORT, 3).cast("int")
    base = century_start - century_start % 100
    short = base + yy + F.when(base + yy < century_start, 100).otherwise(0)
    year = F.when(t.rlike(_SLASH_SHORT), short).when(t.rlike(_SLASH_LONG), F.regexp_extract(t, _SLASH_LONG, 3).cast("int"))
    month = F.regexp_extract(t, r"^([0-9]{1,2})/", 1)
    day = F.regexp_extract(t, r"^[0-9]{1,2}/([0-9]{1,2})/", 1)
    return F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d")


def year_month(date: Column | str) -> tuple[Column, Column]:
    """Calendar year and month of a date column (null with the date)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.year(d), F.month(d)
