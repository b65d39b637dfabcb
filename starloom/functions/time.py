"""Time conversions and calendar parts, as native column expressions.

All of them stay inside whole-stage code generation; none needs Python.
Session time zone must be UTC (see :func:`starloom.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c, keep_millis: bool = True) -> Column:
    """Epoch milliseconds to a timestamp, kept to the millisecond or floored to the second."""
    c = _col(c)
    if keep_millis:
        return F.timestamp_millis(c)
    return F.timestamp_millis(c - F.pmod(c, F.lit(1000)))


def epoch_ms_to_seconds(c) -> Column:
    """Epoch milliseconds floored to whole epoch seconds."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(1000))) / 1000).cast("bigint")


def epoch_ms_to_second_text(c) -> Column:
    """Epoch milliseconds floored to the second, as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(epoch_ms_to_timestamp(c, keep_millis=False), SECOND_TEXT)


def calendar_parts(ts) -> dict[str, Column]:
    """Hour, day of month, ISO-8601 week, month and calendar year of a timestamp or date.

    ``weekofyear`` is the ISO week, so 2018-12-31 is week 1 while ``year``
    stays the calendar year 2018.
    """
    ts = _col(ts)
    return {"hour": F.hour(ts), "day": F.dayofmonth(ts), "week": F.weekofyear(ts),
            "month": F.month(ts), "year": F.year(ts)}


def date_parts(d) -> dict[str, Column]:
    """Year, month, ISO week and day of month of a date."""
    d = _col(d)
    return {"year": F.year(d), "month": F.month(d), "week": F.weekofyear(d),
            "day": F.dayofmonth(d)}


def weekday_name(ts) -> Column:
    """Full English day name, such as ``Monday``."""
    return F.date_format(_col(ts), "EEEE")


def weekday_number(ts) -> Column:
    """Day of week as text, Sunday ``'0'`` through Saturday ``'6'``."""
    return (F.dayofweek(_col(ts)) - 1).cast("string")


def sas_days_to_date(c, epoch: str = "1960-01-01") -> Column:
    """A day count since ``epoch`` to a date; fractions are floored (20545.9 -> 2016-04-01)."""
    return F.date_add(F.lit(epoch).cast("date"), F.floor(_col(c)).cast("int"))


def day_first_time_of_day(c) -> Column:
    """``dd-MM-yyyy HH:mm:ss`` text to its time of day, ``HH:mm:ss``."""
    parsed = F.try_to_timestamp(_col(c), F.lit("dd-MM-yyyy HH:mm:ss"))
    return F.date_format(parsed, "HH:mm:ss")
