"""Date arithmetic used by the calendar, customer and finance rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "MM")


def iso_weekday(c: str | Column) -> Column:
    """Weekday 1 (Monday) to 7 (Sunday)."""
    return F.weekday(F.to_date(_col(c))) + 1


def midnight(d: dt.date) -> Column:
    """Midnight at the start of ``d`` as a timestamp without time zone.

    Built from text so the value never depends on the Python or session time zone.
    """
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def day_after(d: dt.date) -> Column:
    """Midnight after ``d``: the exclusive upper bound of a whole-day period."""
    return midnight(d + dt.timedelta(days=1))


def parse_timestamp_text(c: str | Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` text as a timestamp; anything else, or an impossible date, is NULL.

    The fields are assembled into a timestamp without time zone, so the
    wall-clock time is kept exactly whatever the session time zone (even a
    time that a daylight-saving change skips).
    """
    c = _col(c)

    def field(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    parsed = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2),
                                      field(18, 2))
    return F.when(c.rlike(_TEXT_TIME_PATTERN), parsed)


def age_years(born: str | Column, as_of: dt.date, floor: bool = False) -> Column:
    """Whole years from ``born`` to ``as_of``: months between, divided by 12.

    The month count follows Spark's ``months_between`` (a partial month is the
    day difference over 31).  The result is truncated toward zero, or rounded
    down when ``floor`` is set; they differ only for future birth dates.
    """
    years = F.months_between(F.lit(as_of).cast("timestamp"), _col(born).cast("timestamp")) / 12
    return (F.floor(years) if floor else years).cast("int")
