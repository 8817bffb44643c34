"""Date parsing and calendar helpers.

Periods are written day-month-year with one or two digits for day and month
(``1-3-2026`` and ``01-03-2026`` are both 1 March 2026).  A period text is
validated on the driver before any job reads or writes, so a bad date never
leaves a partial result behind.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = "d-M-yyyy"
MONTH_TEXT_PATTERN = "MM-yyyy"
_DAY_FIRST_RE = re.compile(r"([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})")
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def parse_period(text: str) -> dt.date:
    """Parse day-month-year text into a date, or raise ``ValueError``."""
    if not isinstance(text, str):
        raise ValueError(f"period must be text in day-month-year form, got {text!r}")
    match = _DAY_FIRST_RE.fullmatch(text)
    if not match:
        raise ValueError(f"period {text!r} is not in day-month-year form (e.g. 1-3-2026)")
    day, month, year = (int(g) for g in match.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"period {text!r} is not a calendar date: {exc}") from None


def period_literal(text: str) -> Column:
    """A constant DATE column for a validated period text."""
    return F.lit(parse_period(text))


def parse_day(col: Column | str) -> Column:
    """Parse day-month-year text column to DATE (ANSI mode rejects bad text)."""
    return F.to_date(col, DAY_FIRST_PATTERN)


def format_month(col: Column | str) -> Column:
    """DATE to ``MM-yyyy`` text."""
    return F.date_format(col, MONTH_TEXT_PATTERN)


def parse_month(col: Column | str) -> Column:
    """``MM-yyyy`` text to the first day of that month."""
    return F.to_date(col, MONTH_TEXT_PATTERN)


def month_start(col: Column | str) -> Column:
    """First day of the month of a DATE column (format then parse, in one step)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in hours, as a double."""
    later = F.col(later) if isinstance(later, str) else later
    earlier = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_HOUR))


def utc_timestamp(moment: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC moment given as datetime or ISO text."""
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (moment - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def as_date(value: dt.date | str) -> dt.date:
    """Accept an ISO date text or a date."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
