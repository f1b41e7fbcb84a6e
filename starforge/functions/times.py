"""Timestamps: parsing feed text, calendar keys, gaps in hours, day periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
ISO_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"

# Days that the calendar marks as holidays, as (month, day).
HOLIDAYS = ((1, 1), (10, 31), (12, 24), (12, 25), (12, 31))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text: Column | str) -> Column:
    """Instant of ISO-8601 text such as ``2023-03-05T01:02:03Z``; null if unparseable."""
    return F.try_to_timestamp(_c(text), F.lit(ISO_PATTERN))


def strict_utc(text: Column | str) -> Column:
    """Like :func:`parse_utc`, but only for the exact ``yyyy-MM-ddTHH:mm:ssZ`` form."""
    t = _c(text)
    return F.when(t.rlike(ISO_REGEX), parse_utc(t))


def date_key(ts: Column | str, missing: str = "-1") -> Column:
    """``yyyyMMdd`` text of an instant, or ``missing``."""
    return F.coalesce(F.date_format(_c(ts), "yyyyMMdd"), F.lit(missing))


def time_key(ts: Column | str, missing: str = "-1") -> Column:
    """``HHmmss`` text of an instant (leading zeros kept), or ``missing``."""
    return F.coalesce(F.date_format(_c(ts), "HHmmss"), F.lit(missing))


def date_text(ts: Column | str, missing: str | None = None) -> Column:
    """``yyyy-MM-dd`` of an instant, or ``missing``."""
    out = F.date_format(_c(ts), "yyyy-MM-dd")
    return out if missing is None else F.coalesce(out, F.lit(missing))


def time_text(ts: Column | str, missing: str | None = None) -> Column:
    """``HH:mm:ss`` of an instant, or ``missing``."""
    out = F.date_format(_c(ts), "HH:mm:ss")
    return out if missing is None else F.coalesce(out, F.lit(missing))


def full_text(ts: Column | str, missing: str | None = None) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant, or ``missing``."""
    out = F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")
    return out if missing is None else F.coalesce(out, F.lit(missing))


def month_text(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Signed hours from ``start`` to ``end`` as a double (no rounding)."""
    return seconds_between(start, end) / F.lit(3600.0)


def rounded_hours(start: Column | str, end: Column | str) -> Column:
    """Signed hours, rounded half away from zero to 2 decimals, computed exactly
    on decimal seconds so that 522 seconds gives 0.15."""
    secs = seconds_between(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(3600).cast("decimal(20,0)"), 2).cast("double")


def day_period(hour: Column | str) -> Column:
    """Period of the day of an hour 0-23."""
    h = _c(hour)
    return (F.when(h == 0, F.lit("Midnight"))
            .when(h <= 11, F.lit("Morning"))
            .when(h == 12, F.lit("Midday"))
            .when(h <= 18, F.lit("Afternoon"))
            .when(h <= 23, F.lit("Night")))


def is_holiday(d: Column | str) -> Column:
    d = _c(d)
    cond = F.lit(False)
    for month, day in HOLIDAYS:
        cond = cond | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return cond


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week of an instant (UTC date)."""
    return F.date_trunc("week", _c(ts)).cast("date")
