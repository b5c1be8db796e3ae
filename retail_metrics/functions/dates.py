"""Date expressions: parsing, keys, month buckets and elapsed days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """The date written at the start of a text such as ``2024-01-05 10:11:12``.

    Null or blank text gives null; malformed text fails the job (ANSI mode)
    rather than silently turning into null.
    """
    c = _col(c)
    width = len(fmt.replace("'", ""))
    return F.when(F.length(F.trim(c)) > 0, F.to_date(F.substring(F.trim(c), 1, width), fmt))


def date_key(c: Column | str) -> Column:
    """Date as an eight-digit ``yyyyMMdd`` key; null stays null."""
    return F.date_format(_col(c), "yyyyMMdd")


def month_of(c: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(_col(c), "month")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from ``start`` to ``end`` for dates (negative when end is first)."""
    return F.datediff(_col(end), _col(start))


def elapsed_days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days between timestamps, floored like elapsed-time division."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def months_between_dates(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
