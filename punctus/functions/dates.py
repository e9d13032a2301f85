"""Calendar helpers: requested months, planned days and clock texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_text(year: int, month: int) -> str:
    return f"{year:04d}-{month:02d}"


def shift_month(year: int, month: int, back: int) -> tuple[int, int]:
    """Step ``back`` calendar months back from (year, month)."""
    index = year * 12 + (month - 1) - back
    return index // 12, index % 12 + 1


def requested_months(as_of: dt.date, months_back: int = 2) -> list[str]:
    """Months a run asks for, in request order.

    The ``months_back`` complete months before ``as_of``'s month, newest
    first, then the (usually partial) month of ``as_of`` itself.  For
    2026-01-20 and two months back: 2025-12, 2025-11, 2026-01.
    """
    months = [month_text(*shift_month(as_of.year, as_of.month, k)) for k in range(1, months_back + 1)]
    months.append(month_text(as_of.year, as_of.month))
    return months


def window_start(as_of: dt.date, days_window: int) -> dt.date:
    """First day of the recent window; the window has no upper bound."""
    return as_of - dt.timedelta(days=days_window)


def planned_day() -> Column:
    """Calendar day of a stop: its planned arrival, else its planned departure."""
    return F.coalesce(F.col("arrival_planned_time"), F.col("departure_planned_time")).cast("date")


def clock_text(ts: Column | str) -> Column:
    """``HH:MM`` of a zone-less timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%02d:%02d", F.hour(c), F.minute(c))


def start_of_hour(name: str) -> Column:
    """The whole hour that a zone-less timestamp column lies in, independent of the session time zone."""
    return F.expr(f"make_timestamp_ntz(year({name}), month({name}), day({name}), hour({name}), 0, 0)")


def month_of(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp or date column; null stays null."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))
