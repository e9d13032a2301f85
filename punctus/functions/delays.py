"""Column expressions for delays, cancellations and rounding.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation.  They are written as SQL expression text:
one expression is handed to Spark in a single call, which keeps building
large plans cheap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delay_minutes_sql(planned: str, changed: str) -> str:
    """SQL text of the signed delay in whole minutes from ``planned`` to ``changed``.

    The exact difference is rounded half to even (19.5 -> 20, 2.5 -> 2,
    -1.5 -> -2).  A missing time on either side counts as no delay (0), so
    such stops still take part in every mean.
    """
    return (f"coalesce(cast(bround(timestampdiff(MICROSECOND, {planned}, {changed}) / 60000000.0, 0)"
            f" as bigint), 0L)")


def delay_minutes(planned: str, changed: str) -> Column:
    return F.expr(delay_minutes_sql(planned, changed))


def arrival_delay(prefix: str = "") -> Column:
    return delay_minutes(f"{prefix}arrival_planned_time", f"{prefix}arrival_change_time")


def departure_delay(prefix: str = "") -> Column:
    return delay_minutes(f"{prefix}departure_planned_time", f"{prefix}departure_change_time")


CANCELLED_SQL = "(coalesce(arrival_is_canceled, false) OR coalesce(departure_is_canceled, false))"


def is_cancelled() -> Column:
    """A stop is cancelled when either of its flags is set; a null flag is false."""
    return F.expr(CANCELLED_SQL)


def is_problem(cancelled: str, delay: str, late_minutes: int) -> Column:
    """Cancelled, or a rounded arrival delay of at least ``late_minutes``."""
    return F.expr(f"({cancelled} OR {delay} >= {int(late_minutes)})")


def round1_sql(x: str) -> str:
    """SQL text rounding a double to one decimal the way Python's ``round(x, 1)`` does.

    The decimal nearest to the double's exact binary value wins and exact
    ties go to even: 0.45 -> 0.5 (0.45 is stored slightly above), 9.95 ->
    9.9 (stored slightly below), 0.25 -> 0.2.  ``bround(x, 1)`` and
    ``round(x, 1)`` round the decimal text instead and disagree on such
    values.  Java's pattern formatter rounds the exact binary value, so the
    text it prints is parsed back.  Adding 0.0 turns -0.0 into 0.0.
    """
    return f"(cast(format_number({x}, '0.0') as double) + 0.0D)"


def round1(x: str) -> Column:
    return F.expr(round1_sql(x))


def share_pct_sql(part: str, whole: str) -> str:
    """``part / whole * 100`` as a double, the order in which means are taken."""
    return f"({part} / {whole} * 100.0D)"
