"""String predicates used by the station-name audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_ci(text: Column, needle: Column) -> Column:
    """Case-insensitive literal substring test.

    Both sides are lower-cased character by character (so 'Ü' matches 'ü')
    with no other normalisation: a decomposed umlaut does not match a
    composed one.
    """
    return F.contains(F.lower(text), F.lower(needle))


def has_marker(text: Column, markers: tuple[str, ...]) -> Column:
    """True when the lower-case text contains any of ``markers``."""
    low = F.lower(text)
    return reduce(lambda a, b: a | b, [F.contains(low, F.lit(m.lower())) for m in markers])


def sql_literal(value: str) -> str:
    """A string as a Spark SQL literal (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def in_list(column: str, values) -> Column:
    """``column IN (values...)`` as one expression; Parquet receives it as an IN filter."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.expr(f"`{column}` IN ({', '.join(sql_literal(v) for v in values)})")
