"""Locating regular-expression matches in text with built-in SQL functions.

Offsets are code points, end exclusive.  Matches are leftmost and
non-overlapping per kind.  A null text is treated as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctus.functions.text import sql_literal


@dataclass(frozen=True)
class Kind:
    """A span kind: its pattern and an SQL condition on a match ``x`` that confirms it.

    Repeated groups in ``pattern`` must be possessive, so that very long
    texts neither backtrack quadratically nor exhaust the regex stack.
    """

    name: str
    pattern: str
    confirm: str = "true"


def with_spans(df: DataFrame, text: str, kinds: list[Kind]) -> DataFrame:
    """Add one array column ``<kind>`` of ``struct<s, e, m>`` (start, end, match) per kind.

    A match's start is the summed length of all text before it: the pieces
    between matches and the matches themselves.  Texts without a match are
    scanned once and skip the rest.
    """
    found = df.withColumns({f"_{k.name}": F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in kinds})
    empty = "cast(array() as array<struct<s:int,e:int,m:string>>)"

    def located(k: Kind) -> Column:
        confirm = k.confirm.replace("{m}", "x.m")
        start = "a.p + char_length(x.gap)"
        return F.expr(f"""
            if(size(_{k.name}) = 0, {empty}, aggregate(
                zip_with(_{k.name}, slice(split({text}, {sql_literal(k.pattern)}, -1), 1, size(_{k.name})),
                         (m, gap) -> named_struct('m', m, 'gap', gap)),
                named_struct('p', 0, 'o', {empty}),
                (a, x) -> named_struct(
                    'p', {start} + char_length(x.m),
                    'o', if({confirm},
                            concat(a.o, array(named_struct('s', {start}, 'e', {start} + char_length(x.m), 'm', x.m))),
                            a.o)),
                a -> a.o))""")

    return found.withColumns({k.name: located(k) for k in kinds}).drop(*[f"_{k.name}" for k in kinds])


def merged_spans(kinds: list[str]) -> Column:
    """All spans of the given kind columns as ``array<struct<s, r, kind, e>>``, by start, then kind order."""
    parts = [f"transform({k}, x -> named_struct('s', x.s, 'r', {i}, 'kind', '{k}', 'e', x.e))"
             for i, k in enumerate(kinds)]
    return F.expr(f"array_sort(concat({', '.join(parts)}))")


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.s, x.e)), ',')")


def masked(text: str, spans: str) -> Column:
    """``text`` with every span ``struct<s, e, kind, score>`` replaced by its kind in brackets.

    Overlapping spans are replaced as one, by the kind with the highest score, the first of equal ones.
    """
    last = "element_at(a, -1)"
    joined = f"""aggregate({spans}, cast(array() as array<struct<s:int,e:int,kind:string,score:double>>), (a, x) ->
        if(size(a) > 0 and x.s < {last}.e,
           concat(slice(a, 1, size(a) - 1), array(named_struct('s', {last}.s, 'e', greatest({last}.e, x.e),
                  'kind', if(x.score > {last}.score, x.kind, {last}.kind), 'score', greatest({last}.score, x.score)))),
           concat(a, array(named_struct('s', x.s, 'e', x.e, 'kind', x.kind, 'score', x.score)))))"""
    return F.expr(f"""if({text} is null or size({spans}) = 0, {text}, aggregate({joined},
        named_struct('p', 0, 'o', cast(array() as array<string>)),
        (a, x) -> named_struct('p', x.e, 'o', concat(a.o, array(
            substring({text}, a.p + 1, x.s - a.p), concat('[', upper(x.kind), ']')))),
        a -> concat(array_join(a.o, ''), substring({text}, a.p + 1))))""")
