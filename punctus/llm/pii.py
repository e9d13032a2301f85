"""Personal data: patterns propose spans, checksums confirm them, context words adjust the score.

Main path: built-in SQL functions only.  A null or empty text has no
spans.  Repeated rows are judged alike; extra columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctus.llm.spans import Kind, masked, merged_spans, spans_text, with_spans

# Luhn: digits from the right, every second one doubled with its digits summed, must sum to a multiple of 10.
LUHN = """aggregate(sequence(1, char_length({d})), 0, (t, i) -> t +
    if(i % 2 = 1, cast(substring({d}, -i, 1) as int),
       element_at(array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9), 1 + cast(substring({d}, -i, 1) as int)))) % 10 = 0"""

# Mod-97: first four characters moved to the end, letters read as 10 to 35, remainder 1.
MOD97 = """aggregate(split(concat(substring({d}, 5), substring({d}, 1, 4)), ''), 0, (t, c) ->
    if(c = '', t, if(c between '0' and '9', (t * 10 + cast(c as int)) % 97, (t * 100 + ascii(c) - 55) % 97))) = 1"""

_CARD_DIGITS = "translate({m}, ' -', '')"
_IBAN_CHARS = "replace({m}, ' ', '')"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The search for an address may begin only where its run of letters begins or the last match ended:
# every later start in the same run succeeds or fails alike, so long runs are read once.
BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", f"{{m}} rlike '^{_BYTE}([.]{_BYTE}){{3}}$'"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         f"case when char_length({_CARD_DIGITS}) between 12 and 19 then {LUHN.replace('{d}', _CARD_DIGITS)} "
         "else false end"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "char_length(regexp_replace({m}, '[^0-9]', '')) between 9 and 15"),
]

# Added by this operator: international bank account numbers with a valid checksum.
ADDED_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         f"case when char_length({_IBAN_CHARS}) between 15 and 34 then {MOD97.replace('{d}', _IBAN_CHARS)} "
         "else false end"),
]

# Words near a span that make its kind likelier.
CONTEXT = {
    "email": "mail|contact|write", "ip": "ip|server|host|address", "card": "card|visa|credit|payment",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank|transfer",
}

# Prior score of a confirmed span by kind: a checksum is stronger evidence than a shape.
PRIOR = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_BONUS = 0.1
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5  # of spans to mask; every confirmed one reaches it


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``email, ip, card, phone, iban`` (arrays of ``struct<s, e, m>``) and ``found``.

    ``found`` lists every span as ``struct<s, r, kind, e>`` by start.  Columns
    of ``docs`` with one of these names are replaced.
    """
    kinds = BASE_KINDS + ADDED_KINDS
    names = [k.name for k in kinds]
    clean = docs.drop(*names, "found", "_body").withColumn("_body", F.coalesce(F.col(text), F.lit("")))
    return with_spans(clean, "_body", kinds).withColumn("found", merged_spans(names)).drop("_body")


def scored_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """Add ``scored``: every span with a score in 0 to 1, raised when a context word stands shortly before it."""
    prior = "map(" + ", ".join(f"'{k}', {v}D" for k, v in PRIOR.items()) + ")"
    words = "map(" + ", ".join(f"'{k}', '(?i)\\\\b({v})'" for k, v in CONTEXT.items()) + ")"
    before = f"substring({text}, greatest(1, x.s - {CONTEXT_CHARS} + 1), least(x.s, {CONTEXT_CHARS}))"
    return found.withColumn("scored", F.expr(f"""transform(found, x -> named_struct(
        'kind', x.kind, 'start', x.s, 'end', x.e,
        'score', {prior}[x.kind] + if({before} rlike {words}[x.kind], {CONTEXT_BONUS}D, 0D)))"""))


def mask_personal_data(docs: DataFrame, text: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, for example ``[EMAIL]``; columns unchanged.

    Spans need a score of ``least_score``.  Where some overlap, the kind with the highest score is named.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text")
    likely = F.expr(f"""transform(filter(scored, x -> x.score >= {float(least_score)}D),
        x -> named_struct('s', x.start, 'e', x.end, 'kind', x.kind, 'score', x.score))""")
    return (scored_spans(found, "_text").withColumn("_likely", likely).withColumn("_text", masked("_text", "_likely"))
            .select(*[F.col("_text").alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns]))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: counts per base kind, a digest of the base spans, and all spans with scores."""
    found = scored_spans(find_personal_data(docs.select("doc_id", "text")))
    base = [k.name for k in BASE_KINDS]
    return (found.withColumn("_base", merged_spans(base))
            .select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in base],
                    F.sha2(spans_text("_base"), 256).alias("base_sha256"), spans_text("found").alias("spans"),
                    "scored"))
