"""Personal data in texts, with Spark SQL functions only.

For each kind of data a regular expression proposes spans, a validator (number
ranges, Luhn, mod 97) confirms them, and words just before a span raise its
score. Splitting a text at a pattern gives the pieces between its matches, so
the lengths of pieces and matches add up to the places of all spans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTEXT = 40
"""Characters before a span in which context words count."""

LEAST_SCORE = 0.4


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a piece of text that every match holds, if there is one.
    ``valid`` is a SQL condition on a match m: m.found is its text, m.digits its
    digits and m.compact the text without spaces. ``score`` is that of a
    confirmed span; a ``context`` word before it adds 0.3.
    """

    name: str
    pattern: str
    hint: str
    valid: str
    context: str
    score: float


# Luhn: from the right, every second digit doubled, less 9 if that has two digits.
_LUHN = """aggregate(sequence(1, length(m.digits)), 0, (sum, i) -> sum
    + int(substring(m.digits, -i, 1)) * if(i % 2 = 0, 2, 1)
    - if(i % 2 = 0 and int(substring(m.digits, -i, 1)) > 4, 9, 0)) % 10 = 0"""

# The first four characters go last, A-Z count as 10 to 35, and the number modulo 97 must be 1.
_MOD_97 = """aggregate(sequence(1, length(m.compact)), 0, (rest, i) -> (
    rest * if(substring(m.compact, (i + 3) % length(m.compact) + 1, 1) < 'A', 10, 100)
    + instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', substring(m.compact, (i + 3) % length(m.compact) + 1, 1)) - 1) % 97) = 1"""

# Possessive repeats and the conditions in front keep matching linear in the text: a run of
# characters is tried from its start, or from the end of the match before, not from each place.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "true", "mail|contact|write", 0.7),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         ".", "m.found rlike r'^(0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])([.]|$)){4}'", "host|server|address", 0.5),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
         "", f"length(m.digits) between 13 and 19 and {_LUHN}", "card|visa|credit|payment", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         "+", "length(m.digits) between 9 and 15", "phone|call|tel|mobile|fax", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])",
         "", f"length(m.compact) between 15 and 34 and {_MOD_97}", "iban|account|bank", 0.7),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "-", "m.found rlike '^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)'", "ssn|social|security|insurance", 0.3),
)
"""Kinds in the order in which their spans are listed."""

_SPANS = "array<struct<kind: string, start: bigint, end: bigint, found: string, score: double>>"


def find_spans(docs: DataFrame, text: str = "text", spans: str = "spans", least: float = LEAST_SCORE) -> DataFrame:
    """Add the personal data of each whole text as an array of spans.

    A span has its kind, start and end in code points (end exclusive), its text
    and a score from 0 to 1; spans below ``least`` are left out. They are listed
    by kind, then start. Spans of different kinds may overlap. Matches of one
    kind are leftmost and don't overlap; one that its validator rejects is not
    tried again from a later place. Null and empty texts have an empty array.
    An existing column of the name ``spans`` is replaced. Every row is handled
    by itself, without a shuffle.
    """
    whole = f"coalesce(cast(`{text}` as string), '')"
    return docs.withColumn(spans, F.expr(f"concat({', '.join(_spans_of(kind, whole, least) for kind in KINDS)})"))


def _spans_of(kind: Kind, whole: str, least: float) -> str:
    """SQL for the confirmed spans of one kind."""
    pattern = f"r'{kind.pattern}'"
    matches = f"""transform(
        zip_with(regexp_extract_all({whole}, {pattern}, 0), split({whole}, {pattern}, -1), (found, piece) -> struct(found, piece)),
        p -> struct(p.found, length(p.piece) as gap, regexp_replace(p.found, '[^0-9]', '') as digits, replace(p.found, ' ', '') as compact))"""
    score = f"""cast({kind.score} + if(lower(substring({whole}, greatest(s.at + m.gap - {CONTEXT - 1}, 1), least(s.at + m.gap, {CONTEXT})))
        rlike '{kind.context}', 0.3, 0.0) as double)"""
    spans = f"""aggregate({matches}, struct(0 as at, cast(array() as {_SPANS}) as spans), (s, m) -> struct(
        s.at + m.gap + coalesce(length(m.found), 0) as at,
        if(m.found is not null and {kind.valid}, concat(s.spans, array(struct('{kind.name}' as kind, bigint(s.at + m.gap) as start,
            bigint(s.at + m.gap + length(m.found)) as end, m.found as found, {score} as score))), s.spans) as spans)).spans"""
    likely = f"contains({whole}, '{kind.hint}') and {whole} rlike {pattern}"
    return f"if({likely}, filter({spans}, x -> x.score >= {least}), cast(array() as {_SPANS}))"


def mask_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replace every span in the texts by its kind, as in ``[EMAIL]``.

    Where spans overlap, the first one names the whole stretch. Texts without
    spans stay as they are, null included.
    """
    masked = f"""aggregate(array_sort(transform(`{spans}`, x -> struct(x.start, -x.end as upto, x.kind))), struct(0L as at, '' as done), (s, x) -> struct(
        greatest(s.at, -x.upto) as at,
        if(x.start < s.at, s.done, concat(s.done, substring(`{text}`, int(s.at + 1), int(x.start - s.at)), '[', upper(x.kind), ']')) as done),
        s -> concat(s.done, substring(`{text}`, int(s.at + 1))))"""
    return docs.withColumn(text, F.expr(f"if(size(`{spans}`) > 0, {masked}, `{text}`)"))
