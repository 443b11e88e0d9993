"""Credentials in texts, told from examples by who else has them.

Patterns find candidates. A credential that works is known to its owner, while
those of manuals, templates and licences are copied everywhere. So every
candidate value is counted over the whole corpus: how many repositories hold it,
and how many owners these have. A varied value of few owners looks live. Long
mixed words without a telling name or form count only if nobody else has them.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmetrics.llm.tables import in_small_batches, stored

MOST_OWNERS = 2
"""A value with more owners is a copied example."""

LEAST_BITS = 2.5
"""Entropy for each character from which a value looks drawn at random."""

_NAMES = ("password", "passwd", "secret", "token", "api")

PATTERNS = {
    # A name, a colon or equals sign and a value, which is the group.
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
    "issued": re.compile(r"(?<![A-Za-z0-9])(?:gh[oprsu]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})"),
    "opaque": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"),
}
"""Kinds in the order in which spans of one start are listed."""

_SHORTEST = {"assign": 6}
_SPAN = "kind string, start bigint, end bigint, found string, value string, varied boolean"


def candidates(text: str | None) -> list[dict]:
    """All matches in a whole text, by start, then kind.

    Matches of one kind are leftmost and don't overlap; one with too short a
    value is not tried again from a later place. Opaque words lie outside all
    other matches and hold capitals, small letters and digits.
    """
    if not text:
        return []
    lower, out = text.lower(), []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        if kind == "assign" and not any(name in lower for name in _NAMES):
            continue
        for match in pattern.finditer(text):
            value = match[match.lastindex or 0]
            if len(value) < _SHORTEST.get(kind, 0):
                continue
            if kind == "opaque" and not (_mixed(value) and all(match.end() <= s["start"] or s["end"] <= match.start() for *_, s in out)):
                continue
            span = {"kind": kind, "start": match.start(), "end": match.end(), "found": match[0], "value": value, "varied": _bits(value) >= LEAST_BITS}
            out.append((match.start(), place, span))
    return [span for *_, span in sorted(out, key=lambda x: x[:2])]


def _mixed(value: str) -> bool:
    return all(re.search(part, value) for part in ("[A-Z]", "[a-z]", "[0-9]"))


def _bits(value: str) -> float:
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_secrets(docs: DataFrame, repository: str, owner: str, most_owners: int = MOST_OWNERS) -> DataFrame:
    """Credentials of every document with their spread over the corpus.

    ``docs`` has doc_id (bigint), text and the columns named by ``repository``
    and ``owner``, which may be doc_id itself; other columns are ignored. Returns
    one row for each input row: doc_id and ``spans``, by start, then kind, with
    kind, start and end in code points (end exclusive), found text,
    repositories, owners, and ``live``: varied and of ``most_owners`` at most.
    Repositories of one name but different owners are different; null is a name
    like any other. Null and empty texts have no spans.
    """
    @F.pandas_udf(f"array<struct<{_SPAN.replace(' ', ': ').replace(',: ', ', ')}>>")
    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(candidates, na_action=None)

    rows = in_small_batches(docs).select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), scan(F.col("text").cast("string")).alias("spans"))
    rows = stored(rows, "secrets")
    uses = rows.select("row", "repository", "owner", F.posexplode("spans")).withColumn("value", F.sha2("col.value", 256)).drop("col")
    # Distinct first: a value in a third of all documents is spread over its repositories, then one row for each owner.
    spread = uses.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("n"))
    spread = spread.groupBy("value").agg(F.sum("n").alias("repositories"), F.count("*").alias("owners"))
    known = uses.join(spread, "value").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "repositories", "owners"))).alias("known"))
    spans = F.expr(f"""filter(zip_with(spans, coalesce(known, array()), (s, k) -> struct(s.kind, s.start, s.end, s.found, k.repositories, k.owners,
        s.varied and k.owners <= {int(most_owners)} as live)), s -> s.kind <> 'opaque' or s.live and s.owners = 1)""")
    return rows.join(known, "row", "left").select("doc_id", spans.alias("spans"))
