"""Personal data against the same rules in Python's re. All data here is made up for the test."""

import random
import re

from roadmetrics.llm.pii import find_spans, mask_spans

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def expected(text):
    return [(k, m.start(), m.end()) for k, p in BASE.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def spans(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    out = {r.doc_id: r for r in mask_spans(find_spans(df)).collect()}
    return [out[i] for i in range(len(texts))]


def test_base_kinds_equal_a_plain_search(spark):
    rng = random.Random(5)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "10.0.0.1", "300.1.1.1", "010.000255.3.4", "1.2.3.4.5.6.7.8", "+49 (30) 123-4567",
              "+1", "+12 ", "a@b.c", "a@b.c_d@e.f", "x.y+z@q-r.co.uk.", "@", ".", "-", " ", "é", "🙂", "a", "7", "12", "\n", "+", "(", "a@b", "00", "word "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(3000)]
    texts += [None, "", "a" * 60000, "1" * 60000, "a." * 20000 + "@", "+1" + " " * 30000, "a@" + "b." * 20000]
    for text, row in zip(texts, spans(spark, texts)):
        got = [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE]
        assert got == expected(text), text
        assert all(text[s.start : s.end] == s.found for s in row.spans)


def test_checked_kinds_context_and_masks(spark):
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "GB82WEST12345698765433", "DE89370400440532013000", "my ssn is 123-45-6789", "part 123-45-6789", "mail me: a@b.co or +49 30 1234567"]
    rows = spans(spark, texts)
    assert [[s.kind for s in r.spans] for r in rows] == [["iban"], [], ["iban"], ["ssn"], [], ["email", "phone"]]
    assert [r.text for r in rows][0] == "pay to [IBAN] now"
    assert rows[5].text == "mail me: [EMAIL] or [PHONE]"
    assert round(rows[5].spans[0].score, 6) == 1.0
