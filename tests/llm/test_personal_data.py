import re

from pyspark.sql import functions as F

from reelhouse.llm.personal_data import KINDS, SpanTrees, document_personal_data, personal_spans, redacted, span_text
from tests.llm.samples import no_documents, odd_documents

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    """Base spans by plain patterns and checks."""
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = [True, kind != 1 or max(map(int, match[0].split("."))) <= 255, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15]
            if valid[kind]:
                spans.append((match.start(), kind, match.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


# Made-up addresses and numbers.
TEXTS = [
    "mail ab.c@mail.example.com, or x@y", "é👩 a@b.c_d@e.f a@b.c-d@e.f @a.b a@@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.255", "1..2.3.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (456) 555-2186 +12 +123456789012345678", "+4111111111111111 4111111111111111+49 30 1234567",
    "a" * 30_000 + "@", "1 " * 30_000, "1." * 20_000, "﷐ 1.2.3.4 ﷐", "", None,
]


def test_base_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    rows = personal_spans(docs).withColumn("base", span_text(F.col("base"))).collect()
    assert {r.doc_id: r.base for r in rows} == {i: plain_spans(t or "") for i, t in enumerate(TEXTS)}
    for row in rows:
        assert [row[f"n_{k}"] for k in KINDS] == [row.base.count(f"{k}:") for k in KINDS]
    kept = redacted(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()}[0] == "mail [EMAIL], or x@y"


def test_proposals_like_known_spans_are_added(spark):
    known = [(i, f"call +1 (456) 555-{i:04d} now") for i in range(60)]
    docs = spark.createDataFrame([*known, (99, "call (456) 555-0199 now"), (100, "order 12345678 sent")], "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_spans(docs).select("doc_id", span_text(F.col("found")).alias("s")).collect()}
    assert found[0] == "phone:5:22" and found[100] == ""


def test_numbers_side_by_side_are_found(spark):
    """Made-up numbers that are one run of digits for the base patterns."""
    card, other, phone = "4111111111111111", "5500005555555559", "+1 (456) 555-0199"
    spaced = ["4111 1111 1111 1111", "5500 0055 5555 5559"]
    known = [(i, f"call +1 (456) 555-{i:04d} now or pay {card} today") for i in range(60)]
    parts = {
        100: [card, other], 101: spaced, 102: ["2024", *spaced], 103: [phone, "190.137.223.204"], 104: [phone, card, other], 105: [card, "12345"],
    }
    docs = spark.createDataFrame([*known, *((i, f"see {' '.join(p)} here") for i, p in parts.items())], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_spans(docs).collect()}
    texts = {r.doc_id: r.text for r in redacted(docs).collect()}
    for i, wanted in parts.items():
        text = f"see {' '.join(wanted)} here"
        found = [text[s.start : s.end] for s in rows[i].found]
        assert found == [p for p in wanted if p not in ("2024", "12345")], (i, found)
    assert {i: texts[i] for i in parts} == {
        100: "see [CARD] [CARD] here", 101: "see [CARD] [CARD] here", 102: "see 2024 [CARD] [CARD] here",
        103: "see [PHONE] [IP] here", 104: "see [PHONE] [CARD] [CARD] here", 105: "see [CARD] 12345 here",
    }


def test_trees_learn_a_combination():
    table = [([a, b], 50, 50 * (a == 1 and b == 2)) for a in range(3) for b in range(3)]
    trees = SpanTrees(table)
    scores = {tuple(f): sum(trees.rate * trees._value(t, f) for t in trees.trees) for f, _, _ in table}
    assert [f for f, s in scores.items() if s >= trees.threshold] == [(1, 2)]
    assert SpanTrees([]).trees == []


def test_odd_rows_and_empty_tables(spark, odd):
    assert personal_spans(odd_documents(spark)).count() == odd_documents(spark).count()
    assert personal_spans(no_documents(spark)).collect() == []
    assert document_personal_data(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()
