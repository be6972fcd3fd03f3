import random
import re
from collections import Counter, defaultdict

from reelhouse.llm.source_divergence import source_divergences
from tests.llm.samples import no_documents, odd_documents


def plain_divergences(rows, least, top):
    """The same report from whole counts in one process."""
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = sorted(s for of, s in groups if of == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(groups[lang, s]) for s in sources}
        whole = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            parts = {
                "pair": [(sum(apart(own[s][t], own[o][t]) for t in kept), o) for o in sources if o != s],
                "term": [(apart(own[s][t], whole[t]), t) for t in kept if groups[lang, s][t] and own[s][t] > whole[t]],
            }
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[0], i[1].encode()))
                out |= {(lang, s, part, item, value, r) for r, (value, item) in enumerate(items, 1) if part == "pair" or r <= top}
    return out


def test_equals_plain_counts(spark):
    rng = random.Random(5)
    words = [*"abcdefgh", "Été", "ÉTÉ", "été", "日本", "x-y", "don't", "STRASSE", "straße"]
    rows = [(None, None, None), ("", "en", None), ("12 3", "xx", "only"), ("12 3", "xx", "other")]
    for _ in range(300):
        text = " ".join(rng.choices(words, k=rng.randrange(40)))
        rows.append((text, rng.choice(["en", "fr", None]), rng.choice(["hot", "hot", "hot", "b", "c", None])))
    rows += rows[:50]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(5)
    for held in (3, 100_000):
        got = source_divergences(docs, min_documents=4, top_terms=3, held=held).collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_divergences(rows, 4, 3)


def test_counts_beyond_sixty_four_bits(spark):
    from reelhouse.llm.source_divergence import _share

    row = spark.range(1).selectExpr("id + 9000000000000000 as n", "id + 9000000000000007 as total", "id + 5 as terms").selectExpr(_share("n", "total"))
    assert row.first()[0] == 1 + 10**9 * (9000000000000000 + 2) // (9000000000000007 + 10)


def test_odd_and_no_documents(spark):
    from pyspark.sql import functions as F

    odd = odd_documents(spark).withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.col("start"))
    rows = [(r.text, r.lang, r.source) for r in odd.collect()]
    assert {tuple(r) for r in source_divergences(odd, 1).collect()} == plain_divergences(rows, 1, 10)
    assert source_divergences(no_documents(spark).selectExpr("text", "text as lang", "text as source")).count() == 0
