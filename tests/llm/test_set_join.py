import random

import pyarrow as pa

from reelhouse.llm import set_join
from reelhouse.llm.set_join import SegmentHasher, _word_hasher, gram_sets, similar_groups
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_groups(texts, percent=90):
    """Smallest id reachable, by comparing all pairs of whole sets."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    while changed := [(a, b) for a, b in links if group[a] != group[b]]:
        for a, b in changed:
            group[a] = group[b] = min(group[a], group[b])
    return group, {i: len(s) for i, s in sets.items()}


def edited_copies(rng, copies, words, edits):
    """Copies of one text, each with a few more changed words than the last."""
    text = rng.choices([f"w{i}" for i in range(3000)], k=words)
    for _ in range(copies):
        yield " ".join(text)
        for _ in range(edits):
            text[rng.randrange(words)] = f"new{rng.randrange(10**6)}"


def test_sets_of_odd_texts():
    texts = [*ODD_TEXTS, "a b", "a b c", "A B C a b c a b c"]
    grams, bounds = gram_sets(pa.array(texts), _word_hasher())
    assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(plain_set(t)) for t in texts]
    assert grams[bounds[-2] : bounds[-1]].tolist() == sorted(grams[bounds[-2] : bounds[-1]].tolist())


def test_similar_sets_share_a_segment():
    rng, hasher = random.Random(4), SegmentHasher(80)
    import numpy as np

    for size in [*range(1, 60), 500, 5000]:
        grams = rng.sample(range(1 << 62), 2 * size)
        for _ in range(5):
            added, dropped = rng.randrange(size // 4 + 1), rng.randrange(size // 5 + 1)
            other = grams[dropped : size + added]
            if 100 * (size - dropped) >= 80 * (size + added) and added + dropped:
                a, b = (set(hasher.keys(np.array(sorted(s), np.uint64)).tolist()) for s in (grams[:size], other))
                assert a & b


def test_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    texts = [None, "", " ", "one", "ONE", "one two", "x y z", "x y z"]
    for words, edits in ((12, 1), (40, 1), (200, 2), (200, 5), (900, 8)):
        texts += edited_copies(rng, 12, words, edits)
    texts += [t + " " + " ".join(rng.choices("abcdefghij", k=150)) for t in edited_copies(rng, 10, 60, 0)]  # a shared passage links nothing
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, size int").repartition(3)
    groups, sizes = plain_groups(dict(enumerate(texts)))
    assert 1 < len(set(groups.values())) < len(texts) - 20
    for part in (512, 4):  # the second deals groups into several parts
        monkeypatch.setattr(set_join, "PART_DOCS", part)
        got = similar_groups(docs).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: r.component_id for r in got} == groups
        assert {r.doc_id: r.n_shingles for r in got} == sizes


def test_odd_and_no_documents(spark):
    rows = similar_groups(odd_documents(spark)).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    groups, _ = plain_groups({i * 3: t for i, t in enumerate(ODD_TEXTS)})
    assert {r.doc_id: r.component_id for r in rows} == groups | {None: None}
    assert similar_groups(no_documents(spark)).collect() == []
