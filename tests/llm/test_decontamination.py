import gc
import random
import weakref

from reelhouse.llm import decontamination
from reelhouse.llm.decontamination import allowed_edits, contaminated_documents, without_benchmark
from tests.llm.samples import no_documents, odd_documents


def plain_edits(item, text):
    """Fewest word edits between the item and any passage of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (word != other), row[j + 1] + 1, new[-1] + 1))
        row = new
    return min(row)


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["new"], [words[at], "new"]])
    return words


def test_matches_equal_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)] + ["the"] * 100
    items = [rng.choices(vocabulary, k=rng.randrange(10, 60)) for _ in range(25)]
    docs = []
    for i in range(150):
        text = rng.choices(vocabulary, k=rng.randrange(0, 300))
        if i % 3:
            at, item = rng.randrange(len(text) + 1), rng.choice(items)
            text[at:at] = edited(item, rng.randrange(0, max(1, len(item) // 5)), rng)
        docs.append(text)
    table = spark.createDataFrame([(i, " ".join(t).replace("the w1", "The, W1")) for i, t in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, ""), (92, "the"), (None, "the w1 w2")], "item_id long, text string")
    want = {}
    for i, text in enumerate(docs):
        for k, item in enumerate(items):
            edits = plain_edits(item, text)
            if edits <= allowed_edits(len(item)):
                want[i, k] = edits
    got = {(r.doc_id, r.item_id): r.edits for r in contaminated_documents(table, benchmark).collect()}
    assert set(got) <= set(want) and len(got) >= 0.97 * len(want) > 80
    assert all(got[pair] >= want[pair] for pair in got)
    assert all(pair in got for pair in want if want[pair] == 0)
    assert {r.doc_id for r in without_benchmark(table, benchmark).collect()} == set(range(150)) - {i for i, _ in got}


def test_one_block_is_held_at_a_time(spark, monkeypatch):
    texts = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(8)]
    docs = spark.createDataFrame([*enumerate(texts), (99, "a text without any item in it")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    index, blocks = decontamination.index_items, []

    def tracked(ids, texts):
        gc.collect()
        assert all(block() is None for block in blocks)
        items = index(ids, texts)
        blocks.append(weakref.ref(items))
        return items

    monkeypatch.setattr(decontamination, "index_items", tracked)
    found = contaminated_documents(docs, benchmark, block_bytes=200)
    assert len(blocks) > 1 and sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(8)]
    assert [r.doc_id for r in without_benchmark(docs, benchmark, block_bytes=200).collect()] == [99]


def test_odd_texts_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "long long long long long"), (2, "same text")], "item_id long, text string")
    found = contaminated_documents(odd_documents(spark), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(39, 2, 0), (39, 2, 0), (42, 2, 0), (45, 1, 0)]
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated_documents(odd_documents(spark), none).collect() == []
    assert without_benchmark(odd_documents(spark), none).columns == odd_documents(spark).columns
    assert contaminated_documents(no_documents(spark), benchmark).collect() == []


def test_short_and_unspaced_items(spark):
    items = ["forty two", "Paris", "日本の首都はどこですか、答えてください", "東京"]
    texts = ["it is Forty-two, I think", "forty and two", "Paris", "in Paris", "問題。日本の首都はどこですか、答えてください。以上", "日本の首都はどこですか答えてくださいね", "京都と東京です", "京の東", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (2, 1), (4, 2), (5, 2), (6, 3)}
