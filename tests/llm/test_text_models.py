import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import language_id, quality, toxicity
from reelhouse.llm.text_arrays import WordHasher, text_bytes
from tests.llm.samples import no_documents, odd_documents


def test_word_hashes_do_not_depend_on_place():
    import pyarrow as pa

    hasher = WordHasher()
    words, bounds = hasher.words(*text_bytes(pa.array(["One two", None, "", "x two, ONE", "two"])))
    assert bounds.tolist() == [0, 2, 2, 2, 5, 6]
    assert words[0] == words[4] and words[1] == words[3] == words[5] and len(set(words.tolist())) == 3


def test_codewords_differ():
    for classes in (1, 2, 4, 9, 40):
        code = language_id.codewords(classes)
        apart = [(code[a] != code[b]).sum() for a in range(classes) for b in range(a)]
        assert len(code) == classes and all(d >= 1 for d in apart)


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert held[0] > 0.98 and held[1] > 200


def test_languages_of_odd_texts(spark, sf001):
    model = language_id.trained(spark.read.parquet(f"{sf001}/documents.parquet"))
    for docs in (odd_documents(spark), no_documents(spark)):
        rows = docs.select("text", language_id.predicted_language(F.col("text"), model).alias("p")).collect()
        assert len(rows) == docs.count()
        for row in rows:
            has_letter = any(c.isalpha() for c in row.text or "")
            assert (row.p.lang_pred == "und") != has_letter and 0 <= row.p.score <= 1
    nothing = language_id.fit(no_documents(spark).withColumn("lang", F.lit(None).cast("string")), F.lit(True))
    assert {r.p.lang_pred for r in odd_documents(spark).select(language_id.predicted_language(F.col("text"), nothing).alias("p")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = scored.where("held_out").join(labels, "doc_id").toPandas()
    good, bad = held[held.quality == 1].score.to_numpy(), held[held.quality == 0].score.to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.95
    assert (held.predicted == held.quality).mean() > 0.9


@pytest.mark.parametrize("labels", [[], [1], [0, 1]])
def test_quality_of_odd_texts(spark, labels):
    texts = spark.createDataFrame([(y, f"plain words {y}") for y in labels], "label int, text string")
    model = quality.fit(texts)
    scores = [r.s for r in odd_documents(spark).select(quality.quality_score(F.col("text"), model).alias("s")).collect()]
    assert len(scores) == odd_documents(spark).count() and all(0 <= s <= 1 for s in scores)


def toxic_rows(count, seed):
    """Made-up texts: category a has the word grue, b has vorpal, and toxic is either."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        words = rng.choices([f"w{k}" for k in range(300)], k=rng.choice([5, 60, 400]))
        a, b = rng.random() < 0.2, rng.random() < 0.2
        for word, there in (("Grue,", a), ("vorpal", b)):
            if there:
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), int(a), int(b), int(a or b)))
    return rows


def test_chain_finds_toxic_documents(spark):
    schema = "doc_id long, text string, a int, b int, toxic int"
    chain = toxicity.fit(spark.createDataFrame(toxic_rows(600, 1), schema), ["a", "b", "toxic"])
    held = toxic_rows(300, 2)
    found = {r.doc_id: r for r in toxicity.toxic_documents(spark.createDataFrame(held, schema), chain).collect()}
    want = {r[0] for r in held if r[4]}
    assert len(set(found) ^ want) <= 6
    assert np.mean([(found[r[0]].a > 0.5) == bool(r[2]) for r in held if r[0] in found]) > 0.95
    assert toxicity.toxic_documents(odd_documents(spark), chain).collect() == []
    untaught = toxicity.fit(spark.createDataFrame([], schema), ["a", "toxic"])
    assert toxicity.toxic_documents(odd_documents(spark), untaught).collect() == []


def bucket(word, bits):
    """The feature number of one word, taken by itself."""
    import pyarrow as pa

    return int(WordHasher().words(*text_bytes(pa.array([word])))[0][0] >> np.uint64(64 - bits))


def test_chain_probabilities_equal_a_plain_sum_of_weights(spark):
    schema = "doc_id long, text string, a int, b int, toxic int"
    chain = toxicity.fit(spark.createDataFrame(toxic_rows(400, 3), schema), ["a", "b", "toxic"])
    held = toxic_rows(40, 4)
    rows = spark.createDataFrame(held, schema).select("doc_id", toxicity.category_probabilities(F.col("text"), chain).alias("p")).collect()
    scores, known = {r.doc_id: r.p for r in rows}, {int(w): i for i, w in enumerate(chain.words)}
    assert len(scores) == 40
    for doc_id, text, *_ in held:
        earlier = []
        places = {known.get(bucket(w.strip(","), toxicity.BITS)) for w in text.split()} - {None}
        for k, weights in enumerate(chain.weights):
            total = weights[-1] + sum(weights[p] for p in places) + sum(w * p for w, p in zip(weights[len(known):], earlier))
            earlier.append(1 / (1 + np.exp(-(chain.slopes[k, 0] * total + chain.slopes[k, 1]))))
        assert np.allclose(scores[doc_id], earlier, atol=1e-9)


def test_toxicity_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    rows = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").withColumn("low_quality", F.col("quality") == 0)
    chain = toxicity.fit(rows.where("doc_id % 3 != 0"), ["low_quality", "toxic"])
    held = rows.where("doc_id % 3 = 0")
    toxic = {r.doc_id: r.toxic for r in held.select("doc_id", "toxic").collect()}
    found = [toxic[r.doc_id] for r in toxicity.toxic_documents(held, chain).collect()]
    assert sum(found) > 0.8 * sum(toxic.values()) and found.count(0) < 0.1 * len(found)
