"""Toxic documents by a chain of linear classifiers, one per category.

Categories are predicted one after another.  Each classifier sees a text's
words and the probabilities of the categories before it, so it can use
that one kind of abuse often comes with another.  In training those
probabilities come from models that did not see the text (out-of-fold), as
they will when new texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.linear import balanced_cost, decision, fit_hinge, fit_sigmoid, sigmoid
from reelhouse.llm.text_arrays import WordHasher, row_numbers, slices, text_bytes
from reelhouse.llm.training_rows import labelled_texts
from reelhouse.sources.catalogue import read_table

BITS, KEPT_WORDS, FOLDS, TOXIC_FROM = 22, 2_000, 3, 0.5
SAMPLE_ROWS = 6_000  # labelled texts to fit on
TELLING_FROM = 6.6  # chi-square of a word that a model uses


@dataclass
class Chain:
    categories: list[str]
    words: np.ndarray  # sorted hash buckets that the models use
    weights: np.ndarray  # per category: words, earlier categories, bias
    slopes: np.ndarray  # per category: slope and offset of the probability


def _distinct_words(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word buckets, ordered by text, and each text's bounds among them."""
    hashes, edges = hasher.words(*text_bytes(texts))
    found = np.unique(row_numbers(edges) << BITS | (hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return found & ((1 << BITS) - 1), np.searchsorted(found >> BITS, np.arange(len(texts) + 1))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for part in slices(batches):
        words, bounds = _distinct_words(hasher, part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("labels"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words, pa.int32()))], names=["labels", "words"]
        )


def _telling_words(rows: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """For each category, the word buckets that differ most between texts with and without it (chi-square)."""
    chosen = []
    totals = np.bincount(np.concatenate(rows), minlength=1 << BITS).astype(float)
    common = np.flatnonzero(totals >= 3)
    for column in labels.T:
        share = column.mean()
        inside = np.bincount(np.concatenate([r for r, y in zip(rows, column) if y] or [np.zeros(0, int)]), minlength=1 << BITS)
        expected = totals[common] * share
        score = (inside[common] - expected) ** 2 / np.maximum(expected * (1 - share), 1e-9)
        best = np.argsort(-score)[:KEPT_WORDS]
        chosen.append(np.sort(common[best[score[best] > TELLING_FROM]]))
    return chosen


def fit(texts: DataFrame, categories: list[str]) -> Chain:
    """Fit on a bounded table with ``text`` and a 0/1 column per category, in chain order."""
    flags = F.array(*[F.coalesce(F.col(c).cast("int"), F.lit(0)) for c in categories]).alias("labels")
    table = texts.select(flags, "text").mapInArrow(_extract, "labels array<int>, words array<int>").toPandas()
    labels = np.array([np.asarray(x) for x in table["labels"]], int).reshape(-1, len(categories))
    rows = [np.asarray(w, int) for w in table["words"]]
    telling = _telling_words(rows, labels) if len(rows) else [np.zeros(0, int)]
    words = np.unique(np.concatenate(telling))
    size, fold = len(words) + len(categories), np.arange(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    weights, slopes = np.zeros((len(categories), size + 1)), np.tile([0.0, -30.0], (len(categories), 1))
    for k in range(len(categories)):
        signs = np.where(labels[:, k] > 0, 1, -1)
        if len(set(signs.tolist())) == 2:
            # Words that only tell of other categories would let the model learn its texts by heart.
            seen = [np.searchsorted(words, r[np.isin(r, telling[k])]) for r in rows]
            own = [(np.append(s, len(words) + np.arange(k)), np.append(np.ones(len(s)), p)) for s, p in zip(seen, earlier)]
            cost, held = balanced_cost(signs, 1.0), np.zeros(len(rows))
            for f in range(FOLDS):
                rest, out = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                held[out] = decision([own[i] for i in out], fit_hinge([own[i] for i in rest], signs[rest], size, cost[rest]))
            weights[k], slopes[k] = fit_hinge(own, signs, size, cost), fit_sigmoid(held, signs)
            probability = sigmoid(slopes[k, 0] * held + slopes[k, 1])
        else:  # nothing to tell apart: the category never or always holds
            slopes[k, 1] = 30.0 if len(signs) and signs[0] > 0 else -30.0
            probability = np.full(len(rows), float(slopes[k, 1] > 0))
        earlier = np.column_stack([earlier, probability])
    return Chain(categories, words, weights, slopes)


def category_probabilities(text: Column, chain: Chain) -> Column:
    """Array of probabilities, one per category; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        hasher, number = WordHasher(), len(chain.categories)
        place = np.full(1 << BITS, -1, np.int32)
        place[chain.words] = np.arange(len(chain.words))
        parts = []
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            hashes, edges = hasher.words(*text_bytes(part.column(0)))
            known = place[(hashes >> np.uint64(64 - BITS)).astype(np.int64)]
            hits = np.unique(row_numbers(edges)[known >= 0] << BITS | known[known >= 0])
            rows, words = hits >> BITS, hits & ((1 << BITS) - 1)
            found = np.zeros((part.num_rows, number))
            for k in range(number):
                weights = chain.weights[k]
                total = np.bincount(rows, weights[words], part.num_rows) + weights[-1]
                total += found[:, :k] @ weights[len(chain.words) : len(chain.words) + k]
                found[:, k] = sigmoid(chain.slopes[k, 0] * total + chain.slopes[k, 1])
            parts.append(found)
        values = np.concatenate(parts) if parts else np.zeros((0, number))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * number, pa.int32()), pa.array(values.ravel()))

    return score(text)


def toxic_documents(docs: DataFrame, chain: Chain, threshold: float = TOXIC_FROM) -> DataFrame:
    """Documents whose last category, overall toxicity, is at least ``threshold`` likely.

    Returns doc_id and the probability of each category.
    """
    scored = docs.select("doc_id", category_probabilities(F.col("text"), chain).alias("p"))
    return scored.where(F.col("p")[len(chain.categories) - 1] >= threshold).select(
        "doc_id", *[F.col("p")[k].alias(c) for k, c in enumerate(chain.categories)]
    )


def documents_found_toxic(spark: SparkSession, root: str) -> DataFrame:
    """Toxic documents of the whole table, by a chain learned from about ``SAMPLE_ROWS`` labelled ones.

    The labels mark low quality and toxicity.  Whether a text is of low
    quality is predicted first, and helps to tell whether it is toxic.
    """
    docs = read_table(spark, root, "documents", "doc_id", "text")
    labels = read_table(spark, root, "labels", "doc_id", "quality", "toxic")
    texts = labelled_texts(docs, labels, F.lit(True), SAMPLE_ROWS).select("text", "toxic", (F.col("quality") == 0).alias("low_quality"))
    return toxic_documents(docs, fit(texts, ["low_quality", "toxic"]))
