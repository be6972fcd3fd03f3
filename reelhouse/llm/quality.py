"""Text quality by naive Bayes support vectors.

A text's n-gram indicators are scaled by how much more often good texts
have them than bad ones (log-count ratios).  A linear hinge-loss model is
fitted on those values by dual coordinate descent, and its output is
calibrated to a probability.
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
from reelhouse.llm.training_rows import labelled_texts, remainder
from reelhouse.sources.catalogue import read_table

BITS, SAMPLE_ROWS, GOOD_FROM = 18, 4_000, 0.3


class Indicators:
    """Distinct n-gram features per text: words, word shapes, pairs of shapes and immediate repeats."""

    def __init__(self):
        self.exact, self.shape = WordHasher(word_marks=True, fold_case=False), WordHasher(word_marks=True)
        self.shape.fold = self.shape.fold.copy()
        for first, last, code in ((65, 91, 65), (97, 123, 97), (48, 58, 48), (128, 256, 97)):
            self.shape.fold[first:last] = code

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers, ordered by text, and each text's bounds among them."""
        data, bounds = text_bytes(texts)
        words, edges = self.exact.words(data, bounds)
        shapes, _ = self.shape.words(data, bounds)
        rows = row_numbers(edges)
        same_row = rows[1:] == rows[:-1]
        pairs = (shapes[:-1] * np.uint64(0x9FB21C651E98DF25) + shapes[1:]) * np.uint64(0xD6E8FEB86659FD93)
        repeats = same_row & (words[1:] == words[:-1])
        features = np.concatenate([words, shapes * np.uint64(3), pairs[same_row], np.full(int(repeats.sum()), 7, np.uint64)])
        owners = np.concatenate([rows, rows, rows[1:][same_row], rows[1:][repeats]])
        found = np.unique(owners.astype(np.int64) << BITS | (features >> np.uint64(64 - BITS)).astype(np.int64))
        return found & ((1 << BITS) - 1), np.searchsorted(found >> BITS, np.arange(len(texts) + 1))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    indicators = Indicators()
    for part in slices(batches):
        features, bounds = indicators(part.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features, pa.int32()))
        yield pa.RecordBatch.from_arrays([part.column("label"), lists], names=["label", "features"])


@dataclass
class QualityModel:
    weights: np.ndarray  # log-count ratio times hinge weight of each feature, then the bias
    slope: float
    offset: float


def fit(texts: DataFrame) -> QualityModel:
    """Fit on a bounded table (label 0 or 1, text).  With one label only, every text scores that label's share."""
    table = texts.select("label", "text").mapInArrow(_extract, "label int, features array<int>").toPandas()
    labels = np.where(table["label"].to_numpy(int) > 0, 1, -1) if len(table) else np.zeros(0, int)
    rows = [np.asarray(f, int) for f in table["features"]]
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros((1 << BITS) + 1), 0.0, 3.0 if not len(labels) or labels[0] > 0 else -3.0)
    counts = np.ones((2, 1 << BITS))
    for label, row in zip(labels, rows):
        counts[int(label > 0), row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    ratios[counts.sum(0) < 5] = 0.0  # seen in under three texts
    scaled = [(row, ratios[row] / np.sqrt(max(len(row), 1))) for row in rows]
    halves = np.arange(len(rows)) % 2
    cost = balanced_cost(labels, 1.0)
    held = np.zeros(len(rows))
    for half in (0, 1):  # scores for the calibration come from the half not trained on
        own = np.flatnonzero(halves == half)
        weights = fit_hinge([scaled[i] for i in own], labels[own], 1 << BITS, cost[own])
        other = np.flatnonzero(halves != half)
        held[other] = decision([scaled[i] for i in other], weights)
    weights = fit_hinge(scaled, labels, 1 << BITS, cost)
    slope, offset = fit_sigmoid(held, labels)
    return QualityModel(np.append(weights[:-1] * ratios, weights[-1]), slope, offset)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        indicators, parts = Indicators(), [np.zeros(0)]
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            features, bounds = indicators(part.column(0))
            sums = np.concatenate([[0], np.cumsum(model.weights[features])])
            total = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1))
            parts.append(sigmoid(model.slope * (total + model.weights[-1]) + model.offset))
        return pa.array(np.concatenate(parts))

    return score(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents", "doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit(labelled_texts(docs, labels, remainder(5) != 0, SAMPLE_ROWS))
    return docs.select(
        "doc_id", F.coalesce(remainder(5) == 0, F.lit(False)).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
