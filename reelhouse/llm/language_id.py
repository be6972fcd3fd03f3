"""Language identification with error-correcting output codes.

Each language gets a codeword.  One binary classifier per bit weighs the
letter trigrams of a text; the language whose codeword loses least on the
classifiers' outputs wins, each loss weighted by how well the classifier
separates that language.  A narrow win is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text_arrays import lower_table, row_numbers, slices, text_bytes
from reelhouse.llm.training_rows import remainder, sampled
from reelhouse.sources.catalogue import read_table

UNKNOWN, SAMPLE_ROWS, BUCKET_BITS = "und", 10_000, 15
#: Trigrams beyond this many add no further certainty.
EVIDENCE = 60
#: Least lead in loss over the second language.
MARGIN = 0.1


def _letters() -> np.ndarray:
    """Lower-cases A-Z and turns digits and marks into spaces."""
    table = lower_table()
    table[[b for b in range(128) if not chr(b).isalpha()]] = 32
    return table


def _trigrams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every letter trigram and its text's row; words at a text's edges are padded."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), " ", "")
    data, bounds = text_bytes(padded)
    codes, rows = letters[data].astype(np.uint32), row_numbers(bounds)
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    inside = (rows[:-2] == rows[2:]) & (grams != 0x202020)
    return (grams[inside] * np.uint32(2_654_435_761)) >> np.uint32(32 - BUCKET_BITS), rows[:-2][inside]


def _counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language over a task's rows."""
    letters, counts = _letters(), {}
    for part in slices(batches):
        buckets, rows = _trigrams(part.column("text"), letters)
        languages = part.column("lang").dictionary_encode()
        own = languages.indices.to_numpy(zero_copy_only=False)[rows]
        for number, language in enumerate(languages.dictionary.to_pylist()):
            counts[language] = counts.get(language, 0) + np.bincount(buckets[own == number], minlength=1 << BUCKET_BITS)
    for language, found in counts.items():
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(there), "bucket": pa.array(there, pa.int32()), "n": found[there]})


def codewords(classes: int) -> np.ndarray:
    """One row of 1 and -1 per class: all splits of few classes, far-apart random ones of many."""
    if classes <= 5:
        splits = range(1, 1 << max(classes - 1, 0))
        return np.array([[-1 if k and s >> (k - 1) & 1 else 1 for s in splits] for k in range(classes)], float).reshape(classes, -1)
    draw, best, apart = np.random.default_rng(11), None, -1
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], (classes, 8 * int(np.ceil(np.log2(classes)))))
        code = code[:, np.abs(code.sum(0)) < classes]
        least = ((code.shape[1] - code @ code.T) / 2 + np.eye(classes) * code.shape[1]).min()
        if least > apart:
            best, apart = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # of each bucket for each bit
    trust: np.ndarray  # in each bit for each language
    likeness: np.ndarray  # of each bucket to each language: log of its share against an even one


def fit(docs: DataFrame, usable: Column, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn from about ``sample_rows`` documents with a language for which ``usable`` holds."""
    known = sampled(docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()), sample_rows)
    table = (
        known.select("lang", "text").mapInArrow(_counter, "lang string, bucket int, n long")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most one row per language and bucket
    )
    languages = sorted(table["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((1 << BUCKET_BITS, 0)), np.zeros((0, 0)), np.zeros((0, 0)))
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.05)
    np.add.at(counts, (np.searchsorted(languages, table["lang"]), table["bucket"].to_numpy(int)), table["n"])
    shares = counts / counts.sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = np.stack([np.log(shares[b > 0].mean(0)) - np.log(shares[b < 0].mean(0)) for b in code.T], 1) if code.size else np.zeros((1 << BUCKET_BITS, 0))
    trust = np.maximum(code * (shares @ weights), 0) + 1e-6
    return LanguageModel(languages, code, weights.astype(np.float32), trust / trust.sum(1, keepdims=True), np.log(shares * shares.shape[1]).astype(np.float32))


def _decode(model: LanguageModel, texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its probability, whether it is ambiguous and whether it is foreign to all, for each text."""
    buckets, rows = _trigrams(texts, letters)
    found = np.bincount(rows, minlength=len(texts))
    bits = np.stack([np.bincount(rows, w[buckets], len(texts)) for w in model.weights.T], 1) if model.code.size else np.zeros((len(texts), 0))
    bits *= (np.minimum(found, EVIDENCE) / np.maximum(found, 1))[:, None]
    losses = np.stack([np.logaddexp(0, -bits * word) @ trust for word, trust in zip(model.code, model.trust)], 1)
    order = np.sort(losses, 1)
    lead = order[:, 1] - order[:, 0] if losses.shape[1] > 1 else np.full(len(texts), np.inf)
    best = losses.argmin(1)
    likeness = np.bincount(rows, model.likeness[best[rows], buckets], len(texts))
    return best, 1 / np.exp(order[:, :1] - losses).sum(1), lead < MARGIN, (found >= EVIDENCE) & (likeness < 0)


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang_pred, score, ambiguous, foreign) of a text column.

    A text is foreign if even its best language explains its trigrams worse
    than chance.  A null text and one without a letter are ``und`` with
    score 0; so is every text if the model knows no language.
    """
    kind = "struct<lang_pred:string,score:double,ambiguous:boolean,foreign:boolean>"

    @F.arrow_udf(kind)
    def identify(texts: pa.Array) -> pa.Array:
        letters, names, parts = _letters(), np.array(model.languages, object), []
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            best, *found = _decode(model, part.column(0), letters)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(names[best], pa.string()), *map(pa.array, found)], names=["lang_pred", "score", "ambiguous", "foreign"]
            ))
        flags = [("ambiguous", pa.bool_()), ("foreign", pa.bool_())]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), *flags]))

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"), F.lit(False).alias("foreign"))
    if not model.languages:
        return unknown
    return F.when(_has_letters(text), identify(text)).otherwise(unknown)


def _has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def in_known_language(text: Column, model: LanguageModel) -> Column:
    """Whether a text has letters and is not foreign to all languages of the model, if that knows any."""
    return _has_letters(text) & ~predicted_language(text, model)["foreign"]


def trained(docs: DataFrame) -> LanguageModel:
    """A model of the documents' languages that leaves a third of them held out."""
    return fit(docs, remainder(3) != 1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every text of ``documents``: doc_id, held_out, lang_pred, score, ambiguous."""
    docs = read_table(spark, root, "documents", "doc_id", "text", "lang")
    found = docs.select("doc_id", F.coalesce(remainder(3) == 1, F.lit(False)).alias("held_out"), predicted_language(F.col("text"), trained(docs)).alias("p"))
    return found.select("doc_id", "held_out", "p.lang_pred", "p.score", "p.ambiguous")
