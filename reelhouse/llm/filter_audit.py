"""What each quality filter removes, alone and in every order of the filters.

A counting Bloom filter over all texts shows which texts are surely unique.
Only the others are grouped by their whole text to find the first document
of each.  Every document then has a mask of the filters that it fails, and
counts per mask answer all orders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

#: A check gets a text's words, its UTF-8 bytes and its number of code points, and says whether it fails.
Check = Callable[[list[bytes], bytes, int], bool]
CHECKS: dict[str, Check] = {
    "A": lambda words, data, characters: len(words) < 200,
    "B": lambda words, data, characters: 100 * len(set(words)) < 50 * len(words),
    "C": lambda words, data, characters: 100 * (len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))) > 2 * characters,
    "D": lambda words, data, characters: len(data.translate(None, b"#$%&*|")) < len(data),
}
REPEAT = "E"
#: Counters for each document, and the most of them.  The list of repeated counters takes a bit each and goes to every
#: task: 128 MB at most.  Beyond about 67 million documents fewer texts are cleared and more are grouped.
COUNTERS, MOST_COUNTERS = 16, 1 << 30


def _slots(hashes: np.ndarray, counters: int) -> np.ndarray:
    """The two counters of each text, from the halves of its hash."""
    hashes = hashes.view(np.uint64)
    second = hashes * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))
    return (np.stack([hashes >> np.uint64(20), second >> np.uint64(20)]) % np.uint64(counters)).view(np.int64)


def _sketch(counters: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counters of a partition that are not zero; two stands for more."""
        found = [_slots(batch.column(0).to_numpy(zero_copy_only=False), counters).ravel() for batch in batches]
        slots, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
        for start in range(0, len(slots), 100_000):
            part = slice(start, start + 100_000)
            yield pa.RecordBatch.from_arrays([pa.array(slots[part]), pa.array(np.minimum(counts[part], 2))], names=["slot", "n"])

    return sketch


def possible_repeat(docs: DataFrame, identity: str, counters: int | None = None) -> Column:
    """Whether a row's hash may occur again: false only where it surely does not.

    ``identity`` is a column of 64-bit hashes without nulls.
    """
    counters = counters or min(max(64, docs.count() * COUNTERS), MOST_COUNTERS)
    merged = docs.select(identity).mapInArrow(_sketch(counters), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    words = merged.groupBy(F.expr("slot div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(counters // 64 + 1, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def repeated(hashes: pd.Series) -> pd.Series:
        slots = _slots(hashes.to_numpy(np.int64), counters).view(np.uint64)
        return pd.Series((shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).all(0))

    return repeated(identity)


def failed_checks(text: Column, checks: dict[str, Check]) -> Column:
    """Bits of the checks that a text fails, the first check's lowest."""
    bits = [(1 << number, check) for number, check in enumerate(checks.values())]

    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        def mask(text: str) -> int:
            data = text.encode()
            words = data.split()  # bytes split at ASCII white space only
            return sum(bit for bit, check in bits if check(words, data, len(text)))

        return pd.Series([mask(text) for text in texts], dtype="int32")

    return failed(text)


def _orders(spark: SparkSession, names: list[str]) -> DataFrame:
    """For each mask, order of the filters and step: the step's own bit and the bits before it."""
    bit = {name: 1 << number for number, name in enumerate(names)}
    steps = [
        ("".join(order), step + 1, bit[order[step]], sum(bit[name] for name in order[:step]))
        for order in permutations(names) for step in range(len(order))
    ]
    masks = F.explode(F.sequence(F.lit(0), F.lit((1 << len(names)) - 1))).alias("mask")
    return spark.createDataFrame(steps, "filter_order string, step int, own int, earlier int").select("*", masks)


def filter_interactions(docs: DataFrame, labels: DataFrame, checks: dict[str, Check] | None = None, counters: int | None = None) -> DataFrame:
    """Count what every filter removes at each step of every order of the filters.

    ``docs`` needs doc_id, text and source, ``labels`` doc_id, quality and
    toxic; extra columns are ignored.  To the ``checks`` comes one more
    filter, E: a text that a document of smaller doc_id also has.  Null
    texts count as empty, null sources as ''.  A row without doc_id comes
    after all others and has no labels.

    Returns a row for each part (source), filter_order and step, with
    numbers of documents: kept, removed, redundant (fail the filter but
    were removed before), unique_fails (fail no other filter), good_lost and
    toxic_lost (removed here, by label), and shapley: those that the step's
    filter removes, summed over all orders.
    """
    checks = CHECKS if checks is None else checks
    names, last = [*checks, REPEAT], F.lit((1 << 63) - 1)
    scratch = Scratch(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        F.coalesce("doc_id", last).alias("id"), F.coalesce("source", F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("identity")
    )
    maybe = possible_repeat(docs, "identity", counters)
    first = docs.where(maybe).groupBy("text").agg(F.min("id").alias("id")).select("id", F.xxhash64("text").alias("identity"), F.lit(True).alias("first"))
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    repeated = F.when(F.col("maybe") & F.col("first").isNull(), 1 << len(checks)).otherwise(0)
    counts = scratch.save(
        docs.select("id", "part", "identity", failed_checks(F.col("text"), checks).alias("failed"), maybe.alias("maybe"))
        .join(first.distinct(), ["id", "identity"], "left")
        .join(marks, "id", "left")
        .groupBy("part", F.col("failed").bitwiseOR(repeated).alias("mask"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    )
    removed, fails = "mask & own > 0 and mask & earlier = 0", "mask & own > 0"

    def total(name: str, condition: str, number: str = "n") -> Column:
        return F.expr(f"cast(coalesce(sum(case when {condition} then {number} end), 0) as long)").alias(name)

    # The orders are a fixed table of filters! * filters * 2^filters rows.
    return counts.join(F.broadcast(_orders(docs.sparkSession, names)), "mask").groupBy("part", "filter_order", "step").agg(
        total("kept", "mask & (own | earlier) = 0"),
        total("removed", removed),
        total("redundant", "mask & own > 0 and mask & earlier > 0"),
        total("unique_fails", "mask = own"),
        total("good_lost", removed, "good"),
        total("toxic_lost", removed, "toxic"),
        total("shapley", fails, f"n * ({factorial(len(names))} div bit_count(mask))"),
    )


def document_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Filter interactions over the whole ``documents`` and ``labels`` tables."""
    return filter_interactions(read_table(spark, root, "documents", "doc_id", "text", "source"), read_table(spark, root, "labels"))
