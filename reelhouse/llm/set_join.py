"""Near-duplicate groups by the Jaccard similarity of word n-grams.

N-grams are put in one global order, that of their hashes, which is cut
into fragments.  A document's set becomes one segment for each fragment.

* *Candidates.*  Two sets as similar as asked for differ in few n-grams, so
  with more fragments than that some segments are equal.  Documents are
  brought together by the hashes of their segments; no frequent n-gram
  brings two documents together by itself.
* *Overlaps.*  For candidates, common n-grams are counted fragment by
  fragment and the partial counts are summed for each pair.

Only the links that connect a group leave a task, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text_arrays import WordHasher, row_numbers, slices, text_bytes
from reelhouse.operators.components import linked_components
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

WORDS, PERCENT = 3, 90
#: N-grams and documents of a group that one part holds; a task compares two parts.
PART_GRAMS, PART_DOCS = 4_000_000, 512
#: Columns of the matrices that count one fragment's overlaps.
FRAGMENT = 4096
_GROWTH = 1.4


def _word_hasher() -> WordHasher:
    """Hashes words that end only at ASCII white space, with A-Z lower-cased."""
    hasher = WordHasher()
    hasher.classes = np.ones(256, np.uint8)
    hasher.classes[[9, 10, 11, 12, 13, 32]] = 0
    return hasher


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def gram_sets(texts: pa.Array, hasher: WordHasher, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text as ascending 64-bit hashes, one text after another, and the texts' bounds.

    A text of fewer words is one n-gram; one without words has none.
    """
    hashes, bounds = hasher.words(*text_bytes(texts))
    lengths, rows = np.diff(bounds), row_numbers(bounds)
    left = bounds[1:][rows] - np.arange(len(hashes))  # words from here to the text's end
    grams = np.zeros(len(hashes), np.uint64)
    for step in range(words):
        following = np.where(left > step, np.roll(hashes, -step), np.uint64(0))
        grams = _mixed(grams + following + np.uint64(step + 1))
    whole = left >= np.minimum(lengths, words)[rows]
    grams, rows = grams[whole], rows[whole]
    order = np.lexsort((grams, rows))
    grams, rows = grams[order], rows[order]
    first = np.ones(len(grams), bool)
    first[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    return grams[first], np.searchsorted(rows[first], np.arange(len(texts) + 1))


class SegmentHasher:
    """Hashes the segments of a set: similar sets share one of these hashes, unless they are equal.

    Fragments depend on a range of set sizes; a pair meets in the range of
    its smaller set.  Sets with at least ``percent`` similarity differ in
    fewer n-grams than there are fragments, by one and a few spare ones.
    """

    def __init__(self, percent: int = PERCENT):
        self.percent = percent
        self.ranges: list[tuple[int, int, int, np.ndarray]] = []

    def _next_range(self) -> tuple[int, int, int, np.ndarray]:
        """Least and greatest size, spare fragments, and the cuts between fragments."""
        least = self.ranges[-1][1] + 1 if self.ranges else 1
        greatest = max(least, int(least * _GROWTH) - 1)
        differing = (greatest + greatest * 100 // self.percent) * (100 - self.percent) // (100 + self.percent)
        spare = 1 + differing // 50 if differing else 0
        fragments = differing + 1 + spare
        return least, greatest, spare, np.array([(1 << 64) * i // fragments for i in range(1, fragments)], np.uint64)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """One hash for each segment of ascending n-grams.

        Any two sets could share an empty segment.  Empty segments are left
        out while there are no more of them than spare fragments.
        """
        size, keys = len(grams), [np.zeros(0, np.uint64)]
        totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams)])
        while not self.ranges or self.ranges[-1][1] < size:
            self.ranges.append(self._next_range())
        for least, greatest, spare, cuts in self.ranges:
            if size < least:
                break
            if not len(cuts) or size * self.percent > greatest * 100:
                continue
            edges = np.concatenate([[0], np.searchsorted(grams, cuts), [size]])
            filled = np.diff(edges) > 0
            if np.count_nonzero(~filled) > spare:
                filled[:] = True
            place = np.arange(len(filled), dtype=np.uint64) + np.uint64(least << 32)
            keys.append(_mixed(_mixed(place) + totals[edges[1:]] - totals[edges[:-1]])[filled])
        return np.concatenate(keys)


def _profiles(words: int, percent: int):
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size, identity and segment keys of each document's set."""
        hasher, segments = _word_hasher(), SegmentHasher(percent)
        for batch in slices(batches):
            grams, bounds = gram_sets(batch.column("text"), hasher, words)
            sets = [grams[a:b] for a, b in zip(bounds, bounds[1:])]
            sums = [[int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets] for mix in (np.copy, _mixed)]
            keys = [segments.keys(s).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), *map(pa.array, sums), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "size", "sum", "mixed_sum", "keys"],
            )

    return profiles


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common n-grams of every pair of sets.

    The n-grams held by several sets, in their global order, are cut into
    fragments; each fragment's partial overlaps are counted by one matrix
    product and summed for each pair.
    """
    grams, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(grams, kind="stable")
    grams, rows = grams[order], rows[order]
    same = grams[1:] == grams[:-1]
    common = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    grams, rows = grams[common], rows[common]
    columns = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]])) if len(grams) else grams
    total = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, FRAGMENT):
        a, b = np.searchsorted(columns, [start, start + FRAGMENT])
        holds = np.zeros((len(sets), FRAGMENT), np.float32)
        holds[rows[a:b], columns[a:b] - start] = 1
        total += (holds @ holds.T).astype(np.int64)
    return total


def _connecting(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect the same rows as the whole symmetric matrix."""
    rest = np.ones(len(linked), bool)
    for start in range(len(linked)):
        queue = [start] if rest[start] else []
        rest[start] = False
        while queue:
            at = queue.pop()
            near = np.flatnonzero(linked[at] & rest)
            rest[near] = False
            queue += near.tolist()
            yield from ((at, other) for other in near.tolist())


def _linker(words: int, percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among rows (task, doc_id, text) sorted by task; a task's rows may span batches."""
        hasher = _word_hasher()
        current, ids, sets = None, [], []
        for batch in slices(batches):
            grams, bounds = gram_sets(batch.column("text"), hasher, words)
            for task, doc, a, b in zip(batch.column("task").to_pylist(), batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                if task != current:
                    yield from compared(ids, sets)
                    current, ids, sets = task, [], []
                ids.append(doc)
                sets.append(grams[a:b].copy())
        yield from compared(ids, sets)

    def compared(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            sizes = np.array(list(map(len, sets)))
            common = overlaps(sets)
            pairs = list(_connecting(common * 100 >= percent * (sizes[:, None] + sizes - common)))
            if pairs:
                a, b = np.array(ids)[np.array(pairs).T]
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links


def _compare(docs: DataFrame, tasks: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) among the documents of each task; ``tasks`` has rows (node, task)."""
    rows = docs.join(tasks, docs["doc_id"] == tasks["node"]).select("task", "doc_id", "text")
    return rows.repartition("task").sortWithinPartitions("task").mapInArrow(_linker(words, percent), "a long, b long")


def _in_parts(members: DataFrame, *by: str) -> DataFrame:
    """Deal the members of each group into ``parts`` parts of bounded size."""
    sizes = members.groupBy(*by).agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / PART_DOCS, F.sum("size") / PART_GRAMS)).cast("int").alias("parts")
    )
    return members.join(sizes, [*by]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts").cast("long")).cast("int"))


def _links_in_groups(docs: DataFrame, members: DataFrame, words: int, percent: int, scratch: Scratch) -> list[DataFrame]:
    """Links that connect all similar documents of each group (rows node, size, cluster).

    A group of one part is compared at once.  In a larger one, all parts
    first meet one part.  What this leaves apart from the group's largest
    component then meets every part, so a large group of near copies costs
    little more than its size.
    """
    dealt = scratch.save(_in_parts(members, "cluster"))
    meets = F.when(F.col("part") == 0, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    first = dealt.select("node", "cluster", F.explode(meets).alias("other")).select("node", F.xxhash64("cluster", "other").alias("task"))
    links = scratch.save(_compare(docs, first, words, percent))
    large = dealt.where("parts > 1").select("node", "size", "cluster")
    if large.isEmpty():
        return [links]
    found = linked_components(links).withColumnRenamed("node", "linked")
    labelled = large.join(found, F.col("node") == F.col("linked"), "left").select("node", "size", "cluster", F.coalesce("component", "node").alias("component"))
    main = labelled.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    sides = scratch.save(_in_parts(
        labelled.join(main, "cluster").select("node", "size", "cluster", (F.col("component") != F.col("main")).alias("apart")), "cluster", "apart"
    ))
    counts = sides.groupBy("cluster").agg(*(F.max(F.when(F.col("apart") == side, F.col("parts"))).alias(name) for side, name in ((True, "apart_parts"), (False, "main_parts"))))
    # Parts of those apart are numbered from 0, parts of the main component after them.
    apart, main_part = F.expr("transform(sequence(0, apart_parts + main_parts - 1), p -> struct(least(p, part) as a, greatest(p, part) as b))"), F.expr(
        "transform(sequence(0, apart_parts - 1), p -> struct(p as a, apart_parts + part as b))")
    second = (
        sides.join(counts.where("apart_parts is not null"), "cluster")
        .select("node", "cluster", F.explode(F.when(F.col("apart"), apart).otherwise(main_part)).alias("pair"))
        .select("node", F.xxhash64("cluster", "pair").alias("task"))
    )
    return [links, _compare(docs, second, words, percent)]


def similar_groups(docs: DataFrame, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """Size of every document's n-gram set and its group of near-duplicates.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Two documents link when
    their sets' Jaccard similarity is at least ``percent`` hundredths.
    Returns one row per row: doc_id, n_shingles and component_id, the
    smallest doc_id reachable by links.  Null texts and those without words
    link with nothing.  Rows of one doc_id count as one document.  A row
    without doc_id gets the group of its set, or null if that has no id.
    """
    scratch = Scratch(docs.sparkSession, "set-join")
    docs = docs.select("doc_id", "text")
    identity = ["size", "sum", "mixed_sum"]
    profiles = scratch.save(docs.mapInArrow(_profiles(words, percent), "doc_id long, size long, sum long, mixed_sum long, keys array<long>"))
    sets = scratch.save(profiles.where("size > 0").groupBy(*identity).agg(F.min("doc_id").alias("node")))
    first = sets.select(F.col("node").alias("doc_id"), *identity)
    keyed = profiles.join(first, ["doc_id", *identity], "left_semi").select(F.explode("keys").alias("key"), F.col("doc_id").alias("node"), "size").distinct()
    shared = scratch.save(keyed.groupBy("key").agg(F.min("node").alias("lowest"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "lowest"))
    near = scratch.save(keyed.join(shared, "key").select("node", "size", "lowest").distinct())
    clusters = linked_components(near, "node", "lowest").withColumnRenamed("component", "cluster")
    members = near.groupBy("node").agg(F.max("size").alias("size")).join(clusters, "node")
    links = _links_in_groups(docs, members, words, percent, scratch)
    groups = linked_components(links[0].unionByName(links[-1])).withColumnRenamed("component", "component_id")
    of_set = sets.join(groups, "node", "left").select(*identity, F.coalesce("component_id", "node").alias("component_id"))
    return profiles.select("doc_id", *identity).join(of_set, identity, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", F.when(F.col("size") == 0, F.col("doc_id"))).alias("component_id")
    )


def documents_by_shingles(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table by common three-word shingles."""
    return similar_groups(read_table(spark, root, "documents", "doc_id", "text"))
