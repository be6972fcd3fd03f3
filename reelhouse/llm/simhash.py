"""Near-duplicate groups by SimHash fingerprints and shared bit blocks.

Two fingerprints that differ in at most ``distance`` bits agree on all bits
of some ``blocks - distance`` of their ``blocks`` blocks.  Fingerprints are
joined on those block choices and the bit distance is then checked, so no
close pair is missed.  Equal fingerprints count once, and inside a group
only the links that connect it are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.components import linked_components
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

WORDS, DISTANCE, BLOCKS, SEED = 3, 3, 5, 42
#: Most fingerprints of one block value that a task compares with each other.
GROUP_ROWS = 100_000
_PART = 1 << 14


def text_fingerprint(text: str | None, words: int = WORDS, seed: int = SEED) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words end at ASCII white space.  A text of
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(words, len(found))
    hashed = xxhash.xxh64_intdigest
    shingles = [hashed(joined[a:b], seed) for a, b in zip(starts[: len(starts) - width + 1].tolist(), ends[width - 1 :].tolist())]
    counts = np.zeros(64, np.int64)
    for part in range(0, len(shingles), _PART):
        hashes = np.array(shingles[part : part + _PART], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int = WORDS) -> Column:
    """SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return simhash(text)


def _connect(prints: np.ndarray, distance: int) -> tuple[list, list]:
    """Pairs of positions that connect all fingerprints within ``distance`` of each other.

    Each fingerprint is compared with those not yet reached, so a dense
    group costs little more than one comparison per member.
    """
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            reached = rest[near]
            left += [at] * len(reached)
            right += reached.tolist()
            queue += reached.tolist()
            rest = rest[~near]
    return left, right


def _close_pairs(keys: np.ndarray, prints: np.ndarray, distance: int, lags: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Positions of connecting pairs among rows sorted by key."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= lags, sizes)
    left, right = [], []
    for lag in range(1, lags):
        close = small[lag:] & (keys[lag:] == keys[:-lag]) & (np.bitwise_count(prints[lag:] ^ prints[:-lag]) <= distance)
        left.append(np.flatnonzero(close))
        right.append(left[-1] + lag)
    for start, size in zip(edges[:-1][sizes > lags], sizes[sizes > lags]):
        a, b = _connect(prints[start : start + size], distance)
        left.append(np.array(a, np.int64) + start)
        right.append(np.array(b, np.int64) + start)
    return np.concatenate(left), np.concatenate(right)


def _linker(distance: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links among rows sorted by key; a key's rows may span batches."""
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
            if not len(rows[0]):
                continue
            last = np.searchsorted(rows[0], rows[0][-1])
            held = [r[last:] for r in rows]
            yield from pairs(*(r[:last] for r in rows))
        yield from pairs(*held)

    def pairs(keys: np.ndarray, prints: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(keys) > 1:
            left, right = _close_pairs(keys, prints.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(docs[left]), pa.array(docs[right])], names=["a", "b"])

    return links


def _block_keys(blocks: int, distance: int) -> Column:
    """One key for each choice of blocks that a close pair may agree on."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = sum(chosen)
        keys.append(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))))
    return F.explode(F.array(*keys))


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) that connect all ids whose fingerprints are close.

    ``prints`` has one row (print, id) per distinct fingerprint.  A block
    value held by more than ``group_rows`` fingerprints is dealt into
    parts, and each pair of parts is compared in a task of its own.
    """
    keyed = prints.select(_block_keys(blocks, distance).alias("key"), "print", "id")
    # At most rows / group_rows keys, so this side is small beside the data.
    hot = keyed.groupBy("key").count().where(F.col("count") > group_rows).select("key", F.ceil(F.col("count") / group_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)).cast("long"))
    pairs = F.expr("transform(sequence(0, parts - 1), p -> xxhash64(key, least(p, part), greatest(p, part)))")
    dealt = (
        keyed.join(hot, "key", "left")
        .withColumn("part", part)
        .select(F.explode(F.when(F.col("parts").isNull(), F.array("key")).otherwise(pairs)).alias("key"), "print", "id")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return dealt.mapInArrow(_linker(distance), "a long, b long")


def simhash_groups(docs: DataFrame, distance: int = DISTANCE, words: int = WORDS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``.  Returns one row per row:
    doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id reachable over fingerprints at most ``distance`` bits apart.
    Null and empty texts share fingerprint zero.  A row without doc_id gets
    its fingerprint's group, or null if no row of that has an id.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("print")))
    first = scratch.save(prints.groupBy("print").agg(F.min("doc_id").alias("id")))
    groups = linked_components(fingerprint_links(first.where("id is not null"), distance))
    component = first.join(groups, first["id"] == groups["node"], "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, distance: int = DISTANCE, words: int = WORDS) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id.

    All columns stay.  The numbered rows are stored once: a number computed
    again could name another row, as it depends on how files are cut.
    """
    row = "row number of the group's choice"
    numbered = Scratch(docs.sparkSession, "numbered-documents").save(docs.withColumn(row, F.monotonically_increasing_id()))
    grouped = simhash_groups(numbered.select(F.col(row).alias("doc_id"), "text"), distance, words)
    ids = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("own_id"))
    kept = (
        grouped.join(ids, grouped["doc_id"] == ids["row"])
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", "row")).alias("first"))
        .select(F.col("first.row").alias(row))
    )
    return numbered.join(kept, row, "left_semi").drop(row)


def documents_by_simhash(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return simhash_groups(read_table(spark, root, "documents", "doc_id", "text"))
