"""Document fingerprints from prefix polynomial hashes.

The hashes of all prefixes of a text, modulo a prime, give the hash of any
span by one subtraction.  So two spans compare in constant time, the
longest common extension of two places is a binary search, and a text put
together from spans of others is fingerprinted without hashing it again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

PRIMES = (2_147_483_647, 2_147_483_629)
BASE, SPAN, SLOTS = 1_000_003, 12, 64


class Powers:
    """Powers of the base and of its inverse modulo each prime, grown as texts need them."""

    def __init__(self):
        self.up = [np.ones(1, np.int64) for _ in PRIMES]
        self.down = [np.ones(1, np.int64) for _ in PRIMES]

    def grow(self, size: int) -> None:
        for k, prime in enumerate(PRIMES):
            for table, base in ((self.up, BASE), (self.down, pow(BASE, -1, prime))):
                while len(table[k]) <= size:
                    table[k] = np.concatenate([table[k], table[k] * pow(base, len(table[k]), prime) % prime])


class PrefixHashes:
    """A text's code points and the hashes of all its prefixes."""

    def __init__(self, text: str, powers: Powers):
        self.text, self.powers = text, powers
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64) + 1
        self.size = len(codes)
        powers.grow(self.size)
        self.prefix = [
            np.concatenate([[0], np.cumsum(codes * up[: self.size] % prime) % prime]) for up, prime in zip(powers.up, PRIMES)
        ]
        self._spans: np.ndarray | None = None

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of text[start:end], equal for equal spans wherever they stand."""
        return tuple(
            int((p[end] - p[start]) % prime * down[start] % prime) for p, down, prime in zip(self.prefix, self.powers.down, PRIMES)
        )

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from both places on are equal."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def spans(self) -> np.ndarray:
        """Mixed hashes of all spans of ``SPAN`` code points."""
        if self._spans is None:
            prefix, prime, count = self.prefix[0], PRIMES[0], max(self.size - SPAN + 1, 0)
            hashes = ((prefix[SPAN:] - prefix[:count]) % prime * self.powers.down[0][:count] % prime if count else prefix[:0]).astype(np.uint64)
            self._spans = (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        return self._spans


def _sketch(parts: list[np.ndarray]) -> np.ndarray:
    """Smallest span hash per slot over all parts, eight bits of each; an empty slot borrows from the next."""
    least = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for hashes in parts:
        np.minimum.at(least, (hashes % np.uint64(SLOTS)).astype(np.int64), hashes // np.uint64(SLOTS))
    filled = np.flatnonzero(least != np.iinfo(np.uint64).max)
    if not len(filled):
        return np.zeros(SLOTS, np.uint8)
    places = np.arange(SLOTS)
    source = filled[np.searchsorted(filled, places) % len(filled)]
    return (least[source] + np.uint64(37) * ((source - places) % SLOTS).astype(np.uint64)).astype(np.uint8)


def _fingerprint(size: int, whole: tuple[int, ...], parts: list[np.ndarray]) -> str:
    return f"{size:08x}{whole[0]:08x}{whole[1]:08x}" + _sketch(parts).tobytes().hex()


def fingerprint(text: PrefixHashes) -> str:
    """Length, whole-text hash and span sketch in hex digits; equal for equal texts."""
    short = [np.array(text.span(0, text.size)[:1], np.uint64)] if 0 < text.size < SPAN else []
    return _fingerprint(text.size, text.span(0, text.size), [text.spans(), *short])


def joined_fingerprint(first: PrefixHashes, kept: int, second: PrefixHashes, taken: int) -> str:
    """Fingerprint of first.text[:kept] + second.text[:taken], from the parts' hashes."""
    size = kept + taken
    if size < 4 * SPAN:
        return fingerprint(PrefixHashes(first.text[:kept] + second.text[:taken], first.powers))
    whole = tuple(int((a[kept] + up[kept] * b[taken]) % prime) for a, b, up, prime in zip(first.prefix, second.prefix, first.powers.up, PRIMES))
    around = first.text[max(0, kept - SPAN + 1) : kept] + second.text[: min(SPAN - 1, taken)]
    seam = PrefixHashes(around, first.powers).spans()
    return _fingerprint(size, whole, [first.spans()[: max(0, kept - SPAN + 1)], seam, second.spans()[: max(0, taken - SPAN + 1)]])


def likeness(one: str, other: str) -> float:
    """Estimated share of common spans of two fingerprinted texts; 1 for equal texts."""
    if one == other:
        return 1.0
    if one[:8] == "00000000" or other[:8] == "00000000":
        return 0.0
    a, b = (np.frombuffer(bytes.fromhex(f[24:]), np.uint8) for f in (one, other))
    return max(0.0, (float((a == b).mean()) - 1 / 256) / (1 - 1 / 256))


_ROW = [
    ("doc_id", pa.int64(), "long"), ("n_chars", pa.int64(), "long"), ("edited_sha256", pa.string(), "string"),
    ("fingerprint", pa.string(), "string"), ("edited_fingerprint", pa.string(), "string"),
    ("near_edited", pa.float64(), "double"), ("near_next", pa.float64(), "double"), ("common_start", pa.int64(), "long"),
]
_EDGE = [("part", pa.int32(), "int"), ("last", pa.bool_(), "boolean"), ("edge_id", pa.int64(), "long"), ("text", pa.string(), "string")]


def _compare(doc_id: int | None, own: PrefixHashes, mark: str, following: PrefixHashes, next_mark: str) -> tuple:
    half = own.size // 2
    kept, taken = own.size - half, min(half, following.size)
    edited = joined_fingerprint(own, kept, following, taken)
    digest = hashlib.sha256((own.text[:kept] + following.text[:taken]).encode()).hexdigest()
    common = own.common_extension(0, following, 0)
    return doc_id, own.size, digest, mark, edited, likeness(mark, edited), likeness(mark, next_mark), common


def _batch(rows: list[tuple], fields: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f[1]) for c, f in zip(zip(*rows), fields)], names=[f[0] for f in fields])


def _along_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next; report the task's first and last one to be paired with other tasks'."""
    powers, part = Powers(), TaskContext.get().partitionId()
    nothing, no_edge = (None,) * len(_ROW), (None,) * len(_EDGE)
    before, rows = None, []
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            hashes = PrefixHashes(text.as_py() or "", powers)
            mark = fingerprint(hashes)
            if before is None:
                rows.append(nothing + (part, False, doc_id, hashes.text))
            else:
                rows.append(_compare(*before, hashes, mark) + no_edge)
            before = (doc_id, hashes, mark)
            if len(rows) >= 500:
                yield _batch(rows, _ROW + _EDGE)
                rows = []
    if before is not None:
        rows.append(nothing + (part, True, before[0], before[1].text))
        yield _batch(rows, _ROW + _EDGE)


def _across_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = Powers()
    for batch in batches:
        for doc_id, text, following in zip(*(batch.column(c).to_pylist() for c in ("edge_id", "text", "following"))):
            own, other = PrefixHashes(text, powers), PrefixHashes(following, powers)
            yield _batch([_compare(doc_id, own, fingerprint(own), other, fingerprint(other))], _ROW)


def fingerprint_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its splice with the next document's start.

    ``docs`` needs ``doc_id`` (long) and ``text`` (null: empty).  The splice
    replaces a text's second half by as many code points from the start of
    the next document in ascending doc_id order, or all it has; after the
    last comes the first.  Rows without an id come first, equal ids in any
    order.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next and common_start, the length
    of the start that a text shares with the next one.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    found = Scratch(spark, "fingerprints").save(
        ordered.mapInArrow(_along_ids, ", ".join(f"{name} {kind}" for name, _, kind in _ROW + _EDGE))
    )
    names = [name for name, _, _ in _ROW]
    along = Window.orderBy("part", "last")  # two rows per task
    everything = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edges = (
        found.where("part is not null")
        .withColumn("following", F.coalesce(F.lead("text").over(along), F.first("text").over(everything)))
        .where("last").select("edge_id", "text", "following").repartition(8)
    )
    across = edges.mapInArrow(_across_tasks, ", ".join(f"{name} {kind}" for name, _, kind in _ROW))
    return found.where("part is null").select(*names).unionByName(across)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_with_next(read_table(spark, root, "documents", "doc_id", "text"))
