"""Pack tokenized documents into training sequences of fixed length by best-two-fit.

Only documents longer than a sequence are cut: into full sequences plus one
first piece that takes the rest.  Packing then depends only on how many
pieces have each length, at most one count per length whatever the corpus'
size.  A layout found once is used for as many sequences as those counts
allow, and pieces take their places by rank, so no task sees all pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.token_encoder import shared_tokenizer, worker_encoder
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

CAPACITY, END_ID, TOKENIZER = 1024, 2, "byte_bpe_50k.json"


def _fullest_pair(left: np.ndarray, gap: int, above: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is the largest in (above, gap]."""
    there = left > 0
    for total in range(min(gap, 2 * (len(left) - 1)), max(above, 1), -1):
        low, high = max(1, total - len(left) + 1), total // 2
        fits = there[low : high + 1] & there[total - high : total - low + 1][::-1]
        if total % 2 == 0 and fits.size and left[high] < 2:
            fits[-1] = False
        found = np.flatnonzero(fits)
        if len(found):
            return total - low - int(found[0]), low + int(found[0])
    return None


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Layouts (number of sequences, lengths in each) that hold all pieces once.

    A sequence is filled with the longest pieces that fit.  Then its
    shortest piece gives way to two unpacked ones as long as they fill the
    widened gap better.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    layouts = []
    while left.any():
        start, room, lengths = left.copy(), capacity, []
        while len(fitting := np.flatnonzero(left[: room + 1])):
            lengths.append(int(fitting[-1]))
            left[lengths[-1]] -= 1
            room -= lengths[-1]
        while room:
            shortest = min(lengths)
            pair = _fullest_pair(left, room + shortest, shortest)
            if pair is None:
                break
            lengths.remove(shortest)
            left[shortest] += 1
            for length in pair:
                lengths.append(length)
                left[length] -= 1
            room = capacity - sum(lengths)
        used = Counter(lengths)
        times = min(int(start[length]) // n for length, n in used.items())
        layouts.append((times, lengths))
        left = start
        for length, n in used.items():
            left[length] -= n * times
    return layouts


def _places(layouts: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first rank, end rank, first sequence, offset) from layouts."""
    places, taken, sequence = [], Counter(), 0
    for times, lengths in layouts:
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return places


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, rank long"


def _cut(tokenizer: Broadcast, end_id: int, capacity: int, with_ids: bool):
    names = [field.split()[0] for field in _PIECE.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut each text's ids; rank pieces of equal length within the task."""
        encoder, end = worker_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        rows: list[tuple] = []
        held = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + end
                total = len(ids) // 4
                bound = total % capacity or capacity
                start = 0
                for piece in range(-(-total // capacity)):
                    own, length = ids[4 * start : 4 * bound], bound - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None, part, seen[length]))
                    seen[length] += 1
                    start, bound = bound, bound + capacity
                held += len(ids)
                if held > 1 << 23:
                    yield flush()
                    rows, held = [], 0
        if rows:
            yield flush()

    return pieces


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, tokenizer: str = TOKENIZER,
                   tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` (long) and ``text``; a null text is empty, and
    every document ends with ``end_id``.  Returns one row per piece: doc_id,
    piece, start, length, ids_crc32, sequence_id and offset, and with
    ``with_ids`` the ids themselves (little-endian unsigned 32-bit).
    Repeated rows and rows without an id are documents of their own.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    pieces = scratch.save(
        docs.select("doc_id", "text").mapInArrow(_cut(shared_tokenizer(docs.sparkSession, tokenizer, tokenizer_dir), end_id, capacity, with_ids), _PIECE)
    )
    by_part = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most one row per length
    places = docs.sparkSession.createDataFrame(
        _places(best_two_fit(counts, capacity)), "length long, first long, past long, sequence long, offset long"
    )
    ranked = pieces.join(by_part, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first and rank < past")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"]
    return placed.select(*columns, *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, root, "documents", "doc_id", "text"))
