"""Vectorised views of text columns: whole Arrow batches as numpy arrays.

A text column is one byte array plus offsets.  Splitting it into words and
hashing every word then takes a few array operations per batch instead of
Python work per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``SLICE_BYTES`` of text.

    Working arrays are several times the text, so this bounds a task's
    memory by the longest single text.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and each text's bounds (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    joined = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return joined, bounds - bounds[0]


def byte_classes(word_marks: bool) -> np.ndarray:
    """Class of each byte: 0 white space, 1 letters and digits, 2 other marks.

    Without ``word_marks`` the marks count as white space.
    """
    classes = np.full(256, 2 if word_marks else 0, np.uint8)
    for first, last in ("09", "az", "AZ"):
        classes[ord(first) : ord(last) + 1] = 1
    classes[128:] = 1
    classes[[9, 10, 11, 12, 13, 32]] = 0
    return classes


def lower_table() -> np.ndarray:
    """Maps A-Z to a-z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


class WordHasher:
    """Finds words (runs of one byte class) and hashes each to 64 bits.

    With ``by_character`` each kana or Han character is a word, as such texts
    have no spaces.
    """

    def __init__(self, word_marks: bool = False, fold_case: bool = True, by_character: bool = False):
        self.by_character = by_character
        self.classes = byte_classes(word_marks)
        self.fold = lower_table() if fold_case else np.arange(256, dtype=np.uint8)
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _grow(self, size: int) -> None:
        if size > len(self.powers):
            ones = np.ones(1, np.uint64)
            self.powers = np.concatenate([ones, np.cumprod(np.full(size, _BASE, np.uint64))])
            self.inverses = np.concatenate([ones, np.cumprod(np.full(size, _INVERSE, np.uint64))])

    def words(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word in order, and how many words precede each text's bounds."""
        hashes, starts, _ = self.located(data, bounds)
        return hashes, np.searchsorted(starts, bounds)

    def located(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of every word in order."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._grow(len(data))
        kind = self.classes[data]
        change = np.ones(len(data) + 1, bool)
        change[1:-1] = kind[1:] != kind[:-1]
        if self.by_character:  # U+3000 to U+9FFF, kana and Han: three bytes each
            starts = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
            change[starts] = change[np.minimum(starts + 3, len(data))] = True
        change[bounds] = True
        cuts = np.flatnonzero(change)
        starts, ends = cuts[:-1], cuts[1:]
        real = kind[starts] > 0
        starts, ends = starts[real], ends[real]
        prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((self.fold[data].astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=prefix[1:])
        hashes = (prefix[ends] - prefix[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(29)
        return hashes, starts, ends


def row_numbers(bounds: np.ndarray) -> np.ndarray:
    """Row of each element, from the rows' bounds."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
