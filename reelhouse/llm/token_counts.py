"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments where a word ends and white space begins, which
no token spans.  A tree over the segments holds the characters and tokens
below each node.  An edit encodes only the segments that it touches, with
their neighbours where a cut may have moved, and corrects the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelhouse.llm.token_encoder import TextEncoder, shared_tokenizer, worker_encoder

TOKENIZER, SEGMENT = "byte_bpe_50k.json", 400
_CUT = re.compile(r"\S(?= )")


def segments(text: str, size: int = SEGMENT) -> list[str]:
    """The text in pieces of ``size`` characters or more; all but the first begin with a space after a word."""
    cuts, end = [0], len(text)
    while cuts[-1] + size < end and (cut := _CUT.search(text, cuts[-1] + size - 1)):
        cuts.append(cut.end())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], end])]


class SegmentTree:
    """Sums of characters and tokens over a text's segments; node i has children 2i and 2i + 1."""

    def __init__(self, text: str, encoder: TextEncoder, sums: np.ndarray | None = None):
        self.encoder = encoder
        if sums is None:
            self.parts = segments(text)
            self.leaves = 1 << (len(self.parts) - 1).bit_length()
            self.sums = np.zeros((2 * self.leaves, 2), np.int64)
            self.sums[self.leaves : self.leaves + len(self.parts)] = [(len(p), self.count(p)) for p in self.parts]
            for node in range(self.leaves - 1, 0, -1):
                self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        else:
            self.sums, self.leaves = sums.reshape(-1, 2).copy(), len(sums) // 4
            ends = np.cumsum(self.sums[self.leaves :, 0]).tolist()
            self.parts = [text[a:b] for a, b in zip([0, *ends], ends)]
        self.parts += [""] * (self.leaves - len(self.parts))
        self.encoded = 0

    def count(self, text: str) -> int:
        return len(self.encoder.encode(text)) // 4

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf(self, place: int) -> tuple[int, int]:
        """Segment that holds a character, and where the segment starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.leaves, start

    def _put(self, leaf: int, text: str, tokens: int) -> None:
        self.parts[leaf] = text
        change = np.array([len(text), tokens]) - self.sums[leaf + self.leaves]
        node = leaf + self.leaves
        while node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, size: int, replacement: str) -> None:
        """Replace ``size`` characters from ``start`` on; parts outside the text are ignored."""
        length = int(self.sums[1, 0])
        start = min(max(start, 0), length)
        end = min(start + max(size, 0), length)
        first, begins = self._leaf(max(start - 1, 0))
        last, _ = self._leaf(end)
        old = "".join(self.parts[first : last + 1])
        text = old[: start - begins] + replacement + old[end - begins :]
        # A segment must end with a word: white space at its end joins what follows.
        while last + 1 < self.leaves and (text[-1:].isspace() or not text):
            last += 1
            text += self.parts[last]
        # The same holds for what stands before, if the text no longer begins with a space.
        while first and not text.startswith(" "):
            first -= 1
            text = self.parts[first] + text
        self.encoded += len(text)
        self._put(first, text, self.count(text))
        for leaf in range(first + 1, last + 1):
            if self.parts[leaf]:
                self._put(leaf, "", 0)


def _run(tokenizer: Broadcast, known: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for part in (batch.slice(at, 200) for at in range(0, batch.num_rows, 200)):
                trees = []
                for row, text in enumerate(part.column("text")):
                    sums = part.column("tree")[row].values.to_numpy() if known else None
                    trees.append(SegmentTree(text.as_py() or "", encoder, sums))
                    if known:
                        edits = [e for e in part.column("edits")[row].as_py() or [] if e]
                        for edit in sorted(edits, key=lambda e: -(e["start"] or 0)):  # from the end, so places stay right
                            trees[-1].replace(edit["start"] or 0, edit["size"] or 0, edit["replacement"] or "")
                flat = pa.array([t.sums.ravel() for t in trees], pa.list_(pa.int64()))
                tokens = pa.array([t.tokens for t in trees], pa.int64())
                if known:
                    encoded = pa.array([t.encoded for t in trees], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), part.column("n_tokens"), tokens, encoded, flat], names=["doc_id", "n_tokens", "n_tokens_edited", "encoded_chars", "tree"]
                    )
                else:
                    yield pa.RecordBatch.from_arrays([*part.columns, tokens, flat], names=[*part.schema.names, "n_tokens", "tree"])

    return count


def token_trees(docs: DataFrame, tokenizer: str = TOKENIZER, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every text (null: empty) and keep the tree of its segments.

    Returns doc_id, text and, if ``docs`` has it, edits, then n_tokens and
    tree.  Store the result to count later edits.
    """
    kept = docs.select("doc_id", "text", *[c for c in docs.columns if c == "edits"])
    schema = ", ".join(f"{n} {t}" for n, t in kept.dtypes)
    return kept.mapInArrow(_run(shared_tokenizer(docs.sparkSession, tokenizer, tokenizer_dir), False), schema + ", n_tokens long, tree array<long>")


def count_after_edits(trees: DataFrame, tokenizer: str = TOKENIZER, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts after edits, from the trees that ``token_trees`` made of the texts before.

    ``edits`` is an array of (start, size, replacement) with places in the
    text before any edit; edits must not overlap.  Returns doc_id, n_tokens,
    n_tokens_edited, encoded_chars (how much had to be encoded) and the new
    tree.  Documents without edits keep their count.
    """
    return trees.mapInArrow(
        _run(shared_tokenizer(trees.sparkSession, tokenizer, tokenizer_dir), True), "doc_id long, n_tokens long, n_tokens_edited long, encoded_chars long, tree array<long>"
    )
