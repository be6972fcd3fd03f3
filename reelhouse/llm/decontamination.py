"""Find benchmark items in documents, allowing for a few edited words.

Texts are compared as lower-cased words; each kana or Han character counts
as one.  Windows as long as an item are
embedded by a random walk that stays on a word or moves on, depending on
the word and the step (CGK embedding): texts few edits apart then agree at
most steps.  Words sampled at a few steps form a hash; windows and items
that share one of many such hashes are compared by exact edit distance.

Windows are only embedded where enough short word runs of the benchmark
lie close together.  Any passage within the allowed edits of an item has
them (q-gram lemma), so this skips work and loses nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.text_arrays import WordHasher, slices, text_bytes
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

EDIT_SHARE, RUN = 0.2, 3
REPEATS, SAMPLED_STEPS = 24, 2
#: Benchmark text held in memory at once; a larger benchmark is searched in turns.
BLOCK_BYTES = 32 << 20
_MATCH = "array<struct<item_id:bigint,edits:int,item_words:int>>"
_ODD = np.random.default_rng(23).integers(1, 1 << 62, (REPEATS, 4096), dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9FB21C651E98DF25)


def allowed_edits(words: np.ndarray | int) -> np.ndarray:
    """A fifth of the item's words, but few enough that some run of words stays whole."""
    return np.maximum(np.minimum(np.floor(np.multiply(words, EDIT_SHARE)), np.floor_divide(words, RUN) - 1), 0).astype(int)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hash of the ``RUN`` words from each place on."""
    hashes = words[: max(len(words) - RUN + 1, 0)].copy()
    for k in range(1, RUN):
        hashes = (hashes ^ hashes >> np.uint64(31)) * _MIX + words[k : k + len(hashes)]
    return hashes


def _signatures(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int, group: int) -> np.ndarray:
    """Bit-sampled hashes of random walks from ``starts``, one row per repeat; past ``ends`` a walk reads padding."""
    draw = np.random.default_rng(group)
    sampled = [set(draw.choice(steps, min(SAMPLED_STEPS, steps), replace=False).tolist()) for _ in range(REPEATS)]
    at = np.repeat(starts[None], REPEATS, 0)
    found = np.repeat(np.arange(REPEATS, dtype=np.uint64)[:, None] * np.uint64(64) + np.uint64(group), len(starts), 1)
    padded = np.append(words, np.uint64(0))
    for step in range(max(map(max, sampled)) + 1):
        word = padded[np.where(at < ends, at, len(words))]
        own = [r for r in range(REPEATS) if step in sampled[r]]
        found[own] = (found[own] ^ found[own] >> np.uint64(29)) * _MIX + word[own]
        at += ((word * _ODD[:, step % _ODD.shape[1], None]) >> np.uint64(63)).astype(np.int64)
    return found


def edit_distance_within(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits that turn the item into some passage of the region."""
    places = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, np.int64)
    for word in item:
        row = np.minimum(row + 1, np.append(row[0] + 1, row[:-1] + (region != word)))
        row = np.minimum.accumulate(row - places) + places
    return int(row.min())


@dataclass
class Items:
    """A block of benchmark items, indexed for search."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    runs: np.ndarray
    groups: list[tuple[int, int, int, int]]  # number, shortest, longest, fewest runs in a match
    signatures: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]
    short: dict[int, list[int]]  # items of one or two words by the hash of these


def index_items(ids: list[int], texts: list[str]) -> Items:
    words, bounds = WordHasher(by_character=True).words(*text_bytes(pa.array(texts, pa.string())))
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    runs = np.unique(_runs(words)[owners[: max(len(words) - RUN + 1, 0)] == owners[RUN - 1 :]]) if len(words) >= RUN else np.zeros(0, np.uint64)
    group_of = np.where(sizes >= RUN, np.floor(np.log(np.maximum(sizes, 1)) / np.log(1.5)).astype(int), -1)
    groups, signatures = [], {}
    for group in sorted(set(group_of.tolist()) - {-1}):
        members = np.flatnonzero(group_of == group)
        least = (sizes[members] + 1 - RUN * (allowed_edits(sizes[members]) + 1)).min()
        groups.append((group, int(sizes[members].min()), int(sizes[members].max()), max(1, int(least))))
        for repeat, found in enumerate(_signatures(words, bounds[members], bounds[members + 1], _steps(groups[-1]), group)):
            order = np.argsort(found, kind="stable")
            signatures[group, repeat] = found[order], members[order]
    short: dict[int, list[int]] = {}
    for item in np.flatnonzero((sizes > 0) & (sizes < RUN)):
        short.setdefault(_short_hash(words[bounds[item] : bounds[item + 1]]), []).append(int(item))
    return Items(np.array(ids, np.int64), words, bounds, runs, groups, signatures, short)


def _short_hash(words: np.ndarray) -> int:
    return int(words[0]) if len(words) == 1 else int(_pairs(words)[0])


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of every two neighbouring words."""
    return (words[:-1] ^ words[:-1] >> np.uint64(31)) * _MIX + words[1:]


def _short_matches(items: Items, words: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, int]]:
    """Two-word items that stand word for word in a text, and one-word items that are all of it."""
    best: dict[int, dict[int, int]] = {}
    if not items.short or not len(words):
        return best
    known = np.array(sorted(items.short), np.uint64)
    pairs, singles = _pairs(words), np.flatnonzero(np.diff(bounds) == 1)
    at = np.flatnonzero(np.isin(pairs, known))
    rows = np.searchsorted(bounds, at, side="right") - 1
    inside = at + 1 < bounds[rows + 1]
    found = [(2, row, pairs[i]) for row, i in zip(rows[inside].tolist(), at[inside])]
    found += [(1, row, words[bounds[row]]) for row in singles.tolist() if np.isin(words[bounds[row]], known)]
    for size, row, key in found:
        best.setdefault(row, {}).update({item: 0 for item in items.short[int(key)] if items.bounds[item + 1] - items.bounds[item] == size})
    return best


def _steps(group: tuple[int, int, int, int]) -> int:
    """Steps that a walk takes to pass about three quarters of the group's shortest item."""
    return max(2, int(1.5 * group[1]))


def _candidates(items: Items, words: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
    """Pairs (window start, item) that share a signature."""
    hashes = _runs(words)
    near = items.runs[np.minimum(np.searchsorted(items.runs, hashes), len(items.runs) - 1)] == hashes
    before = np.concatenate([[0], np.cumsum(near)])
    found = set()
    for group in items.groups:
        number, _, longest, least = group
        reach = longest + int(allowed_edits(longest)) - RUN + 1
        starts = np.flatnonzero(before[np.minimum(np.arange(len(near)) + reach, len(near))] - before[:-1] >= least)
        if not len(starts):
            continue
        ends = bounds[np.searchsorted(bounds, starts, side="right")]
        for repeat, own in enumerate(_signatures(words, starts, ends, _steps(group), number)):
            known, members = items.signatures[number, repeat]
            low, high = np.searchsorted(known, own), np.searchsorted(known, own, side="right")
            hit = np.flatnonzero(high > low)
            counts = (high - low)[hit]
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            found.update(zip(np.repeat(starts[hit], counts).tolist(), members[np.repeat(low[hit], counts) + offsets].tolist()))
    return found


def _matches(items: Items, words: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, int]]:
    """Fewest edits per text and item, for items within their allowed edits."""
    best = _short_matches(items, words, bounds)
    if len(words) < RUN or not len(items.runs):
        return best
    regions = set()
    for start, item in _candidates(items, words, bounds):
        size = int(items.bounds[item + 1] - items.bounds[item])
        regions.add((int(np.searchsorted(bounds, start, side="right")) - 1, item, start // size))
    for row, item, cell in regions:
        own = items.words[items.bounds[item] : items.bounds[item + 1]]
        size, most = len(own), int(allowed_edits(len(own)))
        if best.get(row, {}).get(item) == 0:
            continue
        region = words[max(bounds[row], cell * size - most) : min(bounds[row + 1], (cell + 2) * size + most)]
        if np.isin(_runs(region), _runs(own)).sum() < size + 1 - RUN * (most + 1):  # too few shared runs for a match
            continue
        edits = edit_distance_within(own, region)
        if edits <= most:
            found = best.setdefault(row, {})
            found[item] = min(edits, found.get(item, edits))
    return best


def benchmark_matches(text: Column, items: Items) -> Column:
    """Array of (item_id, edits, item_words) found in a text; empty for a null text."""

    @F.arrow_udf(_MATCH)
    def search(texts: pa.Array) -> pa.Array:
        hasher, rows, values = WordHasher(by_character=True), [0], []
        for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])]):
            words, bounds = hasher.words(*text_bytes(part.column(0)))
            matches = _matches(items, words, bounds)
            for row in range(part.num_rows):
                for item, edits in sorted(matches.get(row, {}).items()):
                    values.append({"item_id": int(items.ids[item]), "edits": edits, "item_words": int(items.bounds[item + 1] - items.bounds[item])})
                rows.append(len(values))
        kind = pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32())])
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(values, kind))

    return search(text)


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> list[DataFrame]:
    """The benchmark's items in blocks of about ``block_bytes`` of text; null texts and ids are skipped."""
    usable = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    return [usable.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b) if blocks > 1 else usable for b in range(blocks)]


def _matches_of(text: Column, block: DataFrame) -> Column:
    rows = block.collect()
    return benchmark_matches(text, index_items([r.item_id for r in rows], [r.text for r in rows]))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, edits, item_words.

    An item counts as found if a passage of the text is at most a fifth of
    the item's words away.  Two words must stand there exactly, and a single
    word must be the whole text, as it would be found by chance.  A repeated row repeats its matches.  Of several
    blocks, each one's matches are stored before the next is read.
    """
    found, blocks, scratch = None, item_blocks(benchmark, block_bytes), Scratch(docs.sparkSession, "benchmark-matches")
    for block in blocks:
        part = docs.select("doc_id", F.explode(_matches_of(F.col("text"), block)).alias("m")).select("doc_id", "m.*")
        part = scratch.save(part) if len(blocks) > 1 else part
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    blocks, scratch = item_blocks(benchmark, block_bytes), Scratch(docs.sparkSession, "clean-documents")
    for block in blocks:
        docs = docs.where(F.size(_matches_of(F.col("text"), block)) == 0)
        if len(blocks) > 1:
            docs = scratch.save(docs)
            scratch.drop(keep=1)
    return docs


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Search the whole ``documents`` table for every item of ``benchmark``."""
    return contaminated_documents(read_table(spark, root, "documents", "doc_id", "text"), read_table(spark, root, "benchmark"))
