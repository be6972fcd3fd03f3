"""How far the sources of each language differ in their choice of words.

Tasks fold whole documents into stripes: for each term, the number of
documents that hold it and its count in every source.  Full tables of
stripes are passed on and merged by term; a merged stripe then gives its
share of every divergence, so no counts are gathered by source pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.text_arrays import WordHasher, slices, text_bytes
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

MIN_DOCUMENTS, TOP_TERMS = 10, 10
#: Source counts that a task holds before it passes its stripes on.
HELD_COUNTS = 1_500_000
_GROUP = ["lang", "source"]


def _term_hasher() -> WordHasher:
    """Terms are runs of letters and non-ASCII bytes."""
    hasher = WordHasher()
    hasher.classes[ord("0") : ord("9") + 1] = 0
    return hasher


def _term_counts(batch: pa.RecordBatch, hasher: WordHasher) -> pa.Table:
    """Documents and occurrences of every term in every group of a batch."""
    data, bounds = text_bytes(batch.column("text"))
    hashes, starts, ends = hasher.located(data, bounds)
    groups = np.unique(np.array([f"{a}\0{b}" for a, b in zip(*(batch.column(c).to_pylist() for c in _GROUP))], object), return_index=True, return_inverse=True)
    rows = np.searchsorted(bounds, starts, side="right") - 1
    keys = hashes + groups[2][rows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys, kind="stable")  # a key's rows stay in order
    keys, rows = keys[order], rows[order]
    new_key = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    new_row = new_key | np.concatenate([[True], rows[1:] != rows[:-1]])[: len(keys)]
    first = np.flatnonzero(new_key)
    sizes = (ends - starts)[order[first]]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    letters = hasher.fold[data[np.repeat(starts[order[first]] - offsets[:-1], sizes) + np.arange(offsets[-1])]]
    terms = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
    return pa.table({
        **{c: batch.column(c).take(pa.array(rows[first])) for c in _GROUP},
        "term": terms,
        "documents": np.add.reduceat(new_row, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64),
        "occurrences": np.diff(np.append(first, len(keys))),
    })


def _stripes(held: int):
    """Term stripes of a partition, as rows (lang, source, term, documents, occurrences)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, tables, size = _term_hasher(), [], 0
        for batch in slices(batches):
            tables.append(_term_counts(batch, hasher))
            size += len(tables[-1])
            if size >= held:
                merged = folded(tables)
                if len(merged) * 2 >= held:
                    yield from merged.to_batches(50_000)
                    merged = merged.slice(0, 0)
                tables, size = [merged], len(merged)
        if tables:
            yield from folded(tables).to_batches(50_000)

    def folded(tables: list[pa.Table]) -> pa.Table:
        sums = [("documents", "sum"), ("occurrences", "sum")]
        counts = pa.concat_tables(tables).group_by([*_GROUP, "term"], use_threads=False).aggregate(sums)
        return counts.select([*_GROUP, "term", "documents_sum", "occurrences_sum"]).rename_columns(tables[0].column_names)

    return fold


def _share(count: str, total: str) -> str:
    """SQL for 1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact also where a product exceeds 64 bits."""
    return f"1 + cast(1000000000 as decimal(10,0)) * cast({count} + 2 as decimal(20,0)) div cast({total} + 2 * terms as decimal(20,0))"


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stripe's part of the divergence of every two sources, summed over a batch."""
    for batch in batches:
        langs, shares = np.array(batch.column("lang").to_pylist(), object), batch.column("shares")
        for lang in set(langs):
            mine = shares.filter(pa.array(langs == lang))
            table = mine.flatten().to_numpy().reshape(len(mine), -1)
            for number in range(table.shape[1]):
                own = table[:, [number]]
                sums = ((table - own) ** 2 // (table + own)).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(sums)), pa.array([number] * len(sums), pa.int32()), pa.array(np.arange(len(sums), dtype=np.int32)), pa.array(sums)],
                    names=["lang", "a", "b", "value"],
                )


def source_divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, held: int = HELD_COUNTS) -> DataFrame:
    """Compare the words of each language's sources, in whole numbers.

    ``docs`` needs text, lang and source; nulls count as empty.  Terms are
    runs of letters and non-ASCII characters with A-Z lower-cased; a
    language keeps those in at least ``min_documents`` of its documents.  A
    term's share in a group is p = 1 + floor(10^9 (count + 2) / (N + 2 V))
    for V kept terms with N occurrences in the group.  Two shares differ by
    floor((p - q)^2 / (p + q)).

    Returns (lang, source, part, item, value, rank): part ``pair`` has the
    summed difference to each other source of the language, part ``term``
    the ``top_terms`` terms that a source uses more than its language does,
    by their difference.  Equal values rank by item.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in (*_GROUP, "text")))
    scratch = Scratch(docs.sparkSession, "source-divergence")
    counts = docs.mapInArrow(_stripes(held), "lang string, source string, term string, documents long, occurrences long")
    stripes = scratch.save(
        counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"), F.map_from_entries(F.collect_list(F.struct("source", "occurrences"))).alias("counts"))
        .where(F.col("documents") >= min_documents)
    )
    totals = stripes.select("lang", F.explode("counts").alias("source", "n")).groupBy(*_GROUP).agg(F.sum("n").alias("n"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").select(*_GROUP, F.coalesce("n", F.lit(0)).alias("n"))
    terms = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("occurrences").alias("total"))
    languages = scratch.save(
        groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("sources")).join(terms, "lang", "left")
    )
    shares = stripes.join(languages, "lang").select(
        "lang", "term", "counts", "sources", F.expr(_share("occurrences", "total")).alias("q"),
        F.expr(f"transform(sources, s -> {_share('coalesce(counts[s.source], 0)', 's.n')})").alias("shares"),
    )
    sums = shares.select("lang", "shares").mapInArrow(_pair_sums, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    pairs = (
        languages.select("lang", "sources", F.posexplode("sources").alias("a", "own"))
        .select("lang", "a", "own", F.posexplode("sources").alias("b", "other")).where("a != b")
        .join(sums, ["lang", "a", "b"], "left")
        .select("lang", F.col("own.source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
    )
    typical = (
        shares.select("lang", "term", "counts", "q", F.explode(F.arrays_zip("sources", "shares")).alias("s"))
        .where("coalesce(counts[s.sources.source], 0) > 0 and s.shares > q")
        .select("lang", F.col("s.sources.source"), F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(s.shares - q) * (s.shares - q) div (s.shares + q)").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(typical.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def document_source_divergences(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of the whole ``documents`` table."""
    return source_divergences(read_table(spark, root, "documents", *_GROUP, "text"))
