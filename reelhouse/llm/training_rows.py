"""Bounded samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(divisor: int) -> Column:
    """crc32 of the doc_id as text, modulo ``divisor``: deals documents to training and held-out sets."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def sampled(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of their key, or all if there are fewer."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)) + 1)


def labelled_texts(docs: DataFrame, labels: DataFrame, usable: Column, most: int) -> DataFrame:
    """Texts of about ``most`` labelled documents for which ``usable`` holds.

    The sampled labels are bounded by ``most``, so they are broadcast and
    the documents' texts are not shuffled.  A repeated label counts once.
    """
    chosen = sampled(labels.where(usable).dropna().dropDuplicates(["doc_id"]), most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
