"""Per-key ordered scans that stay parallel when one key is huge.

A window ``partitionBy(key).orderBy(ts)`` sends all rows of a key to one
task; one customer holding a large share of the rows would then be sorted
by a single task.  These operators split each key's timeline into time
buckets (an hour by default):

1. rows are ordered inside their (key, bucket) -- many small groups;
2. each bucket is summarised by one row (its last row, its latest start);
3. a window over those summaries -- a few thousand rows per key and year --
   carries state from earlier buckets into the first rows of the next.

The result equals the single ordered window, without any task holding a
whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_bucket"


def with_previous(
    df: DataFrame, key: str, ts: str, tiebreak: str, carry: Sequence[str], bucket: str = "hour"
) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: the value on the row just
    before, per ``key``, in (``ts``, ``tiebreak``) order (NULL on the first row).
    """
    order = F.struct(F.col(ts), F.col(tiebreak))
    carried = F.struct(*[F.col(c) for c in carry])
    rows = df.withColumn(_B, F.date_trunc(bucket, F.col(ts)))
    w_in = Window.partitionBy(key, _B).orderBy(ts, tiebreak)
    rows = rows.withColumn("_prev_in", F.lag(carried).over(w_in))

    last_per_bucket = rows.groupBy(key, _B).agg(F.max_by(carried, order).alias("_last"))
    w_buckets = Window.partitionBy(key).orderBy(_B)
    prev_bucket = last_per_bucket.select(key, _B, F.lag("_last").over(w_buckets).alias("_prev_bucket"))

    joined = rows.join(prev_bucket, [key, _B], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", prev.getField(c))
    return out.drop("_prev_in", "_prev_bucket", _B)


def with_running_max(df: DataFrame, key: str, ts: str, tiebreak: str, value: Column, name: str, bucket: str = "month") -> DataFrame:
    """Add ``name``: the greatest ``value`` of all rows before this one, per ``key``, in (``ts``, ``tiebreak``) order."""
    rows = df.withColumn(_B, F.date_trunc(bucket, F.col(ts))).withColumn("_value", value)
    before = Window.partitionBy(key, _B).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, -1)
    buckets = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, _B).agg(F.max("_value").alias("_most")).select(key, _B, F.max("_most").over(buckets).alias("_carried"))
    return rows.withColumn("_within", F.max("_value").over(before)).join(carried, [key, _B], "left").withColumn(
        name, F.greatest("_within", "_carried")
    ).drop(_B, "_value", "_within", "_carried")


def with_running_sum(df: DataFrame, key: str, ts: str, tiebreak: str, value: Column, name: str, bucket: str = "day") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one, per ``key``, in (``ts``, ``tiebreak``) order."""
    rows = df.withColumn(_B, F.date_trunc(bucket, F.col(ts))).withColumn("_value", value)
    so_far = Window.partitionBy(key, _B).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, _B).agg(F.sum("_value").alias("_total")).select(key, _B, F.sum("_total").over(buckets).alias("_carried"))
    return rows.withColumn("_within", F.sum("_value").over(so_far)).join(carried, [key, _B], "left").withColumn(
        name, F.col("_within") + F.coalesce("_carried", F.lit(0))
    ).drop(_B, "_value", "_within", "_carried")


def sessionize(
    df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int, bucket: str = "hour"
) -> DataFrame:
    """Group each key's rows into sessions split by gaps longer than ``gap_seconds``.

    Returns one row per session: (key, session_start, session_end, rows).
    A gap of exactly ``gap_seconds`` keeps the session.
    """
    with_prev = with_previous(df.select(key, ts, tiebreak), key, ts, tiebreak, [ts], bucket)
    gap = F.timestamp_diff("MICROSECOND", F.col(f"prev_{ts}"), F.col(ts))
    starts = with_prev.withColumn(
        "_start", F.when(F.col(f"prev_{ts}").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts))
    ).withColumn(_B, F.date_trunc(bucket, F.col(ts)))

    w_in = Window.partitionBy(key, _B).orderBy(ts, tiebreak).rowsBetween(Window.unboundedPreceding, 0)
    starts = starts.withColumn("_running", F.max("_start").over(w_in))
    per_bucket = starts.groupBy(key, _B).agg(F.max("_start").alias("_bucket_start"))
    w_before = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(key, _B, F.max("_bucket_start").over(w_before).alias("_carried"))

    labelled = starts.join(carried, [key, _B], "left").withColumn(
        "session_start", F.coalesce("_running", "_carried")
    )
    return labelled.groupBy(key, "session_start").agg(
        F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("rows")
    )


def merge_intervals(
    df: DataFrame, key: str, start: str, end: str, weight: str, gap_seconds: int, bucket: str = "hour"
) -> DataFrame:
    """Merge each key's intervals that overlap or lie at most ``gap_seconds`` apart.

    Rows are (key, start, end, weight); the result has one row per merged
    interval with the earliest start, latest end and summed weight.  Used
    to fold new sessions into existing ones: sessions are gap-separated
    chains, so merging their summaries equals sessionizing all their rows.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    rows = df.withColumn(_B, F.date_trunc(bucket, F.col(start)))
    w_before = Window.partitionBy(key, _B).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_end_in", F.max(end).over(w_before))
    per_bucket = rows.groupBy(key, _B).agg(F.max(end).alias("_bucket_end"))
    w_buckets = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried_end = per_bucket.select(key, _B, F.max("_bucket_end").over(w_buckets).alias("_end_carried"))
    rows = rows.join(carried_end, [key, _B], "left")
    reach = F.greatest("_end_in", "_end_carried")
    opens = reach.isNull() | (F.timestamp_diff("MICROSECOND", reach, F.col(start)) > gap)
    rows = rows.withColumn("_open", F.when(opens, F.col(start)))

    w_run = Window.partitionBy(key, _B).orderBy(start, end).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_running", F.max("_open").over(w_run))
    opened = rows.groupBy(key, _B).agg(F.max("_open").alias("_bucket_open"))
    carried_open = opened.select(key, _B, F.max("_bucket_open").over(w_buckets).alias("_open_carried"))
    labelled = rows.join(carried_open, [key, _B], "left").withColumn(
        "_group", F.coalesce("_running", "_open_carried")
    )
    return labelled.groupBy(key, "_group").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(weight).alias(weight)
    ).drop("_group")
