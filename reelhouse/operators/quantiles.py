"""Exact percentiles per group without gathering any group into one task.

Spark's ``percentile`` merges a group's value -> count map in a single task.
This operator instead

1. counts each distinct (group, value) -- map-side, so repeats collapse early;
2. range-partitions those counts on (group, value), so a hot group spans
   many partitions, and writes them once to the shared checkpoint folder
   (every later step sees the same partition boundaries);
3. sums counts per (partition, group) and prefix-sums them per group --
   a table of at most partitions x groups rows -- giving each partition
   the global rank at which its share of a group starts;
4. locates the two ranks around each requested percentile in that small
   table, then fetches their values by an equi-join on (partition, group),
   so each task only sees one partition's slice of a group.

Percentiles use linear interpolation between the closest ranks, the same
definition as ``percentile`` and ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir


def exact_percentiles(
    df: DataFrame, group: str, value: str, probs: Sequence[float], names: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """(group, n, mean, *names): count and mean of non-NULL values and each percentile, as doubles.

    Percentiles 0 and 1 are the least and greatest value, so that a whole
    summary of a group needs its input only once.
    """
    if len(probs) != len(names) or not probs:
        raise ValueError("give one name per probability")
    if any(not 0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(parts, group, value).withColumn("_pid", F.spark_partition_id()).checkpoint()

    slices = ranged.groupBy("_pid", group).agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(group)
    slices = slices.withColumn(
        "_off", F.coalesce(F.sum("_pc").over(by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_n", F.sum("_pc").over(by_group))

    # Each requested percentile needs the values at ranks floor(pos) and ceil(pos), pos = p * (n - 1).
    wanted = F.array(
        *[
            F.struct(F.lit(i).alias("_q"), F.lit(p).alias("_p"))
            for i, p in enumerate(probs)
        ]
    )
    targets = (
        slices.select(group, "_n").distinct()
        .select(group, "_n", F.explode(wanted).alias("t"))
        .select(group, "_n", "t._q", (F.col("t._p") * (F.col("_n") - 1)).alias("_pos"))
        .select(
            group, "_n", "_q", "_pos",
            F.explode(F.array(F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_rank"),
        )
        .distinct()
    )
    located = targets.join(slices.select(group, "_pid", "_off", "_pc"), group).where(
        (F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_pc"))
    ).select(group, "_n", "_q", "_pos", "_rank", "_pid", (F.col("_rank") - F.col("_off")).alias("_local"))

    within = Window.partitionBy("_pid", group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    spans = ranged.withColumn("_end", F.sum("_c").over(within)).withColumn("_start", F.col("_end") - F.col("_c"))
    found = located.join(spans, ["_pid", group]).where(
        (F.col("_local") >= F.col("_start")) & (F.col("_local") < F.col("_end"))
    ).select(group, "_n", "_q", "_pos", "_rank", F.col(value).cast("double").alias("_v"))

    lo = F.max(F.when(F.col("_rank") == F.floor("_pos"), F.col("_v")))
    hi = F.max(F.when(F.col("_rank") == F.ceil("_pos"), F.col("_v")))
    per_q = found.groupBy(group, "_n", "_q", "_pos").agg(lo.alias("_lo"), hi.alias("_hi")).select(
        group, "_n", "_q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos"))).alias("_x")
    )
    mean = ranged.groupBy(group).agg((F.sum(F.col(value) * F.col("_c")) / F.sum("_c")).cast("double").alias("mean"))
    found = per_q.groupBy(group, "_n").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_x"))).alias(name) for i, name in enumerate(names)]
    )
    return found.join(mean, group).select(group, F.col("_n").alias("n"), "mean", *names)
