"""How far the staged and published sales zones lag behind the raw one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sinks.zones import Lake, days_held


def zone_freshness(spark: SparkSession, lake: str | Lake, sources: DataFrame) -> DataFrame:
    """For each row of ``sources`` (source): the newest day in each zone and the raw days missing in the others.

    The zones themselves are looked at, whatever filled them.  A day counts
    as present if it holds a record.
    """
    held = days_held(spark, lake if isinstance(lake, Lake) else Lake(lake))
    days = held.groupBy("source", "ds").agg(*(F.max((F.col("zone") == zone).cast("int")).alias(zone) for zone in ("raw", "staged", "published")))

    def missing(zone: str):
        return F.array_sort(F.collect_list(F.when((F.col("raw") == 1) & (F.col(zone) == 0), F.col("ds"))))

    report = days.groupBy("source").agg(
        *(F.max(F.when(F.col(zone) == 1, F.col("ds"))).alias(f"newest_{zone}") for zone in ("raw", "staged", "published")),
        missing("staged").alias("not_staged"), missing("published").alias("not_published"),
    )
    none = F.array().cast("array<date>")
    return sources.select("source").distinct().join(report, "source", "left").select(
        "source", "newest_raw", "newest_staged", "newest_published", *(F.coalesce(c, none).alias(c) for c in ("not_staged", "not_published"))
    )
