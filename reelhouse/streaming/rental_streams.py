"""Streaming rental counts, visit sessions and payment deduplication.

Each job is a Structured Streaming query with a checkpoint, so a stopped
job restarts where it left off.  Results are written through
``foreachBatch`` into tables versioned by the micro-batch id: a replayed
batch overwrites its own version, and readers take the newest version per
key.  Results are therefore exactly-once even though ``foreachBatch``
itself is at-least-once, and each batch rewrites only what it changed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ordered_scan import merge_intervals, with_running_max
from reelhouse.plans.building_blocks import money
from reelhouse.session import fresh_dir
from reelhouse.sinks.zones import replace_partitions
from reelhouse.sources.catalogue import read_table
from reelhouse.streaming.sources import run_available, stream_table


def _versioned_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), target, "parquet", ["batch_id"])

    return write


def _latest_per_key(spark: SparkSession, target: str, key: str, values: list[str]) -> DataFrame:
    rows = spark.read.parquet(target)
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return rows.groupBy(key).agg(latest.alias("v")).select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def hourly_counts(rentals: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rentals per tumbling hour of rental time, as a streaming aggregation."""
    event = F.col("rental_date")
    if watermark:
        # Watermarks need zone-aware event time; the zone-less value is read as UTC.
        rentals = rentals.withColumn("_event", F.to_utc_timestamp(event.cast("timestamp"), F.current_timezone()))
        rentals = rentals.withWatermark("_event", watermark)
        event = F.col("_event")
    counts = rentals.groupBy(F.window(event, "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("rentals"))
    return counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "rentals",
    )


def run_hourly_counts(rentals: DataFrame, checkpoint: str, target: str, watermark: str | None = None) -> None:
    """Maintain hourly counts in ``target``; each batch writes the windows it changed."""
    counts = hourly_counts(rentals, watermark)
    run_available(counts.writeStream.outputMode("update").foreachBatch(_versioned_writer(target)), checkpoint)


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return _latest_per_key(spark, target, "window_start", ["window_end", "rentals"])


def rental_hourly_counts_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Rentals per hour of rental time, late rows included, maintained by a stream."""
    base = fresh_dir(spark, "hourly-counts")
    target = target or f"{base}/table"
    run_hourly_counts(stream_table(spark, root, "rental"), checkpoint or f"{base}/checkpoint", target)
    return read_hourly_counts(spark, target)


RENTAL_HOURLY_COUNTS_STREAM_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rental_date) AS window_start,
       time_bucket(INTERVAL 1 HOUR, rental_date) + INTERVAL 1 HOUR AS window_end, count(*) AS rentals
FROM rental GROUP BY 1, 2
"""


_ON_TIME_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, rentals long, latest timestamp_ntz, batch_id long"


def _stored(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The rows of a stream's result table; none before its first batch."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def run_counts_on_time(rentals: DataFrame, checkpoint: str, target: str, delay: str = "1 day") -> None:
    """Count rentals per hour in ``target``, leaving out each that arrives more than ``delay`` late.

    Every rental is held against the latest rental time that arrived before
    it, in the order in which rentals were keyed in (``last_update``, then
    ``rental_id``).  So the result does not depend on how the stream is cut
    into batches, as it would if the limit moved only between them.
    """
    spark = rentals.sparkSession

    def add(batch: DataFrame, batch_id: int) -> None:
        # The latest rental is never late itself, so the stored counts know it.
        seen = _stored(spark, target, _ON_TIME_SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
        rows = batch.select("rental_id", "rental_date", "last_update", F.lit("all").alias("stream"))
        ordered = with_running_max(rows, "stream", "last_update", "rental_id", F.col("rental_date"), "newest", "day")
        limit = F.greatest("newest", F.lit(seen).cast("timestamp_ntz")) - F.expr(f"INTERVAL '{delay}'")
        on_time = ordered.where(limit.isNull() | (F.col("rental_date") >= limit))
        hour = F.date_trunc("hour", "rental_date").cast("timestamp_ntz")
        counts = on_time.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("rentals"), F.max("rental_date").alias("latest"))
        replace_partitions(
            counts.withColumn("window_end", F.expr("window_start + INTERVAL 1 HOUR")).withColumn("batch_id", F.lit(batch_id)),
            target, "parquet", ["batch_id"],
        )

    run_available(rentals.writeStream.foreachBatch(add), checkpoint)


def read_counts_on_time(spark: SparkSession, target: str) -> DataFrame:
    return _stored(spark, target, _ON_TIME_SCHEMA).groupBy("window_start", "window_end").agg(F.sum("rentals").alias("rentals"))


def rental_counts_with_watermark(
    spark: SparkSession, root: str, checkpoint: str | None = None, target: str | None = None, delay: str = "1 day"
) -> DataFrame:
    """Hourly rental counts that leave out rentals arriving more than ``delay`` behind the latest rental time seen."""
    base = fresh_dir(spark, "hourly-counts-on-time")
    target = target or f"{base}/table"
    run_counts_on_time(stream_table(spark, root, "rental"), checkpoint or f"{base}/checkpoint", target, delay)
    return read_counts_on_time(spark, target)


RENTAL_COUNTS_WITH_WATERMARK_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rental_date) AS window_start,
       time_bucket(INTERVAL 1 HOUR, rental_date) + INTERVAL 1 HOUR AS window_end, count(*) AS rentals
FROM (SELECT rental_date, max(rental_date) OVER (
        ORDER BY last_update, rental_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM rental)
WHERE newest IS NULL OR rental_date >= newest - INTERVAL 1 DAY
GROUP BY 1, 2
"""


SESSION_BUCKETS = 64
_SESSION_SCHEMA = (
    "customer_id long, session_start timestamp_ntz, session_end timestamp_ntz, rentals long, "
    "batch_id long, customer_bucket int"
)


def _customer_bucket(buckets: int):
    return F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")


def _latest_sessions(spark: SparkSession, target: str, before: int | None = None) -> DataFrame:
    """The newest stored version of every customer bucket (versions older than ``before``)."""
    stored = _stored(spark, target, _SESSION_SCHEMA)
    if before is not None:
        stored = stored.where(F.col("batch_id") < before)
    newest = stored.groupBy("customer_bucket").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["customer_bucket", "batch_id"])


def run_sessions(
    rentals: DataFrame, checkpoint: str, target: str, gap_minutes: int = 30, buckets: int = SESSION_BUCKETS
) -> None:
    """Maintain customer visit sessions in ``target``; late rows may merge or extend
    earlier sessions and none is dropped.

    Each micro-batch merges its rentals, each a visit of one moment, with the
    stored sessions of the customer buckets it touched (sessions are
    gap-separated chains, so one merge of both is exact) and writes those
    buckets as the batch's version.  Untouched buckets are not rewritten,
    and a replayed batch rebuilds the same version from the versions
    before it, so nothing is counted twice.
    """
    gap = gap_minutes * 60
    spark = rentals.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("customer_id", "rental_date").persist()
        try:
            touched = [r[0] for r in rows.select(_customer_bucket(buckets)).distinct().collect()]
            fresh = rows.select(
                "customer_id", F.col("rental_date").alias("session_start"), F.col("rental_date").alias("session_end"), F.lit(1).cast("long").alias("rentals")
            )
            stored = _latest_sessions(spark, target, before=batch_id).where(F.col("customer_bucket").isin(touched))
            merged = merge_intervals(
                stored.select("customer_id", "session_start", "session_end", "rentals").unionByName(fresh),
                "customer_id", "session_start", "session_end", "rentals", gap,
            )
            version = merged.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn(
                "customer_bucket", _customer_bucket(buckets)
            )
            replace_partitions(version, target, "parquet", ["batch_id", "customer_bucket"])
        finally:
            rows.unpersist()

    run_available(rentals.writeStream.foreachBatch(handle), checkpoint)


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    return _latest_sessions(spark, target).select("customer_id", "session_start", "session_end", "rentals")


def rental_sessions_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Customer visit sessions maintained from the rental stream."""
    base = fresh_dir(spark, "sessions")
    target = target or f"{base}/table"
    run_sessions(stream_table(spark, root, "rental"), checkpoint or f"{base}/checkpoint", target)
    return read_sessions(spark, target)


def run_payment_dedupe(payments: DataFrame, checkpoint: str, target: str) -> None:
    """Append each payment id once to ``target``, however late a copy arrives.

    The seen ids are the query's checkpointed state; the file sink commits
    each batch exactly once.
    """
    out = payments.dropDuplicates(["payment_id"])
    run_available(out.writeStream.outputMode("append").format("parquet").option("path", target), checkpoint)


def payment_dedupe_stream(
    spark: SparkSession, root: str, checkpoint: str | None = None, target: str | None = None
) -> DataFrame:
    """Payments passed once per payment id, from the payment stream."""
    base = fresh_dir(spark, "payment-dedupe-stream")
    target = target or f"{base}/table"
    run_payment_dedupe(stream_table(spark, root, "payment"), checkpoint or f"{base}/checkpoint", target)
    cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]
    return spark.read.parquet(target).select(*cols)


def run_store_revenue(rentals: DataFrame, payments: DataFrame, inventory: DataFrame, checkpoint: str, target: str) -> None:
    """Add up revenue per store and day in ``target`` from streams of rentals and payments.

    Both sides wait in the query's state until their other half arrives,
    however late, and each payment id passes once.  A batch stores the sums
    of the pairs that it completed; repeated, it replaces them.
    """
    # Stored state needs one type of key, nullable or not, also in batches that bring rows of one side only.
    key = F.coalesce("rental_id", F.lit(-1).cast("long"))
    known = payments.where("rental_id is not null").select("payment_id", key.alias("paid"), "amount", "payment_date").dropDuplicates(["payment_id"])
    paid = known.join(rentals.where("rental_id is not null").select(key.alias("rented"), "inventory_id"), F.expr("paid = rented"))

    def add(batch: DataFrame, batch_id: int) -> None:
        # Many pairs share a copy, so they are summed before they meet the stores.
        copies = batch.groupBy("inventory_id", F.to_date("payment_date").alias("day")).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("revenue"))
        stores = copies.join(inventory.select("inventory_id", "store_id"), "inventory_id").groupBy("store_id", "day")
        sums = stores.agg(F.sum("payments").alias("payments"), money(F.sum("revenue")).alias("revenue"))
        replace_partitions(sums.withColumn("batch_id", F.lit(batch_id)), target, "parquet", ["batch_id"])

    run_available(paid.writeStream.foreachBatch(add), checkpoint)


def read_store_revenue(spark: SparkSession, target: str) -> DataFrame:
    sums = spark.read.schema("store_id int, day date, payments long, revenue decimal(15,2), batch_id int").parquet(target)
    return sums.groupBy("store_id", "day").agg(F.sum("payments").alias("payments"), money(F.sum("revenue")).alias("revenue"))


def store_revenue_stream(spark: SparkSession, root: str, checkpoint: str | None = None, target: str | None = None) -> DataFrame:
    """Revenue per store and day, kept current while rentals and payments stream in."""
    base = fresh_dir(spark, "store-revenue")
    target = target or f"{base}/table"
    run_store_revenue(
        stream_table(spark, root, "rental"), stream_table(spark, root, "payment"), read_table(spark, root, "inventory"), checkpoint or f"{base}/checkpoint", target
    )
    return read_store_revenue(spark, target)


STORE_REVENUE_STREAM_SQL = """
SELECT store_id, CAST(payment_date AS DATE) AS day, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15, 2)) AS revenue
FROM (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment) p
JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
GROUP BY 1, 2
"""
