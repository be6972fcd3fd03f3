"""Incremental sales ingestion from the stream of API answers.

Answers arrive in any batch sizes.  Each micro-batch

1. lands its answers in an answer table partitioned by source, day and
   batch id (a replayed batch overwrites its own partitions, so nothing is
   doubled after a restart);
2. finds the (source, day) pairs it touched and re-derives only those days
   from every answer landed so far: run verdicts, the surviving run, its
   records;
3. replaces those days in the raw zone, stages them (all-or-nothing per
   day) and replaces their running totals of valid records and revenue.

A run counts once its closing 404 has arrived; until then it cannot
survive, so a half-received run never replaces a day.  Because every
touched day is recomputed from all its answers, the final state does not
depend on how the answers were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.jobs.sales_ingest import stage
from reelhouse.session import Scratch, fresh_dir
from reelhouse.sinks import zones
from reelhouse.sinks.zones import Lake, replace_partitions
from reelhouse.sources.api_log import ANSWER_COLUMNS, DAY_KEY, SURVIVING_RECORDS_SQL, AnswerLog
from reelhouse.streaming.sources import run_available, stream_table


def _landed(lake: Lake) -> str:
    return f"{lake.root}/answers"


def _totals(lake: Lake) -> str:
    return f"{lake.root}/day_totals"


def _touched_answers(spark: SparkSession, lake: Lake, batch: DataFrame, touched: DataFrame) -> DataFrame:
    """Every landed answer of the days (source, ds) that this batch touched.

    The answer table is partitioned by (source, ds, batch_id); the batch's
    dates -- one short value per calendar day, whatever the number of
    sources -- become a partition filter, so only those dates' folders are
    read, however long the history grows.
    """
    dates = [r.ds for r in touched.select("ds").distinct().collect()]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema.fields) + ", batch_id long"
    landed = spark.read.schema(schema).parquet(_landed(lake)).where(F.col("ds").isin(dates))
    return landed.join(touched, ["source", "ds"], "left_semi").drop("batch_id")


def process_answers(spark: SparkSession, lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of answers to the lake."""
    batch = batch.select(*ANSWER_COLUMNS)
    # Brought together by day, so that the answers of a day lie in one file however they arrive.
    replace_partitions(batch.withColumn("batch_id", F.lit(batch_id)), _landed(lake), "parquet", ["source", "ds", "batch_id"])
    touched = Scratch(spark, "touched-days").save(batch.select("source", "ds").distinct())
    log = AnswerLog(spark, None, frame=_touched_answers(spark, lake, batch, touched))
    zones.write_raw(log.raw_records(), lake)
    outcome = stage(spark, lake, log.verdicts.where("survives").select(*DAY_KEY))
    totals = outcome.select(*DAY_KEY, (F.col("records") - F.col("invalid_records")).alias("records"), "revenue", F.col("invalid_records").alias("invalid"))
    # One folder a batch, not one a day: a day's totals are a single row.
    replace_partitions(totals.withColumn("batch_id", F.lit(batch_id)), _totals(lake), "parquet", ["batch_id"])


def run_incremental(spark: SparkSession, answers: DataFrame, lake: Lake, checkpoint: str) -> None:
    """Process every answer available on the ``answers`` stream, then stop."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_answers(spark, lake, batch, batch_id)

    run_available(answers.writeStream.foreachBatch(handle), checkpoint)


def _day_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """The totals of each day as the last batch that touched it left them."""
    try:
        df = spark.read.schema("source string, ds date, records long, revenue long, invalid long, batch_id long").parquet(_totals(lake))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "source string, ds date, records long, revenue long, invalid long")
    latest = F.max_by(F.struct("records", "revenue", "invalid"), "batch_id")
    return df.groupBy(*DAY_KEY).agg(latest.alias("t")).select(*DAY_KEY, "t.*")


def read_day_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Valid records and revenue of each day that has any."""
    return _day_totals(spark, lake).where("records > 0").select("source", "ds", "records", "revenue")


def _run(spark: SparkSession, root: str, lake: str | Lake | None, checkpoint: str | None) -> Lake:
    lk = lake if isinstance(lake, Lake) else Lake(lake or fresh_dir(spark, "sales-stream-lake"))
    run_incremental(spark, stream_table(spark, root, "api_responses"), lk, checkpoint or f"{lk.root}/_checkpoint")
    return lk


def incremental_stage_sales(
    spark: SparkSession, root: str, lake: str | Lake | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the raw and staged zones current from the answer stream; return the staged rows.

    A day whose surviving run holds an invalid record has no staged rows,
    even if an earlier run of that day was staged before.
    """
    lk = _run(spark, root, lake, checkpoint)
    valid = _day_totals(spark, lk).where("invalid = 0").select("source", "ds")
    return zones.read_staged(spark, lk).join(valid, ["source", "ds"], "left_semi")


def sales_running_revenue_stream(
    spark: SparkSession, root: str, lake: str | Lake | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per source and day: valid records and revenue of the surviving run, kept current."""
    return read_day_totals(spark, _run(spark, root, lake, checkpoint))


# DuckDB statements of the final state once every answer has arrived.
SALES_RUNNING_REVENUE_STREAM_SQL = SURVIVING_RECORDS_SQL + """
SELECT source, ds, count(*) AS records, sum(CAST(price AS BIGINT)) AS revenue
FROM sales WHERE reason IS NULL GROUP BY source, ds
"""

INCREMENTAL_STAGE_SALES_SQL = SURVIVING_RECORDS_SQL + """
SELECT source, ds, client, purchase_date, product, price FROM sales
WHERE (source, ds) NOT IN (SELECT source, ds FROM sales WHERE reason IS NOT NULL)
"""
