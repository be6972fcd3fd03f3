"""Reports on extraction runs: what was fetched, what failed, what survived.

All of them start from the per-run verdicts of
:mod:`reelhouse.sources.api_log` -- one row per run, computed in one
pass over the answers -- so they stay cheap however many records a day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.api_log import DAY_KEY, SURVIVING_RECORDS_SQL, AnswerLog, day_range

DEFAULT_START = "2022-08-01"
DEFAULT_END = "2022-10-31"


def sales_ingest_audit(
    spark: SparkSession, root: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Pages and records fetched per source and day, with zero rows for empty days.

    The (source, day) grid is built by exploding the date range per source,
    so no cross join is planned.
    """
    lo, hi = day_range(start, end)
    v = AnswerLog(spark, root, None, lo, hi).verdicts
    per_day = v.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(~F.col("succeeded"), True)).alias("failed_runs"),
        F.max(F.when(F.col("survives"), F.col("pages"))).alias("pages"),
        F.max(F.when(F.col("survives"), F.col("records"))).alias("records"),
    )
    days = F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY"))
    grid = AnswerLog(spark, root).log().select("source").distinct().select("source", F.explode(days).alias("ds"))
    zero = F.lit(0).cast("long")
    return grid.join(per_day, DAY_KEY, "left").select(
        "source", "ds",
        F.coalesce("runs", zero).alias("runs"),
        F.coalesce("failed_runs", zero).alias("failed_runs"),
        F.coalesce("pages", zero).alias("pages"),
        F.coalesce("records", zero).alias("records"),
        F.ceil(F.coalesce("records", zero) / 100).cast("long").alias("api_calls"),
    )


SALES_INGEST_AUDIT_SQL = SURVIVING_RECORDS_SQL + """
, per_day AS (
  SELECT v.source, v.ds, count(*) AS runs, count(*) FILTER (WHERE NOT v.succeeded) AS failed_runs,
         max(CASE WHEN s.run_started_at IS NOT NULL THEN v.ok_pages END) AS pages,
         max(CASE WHEN s.run_started_at IS NOT NULL THEN v.ok_records END) AS records
  FROM verdicts v LEFT JOIN survivors s USING (source, ds, run_started_at)
  GROUP BY v.source, v.ds),
grid AS (
  SELECT src.source, CAST(d AS DATE) AS ds
  FROM (SELECT DISTINCT source FROM api_responses) src,
       LATERAL (SELECT unnest(generate_series(DATE '2022-08-01', DATE '2022-10-31', INTERVAL 1 DAY)) AS d))
SELECT g.source, g.ds, coalesce(p.runs, 0) AS runs, coalesce(p.failed_runs, 0) AS failed_runs,
       coalesce(p.pages, 0) AS pages, coalesce(p.records, 0) AS records,
       CAST(ceil(coalesce(p.records, 0) / 100.0) AS BIGINT) AS api_calls
FROM grid g LEFT JOIN per_day p USING (source, ds)
"""


def sales_refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every run of the days fetched more than once: outcome, size and survivor."""
    v = AnswerLog(spark, root).verdicts
    runs_per_day = F.count(F.lit(1)).over(Window.partitionBy(*DAY_KEY))
    return v.withColumn("n", runs_per_day).where(F.col("n") >= 2).select(
        "source", "ds", "run_started_at",
        F.when(F.col("succeeded"), "ok").otherwise("failed").alias("status"),
        "pages", "records", "survives",
    )


SALES_REFETCH_CHANGES_SQL = SURVIVING_RECORDS_SQL + """
SELECT v.source, v.ds, v.run_started_at,
       CASE WHEN v.succeeded THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN v.succeeded THEN v.ok_pages END AS pages,
       CASE WHEN v.succeeded THEN v.ok_records END AS records,
       s.run_started_at IS NOT NULL AS survives
FROM verdicts v LEFT JOIN survivors s USING (source, ds, run_started_at)
WHERE (v.source, v.ds) IN (SELECT source, ds FROM verdicts GROUP BY source, ds HAVING count(*) >= 2)
"""


def sales_api_error_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: runs, failed runs and answers by kind, retries and unreadable bodies."""
    log = AnswerLog(spark, root)
    status = F.col("status")
    answers = log.log().groupBy("source").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count(F.when(status == 200, True)).alias("ok"),
        F.count(F.when(status == 404, True)).alias("not_found"),
        F.count(F.when(status == 429, True)).alias("rate_limited"),
        F.count(F.when(status.between(500, 599), True)).alias("server_errors"),
        F.count(F.when(status == 401, True)).alias("unauthorized"),
        F.count(F.when(F.col("attempt") > 1, True)).alias("retries"),
        F.count(F.when((status == 200) & F.try_parse_json("body").isNull(), True)).alias("cut_off"),
    )
    runs = log.verdicts.groupBy("source").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(~F.col("succeeded"), True)).alias("failed_runs")
    )
    return answers.join(runs, "source", "left").select(
        "source", F.coalesce("runs", F.lit(0).cast("long")).alias("runs"),
        F.coalesce("failed_runs", F.lit(0).cast("long")).alias("failed_runs"),
        "answers", "ok", "not_found", "rate_limited", "server_errors", "unauthorized", "retries", "cut_off",
    )


SALES_API_ERROR_STATS_SQL = SURVIVING_RECORDS_SQL + """
, per_source AS (
  SELECT source, count(*) AS answers, count(*) FILTER (WHERE status = 200) AS ok,
         count(*) FILTER (WHERE status = 404) AS not_found, count(*) FILTER (WHERE status = 429) AS rate_limited,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
         count(*) FILTER (WHERE status = 401) AS unauthorized, count(*) FILTER (WHERE attempt > 1) AS retries,
         count(*) FILTER (WHERE status = 200 AND NOT json_valid(body)) AS cut_off
  FROM api_responses GROUP BY source),
run_stats AS (
  SELECT source, count(*) AS runs, count(*) FILTER (WHERE NOT succeeded) AS failed_runs
  FROM verdicts GROUP BY source)
SELECT p.source, coalesce(r.runs, 0) AS runs, coalesce(r.failed_runs, 0) AS failed_runs, answers, ok, not_found,
       rate_limited, server_errors, unauthorized, retries, cut_off
FROM per_source p LEFT JOIN run_stats r USING (source)
"""
