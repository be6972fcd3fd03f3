"""The paged sales API, replayed from its answer log.

``api_responses`` holds one row per HTTP answer an extraction run received
for a (source, requested date).  A *run* is the rows sharing
``(source, ds, run_started_at)``.  This module decides, for every run,
whether it succeeded, and for every day which run survives, and then turns
the surviving pages into records -- all as Spark jobs:

* One pass reads every answer, counts the entries of its body and writes one
  narrow row per page.  Verdicts come from that table: one aggregation per
  run and one small window per day, so a hot day only ever meets partial
  aggregates and cannot overload one task.
* A second pass reads the bodies of surviving runs and parses them where the
  file is read.  The list of surviving runs goes to the bodies, which stay in
  place for as long as Spark measures that list as small.

Paging rules:

* per page the answer with the highest attempt counts;
* a run succeeds when pages 1..n answered 200 with a JSON array and page
  n+1 answered 404 (short or empty pages do not end it, unless asked for);
* any other final answer (401, 429, 5xx, a body that is not a JSON array)
  fails the run;
* runs apply in ``run_started_at`` order: a successful run with at least
  one record replaces the day, a failed or empty run leaves it alone.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import Scratch
from reelhouse.sources.catalogue import read_table

RUN_KEY = ["source", "ds", "run_started_at"]
DAY_KEY = ["source", "ds"]
PAGE_KEY = [*RUN_KEY, "page"]

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def parse_day(ds: str | dt.date | None) -> dt.date:
    """Validate a requested date (``YYYY-MM-DD``); raise ValueError otherwise."""
    if isinstance(ds, dt.datetime):
        return ds.date()
    if isinstance(ds, dt.date):
        return ds
    if not isinstance(ds, str) or not _DATE_RE.match(ds):
        raise ValueError(f"date must be YYYY-MM-DD, got {ds!r}")
    try:
        return dt.date.fromisoformat(ds)
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {ds!r}") from exc


def day_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    lo, hi = parse_day(start), parse_day(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return lo, hi


ANSWER_COLUMNS = (
    "response_id", "source", "ds", "run_started_at", "page", "attempt", "status", "body", "received_at",
)


def shape_answers(api: DataFrame) -> DataFrame:
    """The answer log with ``ds`` as a DATE and, for 200 answers, the array length.

    ``elements`` is the number of entries when the body is a JSON array and
    NULL otherwise (cut-off JSON, an object, or a non-200 answer).
    """
    return api.select(
        "response_id", "source", F.to_date("ds").alias("ds"), "run_started_at", "page", "attempt", "status",
        F.when(F.col("status") == 200, F.json_array_length("body")).alias("elements"),
        "received_at",
    )


def final_page_answers(answers: DataFrame) -> DataFrame:
    """One row per (run, page): the answer of the highest attempt.

    ``full_answers`` counts the page's answers with status 200.  One
    ``max_by`` per field keeps every aggregation buffer fixed-width, so
    Spark uses hash aggregation with map-side partial aggregates.
    """
    last = [F.max_by(c, "attempt").alias(c) for c in ("response_id", "status", "elements", "received_at")]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*PAGE_KEY, "attempt"]])
    return answers.where(present).groupBy(*PAGE_KEY).agg(
        *last, F.max("attempt").alias("attempt"), F.count_if(F.col("status") == 200).alias("full_answers")
    )


def _page_ok() -> Column:
    return (F.col("status") == 200) & F.col("elements").isNotNull()


def run_verdicts(final_pages: DataFrame, short_page: int = 0) -> DataFrame:
    """One row per run: success, pages and records fetched, and completion time.

    ``end_page`` is the first page answering 404, or the one after the first
    page of fewer than ``short_page`` records; the run succeeded when
    every page before it answered 200 with a JSON array.  ``pages`` and
    ``records`` count those pages (NULL for a failed run).
    """
    runs = final_pages.groupBy(*RUN_KEY).agg(
        F.min(F.when(F.col("status") == 404, F.col("page")).when(_page_ok() & (F.col("elements") < short_page), F.col("page") + 1)).alias("end_page"),
        F.max("received_at").alias("last_answer_at"),
    )
    # Pages before the closing 404, counted against that run's end_page.
    before_end = (
        final_pages.join(runs.select(*RUN_KEY, "end_page"), RUN_KEY)
        .where(F.col("page") < F.col("end_page"))
        .groupBy(*RUN_KEY)
        .agg(
            F.count(F.when(_page_ok(), True)).alias("ok_pages"),
            F.count(F.lit(1)).alias("pages_before_end"),
            F.sum(F.when(_page_ok(), F.col("elements"))).alias("ok_records"),
        )
    )
    v = runs.join(before_end, RUN_KEY, "left")
    ok = (
        F.col("end_page").isNotNull()
        & (F.coalesce(F.col("ok_pages"), F.lit(0)) == F.col("end_page") - 1)
        & (F.coalesce(F.col("pages_before_end"), F.lit(0)) == F.col("end_page") - 1)
    )
    return v.select(
        *RUN_KEY,
        ok.alias("succeeded"),
        "end_page",
        F.when(ok, F.coalesce(F.col("ok_pages"), F.lit(0)).cast("long")).alias("pages"),
        F.when(ok, F.coalesce(F.col("ok_records"), F.lit(0)).cast("long")).alias("records"),
        "last_answer_at",
    )


def with_survivor(verdicts: DataFrame) -> DataFrame:
    """Add ``survives``: the latest successful run with records, per day.

    The window is keyed by day over one row per run -- a handful of rows
    per key, whatever the number of pages or records behind them.
    """
    candidate = F.col("succeeded") & (F.col("records") > 0)
    w = Window.partitionBy(*DAY_KEY)
    latest = F.max(F.when(candidate, F.col("run_started_at"))).over(w)
    return verdicts.withColumn("survives", F.coalesce(candidate & (F.col("run_started_at") == latest), F.lit(False)))


class AnswerLog:
    """The answer log of one table folder, optionally narrowed to some days.

    Narrowing by source and date happens before any aggregation, so the
    filters reach the Parquet scan.  What several steps need -- final pages
    and run verdicts -- is written once to the shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None, source: str | None = None,
                 start: dt.date | None = None, end: dt.date | None = None, frame: DataFrame | None = None, short_page: int = 0):
        if root is None and frame is None:
            raise ValueError("give a table folder or an answer frame")
        self.spark = spark
        self.root = root
        self.source = source
        self.start = start
        self.end = end
        self.frame = frame
        self.short_page = short_page
        self.scratch = Scratch(spark, "answer-log")

    def log(self) -> DataFrame:
        """The stored answers of the chosen days; filters act on stored columns."""
        if self.frame is not None:
            df = self.frame.select(*ANSWER_COLUMNS)
        else:
            df = read_table(self.spark, self.root, "api_responses", *ANSWER_COLUMNS)
        if self.source is not None:
            df = df.where(F.col("source") == self.source)
        if self.start is not None:
            df = df.where(F.col("ds") >= self.start.isoformat())
        if self.end is not None:
            df = df.where(F.col("ds") <= self.end.isoformat())
        return df

    @cached_property
    def pages(self) -> DataFrame:
        """The final answer of every page, without its body."""
        return self.scratch.save(final_page_answers(shape_answers(self.log())))

    @cached_property
    def verdicts(self) -> DataFrame:
        """One row per run: its outcome, and whether it survives for its day."""
        return self.scratch.save(with_survivor(run_verdicts(self.pages, self.short_page)))

    def raw_records(self, runs: DataFrame | None = None) -> DataFrame:
        """(source, ds, page, pos, record) of the surviving runs, or of ``runs``, a part of them.

        ``record`` is each array element as JSON text with every field,
        unknown ones included, and non-ASCII text unescaped.
        """
        runs = self.verdicts.where("survives") if runs is None else runs
        bodies = (
            self.log().where((F.col("status") == 200) & F.col("attempt").isNotNull())
            .select("source", F.to_date("ds").alias("ds"), "run_started_at", "page", "attempt", "response_id", "body")
            .join(runs.select(*RUN_KEY, "end_page"), RUN_KEY)
            .where(F.col("page") < F.col("end_page"))
        )
        # A page that was answered in full more than once counts once, with its last answer.
        repeated = self.scratch.save(
            self.pages.where("full_answers > 1").select(*PAGE_KEY, "attempt", "response_id")
        )
        if not repeated.isEmpty():
            last = bodies.join(repeated, [*PAGE_KEY, "attempt", "response_id"], "left_semi").dropDuplicates(PAGE_KEY)
            bodies = bodies.join(repeated, PAGE_KEY, "left_anti").unionByName(last.select(*bodies.columns))
        return bodies.select(
            "source", "ds", F.col("page").cast("int"),
            F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record"),
        )


# DuckDB SQL stating the same paging rules over the stored answer log; the
# CTEs end with ``raw`` (surviving records) and ``sales`` (typed records with
# a rejection reason).  Queries over sales records use it as their test.
SURVIVING_RECORDS_SQL = """
WITH answers AS (
  SELECT response_id, source, CAST(ds AS DATE) AS ds, run_started_at, page, attempt, status, body, received_at,
         CASE WHEN status = 200 AND json_valid(body)
              THEN CASE WHEN json_type(body) = 'ARRAY' THEN CAST(json_array_length(body) AS BIGINT) END END AS elements
  FROM api_responses),
final_pages AS (
  SELECT * FROM answers
  QUALIFY row_number() OVER (PARTITION BY source, ds, run_started_at, page ORDER BY attempt DESC) = 1),
runs AS (
  SELECT source, ds, run_started_at, min(page) FILTER (WHERE status = 404) AS end_page
  FROM final_pages GROUP BY source, ds, run_started_at),
before_end AS (
  SELECT f.source, f.ds, f.run_started_at,
         count(*) FILTER (WHERE f.status = 200 AND f.elements IS NOT NULL) AS ok_pages,
         count(*) AS n_pages,
         sum(f.elements) FILTER (WHERE f.status = 200 AND f.elements IS NOT NULL) AS ok_records
  FROM final_pages f JOIN runs r USING (source, ds, run_started_at)
  WHERE f.page < r.end_page
  GROUP BY f.source, f.ds, f.run_started_at),
verdicts AS (
  SELECT r.source, r.ds, r.run_started_at, r.end_page,
         coalesce(r.end_page IS NOT NULL AND coalesce(b.ok_pages, 0) = r.end_page - 1
                  AND coalesce(b.n_pages, 0) = r.end_page - 1, false) AS succeeded,
         coalesce(b.ok_pages, 0) AS ok_pages, coalesce(b.ok_records, 0) AS ok_records
  FROM runs r LEFT JOIN before_end b USING (source, ds, run_started_at)),
survivors AS (
  SELECT source, ds, max(run_started_at) AS run_started_at
  FROM verdicts WHERE succeeded AND ok_records > 0 GROUP BY source, ds),
raw AS (
  SELECT f.source, f.ds, f.page, CAST(p.pos AS INTEGER) AS pos,
         CAST(json_extract(f.body, '$[' || p.pos || ']') AS VARCHAR) AS record
  FROM final_pages f
  JOIN survivors s USING (source, ds, run_started_at)
  JOIN verdicts v USING (source, ds, run_started_at),
  LATERAL (SELECT unnest(range(f.elements)) AS pos) p
  WHERE f.page < v.end_page),
typed AS (
  SELECT *,
         coalesce(json_type(record, '$.client') = 'VARCHAR', false) AS client_ok,
         coalesce(json_type(record, '$.purchase_date') = 'VARCHAR', false) AS date_ok,
         coalesce(json_type(record, '$.product') = 'VARCHAR', false) AS product_ok,
         coalesce(json_type(record, '$.price') IN ('BIGINT', 'UBIGINT')
                  AND TRY_CAST(json_extract_string(record, '$.price') AS HUGEINT)
                      BETWEEN -2147483648 AND 2147483647, false) AS price_ok
  FROM raw),
sales AS (
  SELECT source, ds, page, pos,
         CASE WHEN client_ok THEN json_extract_string(record, '$.client') END AS client,
         CASE WHEN date_ok THEN json_extract_string(record, '$.purchase_date') END AS purchase_date,
         CASE WHEN product_ok THEN json_extract_string(record, '$.product') END AS product,
         CASE WHEN price_ok THEN CAST(json_extract_string(record, '$.price') AS INTEGER) END AS price,
         CASE WHEN NOT client_ok THEN 'client' WHEN NOT date_ok THEN 'purchase_date'
              WHEN NOT product_ok THEN 'product' WHEN NOT price_ok THEN 'price' END AS reason,
         record
  FROM typed)
"""
