"""Customer behaviour over time: gaps, visits, cohorts and rental rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ordered_scan import sessionize, with_previous
from reelhouse.operators.ranking import with_rank_scores
from reelhouse.plans.building_blocks import money
from reelhouse.plans.revenue import deduplicate_payments
from reelhouse.plans.stock import hours_between
from reelhouse.session import Scratch
from reelhouse.sources.catalogue import Tables


def customer_gap_between_rentals(spark: SparkSession, root: str) -> DataFrame:
    """For every rental, the customer's previous rental (by date, then id) and the hours since."""
    t = Tables(spark, root)
    rentals = t("rental", "rental_id", "customer_id", "rental_date")
    prev = with_previous(rentals, "customer_id", "rental_date", "rental_id", ["rental_id", "rental_date"])
    return prev.select(
        "rental_id", "customer_id", "prev_rental_id",
        hours_between(F.col("prev_rental_date"), F.col("rental_date")).alias("gap_hours"),
    )


CUSTOMER_GAP_BETWEEN_RENTALS_SQL = """
SELECT rental_id, customer_id,
       lag(rental_id) OVER w AS prev_rental_id,
       epoch_us(rental_date - lag(rental_date) OVER w) / 3600000000.0 AS gap_hours
FROM rental
WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)
"""


def rental_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Customer visits: rentals separated by more than ``gap_minutes`` start a new one."""
    t = Tables(spark, root)
    sessions = sessionize(
        t("rental", "customer_id", "rental_date", "rental_id"), "customer_id", "rental_date", "rental_id",
        gap_minutes * 60,
    )
    return sessions.select("customer_id", "session_start", "session_end", F.col("rows").alias("rentals"))


RENTAL_SESSIONS_SQL = """
WITH g AS (
  SELECT customer_id, rental_date,
         CASE WHEN lag(rental_date) OVER w IS NULL
                OR rental_date - lag(rental_date) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_start
  FROM rental WINDOW w AS (PARTITION BY customer_id ORDER BY rental_date, rental_id)),
s AS (SELECT *, sum(is_start) OVER (PARTITION BY customer_id ORDER BY rental_date
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(rental_date) AS session_start, max(rental_date) AS session_end, count(*) AS rentals
FROM s GROUP BY customer_id, sid
"""


def hourly_rental_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Rentals per weekday (Monday = 1) and hour, as a full 7 x 24 grid."""
    t = Tables(spark, root)
    counts = t("rental", "rental_date").groupBy(
        (F.weekday("rental_date") + 1).alias("weekday"), F.hour("rental_date").alias("hour")
    ).agg(F.count(F.lit(1)).alias("rentals"))
    grid = spark.range(7 * 24).select(
        (F.col("id") / 24 + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("rentals", F.lit(0).cast("long")).alias("rentals")
    )


HOURLY_RENTAL_PATTERN_SQL = """
WITH grid AS (SELECT CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour
              FROM range(1, 8) a(d), range(0, 24) b(h)),
c AS (SELECT isodow(rental_date) AS weekday, hour(rental_date) AS hour, count(*) AS rentals FROM rental GROUP BY 1, 2)
SELECT g.weekday, g.hour, coalesce(c.rentals, 0) AS rentals FROM grid g LEFT JOIN c USING (weekday, hour)
"""


def _months(t: Tables) -> DataFrame:
    return t("rental", "customer_id", "rental_date").select(
        "customer_id", F.trunc("rental_date", "month").alias("month")
    )


def new_customers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month from first to last: first-time customers, active customers and rentals."""
    t = Tables(spark, root)
    months = _months(t)
    first = months.groupBy("customer_id").agg(F.min("month").alias("month"))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    active = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("customer_id").alias("active_customers")
    )
    calendar = active.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    zero = F.lit(0).cast("long")
    return (
        calendar.join(new, "month", "left")
        .join(active, "month", "left")
        .select(
            "month",
            F.coalesce("new_customers", zero).alias("new_customers"),
            F.coalesce("active_customers", zero).alias("active_customers"),
            F.coalesce("rentals", zero).alias("rentals"),
        )
    )


NEW_CUSTOMERS_PER_MONTH_SQL = """
WITH m AS (SELECT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
f AS (SELECT customer_id, min(month) AS month FROM m GROUP BY customer_id),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM m), (SELECT max(month) FROM m),
                                           INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT cal.month, (SELECT count(*) FROM f WHERE f.month = cal.month) AS new_customers,
       (SELECT count(DISTINCT customer_id) FROM m WHERE m.month = cal.month) AS active_customers,
       (SELECT count(*) FROM m WHERE m.month = cal.month) AS rentals
FROM cal
"""


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-rental-month cohort active in each later month."""
    t = Tables(spark, root)
    activity = _months(t).distinct()
    cohort = activity.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between("month", "cohort_month").cast("int")
    active = (
        activity.join(cohort, "customer_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # One-row table of the last active month, joined on a constant key.
    last = activity.agg(F.max("month").alias("last_month")).withColumn("_k", F.lit(1))
    grid = sizes.withColumn("_k", F.lit(1)).join(last, "_k").select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))).alias(
            "month_offset"
        ),
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", "month_offset", "cohort_size",
        F.coalesce("active", F.lit(0).cast("long")).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS month FROM rental),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
act AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
               count(*) AS active
        FROM a JOIN c USING (customer_id) GROUP BY 1, 2),
g AS (SELECT s.cohort_month, s.cohort_size, CAST(o AS INTEGER) AS month_offset
      FROM s, LATERAL (SELECT unnest(range(0, datediff('month', s.cohort_month, (SELECT max(month) FROM a)) + 1)) AS o))
SELECT g.cohort_month, g.month_offset, g.cohort_size, coalesce(act.active, 0) AS active,
       coalesce(act.active, 0) / g.cohort_size AS retention
FROM g LEFT JOIN act USING (cohort_month, month_offset)
"""


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score customers from 1 to 5 on their latest rental, number of rentals and spend; 5 is best.

    A score is the customer's exact fifth among all customers; equal values
    score alike.  Re-sent payments count once, refunds are negative.
    """
    t = Tables(spark, root)
    paid = deduplicate_payments(t("payment", "payment_id", "customer_id", "amount")).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    customers = (
        t("rental", "customer_id", "rental_date").groupBy("customer_id")
        .agg(F.max("rental_date").alias("last_rental"), F.count(F.lit(1)).alias("rentals"))
        .join(paid, "customer_id", "left")
        .select("customer_id", "last_rental", "rentals", money(F.coalesce("paid", F.lit(0))).alias("total_paid"))
    )
    return with_rank_scores(
        Scratch(spark, "customer-scores").save(customers), {"last_rental": "recency_score", "rentals": "frequency_score", "total_paid": "spend_score"}
    )


CUSTOMER_RFM_SCORES_SQL = """
WITH paid AS (
  SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT payment_id, customer_id, amount FROM payment) GROUP BY customer_id),
c AS (
  SELECT customer_id, max(rental_date) AS last_rental, count(*) AS rentals, CAST(coalesce(any_value(paid), 0) AS DECIMAL(15, 2)) AS total_paid
  FROM rental LEFT JOIN paid USING (customer_id) GROUP BY customer_id)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_rental) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_paid) - 1) // count(*) OVER () AS spend_score
FROM c
"""
