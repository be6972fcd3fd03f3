"""Revenue analytics over payments.

Payments reach films and categories through rental -> copy -> film; the
shared blocks aggregate before each join (see ``building_blocks``), so a
film in two categories credits both in full, repeated payment rows count
each time and refunds count negative.  Sums are exact decimals, reported
as DECIMAL(15,2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import full_name_lenient
from reelhouse.operators.ranking import top_k
from reelhouse.plans.building_blocks import money, payments_per_category_id, payments_per_film
from reelhouse.session import fresh_dir
from reelhouse.sources.catalogue import Tables


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Every category id ranked by total payments (NULL totals last, ties by id)."""
    t = Tables(spark, root)
    return (
        payments_per_category_id(t)
        .join(t("category", "category_id", "name"), "category_id")
        .orderBy(F.desc_nulls_last("amount"), F.asc("category_id"))
        .select("category_id", "name", "payments", money("amount").alias("total_revenue"))
    )


def revenue_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category id and calendar month of payment."""
    t = Tables(spark, root)
    return (
        payments_per_category_id(t, by_month=True)
        .join(t("category", "category_id", "name"), "category_id")
        .select("category_id", "month", "name", "payments", money("amount").alias("total_revenue"))
    )


def monthly_revenue_growth_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue change per category.

    The previous month is found by an equi-join on (category, month - 1),
    not a window, so no category's history is gathered into one task.
    """
    monthly = revenue_by_category_month(spark, root).select("category_id", "month", "total_revenue")
    prev = monthly.select(
        "category_id",
        F.add_months("month", 1).alias("month"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return (
        monthly.withColumnRenamed("total_revenue", "revenue")
        .join(prev, ["category_id", "month"], "left")
        .select("category_id", "month", "revenue", "prev_revenue", growth.alias("growth"))
    )


def actor_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Payments on rentals of each actor's films; every actor of a film gets the full amount."""
    t = Tables(spark, root)
    per_actor = (
        payments_per_film(t)
        .join(t("film_actor", "actor_id", "film_id"), "film_id")
        .groupBy("actor_id")
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )
    return t("actor", "actor_id", "first_name", "last_name").join(per_actor, "actor_id").select(
        "actor_id",
        full_name_lenient("first_name", "last_name").alias("actor_name"),
        "payments",
        money("amount").alias("total_revenue"),
    )


def revenue_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per film rating as stored (case-sensitive; NULL is its own rating)."""
    t = Tables(spark, root)
    return (
        payments_per_film(t)
        .join(t("film", "film_id", "rating"), "film_id")
        .groupBy("rating")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.sum("payments").alias("payments"),
            money(F.sum("amount")).alias("total_revenue"),
        )
    )


def staff_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Payments taken per staff member and month, including payments without a rental."""
    t = Tables(spark, root)
    return (
        t("payment", "staff_id", "payment_date", "amount")
        .groupBy("staff_id", F.trunc("payment_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("amount") < 0, True)).alias("refunds"),
            money(F.sum("amount")).alias("total_revenue"),
        )
    )


STAFF_REVENUE_BY_MONTH_SQL = """
SELECT staff_id, CAST(date_trunc('month', payment_date) AS DATE) AS month, count(*) AS payments,
       count(*) FILTER (WHERE amount < 0) AS refunds, CAST(sum(amount) AS DECIMAL(15,2)) AS total_revenue
FROM payment GROUP BY 1, 2
"""


def daily_revenue_rolling(spark: SparkSession, root: str, window_days: int = 7) -> DataFrame:
    """Revenue per calendar day with a trailing ``window_days`` total, every day present.

    Each day's revenue is sent to the ``window_days`` days whose window it
    falls in, and summed there -- an equi-aggregation that spreads over
    all tasks instead of one ordered window over the whole calendar.
    """
    t = Tables(spark, root)
    per_day = (
        t("payment", "payment_date", "amount")
        .groupBy(F.to_date("payment_date").alias("day"))
        .agg(F.sum("amount").alias("revenue"))
    )
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    rolling = (
        per_day.select(
            F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("day"), "revenue"
        )
        .groupBy("day")
        .agg(F.sum("revenue").alias("rolling"))
    )
    zero = F.lit(0).cast("decimal(15,2)")
    return (
        calendar.join(per_day, "day", "left")
        .join(rolling, "day", "left")
        .select(
            "day",
            F.coalesce(money("revenue"), zero).alias("revenue"),
            F.coalesce(F.col("rolling"), zero).cast("decimal(25,2)").alias("rolling_7d"),
        )
    )


DAILY_REVENUE_ROLLING_SQL = """
WITH d AS (
  SELECT CAST(payment_date AS DATE) AS day, sum(amount) AS revenue FROM payment GROUP BY 1),
cal AS (
  SELECT CAST(unnest(generate_series((SELECT min(day) FROM d), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT cal.day, CAST(coalesce(d.revenue, 0) AS DECIMAL(15,2)) AS revenue,
       CAST(coalesce((SELECT sum(x.revenue) FROM d x WHERE x.day BETWEEN cal.day - 6 AND cal.day), 0)
            AS DECIMAL(25,2)) AS rolling_7d
FROM cal LEFT JOIN d USING (day)
"""


def top_customers_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customers who paid the most (NULL totals last, ties by customer id)."""
    t = Tables(spark, root)
    per_customer = t("payment", "customer_id", "amount").groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("payments")
    )
    return top_k(per_customer, k, [F.desc_nulls_last("total"), F.asc("customer_id")]).select(
        "customer_id", money("total").alias("total_spent"), "payments"
    )


TOP_CUSTOMERS_BY_SPEND_SQL = """
SELECT customer_id, CAST(sum(amount) AS DECIMAL(15,2)) AS total_spent, count(*) AS payments
FROM payment GROUP BY customer_id
ORDER BY sum(amount) DESC NULLS LAST, customer_id
LIMIT 10
"""


def customer_rental_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer seen in rentals or payments."""
    t = Tables(spark, root)
    rentals = t("rental", "customer_id", "rental_date", "return_date").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(F.col("return_date").isNull(), True)).alias("open_rentals"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    paid = t("payment", "customer_id", "amount").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_paid")
    )
    zero = F.lit(0).cast("long")
    return rentals.join(paid, "customer_id", "full").select(
        "customer_id",
        F.coalesce("rentals", zero).alias("rentals"),
        F.coalesce("open_rentals", zero).alias("open_rentals"),
        "first_rental",
        "last_rental",
        F.coalesce("payments", zero).alias("payments"),
        money("total_paid").alias("total_paid"),
    )


CUSTOMER_RENTAL_SUMMARY_SQL = """
WITH r AS (
  SELECT customer_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
         min(rental_date) AS first_rental, max(rental_date) AS last_rental
  FROM rental GROUP BY customer_id),
p AS (SELECT customer_id, count(*) AS payments, sum(amount) AS total_paid FROM payment GROUP BY customer_id)
SELECT coalesce(r.customer_id, p.customer_id) AS customer_id, coalesce(r.rentals, 0) AS rentals,
       coalesce(r.open_rentals, 0) AS open_rentals, r.first_rental, r.last_rental,
       coalesce(p.payments, 0) AS payments, CAST(p.total_paid AS DECIMAL(15,2)) AS total_paid
FROM r FULL JOIN p ON r.customer_id = p.customer_id
"""


def deduplicate_payments(payments: DataFrame) -> DataFrame:
    """Collapse exact copies (all columns equal, NULL equal to NULL).

    ``distinct`` aggregates map-side first, so a payment re-sent many times
    is collapsed inside each task before anything is shuffled.
    """
    return payments.distinct()


def payment_dedupe(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write payments without re-sent copies to ``target`` and return the written table.

    Rerunning replaces the table; a run over its own output changes nothing.
    """
    t = Tables(spark, root)
    out = target or fresh_dir(spark, "payment-dedupe")
    cols = ["payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"]
    deduplicate_payments(t("payment", *cols)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


PAYMENT_DEDUPE_SQL = """
SELECT DISTINCT payment_id, customer_id, staff_id, rental_id, amount, payment_date FROM payment
"""
