"""What customers owe, and which rentals their loose payments belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ordered_scan import with_previous, with_running_sum
from reelhouse.plans.building_blocks import money
from reelhouse.sources.catalogue import Tables


def customer_balances(spark: SparkSession, root: str, as_of: str = "2023-01-01 00:00:00", late_fee: str = "1.00") -> DataFrame:
    """What every customer owes at ``as_of``: rental charges and late fees, less payments.

    A rental costs its film's rate and ``late_fee`` for each full day that it
    is overdue, up to ``as_of`` while it is out.  Rentals of unknown copies or
    films are counted as ``unpriced``.  Re-sent payments count once.
    """
    t = Tables(spark, root)
    now = F.lit(as_of).cast("timestamp_ntz")
    priced = t("inventory", "inventory_id", "film_id").join(t("film", "film_id", "rental_rate", "rental_duration"), "film_id")
    rentals = t("rental", "customer_id", "inventory_id", "rental_date", "return_date").where(F.col("rental_date") <= now)
    back = F.least(F.coalesce("return_date", now), now)
    overdue = F.timestamp_diff("MICROSECOND", F.expr("rental_date + make_dt_interval(rental_duration)"), back)
    late_days = F.greatest(F.floor(overdue / F.lit(86_400_000_000)), F.lit(0)).cast("decimal(9,0)")
    charge = F.col("rental_rate") + late_days * F.lit(late_fee).cast("decimal(5,2)")
    charged = rentals.join(priced.drop("film_id"), "inventory_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("rental_rate").isNull()).alias("unpriced"), F.sum(charge).alias("charged")
    )
    payments = t("payment", "payment_id", "customer_id", "amount", "payment_date").where(F.col("payment_date") <= now)
    paid = payments.dropDuplicates(["payment_id"]).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    sums = charged.unionByName(paid, allowMissingColumns=True).groupBy("customer_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rentals", "unpriced", "charged", "paid")]
    )
    return sums.select(
        "customer_id", "rentals", "unpriced", money(F.col("charged")).alias("charged"), money(F.col("paid")).alias("paid"),
        money(F.col("charged") - F.col("paid")).alias("balance"),
    )


CUSTOMER_BALANCES_SQL = """
WITH charges AS (
  SELECT r.customer_id, f.rental_rate + 1.00 * greatest(0, floor(epoch(
           least(coalesce(r.return_date, TIMESTAMP '2023-01-01'), TIMESTAMP '2023-01-01')
           - (r.rental_date + to_days(f.rental_duration))) / 86400))::INTEGER AS charge
  FROM rental r LEFT JOIN inventory i USING (inventory_id) LEFT JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2023-01-01'
), lines AS (
  SELECT customer_id, 1 AS rentals, (charge IS NULL)::INTEGER AS unpriced, charge, NULL AS amount FROM charges
  UNION ALL
  SELECT customer_id, 0, 0, NULL, amount
  FROM (SELECT DISTINCT ON (payment_id) * FROM payment) WHERE payment_date <= TIMESTAMP '2023-01-01'
)
SELECT customer_id, sum(rentals)::BIGINT AS rentals, sum(unpriced)::BIGINT AS unpriced,
       coalesce(sum(charge), 0)::DECIMAL(15, 2) AS charged, coalesce(sum(amount), 0)::DECIMAL(15, 2) AS paid,
       (coalesce(sum(charge), 0) - coalesce(sum(amount), 0))::DECIMAL(15, 2) AS balance
FROM lines GROUP BY customer_id
"""


def match_unlinked_payments(spark: SparkSession, root: str) -> DataFrame:
    """For each payment that names no rental, the unpaid rental it most likely belongs to.

    In order of time, a payment takes the customer's latest unpaid rental that
    no earlier payment took; no rental is given twice, and some payments get none.

    That is how brackets pair up: a rental opens one, a payment closes the last
    one open.  With the count of rentals less payments as the depth, rentals
    and payments of one depth take turns, so a payment's rental is simply the
    row before it at its depth.  Depths are running sums over short stretches of
    time, so a customer with very many rows is spread over many tasks.
    """
    t = Tables(spark, root)
    payments = t("payment", "payment_id", "customer_id", "payment_date", "amount", "rental_id")
    unpaid = t("rental", "rental_id", "customer_id", "rental_date").join(payments.select("rental_id"), "rental_id", "left_anti")
    loose = payments.where("rental_id is null").dropDuplicates(["payment_id"])
    # A rental goes before a payment of the same moment.
    opened = unpaid.select("customer_id", F.col("rental_date").alias("at"), F.struct(F.lit(0).alias("kind"), F.col("rental_id").alias("id")).alias("turn"), F.lit(1).alias("step"))
    closed = loose.select("customer_id", F.col("payment_date").alias("at"), F.struct(F.lit(1).alias("kind"), F.col("payment_id").alias("id")).alias("turn"), F.lit(-1).alias("step"), "amount")
    events = with_running_sum(opened.unionByName(closed, allowMissingColumns=True), "customer_id", "at", "turn", F.col("step"), "open")
    # A payment closes the depth that it leaves.
    depth = F.struct("customer_id", (F.col("open") + F.col("turn.kind")).alias("depth"))
    paired = with_previous(events.withColumn("place", depth), "place", "at", "turn", ["turn", "at"])
    return paired.where("turn.kind = 1").select(
        F.col("turn.id").alias("payment_id"), "customer_id", F.col("at").alias("payment_date"), "amount",
        F.col("prev_turn.id").alias("rental_id"), F.col("prev_at").alias("rental_date"),
    )
