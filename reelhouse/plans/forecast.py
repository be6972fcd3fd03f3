"""Daily rental demand per category, forecast for the weeks after the data.

The forecast is a seasonal baseline: for each category and weekday, the
average number of rentals on that weekday over the trailing
``history_weeks`` weeks (days without rentals count as zero), projected
onto the ``horizon_days`` days after the last rental day.  Everything is a
grouped aggregation over (category, day) counts -- one row per category and
day -- so the rental table is reduced before any join and no category's
history is ordered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.catalogue import Tables


def daily_category_rentals(t: Tables) -> DataFrame:
    """(category_id, day, rentals): rentals counted per copy and day first."""
    per_copy = t("rental", "inventory_id", "rental_date").groupBy(
        "inventory_id", F.to_date("rental_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_copy.join(t("inventory", "inventory_id", "film_id"), "inventory_id")
        .join(t("film_category", "film_id", "category_id"), "film_id")
        .groupBy("category_id", "day")
        .agg(F.sum("n").alias("rentals"))
    )


def rental_demand_forecast(
    spark: SparkSession, root: str, horizon_days: int = 28, history_weeks: int = 8, as_of: str | None = None
) -> DataFrame:
    """Forecast rentals per category for each of the ``horizon_days`` days after ``as_of``.

    ``as_of`` defaults to the last day with rentals; only rentals up to it
    are used.  Returns (category_id, day, weekday (Monday = 1),
    forecast_rentals).
    """
    if horizon_days < 1 or history_weeks < 1:
        raise ValueError("horizon_days and history_weeks must be positive")
    t = Tables(spark, root)
    daily = daily_category_rentals(t)
    if as_of is not None:
        cutoff = F.lit(dt.date.fromisoformat(as_of))
        daily = daily.where(F.col("day") <= cutoff)
        end = daily.agg(F.lit(dt.date.fromisoformat(as_of)).alias("end"))
    else:
        end = daily.agg(F.max("day").alias("end"))
    # Categories that had rentals, each with the history window and horizon as day sequences.
    span = history_weeks * 7
    cats = daily.select("category_id").distinct().withColumn("_k", F.lit(1)).join(end.withColumn("_k", F.lit(1)), "_k")
    history = cats.select(
        "category_id", F.explode(F.sequence(F.date_sub("end", span - 1), F.col("end"))).alias("day")
    )
    profile = (
        history.join(daily, ["category_id", "day"], "left")
        .groupBy("category_id", (F.weekday("day") + 1).alias("weekday"))
        .agg((F.sum(F.coalesce("rentals", F.lit(0))) / F.lit(float(history_weeks))).alias("forecast_rentals"))
    )
    horizon = cats.select(
        "category_id", F.explode(F.sequence(F.date_add("end", 1), F.date_add("end", horizon_days))).alias("day")
    ).withColumn("weekday", F.weekday("day") + 1)
    return horizon.join(profile, ["category_id", "weekday"]).select(
        "category_id", "day", F.col("weekday").cast("int"), "forecast_rentals"
    )


RENTAL_DEMAND_FORECAST_SQL = """
WITH per_day AS (
  SELECT fc.category_id, CAST(r.rental_date AS DATE) AS day, count(*) AS rentals
  FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id
                JOIN film_category fc ON fc.film_id = i.film_id
  GROUP BY 1, 2),
last AS (SELECT max(day) AS end_day FROM per_day),
cats AS (SELECT DISTINCT category_id FROM per_day),
hist AS (
  SELECT c.category_id, CAST(d AS DATE) AS day
  FROM cats c, last, LATERAL (SELECT unnest(generate_series(last.end_day - 55, last.end_day, INTERVAL 1 DAY)) AS d)),
profile AS (
  SELECT h.category_id, isodow(h.day) AS weekday, sum(coalesce(p.rentals, 0)) / 8.0 AS forecast_rentals
  FROM hist h LEFT JOIN per_day p USING (category_id, day) GROUP BY 1, 2),
horizon AS (
  SELECT c.category_id, CAST(d AS DATE) AS day
  FROM cats c, last, LATERAL (SELECT unnest(generate_series(last.end_day + 1, last.end_day + 28, INTERVAL 1 DAY)) AS d))
SELECT h.category_id, h.day, CAST(isodow(h.day) AS INTEGER) AS weekday, p.forecast_rentals
FROM horizon h JOIN profile p ON p.category_id = h.category_id AND p.weekday = isodow(h.day)
"""
