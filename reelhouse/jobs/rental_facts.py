"""One wide table of rentals, built from named tables for reports to query by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans.building_blocks import money
from reelhouse.sources.catalogue import register_tables, save_table


def rental_facts(spark: SparkSession, schema: str = "public") -> DataFrame:
    """Every rental with its copy's store and film, the film's categories and the payments on it."""

    def table(name: str, *columns: str) -> DataFrame:
        return spark.table(f"{schema}.{name}").select(*columns)

    categories = (
        table("film_category", "film_id", "category_id").join(table("category", "category_id", "name"), "category_id")
        .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories"))
    )
    films = table("inventory", "inventory_id", "store_id", "film_id").join(table("film", "film_id", "title"), "film_id", "left").join(categories, "film_id", "left")
    paid = (
        table("payment", "payment_id", "rental_id", "amount").where("rental_id is not null").distinct()
        .groupBy("rental_id").agg(F.count(F.lit(1)).alias("payments"), money(F.sum("amount")).alias("total_paid"))
    )
    rentals = table("rental", "rental_id", "rental_date", "return_date", "customer_id", "staff_id", "inventory_id")
    return rentals.join(films, "inventory_id", "left").join(paid, "rental_id", "left").select(
        *rentals.columns, "store_id", "film_id", "title", F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        F.coalesce("payments", F.lit(0).cast("long")).alias("payments"), "total_paid",
    )


def rental_fact_table(spark: SparkSession, root: str, schema: str = "public") -> DataFrame:
    """Name the tables of a folder in ``schema`` and save the wide table there as ``rental_fact``."""
    register_tables(spark, root, schema)
    return save_table(rental_facts(spark, schema), f"{schema}.rental_fact")


RENTAL_FACT_TABLE_SQL = """
WITH names AS (
  SELECT film_id, list(name ORDER BY name) AS categories
  FROM (SELECT DISTINCT film_id, name FROM film_category JOIN category USING (category_id)) GROUP BY film_id),
paid AS (
  SELECT rental_id, count(*) AS payments, CAST(sum(amount) AS DECIMAL(15, 2)) AS total_paid
  FROM (SELECT DISTINCT payment_id, rental_id, amount FROM payment) GROUP BY rental_id)
SELECT rental_id, rental_date, return_date, customer_id, staff_id, inventory_id, store_id, film_id, title,
       coalesce(categories, []) AS categories, coalesce(payments, 0) AS payments, total_paid
FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
LEFT JOIN names USING (film_id) LEFT JOIN paid USING (rental_id)
"""
