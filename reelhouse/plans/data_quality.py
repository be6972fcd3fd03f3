"""Data-quality checks over the rental catalogue.

The catalogue arrives as database dumps with dirty rows: repeated rows,
references to missing rows, late-keyed records, names differing only in
case or padding.  Each check is a grouped aggregation or an anti-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import fold_key, fold_name_key
from reelhouse.operators.ordered_scan import with_running_max
from reelhouse.sources.catalogue import ALL_TABLES, Tables

# (relation, child table, child column, parent table, parent column)
REFERENCES = (
    ("film_category.film_id", "film_category", "film_id", "film", "film_id"),
    ("film_category.category_id", "film_category", "category_id", "category", "category_id"),
    ("film_actor.actor_id", "film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor.film_id", "film_actor", "film_id", "film", "film_id"),
    ("inventory.film_id", "inventory", "film_id", "film", "film_id"),
    ("rental.inventory_id", "rental", "inventory_id", "inventory", "inventory_id"),
    ("payment.rental_id", "payment", "rental_id", "rental", "rental_id"),
)


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign-key relation: rows, NULL references, dangling rows and values.

    Child rows are first counted per referenced value, so each check joins
    one row per distinct value with the parent keys.
    """
    t = Tables(spark, root)
    parts = []
    for relation, child, col, parent, key in REFERENCES:
        per_value = t(child, col).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parents = t(parent, key).select(F.col(key).alias("v"))
        flagged = per_value.join(parents.withColumn("found", F.lit(True)).dropDuplicates(["v"]), "v", "left")
        missing = F.col("v").isNotNull() & F.col("found").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_refs"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("dangling"),
                F.count(F.when(missing, True)).alias("dangling_values"),
            ).select(F.lit(relation).alias("relation"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


DANGLING_REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{relation}' AS relation, count(*) AS child_rows, count(*) FILTER (WHERE c.{col} IS NULL) AS null_refs,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent}
                                                                        WHERE {key} IS NOT NULL)) AS dangling,
       count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {key} FROM {parent}
                                                                        WHERE {key} IS NOT NULL)) AS dangling_values
FROM {child} c"""
    for relation, child, col, parent, key in REFERENCES
)


def rentals_without_payment(spark: SparkSession, root: str) -> DataFrame:
    """Rental rows whose id appears as rental_id in no payment."""
    t = Tables(spark, root)
    paid = t("payment", "rental_id").where(F.col("rental_id").isNotNull())
    return t("rental", "rental_id", "customer_id", "rental_date", "return_date").join(paid, "rental_id", "left_anti")


RENTALS_WITHOUT_PAYMENT_SQL = """
SELECT rental_id, customer_id, rental_date, return_date FROM rental r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
"""


def payment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Payments that are re-sent, empty, non-positive, unlinked or dated before their rental."""
    t = Tables(spark, root)
    per_id = t("payment", "payment_id", "rental_id", "amount", "payment_date").groupBy("payment_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.any_value("rental_id").alias("rental_id"),
        F.any_value("amount").alias("amount"),
        F.any_value("payment_date").alias("payment_date"),
    )
    rentals = t("rental", "rental_id", "rental_date")
    flagged = per_id.join(rentals, "rental_id", "left").select(
        "payment_id", "copies",
        F.col("amount").isNull().alias("null_amount"),
        F.coalesce(F.col("amount") <= 0, F.lit(False)).alias("non_positive"),
        F.col("rental_id").isNull().alias("no_rental"),
        (F.col("rental_id").isNotNull() & F.col("rental_date").isNull()).alias("unknown_rental"),
        F.coalesce(F.col("payment_date") < F.col("rental_date"), F.lit(False)).alias("paid_before_rental"),
    )
    return flagged.where(
        (F.col("copies") > 1) | F.col("null_amount") | F.col("non_positive") | F.col("no_rental")
        | F.col("unknown_rental") | F.col("paid_before_rental")
    )


PAYMENT_ANOMALIES_SQL = """
WITH p AS (
  SELECT payment_id, count(*) AS copies, any_value(rental_id) AS rental_id, any_value(amount) AS amount,
         any_value(payment_date) AS payment_date
  FROM payment GROUP BY payment_id),
f AS (
  SELECT p.payment_id, p.copies, p.amount IS NULL AS null_amount, coalesce(p.amount <= 0, false) AS non_positive,
         p.rental_id IS NULL AS no_rental, p.rental_id IS NOT NULL AND r.rental_id IS NULL AS unknown_rental,
         coalesce(p.payment_date < r.rental_date, false) AS paid_before_rental
  FROM p LEFT JOIN rental r ON r.rental_id = p.rental_id)
SELECT * FROM f
WHERE copies > 1 OR null_amount OR non_positive OR no_rental OR unknown_rental OR paid_before_rental
"""


def rental_anomalies(spark: SparkSession, root: str, late_days: int = 1) -> DataFrame:
    """Rentals returned before they started, naming an unknown copy, or keyed in late."""
    t = Tables(spark, root)
    known = t("inventory", "inventory_id").withColumn("known", F.lit(True))
    r = t("rental", "rental_id", "inventory_id", "rental_date", "return_date", "last_update").join(
        known, "inventory_id", "left"
    )
    latest_event = F.greatest("rental_date", "return_date")
    flags = r.select(
        "rental_id",
        F.coalesce(F.col("return_date") < F.col("rental_date"), F.lit(False)).alias("returned_before_rented"),
        F.col("known").isNull().alias("unknown_copy"),
        (F.col("last_update") > F.timestamp_add("DAY", F.lit(late_days), latest_event)).alias("keyed_late"),
    )
    return flags.where(F.col("returned_before_rented") | F.col("unknown_copy") | F.col("keyed_late"))


RENTAL_ANOMALIES_SQL = """
SELECT * FROM (
  SELECT r.rental_id, coalesce(r.return_date < r.rental_date, false) AS returned_before_rented,
         i.inventory_id IS NULL AS unknown_copy,
         r.last_update > greatest(r.rental_date, coalesce(r.return_date, r.rental_date)) + INTERVAL 1 DAY AS keyed_late
  FROM rental r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id)
WHERE returned_before_rented OR unknown_copy OR keyed_late
"""


def films_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Films with no film_category row naming a known category."""
    t = Tables(spark, root)
    placed = t("film_category", "film_id", "category_id").join(t("category", "category_id"), "category_id", "left_semi")
    return t("film", "film_id", "title").join(placed.select("film_id"), "film_id", "left_anti")


FILMS_WITHOUT_CATEGORY_SQL = """
SELECT f.film_id, f.title FROM film f
WHERE NOT EXISTS (SELECT 1 FROM film_category fc JOIN category c ON c.category_id = fc.category_id
                  WHERE fc.film_id = f.film_id)
"""


def category_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Category names (case and surrounding spaces ignored) held by several ids."""
    t = Tables(spark, root)
    return (
        t("category", "category_id", "name")
        .groupBy(fold_key("name").alias("norm_name"))
        .agg(F.array_sort(F.collect_set("category_id")).alias("category_ids"))
        .where(F.size("category_ids") >= 2)
    )


CATEGORY_NAME_CONFLICTS_SQL = """
SELECT lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS norm_name,
       list_sort(list(DISTINCT category_id)) AS category_ids
FROM category GROUP BY 1 HAVING count(DISTINCT category_id) >= 2
"""


def film_title_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Titles (case and surrounding spaces ignored) shared by several films."""
    t = Tables(spark, root)
    norm = F.upper(F.regexp_replace("title", r"(?U)^\s+|\s+$", ""))
    return (
        t("film", "title")
        .where(F.col("title").isNotNull())
        .groupBy(norm.alias("norm_title"))
        .agg(F.count(F.lit(1)).alias("films"), F.count_distinct("title").alias("spellings"))
        .where(F.col("films") >= 2)
    )


FILM_TITLE_DUPLICATES_SQL = """
SELECT upper(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS norm_title, count(*) AS films,
       count(DISTINCT title) AS spellings
FROM film WHERE title IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def actor_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Full names (case and surrounding spaces ignored) held by several actor ids."""
    t = Tables(spark, root)
    return (
        t("actor", "actor_id", "first_name", "last_name")
        .groupBy(fold_name_key("first_name", "last_name").alias("norm_name"))
        .agg(F.array_sort(F.collect_set("actor_id")).alias("actor_ids"))
        .where(F.size("actor_ids") >= 2)
        .select("norm_name", F.size("actor_ids").cast("long").alias("actors"), "actor_ids")
    )


ACTOR_NAME_COLLISIONS_SQL = """
SELECT norm_name, count(DISTINCT actor_id) AS actors, list_sort(list(DISTINCT actor_id)) AS actor_ids
FROM (SELECT actor_id,
             coalesce(lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')), '') || ' ' ||
             coalesce(lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')), '') AS norm_name
      FROM actor)
GROUP BY norm_name HAVING count(DISTINCT actor_id) >= 2
"""


def _distinct_key(df: DataFrame, column: str) -> Column:
    """A short stand-in for a value: equal for equal values only.  Long texts are hashed, to a length that no kept text has."""
    if df.schema[column].dataType.typeName() != "string":
        return F.col(column)
    return F.when(F.length(column) > 64, F.concat(F.lit("#"), F.sha2(column, 256))).otherwise(F.col(column))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every table.

    Each column is counted by itself from its own part of the files, so no row
    is copied once per column, and repeats are removed before the shuffle.
    """
    t = Tables(spark, root)
    parts = []
    for name in ALL_TABLES:
        df = t(name)
        for c in df.columns:
            values = df.groupBy(_distinct_key(df, c).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            parts.append(values.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("nulls"),
                F.count("value").alias("distinct_values"),
            ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "rows", "nulls", "distinct_values"))
    return reduce(DataFrame.unionByName, parts)


def double_booked_copies(spark: SparkSession, root: str) -> DataFrame:
    """Rentals that began while an earlier rental of the same copy was still out.

    ``out_until`` is the latest return among the earlier rentals in conflict,
    NULL if one of them has none.  A return at the very start is no conflict.
    """
    rentals = Tables(spark, root)("rental", "rental_id", "inventory_id", "rental_date", "return_date")
    # Compared field by field, a rental without a return outlasts all others.
    back = F.struct(F.col("return_date").isNull().alias("open"), F.col("return_date").alias("date"))
    return with_running_max(rentals, "inventory_id", "rental_date", "rental_id", back, "back").where("back.open or back.date > rental_date").select(
        "rental_id", "inventory_id", "rental_date", F.col("back.date").alias("out_until")
    )


DOUBLE_BOOKED_COPIES_SQL = """
SELECT b.rental_id, b.inventory_id, b.rental_date,
       CASE WHEN bool_or(a.return_date IS NULL) THEN NULL ELSE max(a.return_date) END AS out_until
FROM rental a JOIN rental b ON a.inventory_id = b.inventory_id
  AND (a.rental_date, a.rental_id) < (b.rental_date, b.rental_id)
  AND (a.return_date IS NULL OR a.return_date > b.rental_date)
GROUP BY b.rental_id, b.inventory_id, b.rental_date
"""
