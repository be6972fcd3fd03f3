"""Pre-aggregated building blocks shared by the rental analytics.

The catalogue is a chain of many-to-one keys::

    payment -> rental -> inventory -> film <- film_actor -> actor
                                         <- film_category -> category

The largest tables sit at the left.  Instead of joining them in full and
grouping at the end, each block aggregates *before* every join, so each
shuffle carries one partially aggregated row per key rather than one row
per fact.  Catalyst does not do this rewrite on its own; the totals are
unchanged because counts and NULL-skipping sums are decomposable (a sum of
partial sums skipping NULL partials is NULL exactly when all inputs are).
Partial (map-side) aggregation also neutralises hot keys such as the
walk-in customer or the most popular copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.catalogue import Tables


def rentals_per_copy(t: Tables) -> DataFrame:
    """(inventory_id, rents): rental rows per copy id, copies as named by rentals."""
    return t("rental", "inventory_id").groupBy("inventory_id").agg(F.count(F.lit(1)).alias("rents"))


def rentals_per_film(t: Tables, known_films_only: bool) -> DataFrame:
    """(film_id, rents) over rentals of copies present in inventory.

    With ``known_films_only`` the film must also exist in ``film``.
    """
    per_film = (
        rentals_per_copy(t)
        .join(t("inventory", "inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id")
        .agg(F.sum("rents").alias("rents"))
    )
    if known_films_only:
        per_film = per_film.join(t("film", "film_id"), "film_id", "left_semi")
    return per_film


def payments_per_rental(t: Tables, by_month: bool = False) -> DataFrame:
    """(rental_id, [month,] payments, amount) over payments tied to a rental.

    With ``by_month`` the totals are kept apart per calendar month of
    payment (``month`` is the first day of that month).
    """
    payments = t("payment", "rental_id", "amount", "payment_date").where(F.col("rental_id").isNotNull())
    keys = ["rental_id"]
    if by_month:
        payments = payments.withColumn("month", F.trunc("payment_date", "month"))
        keys.append("month")
    return payments.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def _month(by_month: bool) -> list[str]:
    return ["month"] if by_month else []


def payments_per_film(t: Tables, by_month: bool = False) -> DataFrame:
    """(film_id, [month,] payments, amount): payments reaching a film via rental and copy."""
    per_copy = (
        payments_per_rental(t, by_month)
        .join(t("rental", "rental_id", "inventory_id"), "rental_id")
        .groupBy("inventory_id", *_month(by_month))
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        per_copy.join(t("inventory", "inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", *_month(by_month))
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )


def payments_per_category_id(t: Tables, by_month: bool = False) -> DataFrame:
    """(category_id, [month,] payments, amount); a film in two categories credits both."""
    return (
        payments_per_film(t, by_month)
        .join(t("film_category", "film_id", "category_id"), "film_id")
        .groupBy("category_id", *_month(by_month))
        .agg(F.sum("payments").alias("payments"), F.sum("amount").alias("amount"))
    )


def money(c) -> F.Column:
    """Totals are reported as DECIMAL(15,2)."""
    return F.col(c).cast("decimal(15,2)") if isinstance(c, str) else c.cast("decimal(15,2)")
