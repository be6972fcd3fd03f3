"""Readers for the rental catalogue and the API answer log.

Every table is one Parquet dataset named after the table under a root
folder.  Readers select only the columns a query needs, so the scan's
``ReadSchema`` stays narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import fresh_dir

CATALOGUE_TABLES = (
    "category",
    "film",
    "film_category",
    "actor",
    "film_actor",
    "inventory",
    "rental",
    "payment",
)

ALL_TABLES = CATALOGUE_TABLES + ("api_responses",)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one table as it is stored now; with ``columns`` only those are scanned."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Column-pruned access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.root, name, *columns)


def _point_table(spark: SparkSession, name: str, path: str) -> None:
    """Make ``name`` a table over the Parquet data at ``path``; data it named before stays where it is."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table that owns its data; it is not replaced")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def register_tables(spark: SparkSession, root: str, schema: str = "public", tables: Iterable[str] = CATALOGUE_TABLES) -> None:
    """Name the tables of a folder in a schema, so that queries can say ``public.rental``."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA {schema} LOCATION '{fresh_dir(spark, schema)}'")
    for name in tables:
        _point_table(spark, f"{schema}.{name}", table_path(root, name))


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as the named table (``schema.table``) and return it.

    The data go to a new folder first.  The name moves there when all are
    written, so a failed run leaves the old table, and ``df`` may read it.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    _point_table(spark, name, path)
    return spark.table(name)
