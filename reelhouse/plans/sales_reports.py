"""Analytics over the sales records delivered by the paged API.

The records are those of each day's surviving run (see
:mod:`reelhouse.sources.api_log`), typed by the staging rules; "sales" are the
valid ones.  Every report is a grouped aggregation with map-side partial
aggregation, so a peak day or a placeholder client holding a large share of
records never reaches one task whole.  Exact distinct counts shuffle on
(group, value) first, which also spreads a hot group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import fold_key
from reelhouse.functions.sale_records import json_type, parse_sale
from reelhouse.operators.quantiles import exact_percentiles
from reelhouse.operators.ranking import top_k, top_k_per_group
from reelhouse.sources.api_log import SURVIVING_RECORDS_SQL, AnswerLog


def typed_records(raw: DataFrame) -> DataFrame:
    """(source, ds, page, pos, client, purchase_date, product, price, reason, record)."""
    return raw.select(
        "source", "ds", "page", "pos", parse_sale(F.col("record")).alias("s"), "record"
    ).select("source", "ds", "page", "pos", "s.*", "record")


def sale_records(spark: SparkSession, root: str) -> DataFrame:
    """Every surviving record, typed, with its rejection reason (NULL when valid)."""
    return typed_records(AnswerLog(spark, root).raw_records())


def valid_sales(spark: SparkSession, root: str) -> DataFrame:
    return sale_records(spark, root).where(F.col("reason").isNull())


def client_key(c: str = "client"):
    """Clients compared regardless of case and surrounding white space."""
    return fold_key(c)


# --- per-day summaries ---------------------------------------------------------


def sales_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source and day: valid records, revenue and distinct clients/products (exact text)."""
    return valid_sales(spark, root).groupBy("source", "ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("price").cast("long")).alias("revenue"),
        F.count_distinct("client").alias("clients"),
        F.count_distinct("product").alias("products"),
    )


SALES_DAILY_SUMMARY_SQL = SURVIVING_RECORDS_SQL + """
SELECT source, ds, count(*) AS records, sum(CAST(price AS BIGINT)) AS revenue,
       count(DISTINCT client) AS clients, count(DISTINCT product) AS products
FROM sales WHERE reason IS NULL
GROUP BY source, ds
"""


def sales_top_products_per_day(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k products with most revenue on each day over all sources (ties by product)."""
    per_product = valid_sales(spark, root).groupBy("ds", "product").agg(
        F.sum(F.col("price").cast("long")).alias("revenue"), F.count(F.lit(1)).alias("records")
    )
    return top_k_per_group(per_product, k, ["ds"], [F.desc("revenue"), F.asc("product")]).select(
        "ds", "rank", "product", "revenue", "records"
    )


SALES_TOP_PRODUCTS_PER_DAY_SQL = SURVIVING_RECORDS_SQL + """
SELECT ds, CAST(rank AS INTEGER) AS rank, product, revenue, records FROM (
  SELECT ds, product, revenue, records,
         row_number() OVER (PARTITION BY ds ORDER BY revenue DESC, product) AS rank
  FROM (SELECT ds, product, sum(CAST(price AS BIGINT)) AS revenue, count(*) AS records
        FROM sales WHERE reason IS NULL GROUP BY ds, product))
WHERE rank <= 3
"""


# --- clients --------------------------------------------------------------------


def client_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(client_key().alias("client_key")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("price").cast("long")).alias("spend"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.count_distinct("client").alias("spellings"),
    )


def sales_client_totals(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and spend per client, merging case and surrounding-space variants."""
    return client_totals(valid_sales(spark, root))


_CLIENT_KEY_SQL = "lower(regexp_replace(client, '^\\s+|\\s+$', '', 'g'))"

SALES_CLIENT_TOTALS_SQL = SURVIVING_RECORDS_SQL + f"""
SELECT {_CLIENT_KEY_SQL} AS client_key, count(*) AS purchases, sum(CAST(price AS BIGINT)) AS spend,
       min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT client) AS spellings
FROM sales WHERE reason IS NULL
GROUP BY 1
"""


def sales_top_clients(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k clients with the highest spend (ties by client key, binary order)."""
    totals = client_totals(valid_sales(spark, root))
    return top_k(totals, k, [F.desc("spend"), F.asc("client_key")]).select("client_key", "purchases", "spend")


SALES_TOP_CLIENTS_SQL = SURVIVING_RECORDS_SQL + f"""
SELECT {_CLIENT_KEY_SQL} AS client_key, count(*) AS purchases, sum(CAST(price AS BIGINT)) AS spend
FROM sales WHERE reason IS NULL
GROUP BY 1
ORDER BY spend DESC, client_key
LIMIT 10
"""


# A frequent-items map of m counters is off by at most 3.5 / m of all rows; Spark allows a million counters.
ERROR_FACTOR, MOST_TRACKED = 3.5, 1_000_000


def sales_heavy_hitter_clients(spark: SparkSession, root: str, share: float = 0.005) -> DataFrame:
    """Clients holding at least ``share`` of all sale records, by a frequent-items sketch.

    ``approx_top_k`` keeps a bounded map of counters per task and merges the
    maps, so memory does not grow with the number of clients.  The map is
    sized so that a count is off by less than a twentieth of ``share``:
    estimates of at least 0.9 ``share`` then hold every true heavy hitter and
    no client below 0.8 ``share``.  Shares too small for the largest map are
    counted exactly.
    """
    if not 0 < share < 1:
        raise ValueError("share must be in (0, 1)")
    clients = valid_sales(spark, root).select(client_key().alias("client_key"))
    tracked = math.ceil(ERROR_FACTOR * 20 / share)
    if tracked > MOST_TRACKED:
        counts = clients.groupBy("client_key").agg(F.count(F.lit(1)).alias("count_est"))
        total = F.broadcast(counts.agg(F.sum("count_est").alias("n")))  # one row
        return counts.join(total, F.col("count_est") >= share * F.col("n")).select("client_key", "count_est")
    likely = 0.9 * share
    summary = clients.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(client_key, {math.ceil(1.1 / likely)}, {tracked})").alias("top")
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= likely * F.col("n"))
        .select(F.col("t.item").alias("client_key"), F.col("t.count").cast("long").alias("count_est"))
    )


# --- prices ---------------------------------------------------------------------


def sales_product_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact price distribution per product (linear interpolation between ranks).

    All figures come from one pass of :func:`exact_percentiles`, so a
    best-selling product is spread over many tasks rather than merged in one.
    """
    names = ["min_price", "median_price", "p95_price", "max_price"]
    found = exact_percentiles(valid_sales(spark, root), "product", "price", [0.0, 0.5, 0.95, 1.0], names)
    return found.select(
        "product", F.col("n").alias("records"), F.col("min_price").cast("int"), F.col("max_price").cast("int"),
        "median_price", "p95_price",
    )


SALES_PRODUCT_PRICE_PERCENTILES_SQL = SURVIVING_RECORDS_SQL + """
SELECT product, count(*) AS records, min(price) AS min_price, max(price) AS max_price,
       quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.95) AS p95_price
FROM sales WHERE reason IS NULL
GROUP BY product
"""


def sales_approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile of price per product with rank error below 1/accuracy."""
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        valid_sales(spark, root)
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("product", "records", F.col("q")[0].alias("median_est"), F.col("q")[1].alias("p95_est"))
    )


def sales_approx_distinct_clients_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct client keys per day over all sources, by HyperLogLog++ (relative sd ``rsd``)."""
    return valid_sales(spark, root).groupBy("ds").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(client_key(), rsd).alias("clients_est"),
    )


# --- delivery quality ---------------------------------------------------------------


def sales_late_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid records whose purchase_date differs from the delivery date, by lag in days.

    lag_days is NULL when purchase_date is not a real YYYY-MM-DD date.
    """
    sales = valid_sales(spark, root).where(F.col("purchase_date") != F.date_format("ds", "yyyy-MM-dd"))
    real = F.when(
        F.col("purchase_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_date(F.col("purchase_date"), "yyyy-MM-dd"),
    )
    return (
        sales.select("ds", F.datediff("ds", real).alias("lag_days"))
        .groupBy("ds", "lag_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


SALES_LATE_RECORDS_SQL = SURVIVING_RECORDS_SQL + """
SELECT ds, CAST(ds - CAST(try_strptime(purchase_date, '%Y-%m-%d') AS DATE) AS INTEGER) AS lag_days,
       count(*) AS records
FROM sales
WHERE reason IS NULL AND purchase_date <> strftime(ds, '%Y-%m-%d')
GROUP BY 1, 2
"""


def sales_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats within each extracted day, records compared as parsed JSON."""
    raw = AnswerLog(spark, root).raw_records()
    canonical = F.to_json(F.parse_json("record"))
    return (
        raw.groupBy("source", "ds")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(canonical).alias("distinct_records"))
        .withColumn("duplicates", F.col("records") - F.col("distinct_records"))
    )


SALES_DUPLICATE_RECORDS_SQL = SURVIVING_RECORDS_SQL + """
SELECT source, ds, count(*) AS records, count(DISTINCT CAST(json(record) AS VARCHAR)) AS distinct_records,
       count(*) - count(DISTINCT CAST(json(record) AS VARCHAR)) AS duplicates
FROM raw GROUP BY source, ds
"""


def sales_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Every top-level field name delivered: how often, first/last day, JSON value types."""
    raw = AnswerLog(spark, root).raw_records()
    fields = raw.select(
        "ds",
        F.from_json("record", "map<string,string>").alias("text"),
        F.explode(F.from_json("record", "map<string,variant>")).alias("field_name", "value"),
    )
    kind = json_type(F.col("value"))
    # parse_json writes 1.0 as an integral DECIMAL; the field's text tells them apart.
    integral_text = F.element_at("text", F.col("field_name")).rlike(r"^-?[0-9]+$")
    kind = F.when(F.schema_of_variant("value").startswith("DECIMAL") & integral_text, "integer").otherwise(kind)
    return fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.array_sort(F.collect_set(kind)).alias("value_types"),
    )


SALES_SCHEMA_DRIFT_SQL = SURVIVING_RECORDS_SQL + """
, fields AS (
  SELECT ds, k AS field_name,
         CASE json_type(record, '$."' || k || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind
  FROM raw, LATERAL (SELECT unnest(json_keys(record)) AS k))
SELECT field_name, count(*) AS records, min(ds) AS first_ds, max(ds) AS last_ds,
       list_sort(list_distinct(list(kind))) AS value_types
FROM fields GROUP BY field_name
"""


def sales_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records per day and reason, with the number of sources affected."""
    return (
        sale_records(spark, root)
        .where(F.col("reason").isNotNull())
        .groupBy("ds", "reason")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source").alias("sources"))
    )


SALES_VALIDATION_REPORT_SQL = SURVIVING_RECORDS_SQL + """
SELECT ds, reason, count(*) AS records, count(DISTINCT source) AS sources
FROM sales WHERE reason IS NOT NULL GROUP BY ds, reason
"""
