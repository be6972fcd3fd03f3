"""The sales lake: raw, staged, quarantine and published zones.

Every zone is partitioned by day, and every write replaces only the days it
carries (dynamic partition overwrite): reruns are idempotent, other days
are untouched, and an empty write changes nothing.  A failed write never
commits, so the previous content of its days survives.

Layouts under the lake root::

    raw/source=<s>/ds=<d>/         JSON Lines: {"page":..,"pos":..,"record":{...}}
    staged/source=<s>/ds=<d>/      Avro, record ``sales`` in namespace ``job_2``
    quarantine/source=<s>/ds=<d>/  JSON Lines of rejected records with a reason
    published/<s>/sales/v1/year=YYYY/month=MM/day=DD/   JSON Lines of raw records
    api_answers/source=<s>/ds=<d>/  answers fetched from the live API, every run kept
    _ledger/                       one row per day finished by an ingestion job
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's built-in Avro file format, addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# A file of this many bytes or fewer may hold no record.
SMALL_FILE = 2048

# Feeds or days with a write of their own that are written at the same time.
WRITES_AT_ONCE = 8

# The staged record: four required fields, no defaults.
SALE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "namespace": "job_2",
        "name": "sales",
        "fields": [
            {"name": "client", "type": "string"},
            {"name": "purchase_date", "type": "string"},
            {"name": "product", "type": "string"},
            {"name": "price", "type": "int"},
        ],
    }
)

RAW_SCHEMA = "value string, source string, ds date"
STAGED_SCHEMA = "client string, purchase_date string, product string, price int, source string, ds date"
QUARANTINE_SCHEMA = "value string, source string, ds date"
PUBLISHED_SCHEMA = "value string, year string, month string, day string"
_PUBLISHED_PATH = r"/published/([^/]*)/sales/v1/year=([^/]*)/month=([^/]*)/day=([^/]*)/[^/]*$"
LEDGER_SCHEMA = (
    "source string, ds date, run_started_at timestamp_ntz, staged boolean, records long, "
    "invalid_records long, finished_at timestamp"
)


class Lake:
    """Zone folders under one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def staged(self) -> str:
        return f"{self.root}/staged"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def answer_log(self) -> str:
        return f"{self.root}/api_answers"

    def published(self, source: str) -> str:
        return f"{self.root}/published/{source}/sales/v1"


def replace_partitions(
    df: DataFrame, path: str, fmt: str, partition_by: list[str], cluster: bool = True, **options: str
) -> None:
    """Write ``df`` so that exactly the partitions it holds are replaced.

    Rows are brought together by partition first, so that a day becomes a few
    files and not one per task; Spark splits a day that is too large for one
    task.  ``cluster=False`` writes rows from where they are, for wide rows
    that already arrive by day.
    """
    if cluster:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.partitionBy(*partition_by).save(path)


def write_raw(records: DataFrame, lake: Lake) -> None:
    """Land (source, ds, page, pos, record) rows as JSON Lines, one folder per day.

    The record text is embedded as-is, so unknown fields, value spellings
    and non-ASCII text reach the raw zone unchanged.
    """
    line = F.concat(
        F.lit('{"page":'), F.col("page").cast("string"),
        F.lit(',"pos":'), F.col("pos").cast("string"),
        F.lit(',"record":'), F.col("record"), F.lit("}"),
    )
    replace_partitions(records.select(line.alias("value"), "source", "ds"), lake.raw, "text", ["source", "ds"])


def read_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    """(value, source, ds): the raw zone's lines as they are stored."""
    return _read_or_empty(spark, "text", lake.raw, RAW_SCHEMA)


def read_raw(spark: SparkSession, lake: Lake) -> DataFrame:
    """(source, ds, page, pos, record) of every landed day; empty if nothing landed."""
    lines = read_lines(spark, lake)
    parsed = F.from_json("value", "page int, pos int, record string")
    return lines.select("source", "ds", parsed.alias("r")).select("source", "ds", "r.page", "r.pos", "r.record")


def write_staged(sales: DataFrame, lake: Lake) -> None:
    """Write typed sales (source, ds, client, purchase_date, product, price) as Avro."""
    replace_partitions(
        sales.select("client", "purchase_date", "product", "price", "source", "ds"),
        lake.staged, AVRO_FORMAT, ["source", "ds"], avroSchema=SALE_AVRO_SCHEMA,
    )


def read_staged(spark: SparkSession, lake: Lake) -> DataFrame:
    df = _read_or_empty(spark, AVRO_FORMAT, lake.staged, STAGED_SCHEMA)
    return df.select("source", "ds", "client", "purchase_date", "product", "price")


def write_quarantine(rejected: DataFrame, lake: Lake) -> None:
    """Write rejected records with their reason, page and position as JSON Lines."""
    line = F.to_json(F.struct("page", "pos", "reason", F.col("record")))
    replace_partitions(rejected.select(line.alias("value"), "source", "ds"), lake.quarantine, "text", ["source", "ds"])


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    lines = _read_or_empty(spark, "text", lake.quarantine, QUARANTINE_SCHEMA)
    parsed = F.from_json("value", "page int, pos int, reason string, record string")
    return lines.select("source", "ds", parsed.alias("r")).select("source", "ds", "r.*")


def write_published(records: DataFrame, lake: Lake, source: str, cluster: bool = True) -> None:
    """Publish raw records of one source under year=/month=/day= of the requested date."""
    df = records.select(
        F.col("record").alias("value"),
        F.date_format("ds", "yyyy").alias("year"),
        F.date_format("ds", "MM").alias("month"),
        F.date_format("ds", "dd").alias("day"),
    )
    replace_partitions(df, lake.published(source), "text", ["year", "month", "day"], cluster)


def at_once(spark: SparkSession, write: Callable, places: Iterable) -> None:
    """Call ``write`` for each place, several at a time, as each is a small job of its own."""
    with ThreadPool(WRITES_AT_ONCE) as pool:
        pool.map(inheritable_thread_target(spark)(write), places, chunksize=1)


def read_published(spark: SparkSession, lake: Lake, source: str) -> DataFrame:
    df = _read_or_empty(spark, "text", lake.published(source), PUBLISHED_SCHEMA)
    return df.select(F.lit(source).alias("source"), "year", "month", "day", F.col("value").alias("record"))


def _published_day() -> list:
    """source, year, month and day of a published file, from its path."""
    path = F.col("_metadata.file_path")
    feed = F.url_decode(F.replace(F.regexp_extract(path, _PUBLISHED_PATH, 1), F.lit("+"), F.lit("%2B")))
    return [feed.alias("source"), *(F.regexp_extract(path, _PUBLISHED_PATH, i).alias(part) for i, part in enumerate(("year", "month", "day"), 2))]


def read_all_published(spark: SparkSession, lake: Lake) -> DataFrame:
    """(source, year, month, day, record) of every feed, whose folders are listed once."""
    try:
        lines = spark.read.option("recursiveFileLookup", "true").text(f"{lake.root}/published")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "source string, year string, month string, day string, record string")
    return lines.select(*_published_day(), F.col("value").alias("record"))


def folders_holding(spark: SparkSession, pattern: str, levels: int) -> list[str]:
    """The folders ``levels`` above every path that matches ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = []
    for status in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []:
        place = status.getPath()
        for _ in range(levels):
            place = place.getParent()
        found.append(place.toString())
    return found


def clear_day(spark: SparkSession, lake: Lake, zone: str, source: str, day: dt.date) -> None:
    """Replace a day of the raw, staged or published zone by an empty file."""
    escaped = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName(source)
    folder = f"{lake.published(source)}/year={day:%Y}/month={day:%m}/day={day:%d}" if zone == "published" else f"{lake.root}/{zone}/source={escaped}/ds={day}"
    spark.createDataFrame([], "value string").write.mode("overwrite").text(folder)


def days_held(spark: SparkSession, lake: Lake) -> DataFrame:
    """(zone, source, ds) of every day with a record in the raw, staged or published zone.

    Files are listed, not read.  Only small ones are opened, as an Avro
    header or blank lines may be all that they hold.
    """
    held = [spark.createDataFrame([], "zone string, source string, ds date")]
    for zone, path, fmt in (("raw", lake.raw, "text"), ("staged", lake.staged, AVRO_FORMAT), ("published", f"{lake.root}/published", "text")):
        if zone == "published":
            if not folders_holding(spark, path, 0):
                continue
            parts, reader = "", spark.read.option("recursiveFileLookup", "true")
            day = [_published_day()[0], F.to_date(F.concat_ws("-", *_published_day()[1:])).alias("ds")]
        else:
            if not _has_partitions(spark, path):
                continue
            parts, reader, day = ", source string, ds date", spark.read.option("basePath", path), ["source", "ds"]
        files = reader.format("binaryFile").schema(f"path string, modificationTime timestamp, length long, content binary{parts}").load(path)
        small = [r.path for r in files.where(F.col("length").between(1, SMALL_FILE)).select("path").collect()]
        found = [files.where(F.col("length") > SMALL_FILE).select(*day)]
        if small:
            data = "client string" if fmt == AVRO_FORMAT else "value string"
            rows = reader.format(fmt).schema(f"{data}{parts}").load(small)
            found.append((rows.where("length(value) > 0") if fmt == "text" else rows).select(*day))
        held += [f.select(F.lit(zone).alias("zone"), "source", "ds") for f in found]
    return reduce(DataFrame.unionByName, held).distinct()


def read_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Days finished by earlier ingestion jobs: (source, ds, run_started_at, staged, ...)."""
    return _read_or_empty(spark, "parquet", lake.ledger, LEDGER_SCHEMA, partitioned=False)


def _has_partitions(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one ``key=value`` folder."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return bool(found)


def _read_or_empty(spark: SparkSession, fmt: str, path: str, schema: str, partitioned: bool = True) -> DataFrame:
    """Read a zone; one not written yet, or (if partitioned) holding no day, reads as empty."""
    if partitioned and not _has_partitions(spark, path):
        return spark.createDataFrame([], schema)
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
