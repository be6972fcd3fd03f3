"""Load an archive of raw sale records, one huge JSON array file, into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import Scratch
from reelhouse.sinks.zones import Lake, write_raw
from reelhouse.sources.json_archive import read_json_array

# JSON as the standard has it, with nothing that readers often let pass.
_STRICT = {"mode": "FAILFAST", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
PAGE = 1_000_000


def load_sales_archive(spark: SparkSession, path: str, lake: Lake) -> DataFrame:
    """Load an array of ``{"source", "ds", "record"}`` objects into the raw zone, a folder per source and day.

    The whole file is read and checked before the zone is touched, so a broken
    file, or an object without one of the three fields, leaves the zone as it
    was.  Days in the archive replace those in the zone; an empty array changes
    nothing.  The archive counts as pages of a million records, in their order.

    Returns (position, source, ds, record) for each element of the array.
    """
    scratch = Scratch(spark, "sales-archive")
    fields = F.from_json("value", "source string, ds string, record string", _STRICT)
    rows = read_json_array(spark, path, scratch).select("position", fields.alias("f")).select(
        "position", "f.source", F.col("f.ds").try_cast("date").alias("ds"), "f.record"
    )
    missing = F.expr("source is null or ds is null or record is null")
    fault = F.raise_error(F.concat(F.lit("no source, day or record at place "), F.col("position")))
    checked = scratch.save(rows.withColumn("record", F.when(missing, fault.cast("string")).otherwise(F.col("record"))))
    scratch.drop(keep=1)
    # The zone stores a record a line; line ends between the fields of a record mean nothing.
    records = checked.withColumn("record", F.regexp_replace("record", r"[\r\n]+", " "))
    page = (F.col("position") / PAGE).cast("long") + 1
    write_raw(records.select("source", "ds", page.alias("page"), (F.col("position") % PAGE).alias("pos"), "record"), lake)
    return records
