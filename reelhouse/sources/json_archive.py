"""Read one huge JSON array of objects with many tasks.

Spark hands a file's blocks to different tasks, so a block may begin inside
a text or deep inside an object.  The file is read as the pieces between
its closing braces, which are short however the array is laid out.  Each
piece is summed up by its quotes and its brackets, once as if it began
outside a text and once as if inside.  Running sums of these, first within
stretches of a few thousand pieces and then over the stretches, tell where
each object of the array ends.  Tasks get about 16 MB of the file each,
however long it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import Scratch

_BLANK = r"[ \t\r\n]"
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)
_BEFORE = (Window.unboundedPreceding, -1)
_STRETCH_BITS, _TASK_BYTES = 12, 1 << 24


def _levels(text: Column) -> Column:
    """Brackets opened less brackets closed in a text that begins outside quotes."""
    bare = F.regexp_replace(text, r'"[^"]*("|\z)', "")
    return F.length(F.regexp_replace(bare, r"[^\[{]", "")) - F.length(F.regexp_replace(bare, r"[^\]}]", ""))


def _read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """(block, line, value, quotes, outside, inside): the file's pieces in order, each counted with its closing brace.

    ``block`` is a stretch of up to 4,096 pieces within one of the file's blocks.
    """
    bare = F.regexp_replace(F.concat("value", F.lit("}")), r"(?s)\\.", "")
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"), "value"
    )
    return pieces.select(
        F.struct("start", F.shiftright("line", _STRETCH_BITS).alias("stretch")).alias("block"), "line", "value",
        F.length(F.regexp_replace(bare, '[^"]', "")).alias("quotes"),
        _levels(bare).alias("outside"), _levels(F.regexp_replace(bare, r'\A[^"]*("|\z)', "")).alias("inside"),
    )


def _running(pieces: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Pieces with ``quoted``, whether each begins inside a text, counted from its block's start (``starts``) or as if that lay outside."""
    before = Window.partitionBy("block").orderBy("line").rowsBetween(*_BEFORE)
    quotes = F.coalesce(F.sum("quotes").over(before), F.lit(0))
    if starts is None:
        return pieces.withColumn("quoted", quotes % 2 == 1)
    return pieces.join(F.broadcast(starts), "block").withColumn("quoted", (quotes + F.col("quotes_before")) % 2 == 1)


def _with_ends(pieces: DataFrame, starts: DataFrame) -> DataFrame:
    """Pieces with ``ends``, 1 where an object of the array is complete."""
    so_far = Window.partitionBy("block").orderBy("line").rowsBetween(*_SO_FAR)
    placed = _running(pieces, starts)
    level = F.col("level_before") + F.sum(F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))).over(so_far)
    after_quotes = F.col("quoted") != (F.col("quotes") % 2 == 1)
    return placed.withColumn("ends", ((level == 1) & ~after_quotes).cast("long"))


def read_json_array(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """(position, value): every object of the JSON array in one file, as its text, with its place from 0.

    Layout and the way the file is split don't matter.  A file that is cut
    off, empty or not an array of objects raises ``ValueError`` or, where
    single objects must be read to see it, fails the query.  Pieces go to
    ``scratch`` first, so that all passes see the same blocks.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).getLen()
    pieces = scratch.save(_read_pieces(spark, path))
    # Spark would choose tasks by compressed size, which says little of the memory that such rows take.
    tasks = size // _TASK_BYTES + 1
    marks = pieces.drop("value").repartition(tasks, "block")
    # One row per stretch of the file from here on: few enough for a window over all of them.
    sums = _running(marks).groupBy("block").agg(
        F.sum("quotes").alias("quotes"),
        F.sum(F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))).alias("outside"),
        F.sum(F.when(F.col("quoted"), F.col("outside")).otherwise(F.col("inside"))).alias("inside"),
    )
    before = Window.orderBy("block").rowsBetween(*_BEFORE)
    quotes_before = F.coalesce(F.sum("quotes").over(before), F.lit(0))
    level = F.when(F.col("quotes_before") % 2 == 1, F.col("inside")).otherwise(F.col("outside"))
    starts = scratch.save(
        sums.withColumn("quotes_before", quotes_before).withColumn("level", level)
        .select("block", "quotes_before", F.coalesce(F.sum("level").over(before), F.lit(0)).alias("level_before"), (F.col("quotes_before") + F.col("quotes")).alias("quotes_after"), "level")
    )
    whole = starts.agg(F.max("quotes_after").alias("quotes"), F.sum("level").alias("level")).first()
    length = pieces.agg((F.sum(F.octet_length("value")) + F.count(F.lit(1)) - 1).alias("bytes")).first().bytes
    # The last piece holds the closing bracket and was counted with a brace that the file does not have.
    if whole.level != -1 or whole.quotes % 2 or length != size:
        raise ValueError(f"not a complete JSON array: {path}")
    starts = starts.select("block", "quotes_before", "level_before")
    counts = _with_ends(marks, starts).groupBy("block").agg(F.sum("ends").alias("ends"))
    firsts = counts.select("block", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"))
    earlier = Window.partitionBy("block").orderBy("line").rowsBetween(*_BEFORE)
    # A piece belongs to the object after all those that are complete before it.
    owned = _with_ends(pieces.repartition(tasks, "block"), starts).join(F.broadcast(firsts), "block").withColumn(
        "position", F.col("first") + F.coalesce(F.sum("ends").over(earlier), F.lit(0))
    )
    texts = owned.select("position", "block", "line", "value", "ends").repartition(tasks, "position").groupBy("position").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "value"))), lambda p: p.value), "}").alias("text"),
        F.max("ends").alias("ends"),
    )
    opening = F.when(F.col("position") == 0, F.lit("[")).otherwise(F.lit(","))
    body = F.regexp_replace("text", rf"\A{_BLANK}*[\[,]{_BLANK}*", "")
    closing = F.when(F.col("position") == 0, F.col("text").rlike(rf"\A{_BLANK}*\[{_BLANK}*\]{_BLANK}*\z")).otherwise(
        F.col("text").rlike(rf"\A{_BLANK}*\]{_BLANK}*\z")
    )
    starts_well = F.substring(F.ltrim(F.col("text"), F.lit(" \t\r\n")), 1, 1) == opening
    fault = F.raise_error(F.concat(F.lit(f"not a JSON array of objects: {path}, place "), F.col("position"))).cast("string")
    value = (
        F.when((F.col("ends") == 1) & starts_well & body.startswith("{"), F.concat(body, F.lit("}")))
        .when((F.col("ends") == 0) & closing, F.lit(None))
        .otherwise(fault)
    )
    # Only the end of the array has no value.
    return texts.select("position", value.alias("value")).where("value is not null")
