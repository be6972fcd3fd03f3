"""Read raw-zone day files: one JSON array per (source, day).

Layout: ``<root>/<source>/<ds>/<ds>.json``, each file an (often indented)
UTF-8 JSON array of sale objects.  Files are read as lines, and one task
puts a file's lines together record by record, so a day may be larger than
memory; many days are read in parallel.  The source and day of every record
come from its file path.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.api_log import parse_day

_PATH_RE = r"/([^/]+)/(\d{4}-\d{2}-\d{2})/\2\.json$"


def day_files(spark: SparkSession, root: str, dates: Iterable[str]) -> list[str]:
    """Existing day files under ``root`` for the given dates, any source."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for d in sorted({parse_day(x).isoformat() for x in dates}):
        pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/*/{d}/{d}.json")
        statuses = pattern.getFileSystem(conf).globStatus(pattern)
        files = [s for s in (statuses or []) if s.isFile()]
        for empty in (s for s in files if s.getLen() == 0):
            raise ValueError(f"not a JSON array: {empty.getPath().toString()}")
        found += [s.getPath().toString() for s in files]
    return found


class _ArrayReader:
    """Takes a file's lines in order and gives the objects of its JSON array as text."""

    def __init__(self, path: str):
        self.path, self.expects, self.held = path, "[", []
        self.decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode

    def feed(self, line: str) -> Iterator[str]:
        self.held.append(line)
        if self.expects in ("object", "object or ]") and len(self.held) > 1 and "}" not in line:
            return  # the object that was begun goes on
        text, at, self.held = "\n".join(self.held).rstrip(" \t\r\n"), 0, []
        while at < len(text):
            mark = text[at]
            if mark in " \t\r\n":
                at += 1
            elif mark == "{" and self.expects.startswith("object"):
                try:
                    _, end = self.decode(text, at)
                except json.JSONDecodeError as error:
                    if error.pos < len(text) - 1:
                        raise ValueError(f"not a JSON array: {self.path}") from error
                    self.held = [text[at:]]
                    return
                yield text[at:end]
                at, self.expects = end, ", or ]"
            elif mark in "[,]" and mark in self.expects:
                at, self.expects = at + 1, {"[": "object or ]", ",": "object", "]": "end"}[mark]
            else:
                raise ValueError(f"not a JSON array of objects: {self.path}")

    def close(self) -> None:
        if self.expects != "end":
            raise ValueError(f"JSON array is cut off: {self.path}")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path, place and text of every array element, from lines sorted by file and place."""
    reader, pos = None, 0
    for batch in batches:
        rows = []
        for path, line in zip(batch.column("path").to_pylist(), batch.column("value").to_pylist()):
            if reader is None or reader.path != path:
                if reader is not None:
                    reader.close()
                reader, pos = _ArrayReader(path), 0
            for record in reader.feed(line):
                rows.append((path, pos, record))
                pos += 1
        paths, places, records = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(places, pa.int32()), pa.array(records, pa.string())], names=["path", "pos", "record"])
    if reader is not None:
        reader.close()


def scan_raw_zone_days(spark: SparkSession, root: str, dates: Iterable[str]) -> DataFrame:
    """(source, ds, pos, record) of every element in the chosen days' files.

    A day without a file gives no rows.  A file that is not a JSON array of
    objects (cut off, or a bare object) fails the read.
    """
    files = day_files(spark, root, dates)
    if not files:
        return spark.createDataFrame([], "source string, ds date, pos int, record string")
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
    )
    ordered = lines.repartition("path").sortWithinPartitions("path", "block", "line")
    return ordered.select("path", "value").mapInArrow(_elements, "path string, pos int, record string").select(
        F.regexp_extract("path", _PATH_RE, 1).alias("source"),
        F.to_date(F.regexp_extract("path", _PATH_RE, 2)).alias("ds"),
        "pos",
        "record",
    )
