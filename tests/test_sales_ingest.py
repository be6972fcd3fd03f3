import datetime as dt
import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.functions.sale_records import parse_sale
from reelhouse.sinks.zones import Lake, read_staged, write_raw


# --- hand-built answer logs -------------------------------------------------------
# The sales records below are made up for these tests.


def _sale(i, **over):
    rec = {"client": f"Client {i}", "purchase_date": "2024-01-02", "product": "Mug", "price": i}
    rec.update(over)
    return rec


class LogBuilder:
    def __init__(self):
        self.rows = []

    def answer(self, ds, run, page, status, body, attempt=1, source="src1"):
        started = dt.datetime.fromisoformat(run)
        self.rows.append(
            {
                "response_id": len(self.rows) + 1,
                "source": source,
                "ds": ds,
                "run_started_at": started,
                "page": page,
                "attempt": attempt,
                "status": status,
                "body": body if isinstance(body, str) else json.dumps(body, ensure_ascii=False),
                "received_at": started + dt.timedelta(seconds=len(self.rows)),
            }
        )
        return self

    def write(self, folder):
        folder.mkdir(parents=True, exist_ok=True)
        frame = pd.DataFrame(self.rows)
        for col in ("run_started_at", "received_at"):
            frame[col] = frame[col].astype("datetime64[us]")
        frame.to_parquet(folder / "api_responses.parquet", index=False)
        return str(folder)


NOT_FOUND = {"detail": "Not Found"}


def test_odd_records_are_typed_field_by_field(spark):
    # made-up records, some of them broken on purpose
    rest = '"purchase_date":"d","product":"p","price":1}'
    cases = {
        '{"client":"a",' + rest: ("a", "d", "p", 1, None),
        '{"client":"a","client":"b",' + rest: ("b", "d", "p", 1, None),
        '{"client":{"x":1,"x":2},' + rest: (None, "d", "p", 1, "client"),
        '{"client":null,' + rest: (None, "d", "p", 1, "client"),
        '{"client":"a","price":NaN,"product":"p","purchase_date":"d"}': ("a", "d", "p", None, "price"),
        '{"client":"a"}': ("a", None, None, None, "purchase_date"),
        '{"client":"a","purchase_date":"d","pro': (None, None, None, None, "client"),
        "[1]": (None, None, None, None, "client"),
        "": (None, None, None, None, "client"),
        None: (None, None, None, None, "client"),
    }
    records = spark.createDataFrame([(text,) for text in cases], "record string")
    typed = records.select("record", parse_sale(F.col("record")).alias("s")).select("record", "s.*").collect()
    assert {r.record: tuple(r)[1:] for r in typed} == cases


def test_each_day_is_written_to_few_files(spark, data_root, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    rows = spark.range(0, 4000, 1, 16).selectExpr(
        "'src1' AS source", "date_add(DATE '2024-01-01', int(id % 5)) AS ds", "1 AS page", "int(id) AS pos", "'{}' AS record"
    )
    write_raw(rows, lake)
    days = list((tmp_path / "lake" / "raw" / "source=src1").iterdir())
    assert len(days) == 5
    assert all(len(list(day.glob("part-*"))) == 1 for day in days)
