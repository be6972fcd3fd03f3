import datetime as dt
from decimal import Decimal

from reelhouse.sources.csv_dumps import load_found_dumps

# Made up for the test: columns that nearly fit a narrower type.
CELLS = {
    "whole": ("long", ["-7", "", "9223372036854775807"], [-7, None, 2**63 - 1]),
    "big": ("decimal", ["9223372036854775808", "1", ""], [Decimal(2**63), Decimal(1), None]),
    "price": ("decimal", ["1.50", "-0.125", "3"], [Decimal("1.5"), Decimal("-0.125"), Decimal(3)]),
    "long_price": ("decimal", ["1" * 30 + ".5" + "0" * 20, "0", ""], [Decimal("1" * 30 + ".5"), Decimal(0), None]),
    "too_long": ("text", ["1" * 38, "0.1", ""], ["1" * 38, "0.1", None]),
    "phone": ("text", ["0441", "12", "3"], ["0441", "12", "3"]),
    "signed": ("text", ["+1", "2", "3"], ["+1", "2", "3"]),
    "power": ("text", ["1e3", "2", "3"], ["1e3", "2", "3"]),
    "space": ("text", [" 1", "2", "3"], [" 1", "2", "3"]),
    "line end": ("text", ['"1\n"', "2", "3"], ["1\n", "2", "3"]),
    "day": ("date", ["2024-02-29", "", "1999-12-31"], [dt.date(2024, 2, 29), None, dt.date(1999, 12, 31)]),
    "no.day": ("text", ["2023-02-29", "2023-01-01", ""], ["2023-02-29", "2023-01-01", None]),
    "moment": ("timestamp", ["2024-01-01 10:00:00", "2024-01-01 10:00:00.000001", ""],
               [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 0, 0, 1), None]),
    "mixed": ("text", ["2024-01-01", "2024-01-01 10:00:00", ""], ["2024-01-01", "2024-01-01 10:00:00", None]),
    "never": ("text", ["", "", ""], [None, None, None]),
    "empty_text": ("text", ['""', "1", "2"], ["", "1", "2"]),
    "quoted": ("text", ['"a,""b""\r\nc"', "é", '"{x,y}"'], ['a,"b"\r\nc', "é", "{x,y}"]),
}


def test_types_keep_every_value_of_an_unknown_dump(spark, tmp_path):
    rows = [",".join(CELLS)] + [",".join(cells[i] for _, cells, _ in CELLS.values()) for i in range(3)]
    (tmp_path / "odd-table.csv").write_bytes(("\n".join(rows) + "\n").encode())
    (tmp_path / "bare.csv").write_text("id,name\n")
    (tmp_path / "nothing.csv").write_text("")
    (tmp_path / "notes.txt").write_text("not a dump")
    found = {(r.table_name, r.column_name): (r.position, r.type, r.filled) for r in load_found_dumps(spark, str(tmp_path)).collect()}
    want = {
        ("odd-table", name): (i + 1, kind, sum(v is not None for v in values))
        for i, (name, (kind, _, values)) in enumerate(CELLS.items())
    }
    assert found == want | {("bare", "id"): (1, "text", 0), ("bare", "name"): (2, "text", 0)}
    loaded = spark.sql("SELECT * FROM `odd-table`").collect()
    assert [list(r) for r in loaded] == [[values[i] for _, _, values in CELLS.values()] for i in range(3)]


def test_folder_without_dumps_gives_no_rows(spark, tmp_path):
    assert load_found_dumps(spark, str(tmp_path)).count() == 0
