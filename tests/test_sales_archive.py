import datetime as dt
import json

import pytest

from reelhouse.jobs.sales_archive import load_sales_archive
from reelhouse.session import Scratch
from reelhouse.sinks.zones import Lake, read_raw
from reelhouse.sources import json_archive

# Made up for the test: texts with all that could mislead a reader of brackets and quotes.
TEXTS = ["plain", 'a "quoted" }, {', "[[[", "]}", "\\", '\\"}', "}" * 40, "", "é }\n{", "{\"source\": 1}", '"']


def archive(number):
    return [
        {
            "source": f"shop{i * 3 // max(number, 1)}", "ds": f"2024-01-{i % 3 + 1:02d}",
            "record": {"client": TEXTS[i % len(TEXTS)], "price": i, "more": {"list": [{}, [], {"}": TEXTS[-i % len(TEXTS)]}]}},
        }
        for i in range(number)
    ]


@pytest.fixture
def small_blocks(spark):
    """Cut files into blocks of a few hundred bytes, so that they begin anywhere."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "997")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("indent", [None, 4])
def test_blocks_give_every_record_in_its_place(spark, small_blocks, tmp_path, indent):
    rows = archive(40)
    path = tmp_path / "archive.json"
    path.write_text(json.dumps(rows, indent=indent, ensure_ascii=False), encoding="utf-8")
    lake = Lake(str(tmp_path / "lake"))
    loaded = load_sales_archive(spark, str(path), lake).orderBy("position").collect()
    assert [r.position for r in loaded] == list(range(40))
    assert [{"source": r.source, "ds": r.ds.isoformat(), "record": json.loads(r.record)} for r in loaded] == rows
    landed = read_raw(spark, lake).orderBy("pos").collect()
    assert [(r.source, r.ds, json.loads(r.record)) for r in landed] == [
        (r["source"], dt.date.fromisoformat(r["ds"]), r["record"]) for r in rows
    ]


def test_tasks_hold_a_set_share_of_the_file(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(json_archive, "_TASK_BYTES", 1000)
    monkeypatch.setattr(json_archive, "_STRETCH_BITS", 2)  # four pieces a stretch
    rows, path = archive(60), tmp_path / "archive.json"
    path.write_text(json.dumps(rows, ensure_ascii=False), encoding="utf-8")
    found = json_archive.read_json_array(spark, str(path), Scratch(spark, "archive-test"))
    assert found.rdd.getNumPartitions() > path.stat().st_size // 1000
    assert [json.loads(r.value) for r in found.orderBy("position").collect()] == rows


WHOLE = json.dumps(archive(4), indent=4)


@pytest.mark.parametrize(
    "text",
    [
        "", "{}", "[", "]", WHOLE[:-1], WHOLE[: len(WHOLE) // 2], WHOLE[: WHOLE.rindex("}") + 1], WHOLE + "}", WHOLE + "]", WHOLE + "[]",
        WHOLE[1:], WHOLE.replace("},\n    {", "}\n    {", 1), "[1]", "[1, " + WHOLE[1:], WHOLE[:-1] + ", 1]", WHOLE[:-1] + ",]",
        '[{"source": "a", "ds": "2024-01-01"}]', '[{"source": "a", "ds": "soon", "record": {}}]', "[{'source': 'a', 'ds': '2024-01-01', 'record': {}}]",
        '[{"source": "a", "ds": "2024-01-01", "record": {"a": [1}]}]',
    ],
)
def test_broken_file_leaves_the_zone_as_it_was(spark, tmp_path, text):
    lake, path = Lake(str(tmp_path / "lake")), tmp_path / "archive.json"
    path.write_text(text)
    with pytest.raises(Exception, match="JSON|MALFORMED|no source"):
        load_sales_archive(spark, str(path), lake)
    assert read_raw(spark, lake).count() == 0


def test_empty_array_gives_no_rows(spark, tmp_path):
    path = tmp_path / "archive.json"
    path.write_text("[\n]\n")
    assert load_sales_archive(spark, str(path), Lake(str(tmp_path / "lake"))).count() == 0
