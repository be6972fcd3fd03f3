import pyarrow.parquet as pq

from reelhouse.plans.customers import RENTAL_SESSIONS_SQL
from reelhouse.plans.revenue import PAYMENT_DEDUPE_SQL
from reelhouse.sinks.zones import Lake, read_staged
from reelhouse.streaming import rental_streams as rs
from reelhouse.streaming import sales_stream as ss
from reelhouse.streaming.sources import stream_folder
from tests.oracle import assert_matches_sql


def split_table(src: str, out_dir, parts: int, sort_by: str | None = None):
    """Write a table as ``parts`` files in stored (or ``sort_by``) order."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by(sort_by)
    out_dir.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = out_dir / f"part-{i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def staged_feed(tmp_path, src, parts, sort_by=None):
    """All parts written to a holding folder; ``release(n)`` makes the first n visible."""
    tmp_path.mkdir(parents=True, exist_ok=True)
    hold = tmp_path / "hold"
    files = split_table(src, hold, parts, sort_by)
    live = tmp_path / "live"
    live.mkdir()

    def release(n):
        for f in files[:n]:
            target = live / f.name
            if not target.exists():
                target.write_bytes(f.read_bytes())

    return str(live), release


def test_hourly_counts_and_sessions_survive_restart(spark, sf001, tmp_path):
    src = f"{sf001}/rental.parquet"
    schema = spark.read.parquet(src).schema
    live, release = staged_feed(tmp_path, src, 5)
    cp_counts, cp_sessions = str(tmp_path / "cp1"), str(tmp_path / "cp2")
    counts, sessions = str(tmp_path / "counts"), str(tmp_path / "sessions")
    release(2)
    rs.run_hourly_counts(stream_folder(spark, live, schema, 1), cp_counts, counts)
    rs.run_sessions(stream_folder(spark, live, schema, 1), cp_sessions, sessions)
    release(5)
    rs.run_hourly_counts(stream_folder(spark, live, schema, 2), cp_counts, counts)
    rs.run_sessions(stream_folder(spark, live, schema, 2), cp_sessions, sessions)
    assert_matches_sql(rs.read_hourly_counts(spark, counts), sf001, rs.RENTAL_HOURLY_COUNTS_STREAM_SQL)
    assert_matches_sql(rs.read_sessions(spark, sessions), sf001, RENTAL_SESSIONS_SQL)


def test_payment_dedupe_stream_survives_restart(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    src = f"{root}/payment.parquet"
    schema = spark.read.parquet(src).schema
    live, release = staged_feed(tmp_path, src, 4)
    cp, target = str(tmp_path / "cp"), str(tmp_path / "out")
    release(1)
    rs.run_payment_dedupe(stream_folder(spark, live, schema, 1), cp, target)
    release(4)
    rs.run_payment_dedupe(stream_folder(spark, live, schema, 1), cp, target)
    out = spark.read.parquet(target).select(
        "payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date"
    )
    assert_matches_sql(out, root, PAYMENT_DEDUPE_SQL)


def test_incremental_sales_equals_backfill(spark, sf001, tmp_path):
    src = f"{sf001}/api_responses.parquet"
    schema = spark.read.parquet(src).schema
    live, release = staged_feed(tmp_path, src, 6, sort_by="received_at")
    lake, cp = Lake(str(tmp_path / "lake")), str(tmp_path / "cp")
    release(3)
    ss.run_incremental(spark, stream_folder(spark, live, schema, 1), lake, cp)
    release(6)
    ss.run_incremental(spark, stream_folder(spark, live, schema, 2), lake, cp)
    assert_matches_sql(read_staged(spark, lake), sf001, ss.INCREMENTAL_STAGE_SALES_SQL)
    assert_matches_sql(ss.read_day_totals(spark, lake), sf001, ss.SALES_RUNNING_REVENUE_STREAM_SQL)


def test_registered_stream_jobs_match_sql(spark, sf001):
    assert_matches_sql(rs.rental_hourly_counts_stream(spark, sf001), sf001, rs.RENTAL_HOURLY_COUNTS_STREAM_SQL)
    assert_matches_sql(rs.rental_sessions_stream(spark, sf001), sf001, RENTAL_SESSIONS_SQL)
    assert_matches_sql(ss.sales_running_revenue_stream(spark, sf001), sf001, ss.SALES_RUNNING_REVENUE_STREAM_SQL)


def test_late_rentals_are_dropped_alike_in_any_batches(spark, sf001, tmp_path):
    whole = rs.rental_counts_with_watermark(spark, sf001)
    assert_matches_sql(whole, sf001, rs.RENTAL_COUNTS_WITH_WATERMARK_SQL)
    src = f"{sf001}/rental.parquet"
    live, release = staged_feed(tmp_path, src, 4, sort_by=[("last_update", "ascending"), ("rental_id", "ascending")])
    cp, target = str(tmp_path / "cp"), str(tmp_path / "counts")
    for files in (2, 4):
        release(files)
        rs.run_counts_on_time(stream_folder(spark, live, spark.read.parquet(src).schema, 1), cp, target)
    assert_matches_sql(rs.read_counts_on_time(spark, target), sf001, rs.RENTAL_COUNTS_WITH_WATERMARK_SQL)


def test_each_rental_is_held_against_those_before_it(spark, tmp_path):
    # made-up rentals in the order keyed in; the limit moves within the one batch
    days = ["2024-01-10 12:00", "2024-01-09 12:00", "2024-01-09 11:59", "2024-01-12 00:00", "2024-01-10 12:00", "2024-01-11 00:00"]
    rows = [(i, day, f"2024-01-{12 + i} 00:00") for i, day in enumerate(days)]
    spark.createDataFrame(rows, "rental_id long, rental_date string, last_update string").selectExpr(
        "rental_id", "cast(rental_date as timestamp_ntz) rental_date", "cast(last_update as timestamp_ntz) last_update"
    ).write.parquet(f"{tmp_path}/rental.parquet")
    got = sorted((str(r.window_start)[:16], r.rentals) for r in rs.rental_counts_with_watermark(spark, str(tmp_path)).collect())
    assert got == [("2024-01-09 12:00", 1), ("2024-01-10 12:00", 1), ("2024-01-11 00:00", 1), ("2024-01-12 00:00", 1)]


def test_folder_tables_stream_completely(spark, sf001, tmp_path):
    rentals = spark.read.parquet(f"{sf001}/rental.parquet")
    rentals.repartition(3).write.parquet(f"{tmp_path}/rental.parquet")
    assert sum(r.rentals for r in rs.rental_hourly_counts_stream(spark, str(tmp_path)).collect()) == rentals.count()


def test_rejected_rerun_clears_the_staged_day(spark, tmp_path):
    from tests.test_sales_ingest import NOT_FOUND, LogBuilder, _sale

    # made-up answers: a valid run, then a later run with a numeric client
    schema, lake = None, Lake(str(tmp_path / "lake"))
    for number, (day, client) in enumerate([("2024-01-02 01:00", "ann"), ("2024-01-03 01:00", 7)]):
        log = LogBuilder()
        log.answer("2024-01-01", day, 1, 200, [_sale(1, client=client)])
        log.answer("2024-01-01", day, 2, 404, NOT_FOUND)
        root = log.write(tmp_path / f"t{number}")
        rows = ss.incremental_stage_sales(spark, root, lake, str(tmp_path / f"cp{number}"))
        assert rows.count() == 1 - number


def test_stream_revenue_ignores_rejected_records(spark, tmp_path):
    from tests.test_sales_ingest import NOT_FOUND, LogBuilder, _sale

    log = LogBuilder()
    # made-up records: one rejected for a numeric client although its price is valid
    log.answer("2024-01-01", "2024-01-02 01:00", 1, 200, [_sale(1), _sale(2, client=7), _sale(3)])
    log.answer("2024-01-01", "2024-01-02 01:00", 2, 404, NOT_FOUND)
    root = log.write(tmp_path / "t")
    schema = spark.read.parquet(f"{root}/api_responses.parquet").schema
    lake = Lake(str(tmp_path / "lake"))
    ss.run_incremental(spark, stream_folder(spark, root, schema), lake, str(tmp_path / "cp"))
    assert [(r.records, r.revenue) for r in ss.read_day_totals(spark, lake).collect()] == [(2, 4)]
    assert read_staged(spark, lake).count() == 0  # the day fails staging as a whole


def test_watermark_drops_rows_more_than_a_day_late(spark, tmp_path):
    import datetime as dt

    import pandas as pd

    # made-up rentals arriving in three files: on time, then 5 hours late, then 5 days late
    live = tmp_path / "live"
    live.mkdir()
    batches = [
        [(1, dt.datetime(2024, 1, 10, 12, 0))],
        [(2, dt.datetime(2024, 1, 10, 7, 0))],
        [(3, dt.datetime(2024, 1, 5, 12, 0))],
    ]
    for i, rows in enumerate(batches):
        frame = pd.DataFrame(rows, columns=["rental_id", "rental_date"])
        frame["rental_date"] = frame["rental_date"].astype("datetime64[us]")
        frame.to_parquet(live / f"part-{i:04d}.parquet", index=False)
    schema = spark.read.parquet(str(live)).schema
    target, cp = str(tmp_path / "counts"), str(tmp_path / "cp")
    rs.run_hourly_counts(stream_folder(spark, str(live), schema, 1), cp, target, watermark="1 day")
    got = {r.window_start: r.rentals for r in rs.read_hourly_counts(spark, target).collect()}
    assert got == {dt.datetime(2024, 1, 10, 12, 0): 1, dt.datetime(2024, 1, 10, 7, 0): 1}


def test_store_revenue_whichever_side_comes_first(spark, data_root, tmp_path):
    for tables, first in (("sf0.01", "rental"), ("sf0.01", "payment"), ("odd", "both")):
        root, base = f"{data_root}/{tables}", tmp_path / f"{tables}-{first}"
        feeds = {name: staged_feed(base / name, f"{root}/{name}.parquet", 3) for name in ("rental", "payment")}
        target, checkpoint = str(base / "table"), str(base / "checkpoint")

        def run():
            streams = [stream_folder(spark, feeds[n][0], spark.read.parquet(f"{root}/{n}.parquet").schema, 2) for n in ("rental", "payment")]
            rs.run_store_revenue(*streams, spark.read.parquet(f"{root}/inventory.parquet"), checkpoint, target)

        for name, (_, release) in feeds.items():
            release({name: 3, "both": 1}.get(first, 0))
        run()
        for _, release in feeds.values():
            release(3)
        run()  # the stopped query goes on from its checkpoint
        assert_matches_sql(rs.read_store_revenue(spark, target), root, rs.STORE_REVENUE_STREAM_SQL)


def test_answers_of_a_day_land_together(spark, sf001, tmp_path):
    answers = spark.read.parquet(f"{sf001}/api_responses.parquet").where("ds < '2022-09-01'")
    lake = Lake(str(tmp_path / "lake"))
    ss.process_answers(spark, lake, answers.repartition(6), 0)
    days = list((tmp_path / "lake" / "answers").glob("source=*/ds=*/batch_id=0"))
    assert days and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_totals_of_a_batch_are_stored_together(spark, sf001, tmp_path):
    answers = spark.read.parquet(f"{sf001}/api_responses.parquet").where("ds < '2022-09-01'")
    lake = Lake(str(tmp_path / "lake"))
    for batch in (0, 1):  # a day that is touched again keeps one row
        ss.process_answers(spark, lake, answers, batch)
    totals = ss.read_day_totals(spark, lake)
    assert totals.count() == totals.select("source", "ds").distinct().count() > 1
    assert len(list((tmp_path / "lake" / "day_totals").rglob("*.parquet"))) == 2


def test_new_rentals_are_merged_once(spark, tmp_path, monkeypatch):
    """Rentals made up for the test; the second batch joins two visits of the first."""
    import datetime as dt

    merged, merge = [], rs.merge_intervals
    monkeypatch.setattr(rs, "merge_intervals", lambda df, *a: merged.append(df) or merge(df, *a))
    at = lambda minute: dt.datetime(2024, 1, 1, 10) + dt.timedelta(minutes=minute)
    feed = tmp_path / "feed"
    for minutes in ((0, 60, 60), (30,)):
        spark.createDataFrame([(i, 1, at(m)) for i, m in enumerate(minutes)], "rental_id long, customer_id long, rental_date timestamp_ntz").coalesce(1).write.mode("append").parquet(str(feed))
        rs.run_sessions(stream_folder(spark, str(feed), "rental_id long, customer_id long, rental_date timestamp_ntz"), str(tmp_path / "ck"), str(tmp_path / "out"))
    assert [tuple(r) for r in rs.read_sessions(spark, str(tmp_path / "out")).collect()] == [(1, at(0), at(60), 4)]
    # The merge is the only step that orders rentals: nothing before it needs a window.
    assert len(merged) == 2 and not any("Window" in df._jdf.queryExecution().analyzed().toString() for df in merged)
