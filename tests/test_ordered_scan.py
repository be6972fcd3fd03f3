"""Bucketed ordered scans equal a single ordered pass per key."""

import datetime as dt
import random

import pandas as pd

from reelhouse.operators.ordered_scan import sessionize, with_previous


def _rows(seed=7):
    # Made-up rental times: one customer holds most rows, with ties and exact 30-minute gaps.
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows, rid = [], 0
    t = start
    for i in range(3000):
        long_visit = i < 1000
        choices = [0, 60, 300, 1800] if long_visit else [0, 0, 60, 300, 1800, 1800, 1801, 3600, 7200, 86400]
        step = rnd.choice(choices)
        t = t + dt.timedelta(seconds=step)
        rid += 1
        rows.append((rid, 1, t))
    for cust in range(2, 40):
        t = start + dt.timedelta(minutes=rnd.randint(0, 5000))
        for _ in range(rnd.randint(1, 20)):
            t = t + dt.timedelta(seconds=rnd.choice([0, 900, 1800, 1801, 40000]))
            rid += 1
            rows.append((rid, cust, t))
    rnd.shuffle(rows)
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "rental_id long, customer_id long, rental_date timestamp_ntz")


def test_previous_row_matches_brute_force(spark):
    got = {
        r.rental_id: (r.prev_rental_id, r.prev_rental_date)
        for r in with_previous(_frame(spark), "customer_id", "rental_date", "rental_id", ["rental_id", "rental_date"])
        .collect()
    }
    pdf = pd.DataFrame(_rows(), columns=["rental_id", "customer_id", "rental_date"]).sort_values(
        ["customer_id", "rental_date", "rental_id"]
    )
    pdf["prev_id"] = pdf.groupby("customer_id")["rental_id"].shift()
    for rid, prev in zip(pdf.rental_id, pdf.prev_id):
        assert got[rid][0] == (None if pd.isna(prev) else int(prev))


def test_sessions_match_brute_force(spark):
    got = sorted(
        (r.customer_id, r.session_start, r.session_end, r.rows)
        for r in sessionize(_frame(spark), "customer_id", "rental_date", "rental_id", 1800).collect()
    )
    want = []
    by_customer = {}
    for rid, cust, t in sorted(_rows(), key=lambda x: (x[1], x[2], x[0])):
        by_customer.setdefault(cust, []).append(t)
    for cust, times in by_customer.items():
        begin, last, n = times[0], times[0], 0
        for t in times:
            if (t - last).total_seconds() > 1800:
                want.append((cust, begin, last, n))
                begin, n = t, 0
            last, n = t, n + 1
        want.append((cust, begin, last, n))
    assert got == sorted(want)
    assert any(n >= 1000 and (e - b).total_seconds() > 24 * 3600 for c, b, e, n in got if c == 1)


def test_merging_session_summaries_equals_sessionizing_all_rows(spark):
    from reelhouse.operators.ordered_scan import merge_intervals

    rows = _rows(seed=11)
    half = len(rows) // 2
    old = sessionize(
        spark.createDataFrame(rows[:half], "rental_id long, customer_id long, rental_date timestamp_ntz"),
        "customer_id", "rental_date", "rental_id", 1800,
    )
    new = sessionize(
        spark.createDataFrame(rows[half:], "rental_id long, customer_id long, rental_date timestamp_ntz"),
        "customer_id", "rental_date", "rental_id", 1800,
    )
    merged = merge_intervals(old.unionByName(new), "customer_id", "session_start", "session_end", "rows", 1800)
    whole = sessionize(_frame_of(spark, rows), "customer_id", "rental_date", "rental_id", 1800)
    key = ["customer_id", "session_start", "session_end", "rows"]
    assert sorted(map(tuple, merged.select(*key).collect())) == sorted(map(tuple, whole.select(*key).collect()))


def _frame_of(spark, rows):
    return spark.createDataFrame(rows, "rental_id long, customer_id long, rental_date timestamp_ntz")
