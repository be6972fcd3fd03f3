import pytest

from reelhouse.plans import sales_reports as r
from reelhouse.plans import sales_runs as runs
from tests.oracle import assert_matches_sql

CASES = [
    (r.sales_daily_summary, r.SALES_DAILY_SUMMARY_SQL, False),
    (r.sales_top_products_per_day, r.SALES_TOP_PRODUCTS_PER_DAY_SQL, False),
    (r.sales_client_totals, r.SALES_CLIENT_TOTALS_SQL, False),
    (r.sales_top_clients, r.SALES_TOP_CLIENTS_SQL, True),
    (r.sales_product_price_percentiles, r.SALES_PRODUCT_PRICE_PERCENTILES_SQL, False),
    (r.sales_late_records, r.SALES_LATE_RECORDS_SQL, False),
    (r.sales_duplicate_records, r.SALES_DUPLICATE_RECORDS_SQL, False),
    (r.sales_schema_drift, r.SALES_SCHEMA_DRIFT_SQL, False),
    (r.sales_validation_report, r.SALES_VALIDATION_REPORT_SQL, False),
    (runs.sales_ingest_audit, runs.SALES_INGEST_AUDIT_SQL, False),
    (runs.sales_refetch_changes, runs.SALES_REFETCH_CHANGES_SQL, False),
    (runs.sales_api_error_stats, runs.SALES_API_ERROR_STATS_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, fn, sql, ordered, tables):
    root = f"{data_root}/{tables}"
    rows = assert_matches_sql(fn(spark, root), root, sql, ordered=ordered)
    if fn is not r.sales_validation_report:
        assert rows


def test_validation_report_on_rejections(spark, data_root):
    root = f"{data_root}/sf0.1"
    rows = assert_matches_sql(r.sales_validation_report(spark, root), root, r.SALES_VALIDATION_REPORT_SQL)
    assert {row[1] for row in rows} >= {"client", "price"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    sales = r.valid_sales(spark, root)
    exact_clients = {
        row["ds"]: row["n"]
        for row in sales.groupBy("ds").agg(r.F.count_distinct(r.client_key()).alias("n")).collect()
    }
    est = {row["ds"]: row["clients_est"] for row in r.sales_approx_distinct_clients_per_day(spark, root).collect()}
    assert est.keys() == exact_clients.keys()
    for ds, n in exact_clients.items():
        assert abs(est[ds] - n) <= 0.05 * n

    prices = {}
    for row in sales.select("product", "price").collect():
        prices.setdefault(row["product"], []).append(row["price"])
    for row in r.sales_approx_price_quantiles(spark, root).collect():
        values = sorted(prices[row["product"]])
        n = len(values)
        assert row["records"] == n
        for q, got in ((0.5, row["median_est"]), (0.95, row["p95_est"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "estimate must be a present value"
            assert min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    sales = r.valid_sales(spark, root)
    counts = {row["k"]: row["c"] for row in sales.groupBy(r.client_key().alias("k")).agg(r.F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    got = {row["client_key"]: row["count_est"] for row in r.sales_heavy_hitter_clients(spark, root).collect()}
    for key, c in counts.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= (0.005 - 0.001) * n
        assert abs(est - counts[key]) <= 0.001 * n
    rare = {row["client_key"]: row["count_est"] for row in r.sales_heavy_hitter_clients(spark, root, 0.00001).collect()}
    assert rare == {key: c for key, c in counts.items() if c >= 0.00001 * n}


def test_late_records_lag_and_impossible_dates(spark, tmp_path):
    import datetime as dt

    from tests.test_sales_ingest import NOT_FOUND, LogBuilder, _sale

    log = LogBuilder()
    # made-up records: on time, two days late, and an impossible calendar date
    log.answer("2024-03-03", "2024-03-04 01:00", 1, 200, [
        _sale(1, purchase_date="2024-03-03"), _sale(2, purchase_date="2024-03-01"),
        _sale(3, purchase_date="2024-02-30"),
    ])
    log.answer("2024-03-03", "2024-03-04 01:00", 2, 404, NOT_FOUND)
    rows = sorted(((r.ds, r.lag_days, r.records) for r in r_late(spark, log.write(tmp_path / "t"))), key=repr)
    assert rows == [(dt.date(2024, 3, 3), 2, 1), (dt.date(2024, 3, 3), None, 1)]


def r_late(spark, root):
    return r.sales_late_records(spark, root).collect()
