"""Revenue reports against plain pandas sums over the same tables."""

import pandas as pd
import pytest

from reelhouse.plans import revenue as rv


@pytest.fixture(scope="module")
def paid(spark, data_root):
    def table(name, *columns):
        return spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").select(*columns).toPandas()

    paid = table("payment", "rental_id", "amount", "payment_date").dropna(subset=["rental_id"])
    for name, key in (("rental", "inventory_id"), ("inventory", "film_id")):
        on = "rental_id" if name == "rental" else "inventory_id"
        paid = paid.merge(table(name, on, key), on=on)
    return paid.assign(month=pd.to_datetime(paid.payment_date).dt.to_period("M").dt.start_time.dt.date), table


def totals(frame, *keys):
    found = frame.groupby(list(keys), dropna=False)["amount"].agg(["size", lambda a: sum(a.dropna())])
    return {k if isinstance(k, tuple) else (k,): (int(n), float(total)) for k, n, total in found.itertuples()}


@pytest.mark.parametrize("report, bridge, keys", [
    (rv.revenue_by_category, "film_category", ["category_id"]),
    (rv.revenue_by_category_month, "film_category", ["category_id", "month"]),
    (rv.actor_revenue, "film_actor", ["actor_id"]),
])
def test_totals(spark, sf001, paid, report, bridge, keys):
    payments, table = paid
    known = table(keys[0].removesuffix("_id"), keys[0])
    want = totals(payments.merge(table(bridge, "film_id", keys[0]), on="film_id").merge(known, on=keys[0]), *keys)
    got = {tuple(r[k] for k in keys): (r.payments, float(r.total_revenue or 0)) for r in report(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_growth_compares_neighbouring_months(spark, sf001):
    months = {(r.category_id, r.month): r.total_revenue for r in rv.revenue_by_category_month(spark, sf001).collect()}
    for r in rv.monthly_revenue_growth_by_category(spark, sf001).collect():
        before = (pd.Timestamp(r.month) - pd.DateOffset(months=1)).date()
        assert r.revenue == months[r.category_id, r.month] and r.prev_revenue == months.get((r.category_id, before))
        assert (r.growth is None) == (not r.prev_revenue or r.revenue is None)
