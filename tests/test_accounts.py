import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from reelhouse.plans import accounts
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_balances_match_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_matches_sql(accounts.customer_balances(spark, root), root, accounts.CUSTOMER_BALANCES_SQL)


def payments_one_by_one(payments, rentals):
    """The rule read literally: each loose payment in turn looks through all rentals."""
    linked = {p["rental_id"] for p in payments}
    free = [r for r in rentals if r["rental_id"] not in linked]
    loose = {p["payment_id"]: p for p in payments if p["rental_id"] is None}
    by_customer, pairs = {}, {}
    for r in free:
        by_customer.setdefault(r["customer_id"], []).append((r["rental_date"], r["rental_id"]))
    for p in sorted(loose.values(), key=lambda p: (p["payment_date"], p["payment_id"])):
        mine = by_customer.get(p["customer_id"], [])
        best = max((r for r in mine if r[0] <= p["payment_date"]), default=None)
        if best:
            mine.remove(best)
        pairs[p["payment_id"]] = best and best[1]
    return pairs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_equal_one_payment_at_a_time(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    payments, rentals = (pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in ("payment", "rental"))
    got = accounts.match_unlinked_payments(spark, root).collect()
    assert len({r.payment_id for r in got}) == len(got)
    assert {r.payment_id: r.rental_id for r in got} == payments_one_by_one(payments, rentals)


def test_matches_of_crowded_moments(spark, tmp_path):
    # Made up for the test: few customers and few moments, so that ties, leftovers and re-sent payments abound.
    pick, start = random.Random(5), dt.datetime(2024, 1, 1)
    rentals = [dict(rental_id=i, customer_id=pick.randrange(3), rental_date=start + dt.timedelta(hours=pick.randrange(90))) for i in range(300)]
    payments = [
        dict(payment_id=i, customer_id=pick.randrange(4), payment_date=start + dt.timedelta(hours=pick.randrange(90)), amount=None,
             rental_id=pick.choice([None, None, None, i]))
        for i in range(400)
    ]
    payments += payments[::7]
    spark.createDataFrame(rentals, "rental_id long, customer_id long, rental_date timestamp_ntz").write.parquet(f"{tmp_path}/rental.parquet")
    spark.createDataFrame(
        payments, "payment_id long, customer_id long, payment_date timestamp_ntz, amount decimal(5,2), rental_id long"
    ).write.parquet(f"{tmp_path}/payment.parquet")
    got = {r.payment_id: r.rental_id for r in accounts.match_unlinked_payments(spark, str(tmp_path)).collect()}
    assert got == payments_one_by_one(payments, rentals)
