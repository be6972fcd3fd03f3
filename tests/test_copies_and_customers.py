import datetime as dt

import pytest
from reelhouse.plans.customers import CUSTOMER_RFM_SCORES_SQL, customer_rfm_scores
from reelhouse.plans.data_quality import DOUBLE_BOOKED_COPIES_SQL, double_booked_copies


@pytest.fixture(scope="module")
def rentals(spark, tmp_path_factory):
    """Copy 1 is out for years, copy 2 comes back the same day, copy 3 has overlapping rentals; copy 9 is unknown."""
    root = tmp_path_factory.mktemp("rentals")
    day = lambda text: text and dt.datetime.fromisoformat(text)
    rows = [
        (1, 1, "2022-01-01 10:00", "2024-06-01 00:00"), (2, 1, "2022-01-02 10:00", "2022-01-02 11:00"), (3, 1, "2022-03-01 10:00", None),
        (4, 1, "2022-03-05 10:00", "2022-03-06 10:00"), (5, 2, "2022-01-01 09:00", "2022-01-01 23:00"), (6, 2, "2022-01-01 23:00", "2021-12-01 00:00"),
        (7, 3, "2022-01-02 00:00", "2022-01-04 00:00"), (8, 3, "2022-01-03 12:00", "2022-01-05 12:00"), (9, 9, "2022-03-07 00:00", None),
    ]
    schema = "rental_id long, inventory_id long, rental_date timestamp_ntz, return_date timestamp_ntz"
    spark.createDataFrame([(i, c, day(a), day(b)) for i, c, a, b in rows], schema).write.parquet(f"{root}/rental.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2)], "inventory_id long, store_id int").write.parquet(f"{root}/inventory.parquet")
    return str(root)


def test_long_rentals_conflict_with_all_they_cover(spark, rentals):
    found = {r.rental_id: r.out_until for r in double_booked_copies(spark, rentals).collect()}
    long = dt.datetime(2024, 6, 1)
    assert found == {2: long, 3: long, 4: None, 8: dt.datetime(2022, 1, 4)}
