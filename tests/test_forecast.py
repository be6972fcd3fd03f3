"""The seasonal demand forecast: exact against SQL and sensible on held-out weeks."""

import datetime as dt

from reelhouse.plans import forecast as fc
from tests.oracle import assert_matches_sql, duck_rows


def test_forecast_matches_sql(spark, sf001):
    rows = assert_matches_sql(fc.rental_demand_forecast(spark, sf001), sf001, fc.RENTAL_DEMAND_FORECAST_SQL)
    assert rows and all(r[3] >= 0 for r in rows)


def test_forecast_on_held_out_weeks(spark, data_root):
    root = f"{data_root}/sf0.1"
    last = duck_rows(root, "SELECT max(CAST(rental_date AS DATE)) FROM rental")[0][0]
    cutoff = last - dt.timedelta(days=28)
    forecast = {(r.category_id, r.day): r.forecast_rentals
                for r in fc.rental_demand_forecast(spark, root, as_of=cutoff.isoformat()).collect()}
    actual = {(c, d): n for c, d, n in duck_rows(root, f"""
        SELECT fc.category_id, CAST(r.rental_date AS DATE), count(*)
        FROM rental r JOIN inventory i ON r.inventory_id = i.inventory_id JOIN film_category fc ON fc.film_id = i.film_id
        WHERE CAST(r.rental_date AS DATE) > DATE '{cutoff}' GROUP BY 1, 2""")}
    assert {d for _, d in forecast} == {cutoff + dt.timedelta(days=i) for i in range(1, 29)}
    errors = [abs(forecast[k] - actual.get(k, 0)) for k in forecast]
    totals = [actual.get(k, 0) for k in forecast]
    # the baseline must track the level of demand: mean absolute error below the mean daily volume
    assert sum(errors) / len(errors) < max(1.0, sum(totals) / len(totals))
