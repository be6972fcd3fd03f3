import pytest

from reelhouse.plans import costars as cs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_components_match_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert assert_matches_sql(cs.actor_costar_components(spark, root), root, cs.ACTOR_COSTAR_COMPONENTS_SQL)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_separation_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert assert_matches_sql(cs.actor_separation_degrees(spark, root), root, cs.ACTOR_SEPARATION_DEGREES_SQL)


def test_small_graph_by_hand(spark, tmp_path):
    # Made-up cast lists: 1-2 share film 10, 2-3 share film 11, 4 alone, 5-6 share film 12.
    import pandas as pd

    d = tmp_path / "t"
    d.mkdir()
    pd.DataFrame({"actor_id": [1, 2, 3, 4, 5, 6, 7], "first_name": list("abcdefg"), "last_name": list("abcdefg")}).to_parquet(d / "actor.parquet")
    pd.DataFrame({"actor_id": [1, 2, 2, 3, 5, 6, 1, 8], "film_id": [10, 10, 11, 11, 12, 12, 10, 12]}).to_parquet(d / "film_actor.parquet")
    comps = {r.actor_id: (r.component_id, r.size) for r in cs.actor_costar_components(spark, str(d)).collect()}
    assert comps == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 3), 6: (5, 3), 7: (7, 1), 8: (5, 3)}
    hops = {r.actor_id: r.degree for r in cs.actor_separation_degrees(spark, str(d)).collect()}
    assert hops == {1: 0, 2: 1, 3: 2}
    assert cs.actor_separation_degrees(spark, str(d), source_actor=99).count() == 0
