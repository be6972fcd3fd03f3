from reelhouse.operators import components
from reelhouse.operators.graph import connected_components


def test_long_chain_folds_in_few_rounds(spark, monkeypatch):
    rounds = []
    step = components._stars
    monkeypatch.setattr(components, "_stars", lambda links: rounds.append(1) or step(links))
    chain = spark.range(2000).selectExpr("id as film", "explode(array(id, id + 1)) as actor")
    found = connected_components(chain.select("actor"), chain, "actor", "film").collect()
    assert len(found) == 2001 and {r.component for r in found} == {0}
    assert len(rounds) <= 14


def test_separate_and_lone_nodes(spark):
    links = spark.createDataFrame([(5, 3), (3, 5), (3, 9), (7, 7), (None, 1), (20, 10)], "a long, b long")
    assert {tuple(r) for r in components.linked_components(links).collect()} == {(3, 3), (5, 3), (9, 3), (10, 10), (20, 10)}
