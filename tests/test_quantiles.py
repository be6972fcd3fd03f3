"""Distributed exact percentiles equal DuckDB's quantile_cont."""

import random

import duckdb
import pandas as pd

from reelhouse.operators.quantiles import exact_percentiles
from tests.oracle import assert_rows_match


def test_exact_percentiles_match_duckdb(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(20000)]
    rows += [(f"g{i}", float(rnd.randint(0, 9))) for i in range(200) for _ in range(rnd.randint(1, 30))]
    rows += [("single", 4.0), ("pair", 1.0), ("pair", 2.0), ("nulls", None), ("nulls", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = [tuple(r) for r in exact_percentiles(df, "g", "v", [0.0, 0.5, 0.9, 1.0], ["p0", "p50", "p90", "p100"], 16).collect()]
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    want = duckdb.sql(
        "SELECT g, count(v), avg(v), quantile_cont(v, 0.0), quantile_cont(v, 0.5), quantile_cont(v, 0.9), "
        "quantile_cont(v, 1.0) FROM pdf WHERE v IS NOT NULL GROUP BY g"
    ).fetchall()
    assert_rows_match(got, [tuple(r) for r in want])
