import pytest
from reelhouse.plans import data_quality as dq
from reelhouse.plans import revenue as rv
from reelhouse.sources.catalogue import ALL_TABLES
from tests.oracle import assert_matches_sql, assert_rows_match, duck_rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_payment_dedupe_writes_and_is_stable(spark, data_root, tables, tmp_path):
    root = f"{data_root}/{tables}"
    first = rv.payment_dedupe(spark, root, str(tmp_path / "a"))
    assert_matches_sql(first, root, rv.PAYMENT_DEDUPE_SQL)
    again = rv.deduplicate_payments(first)
    assert again.count() == first.count() == first.select("payment_id").distinct().count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_table_profile(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    got = [tuple(r) for r in dq.table_profile(spark, root).collect()]
    want = []
    for name in ALL_TABLES:
        cols = [r[0] for r in duck_rows(root, f"DESCRIBE {name}")]
        for c in cols:
            want += duck_rows(
                root,
                f'SELECT \'{name}\', \'{c}\', count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {name}',
            )
    assert_rows_match(got, want)


def test_payment_dedupe_rerun_replaces_the_table(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    target = str(tmp_path / "dedupe")
    first = sorted(map(tuple, rv.payment_dedupe(spark, root, target).collect()), key=repr)
    second = sorted(map(tuple, rv.payment_dedupe(spark, root, target).collect()), key=repr)
    assert first == second and len(first) == len({r[0] for r in first})
