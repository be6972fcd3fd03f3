import pytest

from reelhouse.jobs.rental_facts import RENTAL_FACT_TABLE_SQL, rental_fact_table
from reelhouse.sources.catalogue import save_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql_and_is_replaced(spark, data_root, tables):
    """The second set of tables replaces the names and the saved result of the first."""
    root = f"{data_root}/{tables}"
    rental_fact_table(spark, root, "catalogue")
    assert_matches_sql(spark.sql("SELECT * FROM catalogue.rental_fact"), root, RENTAL_FACT_TABLE_SQL)


def test_failed_save_keeps_the_table(spark, data_root):
    rental_fact_table(spark, f"{data_root}/odd", "other")
    saved = spark.table("other.rental_fact")
    rows = saved.count()
    with pytest.raises(Exception, match="stopped"):
        save_table(saved.selectExpr("*", "raise_error('stopped') as failing"), "other.rental_fact")
    assert spark.table("other.rental_fact").count() == rows
    assert save_table(saved.limit(3), "other.rental_fact").count() == spark.table("other.rental_fact").count() == 3
