"""The physical plans keep the shapes the queries are written for."""

import re

from pyspark.sql import functions as F

from reelhouse.functions.sale_records import parse_sale
from reelhouse.plans import sales_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_page_bodies_are_never_shuffled(spark, sf001):
    text = formatted(sales_reports.sale_records(spark, sf001))
    assert text.count("body:string") == 1, "bodies are read once for their records"
    assert not re.search(r"\) (Exchange|Sort|BroadcastExchange)\s*\nInput[^\n]*\bbody#", text)


def test_a_sale_record_is_parsed_once(spark, tmp_path):
    spark.createDataFrame([], "record string").write.parquet(str(tmp_path / "t"))
    sales = spark.read.parquet(str(tmp_path / "t")).select(parse_sale(F.col("record")).alias("s")).select("s.*")
    parses = set(re.findall(r"from_json\((.*?), record#", plan(sales)))
    assert len(parses) == 1, "one parse gives all fields, not one parse per field"
