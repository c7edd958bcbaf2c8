"""Rows that lack a join's key must not all meet in one task, and tables are looked through only for what is asked."""

import pytest
from fixtures import edge_register
from pyspark.sql import functions as F
from wardbook.operators.in_order import first_facts, with_codes
from wardbook.operators.intake import _load
from wardbook.sources.tables import Register

ROWS = 400


@pytest.fixture
def shuffled(spark):
    """Joins shuffle both sides, as they do with large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def largest_share(rows) -> float:
    counts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_requests_without_a_household_are_dealt_out(shuffled):
    requests = shuffled.range(ROWS).select(F.col("id").alias("seq"), F.lit("insert_meetings").alias("op"), F.create_map(F.lit("topic"), F.lit("t")).alias("v"))
    assert largest_share(with_codes(edge_register(shuffled), requests)) < 0.9


def test_residents_without_an_id_number_are_dealt_out(shuffled):
    reg = edge_register(shuffled)
    number = F.when(F.col("id") % 20 == 0, F.col("id").cast("string"))
    people = shuffled.range(ROWS).crossJoin(reg["resident"].limit(1).drop("id", "id_number")).withColumn("id_number", number).select(*reg["resident"].columns)
    loaded = _load("resident", people, {"household": reg["household"]})
    assert loaded.count() == ROWS
    assert largest_share(loaded) < 0.9


def test_tables_that_no_request_asks_about_are_left_alone(spark):
    reg = edge_register(spark)
    some = Register({"household": reg["household"], "resident": reg["resident"]})
    requests = spark.createDataFrame([("update_households", {"id": "1", "household_code": "HK001"}, "HK001")], "op string, v map<string,string>, code string")
    cells = {r["cell"] for r in first_facts(some, requests, ops=["update_households"]).collect()}
    assert {"H1", "CHK001"} & cells


def test_few_cells_are_looked_up_where_the_tables_lie(spark):
    """Many requests for one household ask few cells, which are stored so that their size is known."""
    batch = spark.range(5000).select(F.lit("update_households").alias("op"), F.create_map(F.lit("id"), F.lit("1")).alias("v"), F.lit("HK001").alias("code"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    try:
        plan = first_facts(edge_register(spark), batch, ops=["update_households"])._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line and "BuildRight" in line for line in semi)
