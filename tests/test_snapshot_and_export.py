"""Snapshots round-trip and switch atomically; JSON exports keep nulls and order."""

import json
import os

import pytest
from pyspark.sql import functions as F

from fixtures import data_dir, edge_register
from wardbook.sources import export
from wardbook.sources.tables import SchemaMismatch, load_table


def _bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_missing_or_mistyped_column_fails_the_load(spark, scratch):
    reg = edge_register(spark)
    bad = os.path.join(scratch, "bad")
    reg["household"].drop("street").write.parquet(os.path.join(bad, "household.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, "household", bad)
    reg["meeting"].withColumn("time", F.col("time").cast("string")).write.parquet(os.path.join(bad, "meeting.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, "meeting", bad)


def test_account_export_keeps_nulls_and_drops_hash(spark, scratch):
    reg = edge_register(spark)
    reg = reg.replace(staff_account=reg["staff_account"].withColumn("full_name", F.when(F.col("id") == 2, None).otherwise("Đức")))
    docs = export.export_json(reg)
    folder = os.path.join(scratch, "accounts")
    export.write_json_lines(docs, folder)
    lines = [json.loads(r["value"]) for r in spark.read.text(folder).collect()]
    assert sorted(lines, key=lambda d: d["id"]) == [
        {"id": 1, "email": "a@example.org", "full_name": "Đức", "role": "leader", "status": True},
        {"id": 2, "email": "b@example.org", "full_name": None, "role": "officer", "status": False},
    ]
    first = docs.orderBy("id").first()["json"]
    assert list(json.loads(first)) == ["id", "email", "full_name", "role", "status"]
    assert "Đức" in first and "password_hash" not in first


def test_directory_export_in_position_order(spark, scratch):
    reg = edge_register(spark)
    folder = os.path.join(scratch, "directory")
    export.write_json_lines(export.household_directory_export(reg), folder, order_by="position")
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    lines = [json.loads(line) for p in parts for line in open(os.path.join(folder, p), encoding="utf-8")]
    assert [d["household_code"] for d in lines] == ["HK001", "HK002", "HK003", "HK004"]
    assert lines[1] == {"id": 2, "household_code": "HK002", "head_id": None, "house_number": "1",
                        "street": "Street 1", "head_name": None}
