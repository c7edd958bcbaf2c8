"""Jobs that write their results: outcomes, snapshots, audits and quarantines."""

import os

from pyspark.sql import functions as F

from fixtures import data_dir, edge_register
from wardbook.operators.changes import judge, outcomes
from wardbook.operators import reads
from wardbook.plans import jobs, workflows
from wardbook.sources.tables import load_register


def _bag(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_new_family_in_three_steps(spark, scratch):
    # Made-up family: a new household, its first resident, then that resident as head.
    reg = edge_register(spark, [
        ("insert_households", {"household_code": "HK777", "house_number": "7", "street": "New street"}),
        ("insert_residents", {"household_id": "HK777", "full_name": "Lan", "date_of_birth": "1980-05-05",
                              "relation_to_head": "Head"}),
        ("update_households", {"id": 5, "household_code": "HK777", "head_id": 6, "house_number": "7",
                               "street": "New street"}),
    ])
    out, final = workflows.new_family_registration(reg)
    assert [(r["outcome"], r["id"]) for r in out.orderBy("seq").collect()] == [("applied", 5), ("applied", 6), ("applied", None)]
    row = final["household"].where("id = 5").first()
    assert (row["household_code"], row["head_id"]) == ("HK777", 6)


def test_audit_and_quarantine_are_written(spark, scratch):
    folder = data_dir("odd")
    summary = jobs.run_integrity_audit(spark, folder, os.path.join(scratch, "audit"))
    total = sum(r["rows"] for r in summary.collect())
    assert total == spark.read.parquet(os.path.join(scratch, "audit")).count() > 0
    quarantined = jobs.run_request_quarantine(spark, folder, os.path.join(scratch, "quarantine"))
    assert quarantined.where("outcome = 'applied'").count() == 0
    summary = jobs.outcome_summary(spark, folder)
    rejected = summary.where("outcome <> 'applied'").agg(F.sum("requests")).first()[0]
    assert rejected == quarantined.count()


def test_few_keys_never_make_a_large_table_shuffle(spark):
    """Requested keys are stored first, so that their size is known when the lookup is planned."""
    reg = load_register(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # less than any table
    try:
        for look_up in (reads.resident_by_id, reads.residents_by_household, reads.household_by_id, reads.household_by_code):
            plan = look_up(reg)._jdf.queryExecution().sparkPlan().toString()
            semi = [line for line in plan.splitlines() if "LeftSemi" in line]
            assert semi and all("BroadcastHashJoin" in line for line in semi)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
