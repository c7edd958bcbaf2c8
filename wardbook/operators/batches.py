"""Judge the requests of all operations in one pass, each operation's as one batch.

Every batch is judged against the register as given. What requests need to know
about it is gathered once for all of them, so another operation adds no pass
over the log or the tables. Within a batch a unique value goes to the first
request that passes every other rule, and a row can be deleted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.joins import join_found
from wardbook.functions.ranking import materialize, ordinal
from wardbook.operators.changes import base_id
from wardbook.operators.in_order import ASKED, QUESTIONS, WITH_ID, asked_cell, first_facts, outcome_by_answers, with_codes
from wardbook.schema import WRITE_OPS
from wardbook.sources.bodies import read_bodies
from wardbook.sources.tables import Register

DELETES = [name for name, op in WRITE_OPS.items() if op.kind == "delete"]
# Operations of which only one request can have a cell: a unique value, a new pair, or a row to delete.
CLAIMS = {name: cells["own" if name in DELETES or name == "insert_attendance" else "value"] for name, cells in QUESTIONS.items() if name in DELETES or WRITE_OPS[name].unique}


def judge_all(reg: Register, requests: DataFrame | None = None, *, with_ids: bool = True) -> DataFrame:
    """Every write request of the log with its outcome: (seq, op, outcome, id, body).

    ``id`` is the new id of an applied insert, or null if ``with_ids`` is false.
    """
    read = materialize(read_bodies(requests if requests is not None else reg.requests))
    rows = materialize(with_codes(reg, read.where(F.col("early").isNull())).select("seq", "op", "v", "late", "code"))
    asked = F.array(*[F.struct(F.lit(name).alias("asks"), F.expr(asked_cell(name)).alias("cell")) for name in ASKED[:-1]])
    answers = rows.select("seq", F.explode(asked).alias("q")).select("seq", "q.*").join(first_facts(reg, rows), "cell")
    answers = answers.groupBy("seq").agg(*[F.max(F.when(F.col("asks") == name, F.struct("n", "state"))).alias(name) for name in ASKED[:-1]])
    codes = rows.where("op = 'update_households' AND code IS NOT NULL").select(F.col("code").alias("household_id")).distinct()
    used = reg["attendance"].join(codes, "household_id", "left_semi").select(F.col("household_id").alias("_used")).distinct()
    found = join_found(rows.join(answers, "seq", "left"), used, {"code": "_used"}, "seq").withColumn("attended", F.col("_used").isNotNull())
    claim = F.expr("CASE op " + " ".join(f"WHEN '{op}' THEN {cell}" for op, cell in CLAIMS.items()) + " END")
    found = materialize(found.select("seq", "op", outcome_by_answers().alias("_outcome"), claim.alias("claim"), F.col("v")["id"].alias("_target")))

    first = found.where("_outcome = 'applied' AND claim IS NOT NULL").groupBy(F.col("op").alias("_op"), F.col("claim").alias("_claim")).agg(F.min("seq").alias("_first"), F.min_by("_target", "seq").alias("_owner"))
    found = join_found(found, first, {"op": "_op", "claim": "_claim"}, "seq")
    late = F.col("seq") > F.col("_first")
    deletes = F.col("op").isin(DELETES)
    lost = late & ~deletes & F.col("_outcome").isin("applied", "still_referenced", "missing_parent") & ~F.coalesce(F.col("_target") == F.col("_owner"), F.lit(False))
    outcome = F.when(late & deletes & (F.col("_outcome") == "applied"), "no_match").when(lost, "duplicate_key").otherwise(F.col("_outcome"))
    done = read.join(found.select("seq", outcome.alias("_outcome")), "seq", "left")
    done = done.select("seq", "op", F.coalesce("early", "_outcome").alias("outcome"), "body")
    if not with_ids:
        return done.select("seq", "op", "outcome", F.lit(None).cast("long").alias("id"), "body")
    done = materialize(done)
    new = ordinal(done.where((F.col("outcome") == "applied") & F.col("op").isin(WITH_ID)).select("seq", "op"), ["seq"], partition_by=["op"], name="_rank")
    base = F.coalesce(*[F.when(F.col("op") == op, base_id(reg, WRITE_OPS[op].table)) for op in WITH_ID])
    return done.join(new.select("seq", (base + F.col("_rank")).alias("id")), "seq", "left").select("seq", "op", "outcome", "id", "body")
