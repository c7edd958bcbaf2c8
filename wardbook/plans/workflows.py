"""Jobs that chain several batches, or judge every operation of the request log.

Each stage of a chain judges its batch against the register left by the
previous stage. Between stages the judged requests are checkpointed into the
cluster's checkpoint folder (when the session names one), so a long chain
never recomputes earlier stages and its plan stays small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.values import id_target
from wardbook.operators.batches import judge_all
from wardbook.operators.changes import apply_judged, judge
from wardbook.operators.in_order import ALONG, apply_settled, rows_at_stake, settle, with_last_ids
from wardbook.schema import READ_OPS, WRITE_OPS
from wardbook.session import cut_lineage
from wardbook.sources.requests import read_requests
from wardbook.sources.tables import Register

FAMILY_STEPS = ("insert_households", "insert_residents", "update_households")


def _step(reg: Register, name: str, requests: DataFrame | None, as_of=None):
    """Judge and apply one batch: (judged rows, the register after it)."""
    judged = cut_lineage(judge(reg, name, requests, as_of=as_of)).withColumn("op", F.lit(name))
    reg = apply_judged(reg, name, judged)
    reg = reg.replace(**{t: cut_lineage(reg[t]) for t in [WRITE_OPS[name].table, *ALONG.get(name, [])]})
    return judged, reg.remember_ids(WRITE_OPS[name].table) if WRITE_OPS[name].kind == "insert" else reg


def run_chain(reg: Register, ops, *, as_of=None, requests: DataFrame | None = None):
    """Apply the batches of ``ops`` one after another.

    Returns (judged rows of every stage by its name, the final register).
    """
    stages = {}
    for name in ops:
        stages[name], reg = _step(reg, name, requests, as_of)
    return stages, reg


def _all_outcomes(stages) -> DataFrame:
    """(seq, op, outcome, id) of the judged rows of all stages."""
    parts = []
    for judged in stages:
        new_id = F.col("new_id") if "new_id" in judged.columns else F.lit(None).cast("bigint")
        parts.append(judged.select("seq", "op", "outcome", new_id.alias("id")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def new_family_registration(reg: Register, *, requests: DataFrame | None = None):
    """Create households, add their residents, then set each head, as three chained batches.

    Returns (outcomes (seq, outcome, id), the final register). A resident can
    join a household created in the first step and become its head in the third.
    """
    stages, final = run_chain(reg, FAMILY_STEPS, requests=requests)
    return _all_outcomes(stages.values()).select("seq", "outcome", "id"), final


def apply_change_requests(reg: Register, *, requests: DataFrame | None = None, ops=WRITE_OPS):
    """Apply the write requests of ``ops`` as if sent one at a time.

    Returns (outcomes (seq, op, outcome, id), the new register).
    """
    done = cut_lineage(settle(reg, requests, ops))
    return done.select("seq", "op", "outcome", F.col("new_id").alias("id")), apply_settled(reg, done)


def log_effects(reg: Register, *, requests: DataFrame | None = None) -> tuple[Register, Register]:
    """The register before and after the request log, with only those rows that the log may change."""
    reg = with_last_ids(reg)
    done = cut_lineage(settle(reg, requests))
    old = rows_at_stake(reg, done)
    return old, apply_settled(old, done)


def request_quarantine(reg: Register, *, requests: DataFrame | None = None) -> DataFrame:
    """Every rejected write request with its reason: (seq, op, outcome, body)."""
    judged = judge_all(reg, requests, with_ids=False)
    return judged.where(F.col("outcome") != "applied").select("seq", "op", "outcome", "body")


def outcome_summary(reg: Register, *, requests: DataFrame | None = None) -> DataFrame:
    """Write requests per operation and outcome: (op, outcome, requests)."""
    judged = judge_all(reg, requests, with_ids=False)
    return judged.groupBy("op", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def answer_read_requests(reg: Register, *, requests: DataFrame | None = None) -> DataFrame:
    """How many rows each read request of the log returns: (seq, op, result_rows).

    Listings count whole tables. Keyed reads count the rows whose key equals
    the target exactly (an integer key needs an integer target). Counts are
    taken per requested key with a semi join and a partial aggregation, so a
    popular key is counted once, not once per request.
    """
    source = requests if requests is not None else reg.requests
    reads = read_requests(source).select("seq", "op", "target")
    # Reads that look up the same column of the same table share one count.
    lookups = sorted({(t, c, i) for t, c, i in READ_OPS.values() if c is not None})
    lookup_of = F.create_map(*[
        x for name, (t, c, i) in READ_OPS.items() if c is not None
        for x in (F.lit(name), F.lit(lookups.index((t, c, i))))
    ])
    int_ops = [name for name, (_, _, i) in READ_OPS.items() if i]
    reads = reads.select(
        "seq", "op",
        F.element_at(lookup_of, F.col("op")).alias("_lookup"),
        F.when(F.col("op").isin(int_ops), id_target(F.col("target")).cast("string"))
        .otherwise(F.col("target")).alias("_key"),
    )

    totals = [
        reg[table].agg(F.count(F.lit(1)).alias("_n")).select(F.lit(name).alias("_op"), "_n")
        for name, (table, column, _) in READ_OPS.items()
        if column is None
    ]
    keyed = []
    for index, (table, column, int_key) in enumerate(lookups):
        keys = reads.where((F.col("_lookup") == index) & F.col("_key").isNotNull()).select("_key").distinct()
        key_col = F.col(column).cast("string") if int_key else F.col(column)
        hits = (
            reg[table].select(key_col.alias("_key"))
            .join(keys, "_key", "left_semi")
            .groupBy("_key")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        keyed.append(hits.select(F.lit(index).alias("_hit_lookup"), F.col("_key").alias("_hit_key"), "_n"))
    total = reduce(lambda a, b: a.unionByName(b), totals)
    per_key = reduce(lambda a, b: a.unionByName(b), keyed).withColumnRenamed("_n", "_keyed")

    out = reads.join(
        per_key, (F.col("_lookup") == F.col("_hit_lookup")) & (F.col("_key") == F.col("_hit_key")), "left"
    )
    out = out.join(total, out["op"] == total["_op"], "left")
    return out.select("seq", "op", F.coalesce(F.col("_n"), F.col("_keyed"), F.lit(0)).cast("bigint").alias("result_rows"))


# Reference SQL for answer_read_requests over the register and register_requests.
ANSWER_READ_REQUESTS_SQL = """
WITH reads AS (
  SELECT DISTINCT seq, op, target,
         CASE WHEN regexp_full_match(target, '[+-]?[0-9]+') THEN TRY_CAST(target AS BIGINT) END AS int_key
  FROM register_requests
  WHERE op IN ('list_accounts', 'list_residents', 'list_meetings', 'list_attendance', 'households_with_head',
               'account_by_email', 'resident_by_id', 'residents_by_household', 'meeting_by_id',
               'household_by_id', 'household_by_code', 'household_roster'))
SELECT seq, op,
  CASE op
    WHEN 'list_accounts' THEN (SELECT count(*) FROM staff_account)
    WHEN 'list_residents' THEN (SELECT count(*) FROM resident)
    WHEN 'list_meetings' THEN (SELECT count(*) FROM meeting)
    WHEN 'list_attendance' THEN (SELECT count(*) FROM attendance)
    WHEN 'households_with_head' THEN (SELECT count(*) FROM household)
    WHEN 'account_by_email' THEN (SELECT count(*) FROM staff_account s WHERE s.email = reads.target)
    WHEN 'resident_by_id' THEN (SELECT count(*) FROM resident r WHERE r.id = reads.int_key)
    WHEN 'residents_by_household' THEN (SELECT count(*) FROM resident r WHERE r.household_id = reads.target)
    WHEN 'household_roster' THEN (SELECT count(*) FROM resident r WHERE r.household_id = reads.target)
    WHEN 'meeting_by_id' THEN (SELECT count(*) FROM meeting m WHERE m.id = reads.int_key)
    WHEN 'household_by_id' THEN (SELECT count(*) FROM household h WHERE h.id = reads.int_key)
    WHEN 'household_by_code' THEN (SELECT count(*) FROM household h WHERE h.household_code = reads.target)
  END AS result_rows
FROM reads
"""
