"""Entry points: every register query and job as a function of (spark, data_dir).

``data_dir`` holds one <table>.parquet per register table and the request
log register_requests.parquet. Each function loads what it needs under the
declared schemas and returns a DataFrame; nothing is collected. Functions
named ``run_*`` also write their results (new snapshot, outcomes, exports).

Batch times: jobs that fill a default time (bulk loads) use ``as_of``; when
none is given it is the arrival time of the newest request in the log, so a
rerun over the same log fills the same times.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.ranking import released_after
from wardbook.operators import batches, changes, checks, history, intake, integrity, people, reads, replay
from wardbook.plans import weekly, workflows
from wardbook.schema import REGISTER_TABLES, TABLES, WRITE_OPS
from wardbook.session import configure, ensure_checkpoint_dir
from wardbook.sources import export, requests as request_log, snapshot
from wardbook.sources.tables import Register, load_register, load_requests, load_table
from wardbook.streaming import changes as streaming


def register(spark: SparkSession, data_dir: str) -> Register:
    configure(spark)
    ensure_checkpoint_dir(spark)
    return load_register(spark, data_dir)


def batch_time(reg: Register):
    """The default batch time: when the newest request of the log arrived."""
    return reg.requests.agg(F.max("received_at")).first()[0]


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own files, under the checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")


# -------------------------------------------------------------- table reads


def load_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resident table read under its declared schema (every table loads the same way)."""
    return load_table(spark, "resident", data_dir)


def list_accounts(spark, data_dir):
    return reads.list_accounts(register(spark, data_dir))


def list_residents(spark, data_dir):
    return reads.list_residents(register(spark, data_dir))


def list_meetings(spark, data_dir):
    return reads.list_meetings(register(spark, data_dir))


def list_attendance(spark, data_dir):
    return reads.list_attendance(register(spark, data_dir))


def account_by_email(spark, data_dir):
    return reads.account_by_email(register(spark, data_dir))


def resident_by_id(spark, data_dir):
    return reads.resident_by_id(register(spark, data_dir))


def residents_by_household(spark, data_dir):
    return reads.residents_by_household(register(spark, data_dir))


def meeting_by_id(spark, data_dir):
    return reads.meeting_by_id(register(spark, data_dir))


def household_exists(spark, data_dir):
    return reads.household_exists(register(spark, data_dir))


def account_status(spark, data_dir):
    return reads.account_status(register(spark, data_dir))


def households_with_head(spark, data_dir):
    return reads.households_with_head(register(spark, data_dir))


def household_by_id(spark, data_dir):
    return reads.household_by_id(register(spark, data_dir))


def household_by_code(spark, data_dir):
    return reads.household_by_code(register(spark, data_dir))


def household_resident_count(spark, data_dir):
    return reads.household_resident_count(register(spark, data_dir))


def household_roster(spark, data_dir):
    return reads.household_roster(register(spark, data_dir))


def household_roster_vi(spark, data_dir):
    return reads.household_roster_vi(register(spark, data_dir))


def household_sizes(spark, data_dir):
    return reads.household_sizes(register(spark, data_dir))


def empty_households(spark, data_dir):
    return reads.empty_households(register(spark, data_dir))


def meeting_attendance_summary(spark, data_dir):
    return reads.meeting_attendance_summary(register(spark, data_dir))


# ----------------------------------------------------------- request log


def dedupe_redelivered_requests(spark, data_dir):
    return request_log.dedupe_redelivered_requests(register(spark, data_dir).requests)


def ingest_json_requests(spark, data_dir):
    return request_log.ingest_json_requests(register(spark, data_dir).requests)


def check_required(spark, data_dir):
    return checks.check_required(register(spark, data_dir))


def check_types(spark, data_dir):
    return checks.check_types(register(spark, data_dir))


def answer_read_requests(spark, data_dir):
    return workflows.answer_read_requests(register(spark, data_dir))


# -------------------------------------------------------------- audits


def check_not_null(spark, data_dir):
    return checks.check_not_null(register(spark, data_dir))


def check_length(spark, data_dir):
    return checks.check_length(register(spark, data_dir))


def check_domain(spark, data_dir):
    return checks.check_domain(register(spark, data_dir))


def check_unique(spark, data_dir):
    return checks.check_unique(register(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    return checks.check_foreign_keys(register(spark, data_dir))


def register_integrity_audit(spark, data_dir):
    return checks.register_integrity_audit(register(spark, data_dir))


def late_log_entries(spark, data_dir):
    return checks.late_log_entries(register(spark, data_dir))


def stay_leave_overlaps(spark, data_dir):
    return checks.stay_leave_overlaps(register(spark, data_dir))


# ------------------------------------------------ referential actions


def restrict_delete(spark, data_dir):
    return integrity.restrict_delete(register(spark, data_dir))


def cascade_delete(spark, data_dir):
    return integrity.cascade_delete(register(spark, data_dir))


def clear_deleted_heads(spark, data_dir):
    return integrity.clear_deleted_heads(register(spark, data_dir))


def restrict_code_change(spark, data_dir):
    return integrity.restrict_code_change(register(spark, data_dir))


def apply_defaults(spark, data_dir, as_of=None):
    reg = register(spark, data_dir)
    return integrity.apply_defaults(reg, as_of if as_of is not None else batch_time(reg))


def assign_ids(spark, data_dir, last_id=None):
    return integrity.assign_ids(register(spark, data_dir), last_id)


# ----------------------------------------------------------- write batches


def _outcomes(spark, data_dir, op, as_of=None) -> DataFrame:
    reg = register(spark, data_dir)
    if as_of is None and WRITE_OPS[op].defaulted:
        as_of = batch_time(reg)
    return changes.request_outcomes(reg, op, as_of=as_of)


def request_outcomes(spark, data_dir):
    """One outcome for every write request; each operation's requests are one batch."""
    return batches.judge_all(register(spark, data_dir)).select("seq", "outcome", "id")


def insert_accounts(spark, data_dir):
    return _outcomes(spark, data_dir, "insert_accounts")


def update_accounts(spark, data_dir):
    return _outcomes(spark, data_dir, "update_accounts")


def deactivate_accounts(spark, data_dir):
    return _outcomes(spark, data_dir, "deactivate_accounts")


def insert_households(spark, data_dir):
    return _outcomes(spark, data_dir, "insert_households")


def update_households(spark, data_dir):
    return _outcomes(spark, data_dir, "update_households")


def delete_households(spark, data_dir):
    return _outcomes(spark, data_dir, "delete_households")


def insert_residents(spark, data_dir):
    return _outcomes(spark, data_dir, "insert_residents")


def update_residents(spark, data_dir):
    return _outcomes(spark, data_dir, "update_residents")


def delete_residents(spark, data_dir):
    return _outcomes(spark, data_dir, "delete_residents")


def insert_meetings(spark, data_dir):
    return _outcomes(spark, data_dir, "insert_meetings")


def update_meetings(spark, data_dir):
    return _outcomes(spark, data_dir, "update_meetings")


def delete_meetings(spark, data_dir):
    return _outcomes(spark, data_dir, "delete_meetings")


def insert_attendance(spark, data_dir):
    return _outcomes(spark, data_dir, "insert_attendance")


def update_attendance(spark, data_dir):
    return _outcomes(spark, data_dir, "update_attendance")


def delete_attendance(spark, data_dir):
    return _outcomes(spark, data_dir, "delete_attendance")


def load_resident_log(spark, data_dir, as_of=None):
    return _outcomes(spark, data_dir, "load_resident_log", as_of)


def load_stay_leave(spark, data_dir, as_of=None):
    return _outcomes(spark, data_dir, "load_stay_leave", as_of)


# ------------------------------------------------------------ workflows


def exact_update_replay(spark, data_dir):
    out, _, _ = replay.exact_update_replay(register(spark, data_dir))
    return out



def new_family_registration(spark, data_dir):
    ensure_checkpoint_dir(spark)
    out, _ = workflows.new_family_registration(register(spark, data_dir))
    return out


def request_quarantine(spark, data_dir):
    return workflows.request_quarantine(register(spark, data_dir))


def outcome_summary(spark, data_dir):
    return workflows.outcome_summary(register(spark, data_dir))


def apply_change_requests(spark, data_dir):
    out, _ = workflows.apply_change_requests(register(spark, data_dir))
    return out


def exact_household_replay(spark, data_dir):
    """Household updates one at a time: a code that one of them releases can be taken by a later one."""
    out, _ = workflows.apply_change_requests(register(spark, data_dir), ops=["update_households"])
    return out.select("seq", "outcome", "id")


def weekly_register_runs(spark, data_dir, root=None):
    """Every week's growth of each table, after running the weeks that ``root`` lacks (a fresh folder if none)."""
    reg = register(spark, data_dir)
    root = root or scratch_folder(spark, "weekly")
    if snapshot.current_commit(spark, root) is None:
        snapshot.save_tables(reg, root)
    weekly.run_weeks(spark, reg.requests, root)
    return weekly.growth(spark, root)


# --------------------------------------------- people, intake and history


def duplicate_residents(spark, data_dir):
    return people.duplicate_residents(register(spark, data_dir))


def merge_duplicate_residents(spark, data_dir):
    return people.merge_duplicate_residents(register(spark, data_dir))


def import_register(spark, data_dir):
    out, _ = intake.import_register(register(spark, data_dir))
    return out


def repair_register(spark, data_dir):
    out, _ = intake.repair_register(register(spark, data_dir))
    return out


def resident_change_log(spark, data_dir):
    return history.resident_change_log(register(spark, data_dir))


def household_move_history(spark, data_dir):
    return history.household_move_history(register(spark, data_dir))


def resident_history(spark, data_dir):
    return history.resident_history(register(spark, data_dir))


def stay_leave_calendar(spark, data_dir):
    return history.stay_leave_calendar(register(spark, data_dir))


def stale_overwrites(spark, data_dir):
    return history.stale_overwrites(register(spark, data_dir))


def population_report(spark, data_dir, as_of="2026-12-01"):
    return history.population_report(register(spark, data_dir), as_of)


def register_change_feed(spark, data_dir):
    """What the request log changes in the register, row by row."""
    return history.change_feed(*workflows.log_effects(register(spark, data_dir)))


# ---------------------------------------------------------------- exports


def export_json(spark, data_dir):
    return export.export_json(register(spark, data_dir))


def household_directory_export(spark, data_dir):
    return export.household_directory_export(register(spark, data_dir))


def save_tables(spark, data_dir, root=None):
    """Save the register of ``data_dir`` as a snapshot under ``root`` (a fresh folder if none)."""
    reg = register(spark, data_dir)
    return snapshot.save_tables(reg, root or scratch_folder(spark, "snapshot"))


def stream_changes(spark, data_dir, op=None):
    """Stream the ``op`` requests of ``data_dir``, by default all writes, through the change job.

    The register of ``data_dir`` is saved as the first snapshot of a fresh
    folder, the log is read as a stream and applied micro-batch by
    micro-batch, and the recorded outcomes are returned.
    """
    root = scratch_folder(spark, "stream")
    reg = register(spark, data_dir)
    snapshot.save_tables(reg, os.path.join(root, "register"))
    query = streaming.start_stream(
        spark,
        os.path.join(data_dir, "register_requests.parque[t]"),  # as a pattern, it may be a file or a folder
        op,
        os.path.join(root, "register"),
        os.path.join(root, "outcomes"),
        os.path.join(root, "checkpoint"),
    )
    query.awaitTermination()
    return streaming.stream_outcomes(spark, os.path.join(root, "outcomes"))


# ------------------------------------------------- jobs that write results
#
# Jobs that change the register save it under ``register_root`` (by default a
# folder of this run). If a register was saved there before, they continue from
# it and read only the request log from ``data_dir``, so ids are never reused.


def _start(spark: SparkSession, data_dir: str, out_root: str, register_root: str | None) -> tuple[Register, str]:
    """The register to change, and where to save it."""
    root = register_root or os.path.join(out_root, "register")
    configure(spark)
    ensure_checkpoint_dir(spark)
    if snapshot.current_commit(spark, root) is None:
        return load_register(spark, data_dir).remember_ids(*(n for n in REGISTER_TABLES if "id" in TABLES[n].column_names)), root
    return snapshot.load_current(spark, root).with_requests(load_requests(spark, data_dir)), root


def run_write_job(spark: SparkSession, data_dir: str, op: str, out_root: str, as_of=None, register_root: str | None = None) -> DataFrame:
    """Judge the ``op`` requests of the log, write outcomes, and save the new register.

    The judged requests are written once (``out_root``/judged) and read back,
    so outcomes and the new tables come from the same stored result and the
    lineage to the request log is cut. Returns the written outcomes.
    """
    reg, root = _start(spark, data_dir, out_root, register_root)
    if as_of is None and WRITE_OPS[op].defaulted:
        as_of = batch_time(reg)
    judged_path = os.path.join(out_root, "judged")
    with released_after():
        changes.judge(reg, op, as_of=as_of).write.mode("errorifexists").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    changes.outcomes(judged).write.mode("errorifexists").parquet(os.path.join(out_root, "outcomes"))
    snapshot.save_tables(changes.apply_judged(reg, op, judged), root)
    return spark.read.parquet(os.path.join(out_root, "outcomes"))


def run_exact_update_replay(spark: SparkSession, data_dir: str, out_root: str, register_root: str | None = None) -> DataFrame:
    """Replay the resident updates one at a time, write their outcomes, and save the new register."""
    reg, root = _start(spark, data_dir, out_root, register_root)
    with released_after():
        out, _, final = replay.exact_update_replay(reg)
        out.write.mode("errorifexists").parquet(os.path.join(out_root, "outcomes"))
        snapshot.save_tables(final, root)
    return spark.read.parquet(os.path.join(out_root, "outcomes"))


def run_export_json(spark: SparkSession, data_dir: str, folder: str) -> None:
    export.write_json_lines(export_json(spark, data_dir), folder)


def run_directory_export(spark: SparkSession, data_dir: str, folder: str) -> None:
    export.write_json_lines(household_directory_export(spark, data_dir), folder, order_by="position")


def run_integrity_audit(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the violations table and return the rows per table and outcome."""
    checks.register_integrity_audit(register(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return checks.audit_summary(spark.read.parquet(folder))


def run_request_quarantine(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    request_quarantine(spark, data_dir).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def run_new_family_registration(spark: SparkSession, data_dir: str, out_root: str, register_root: str | None = None) -> DataFrame:
    """The three-step registration, saving households and residents after the last step."""
    reg, root = _start(spark, data_dir, out_root, register_root)
    with released_after():
        out, final = workflows.new_family_registration(reg)
        out.write.mode("errorifexists").parquet(os.path.join(out_root, "outcomes"))
        snapshot.save_tables(final, root)
    return spark.read.parquet(os.path.join(out_root, "outcomes"))


def run_apply_change_requests(spark: SparkSession, data_dir: str, out_root: str, register_root: str | None = None, ops=WRITE_OPS) -> DataFrame:
    """Apply the requests of ``ops`` one at a time in effect, write their outcomes, and save the new register."""
    reg, root = _start(spark, data_dir, out_root, register_root)
    with released_after():
        out, final = workflows.apply_change_requests(reg, ops=ops)
        out.write.mode("errorifexists").parquet(os.path.join(out_root, "outcomes"))
        snapshot.save_tables(final, root)
    return spark.read.parquet(os.path.join(out_root, "outcomes"))


def run_import_register(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Load a raw register: write the rejected rows with their outcome, and save what was loaded."""
    out, loaded = intake.import_register(register(spark, data_dir))
    out.where("outcome NOT IN ('loaded', 'head_cleared')").write.mode("errorifexists").parquet(os.path.join(out_root, "rejected"))
    return snapshot.save_tables(loaded, os.path.join(out_root, "register"))


def run_repair_register(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Save the register with mistyped values corrected, and write what was found."""
    out, fixed = intake.repair_register(register(spark, data_dir))
    out.write.mode("errorifexists").parquet(os.path.join(out_root, "corrections"))
    return snapshot.save_tables(fixed, os.path.join(out_root, "register"))


def run_merge_duplicate_residents(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Save the register with one entry per person, and write into which entry each removed one was merged."""
    merged, kept = people.merge_residents(register(spark, data_dir))
    kept.where("id <> kept_id").write.mode("errorifexists").parquet(os.path.join(out_root, "merged"))
    return snapshot.save_tables(merged, os.path.join(out_root, "register"))


def run_resident_change_log(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Save the register with a log entry for every field that the resident updates change."""
    reg = register(spark, data_dir)
    return snapshot.save_tables(history.log_changes(reg, history.resident_change_log(reg)), os.path.join(out_root, "register"))


def run_register_change_feed(spark: SparkSession, data_dir: str, out_root: str) -> DataFrame:
    """Write the changed rows' keys, and per table the new content of those inserted or updated."""
    old, new = workflows.log_effects(register(spark, data_dir))
    folder = os.path.join(out_root, "changes")
    history.change_feed(old, new).write.mode("errorifexists").parquet(folder)
    feed = spark.read.parquet(folder)
    for table in REGISTER_TABLES:
        keys = feed.where((F.col("table_name") == table) & (F.col("change") != "deleted")).select("row_key")
        rows = new[table].withColumn("row_key", checks.row_key(table)).join(keys, "row_key", "left_semi").distinct()
        rows.drop("row_key").write.mode("errorifexists").parquet(os.path.join(out_root, table))
    return feed
