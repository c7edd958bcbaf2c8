"""Spark queries against reference SQL run by DuckDB over the same Parquet files."""

import collections
import datetime as dt

import duckdb
import pytest

from fixtures import data_dir
from wardbook.operators import checks, reads
from wardbook.plans import workflows
from wardbook.schema import REGISTER_TABLES
from wardbook.sources import requests as request_log
from wardbook.sources.tables import load_register

CASES = {
    "list_accounts": (reads.list_accounts, reads.LIST_ACCOUNTS_SQL),
    "list_residents": (reads.list_residents, reads.LIST_RESIDENTS_SQL),
    "list_meetings": (reads.list_meetings, reads.LIST_MEETINGS_SQL),
    "list_attendance": (reads.list_attendance, reads.LIST_ATTENDANCE_SQL),
    "account_by_email": (reads.account_by_email, reads.ACCOUNT_BY_EMAIL_SQL),
    "resident_by_id": (reads.resident_by_id, reads.RESIDENT_BY_ID_SQL),
    "residents_by_household": (reads.residents_by_household, reads.RESIDENTS_BY_HOUSEHOLD_SQL),
    "meeting_by_id": (reads.meeting_by_id, reads.MEETING_BY_ID_SQL),
    "households_with_head": (reads.households_with_head, reads.HOUSEHOLDS_WITH_HEAD_SQL),
    "household_by_id": (reads.household_by_id, reads.HOUSEHOLD_BY_ID_SQL),
    "household_by_code": (reads.household_by_code, reads.HOUSEHOLD_BY_CODE_SQL),
    "household_roster": (reads.household_roster, reads.HOUSEHOLD_ROSTER_SQL),
    "household_sizes": (reads.household_sizes, reads.HOUSEHOLD_SIZES_SQL),
    "empty_households": (reads.empty_households, reads.EMPTY_HOUSEHOLDS_SQL),
    "meeting_attendance_summary": (reads.meeting_attendance_summary, reads.MEETING_ATTENDANCE_SUMMARY_SQL),
    "dedupe_redelivered_requests": (
        lambda reg: request_log.dedupe_redelivered_requests(reg.requests),
        request_log.DEDUPE_REDELIVERED_REQUESTS_SQL,
    ),
    "check_not_null": (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_length": (checks.check_length, checks.CHECK_LENGTH_SQL),
    "check_domain": (checks.check_domain, checks.CHECK_DOMAIN_SQL),
    "check_unique": (checks.check_unique, checks.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "register_integrity_audit": (checks.register_integrity_audit, checks.REGISTER_INTEGRITY_AUDIT_SQL),
    "late_log_entries": (checks.late_log_entries, checks.LATE_LOG_ENTRIES_SQL),
    "stay_leave_overlaps": (checks.stay_leave_overlaps, checks.STAY_LEAVE_OVERLAPS_SQL),
    "answer_read_requests": (workflows.answer_read_requests, workflows.ANSWER_READ_REQUESTS_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*REGISTER_TABLES, "register_requests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return folder, load_register(spark, folder)


@pytest.mark.parametrize("name", list(CASES))
def test_query_matches_reference_sql(dataset, name):
    folder, reg = dataset
    fn, sql = CASES[name]
    df = fn(reg)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    cols, expected = duck(folder, sql)
    assert df.columns == cols
    assert collections.Counter(got) == collections.Counter(expected)
    assert len(got) > 0 or name in ("check_length", "check_domain")
