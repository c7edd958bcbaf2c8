"""Hand-written cases on a tiny register: one behaviour each."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from fixtures import edge_register
from wardbook.operators import reads
from wardbook.operators.changes import apply_judged, judge, outcomes

AS_OF = dt.datetime(2026, 12, 1)


def run(spark, op, bodies):
    reg = edge_register(spark, [(op, b) for b in bodies])
    judged = judge(reg, op, as_of=AS_OF)
    got = [(r["outcome"], r["id"]) for r in outcomes(judged).orderBy("seq").collect()]
    return got, apply_judged(reg, op, judged)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# ------------------------------------------------------------------ reads


def test_households_with_head_names_and_order(spark):
    reg = edge_register(spark)
    got = rows(reads.households_with_head(reg), "position", "household_code", "head_name")
    assert got == [(1, "HK001", "An"), (2, "HK002", None), (3, "HK003", "An"), (4, "HK004", None)]


def test_roster_code_point_order(spark):
    reg = edge_register(spark, [("household_roster", "HK001")])
    got = rows(reads.household_roster(reg), "position", "id")
    assert [i for _, i in got] == [2, 3, 1, 4]


def test_roster_vietnamese_collation(spark):
    reg = edge_register(spark, [("household_roster", "HK001")])
    got = rows(reads.household_roster_vi(reg), "position", "id")
    assert [i for _, i in got] == [3, 2, 1, 4]


def test_roster_vi_composed_and_decomposed_names_compare_equal(spark):
    # The same name typed composed and decomposed; code points then id break the tie.
    reg = edge_register(spark, [("household_roster", "HK009")])
    extra = [
        (10, "HK009", unicodedata.normalize("NFD", "Ánh"), "Child"),
        (11, "HK009", "Ánh", "Child"),
        (12, "HK009", "Anh", "Child"),
        (13, "HK009", "Bảo", "Child"),
    ]
    cols = ["id", "household_id", "full_name", "relation_to_head"]
    more = spark.createDataFrame(extra, cols)
    base = reg["resident"]
    more = more.select(*[F.col(c) if c in cols else F.lit(None).cast(base.schema[c].dataType).alias(c) for c in base.columns])
    reg = reg.replace(resident=base.unionByName(more))
    got = [i for _, i in rows(reads.household_roster_vi(reg), "position", "id")]
    assert got == [12, 10, 11, 13]


def test_unknown_code_gives_no_roster(spark):
    reg = edge_register(spark, [("household_roster", "HK999"), ("household_roster", "hk001")])
    assert reads.household_roster(reg).count() == 0


def test_household_resident_count_unknown_is_zero(spark):
    reg = edge_register(spark, [("delete_households", {"id": i}) for i in (1, 3, 99)])
    assert rows(reads.household_resident_count(reg), "id", "resident_count") == [(1, 4), (3, 0), (99, 0)]


def test_account_by_email_is_exact(spark):
    reg = edge_register(spark, [("account_by_email", "A@example.org"), ("account_by_email", "b@example.org")])
    assert rows(reads.account_by_email(reg), "id", "status") == [(2, False)]


def test_id_targets_must_be_integers(spark):
    reg = edge_register(spark, [("resident_by_id", "+2"), ("resident_by_id", "3.0"), ("resident_by_id", " 4")])
    assert rows(reads.resident_by_id(reg), "id") == [(2,)]


# ----------------------------------------------------------------- writes


def test_insert_account_without_status_stays_null(spark):
    got, reg = run(spark, "insert_accounts", [
        {"email": "c@example.org", "password_hash": "x", "full_name": "C", "role": "deputy"},
        {"email": "b@example.org", "password_hash": "x", "full_name": "B", "role": "officer"},
        {"email": "d@example.org", "password_hash": "x", "full_name": "D", "role": "admin"},
    ])
    assert got == [("applied", 3), ("duplicate_key", None), ("invalid_value", None)]
    new = reg["staff_account"].where(F.col("id") == 3).first()
    assert new["status"] is None and new["email"] == "c@example.org"


def test_update_account_reactivates_and_keeps_hash(spark):
    got, reg = run(spark, "update_accounts", [{"email": "b@example.org", "full_name": "B", "role": "officer", "status": True}])
    assert got == [("applied", None)]
    row = reg["staff_account"].where(F.col("id") == 2).first()
    assert row["status"] is True and row["password_hash"] == "h"


def test_deactivate_unknown_email_is_no_match(spark):
    got, _ = run(spark, "deactivate_accounts", [{"email": "zz@example.org"}, {"email": "a@example.org"}, {"email": "a@example.org"}])
    assert got == [("no_match", None), ("applied", None), ("applied", None)]


def test_insert_household_rejected_row_claims_nothing(spark):
    got, _ = run(spark, "insert_households", [
        {"household_code": "HK009", "head_id": 99},
        {"household_code": "HK009"},
        {"household_code": "HK009"},
        {"household_code": "HK000000011"},
    ])
    assert got == [("missing_parent", None), ("applied", 5), ("duplicate_key", None), ("too_long", None)]


def test_insert_household_trailing_spaces_are_cut_then_collide(spark):
    got, reg = run(spark, "insert_households", [{"household_code": "HK005" + " " * 8}, {"household_code": "HK001   "}])
    assert got == [("applied", 5), ("applied", 6)]
    codes = rows(reg["household"].where(F.col("id") >= 5), "household_code")
    assert codes == [("HK001   ",), ("HK005     ",)]


def test_update_household_code_change_blocked_by_attendance(spark):
    got, _ = run(spark, "update_households", [{"id": 3, "household_code": "HK033", "head_id": 1}])
    assert got == [("still_referenced", None)]


def test_update_household_overwrites_absent_fields_with_null(spark):
    got, reg = run(spark, "update_households", [{"id": 4, "household_code": "HK044"}])
    assert got == [("applied", None)]
    row = reg["household"].where(F.col("id") == 4).first()
    assert (row["household_code"], row["house_number"], row["street"]) == ("HK044", None, None)


def test_update_household_code_taken(spark):
    got, _ = run(spark, "update_households", [{"id": 4, "household_code": "HK001"}, {"id": "x"}, {"id": 77}])
    assert got == [("duplicate_key", None), ("invalid_value", None), ("no_match", None)]


def test_update_household_first_claim_owns_a_new_code(spark):
    got, reg = run(spark, "update_households", [
        {"id": 4, "household_code": "HK100"},
        {"id": 2, "household_code": "HK100"},
        {"id": 4, "household_code": "HK100", "street": "New"},
    ])
    assert got == [("applied", None), ("duplicate_key", None), ("applied", None)]
    assert reg["household"].where(F.col("id") == 4).first()["street"] == "New"


def test_delete_households_guard_cascade_and_repeat(spark):
    got, reg = run(spark, "delete_households", [{"id": 1}, {"id": 3}, {"id": 99}, {"id": 3}])
    assert got == [("still_referenced", None), ("applied", None), ("no_match", None), ("no_match", None)]
    assert rows(reg["attendance"], "meeting_id", "household_id") == [(1, "HK001"), (2, "HK001")]
    assert reg["household"].count() == 3


def test_insert_residents_without_optional_fields(spark):
    base = {"household_id": "HK002", "full_name": "X", "date_of_birth": "2000-02-29"}
    got, reg = run(spark, "insert_residents", [
        base,
        base,
        {**base, "id_number": ""},
        {**base, "id_number": ""},
        {**base, "gender": "male"},
        {**base, "date_of_birth": "2001-02-29"},
        {**base, "household_id": "hk002"},
    ])
    assert got == [
        ("applied", 6), ("applied", 7), ("applied", 8), ("duplicate_key", None),
        ("check_violation", None), ("invalid_value", None), ("missing_parent", None),
    ]
    new = reg["resident"].where(F.col("id") == 6).first()
    assert new["status"] is None and new["gender"] is None


def test_update_resident_moves_and_keeps_headships(spark):
    body = {"id": 1, "household_id": "HK002", "full_name": "An", "date_of_birth": "1990-01-01"}
    got, reg = run(spark, "update_residents", [body, {"id": 2}, {"id": 99}])
    assert got == [("applied", None), ("null_violation", None), ("no_match", None)]
    assert reg["resident"].where(F.col("id") == 1).first()["household_id"] == "HK002"
    assert rows(reg["household"].where(F.col("head_id") == 1), "id") == [(1,), (3,)]


def test_delete_resident_cascades_and_clears_heads(spark):
    got, reg = run(spark, "delete_residents", [{"id": 1}, {"id": 1}])
    assert got == [("applied", None), ("no_match", None)]
    assert rows(reg["household"].where(F.col("head_id").isNull()), "id") == [(1,), (2,), (3,), (4,)]
    assert rows(reg["resident_log"], "id") == [(2,)]
    assert reg["stay_leave"].count() == 0


def test_insert_meetings_truthiness(spark):
    base = {"topic": "T", "content": "c", "tasks": [], "location": "Hall", "time": "2026-01-01T10:00:00Z"}
    got, reg = run(spark, "insert_meetings", [
        {**base, "creator_id": 2},
        {**base, "creator_id": 0},
        {**base, "creator_id": "0"},
        {**base, "tasks": ["x", "", "x", None], "creator_id": 1},
        {**base, "tasks": [1], "creator_id": 1},
    ])
    assert got == [("applied", 3), ("missing_field", None), ("missing_parent", None), ("applied", 4), ("invalid_value", None)]
    assert reg["meeting"].where(F.col("id") == 4).first()["tasks"] == ["x", "", "x", None]


def test_update_meeting_unknown_id(spark):
    body = {"id": 99, "topic": "T", "content": "c", "tasks": ["a"], "location": "L", "time": "2026-01-01T10:00:00Z", "creator_id": 1}
    got, _ = run(spark, "update_meetings", [body])
    assert got == [("no_match", None)]


def test_delete_meeting_cascades_attendance(spark):
    got, reg = run(spark, "delete_meetings", [{"id": 1}])
    assert got == [("applied", None)]
    assert rows(reg["attendance"], "meeting_id", "household_id") == [(2, "HK001")]


def test_insert_attendance_attended_only_needs_presence(spark):
    got, reg = run(spark, "insert_attendance", [
        {"meeting_id": 2, "household_id": "HK002", "attended": None},
        {"meeting_id": 2, "household_id": "HK003"},
        {"meeting_id": 1, "household_id": "HK001", "attended": True},
        {"meeting_id": 2, "household_id": "HK004", "attended": False},
    ])
    assert got == [("applied", None), ("missing_field", None), ("duplicate_key", None), ("applied", None)]
    assert reg["attendance"].count() == 5


def test_update_attendance_never_inserts(spark):
    got, reg = run(spark, "update_attendance", [
        {"meeting_id": 2, "household_id": "HK004", "attended": True},
        {"meeting_id": 1, "household_id": "HK003", "attended": None},
        {"meeting_id": 1, "household_id": "HK003", "attended": "yes"},
    ])
    assert got == [("no_match", None), ("applied", None), ("applied", None)]
    assert reg["attendance"].count() == 3
    assert reg["attendance"].where("household_id = 'HK003'").first()["attended"] is True


def test_delete_attendance_repeat_and_string_key(spark):
    got, reg = run(spark, "delete_attendance", [
        {"meeting_id": "1", "household_id": "HK001"},
        {"meeting_id": 1, "household_id": "HK001"},
        {"meeting_id": "1.0", "household_id": "HK003"},
    ])
    assert got == [("applied", None), ("no_match", None), ("invalid_value", None)]
    assert reg["attendance"].count() == 2


def test_load_resident_log_default_time(spark):
    got, reg = run(spark, "load_resident_log", [
        {"resident_id": 5, "change_type": "Moved", "change_details": {"a": 1}},
        {"resident_id": 5, "change_type": "Moved", "change_date": None},
        {"resident_id": 5, "change_type": "Moved", "change_date": "2026-02-30T00:00:00Z"},
    ])
    assert got == [("applied", 3), ("applied", 4), ("invalid_value", None)]
    dates = rows(reg["resident_log"].where(F.col("id") >= 3), "id", "change_date")
    assert dates == [(3, AS_OF), (4, None)]
    assert reg["resident_log"].where(F.col("id") == 3).first()["change_details"] == '{"a":1}'


def test_load_stay_leave_accepts_end_before_start(spark):
    body = {"resident_id": 5, "paper_type": "Temporary stay", "start_date": "2026-05-01", "end_date": "2026-01-01"}
    got, _ = run(spark, "load_stay_leave", [body, {**body, "paper_type": "Temporary Stay "}])
    assert got == [("applied", 2), ("check_violation", None)]


def test_malformed_and_repeated_keys(spark):
    # A repeated key keeps its last value, as JSON parsers in JavaScript do.
    got, _ = run(spark, "deactivate_accounts", ['{"email": "zz@example.org", "email": "a@example.org"}', "{bad", "[1]"])
    assert got == [("applied", None), ("malformed", None), ("malformed", None)]


@pytest.mark.parametrize("value,state", [
    ('""', "falsy"), ("0", "falsy"), ("false", "falsy"), ("[]", "invalid"), ('"0"', "present"),
    ('" "', "invalid"), ("null", "null"), ('" On "', "present"), ("1.5", "invalid"), ('"abc"', "invalid"),
])
def test_field_states_of_a_boolean(spark, value, state):
    from wardbook.sources.requests import ingest_json_requests

    reg = edge_register(spark, [("update_attendance", f'{{"meeting_id": 1, "household_id": "HK001", "attended": {value}}}')])
    got = {r["field"]: r["state"] for r in ingest_json_requests(reg.requests).collect()}
    assert got["attended"] == state


def test_stay_leave_overlaps(spark):
    from wardbook.operators.checks import stay_leave_overlaps
    from wardbook.schema import TABLES

    d = dt.date
    rows = [
        (1, 5, None, "Temporary stay", d(2025, 1, 1), d(2025, 3, 1), None, None),
        (2, 5, None, "Temporary stay", d(2025, 2, 1), d(2025, 2, 10), None, None),   # inside 1
        (3, 5, None, "Temporary stay", d(2025, 3, 2), None, None, None),             # after 1, open
        (4, 5, None, "Temporary stay", d(2026, 1, 1), d(2025, 12, 1), None, None),   # after an open end, backwards
        (4, 5, None, "Temporary stay", d(2026, 1, 1), d(2025, 12, 1), None, None),   # a copy
        (5, 4, None, "Temporary leave", d(2025, 1, 1), d(2025, 1, 1), None, None),
        (6, 4, None, "Temporary leave", d(2025, 1, 2), None, None, None),
        (7, 4, None, "Temporary leave", None, None, None, None),
    ]
    reg = edge_register(spark)
    reg = reg.replace(stay_leave=spark.createDataFrame(rows, TABLES["stay_leave"].schema))
    got = sorted((r["id"], r["problem"]) for r in stay_leave_overlaps(reg).collect())
    assert got == [(2, "overlap"), (4, "ends_before_start"), (4, "overlap")]
