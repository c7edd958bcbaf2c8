"""Register queries: listings, keyed lookups, the household directory and rosters.

Lookups are set-oriented: the keys come as a DataFrame (for example the
targets of read requests in the request log) and are applied as semi joins,
so a batch of a million lookups costs one join, not a million scans.
Comparisons are exact: case, spaces and Unicode form all count, and NULL
matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ranking import ordinal, stored
from wardbook.functions.values import JsonValue, body_map, id_target
from wardbook.schema import TABLES, WRITE_OPS
from wardbook.sources.requests import parse_requests, requests_of
from wardbook.sources.tables import Register

HOUSEHOLD_COLUMNS = TABLES["household"].column_names


# ------------------------------------------------------------------ listings


def list_accounts(reg: Register) -> DataFrame:
    """Every account as stored, inactive ones and password hashes included."""
    return reg["staff_account"]


def list_residents(reg: Register) -> DataFrame:
    """Every resident of any status, as stored."""
    return reg["resident"]


def list_meetings(reg: Register) -> DataFrame:
    """Every meeting with its task list whole."""
    return reg["meeting"]


def list_attendance(reg: Register) -> DataFrame:
    """Every attendance row; repeated pairs stay repeated."""
    return reg["attendance"]


# ------------------------------------------------------------ request keys


def read_targets(reg: Register, op: str) -> DataFrame:
    """Distinct targets of the read requests of ``op``: one column, ``key``."""
    return requests_of(reg.requests, [op]).select(F.col("target").alias("key")).where(F.col("key").isNotNull()).distinct()


def read_id_targets(reg: Register, op: str) -> DataFrame:
    """Distinct targets of ``op`` that are integers within 64 bits, as ``key``."""
    return (
        requests_of(reg.requests, [op])
        .select(id_target(F.col("target")).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def write_ids(reg: Register, op: str) -> DataFrame:
    """Distinct valid integer ``id`` fields of the write requests of ``op``, as ``id``."""
    parsed = parse_requests(requests_of(reg.requests, [op]), WRITE_OPS[op])
    return parsed.where(F.col("id").isNotNull()).select("id").distinct()


def _semi(table: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` with one of the keys, which are stored first: few keys never make the table shuffle."""
    keys = stored(keys)
    return table.join(keys, table[column] == keys["key"], "left_semi")


# ------------------------------------------------------------------ lookups


def account_by_email(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Accounts whose email equals a searched email exactly."""
    keys = keys if keys is not None else read_targets(reg, "account_by_email")
    return _semi(reg["staff_account"], "email", keys)


def resident_by_id(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Residents whose id is one of the requested ids."""
    keys = keys if keys is not None else read_id_targets(reg, "resident_by_id")
    return _semi(reg["resident"], "id", keys)


def residents_by_household(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Members of the requested household codes, unordered."""
    keys = keys if keys is not None else read_targets(reg, "residents_by_household")
    return _semi(reg["resident"], "household_id", keys)


def meeting_by_id(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Meetings whose id is one of the requested ids."""
    keys = keys if keys is not None else read_id_targets(reg, "meeting_by_id")
    return _semi(reg["meeting"], "id", keys)


def household_exists(reg: Register, ids: DataFrame | None = None) -> DataFrame:
    """For each household id named by an update request: (id, found)."""
    ids = ids if ids is not None else write_ids(reg, "update_households")
    known = (
        reg["household"].select(F.col("id").alias("_known"))
        .join(ids.select(F.col("id").alias("_known")), "_known", "left_semi")
        .distinct()
    )
    out = ids.join(known, ids["id"] == known["_known"], "left")
    return out.select("id", out["_known"].isNotNull().alias("found"))


def account_status(reg: Register, emails: DataFrame | None = None) -> DataFrame:
    """The active flag, before deactivation, of accounts named by deactivation requests."""
    if emails is None:
        bodies = requests_of(reg.requests, ["deactivate_accounts"]).select(body_map(F.col("body")).alias("_body"))
        email = JsonValue("element_at(_body, 'email')")
        emails = bodies.where(F.expr(email.is_string)).select(F.expr(email.text).alias("key")).distinct()
    accounts = _semi(reg["staff_account"], "email", emails)
    return accounts.select("email", "id", "status")


# ------------------------------------------------------ households and heads


def with_head_name(households: DataFrame, residents: DataFrame) -> DataFrame:
    """Households with ``head_name``: the full name of the resident whose id is head_id.

    A many-to-one left join on the resident key; the head may live elsewhere
    or head several households, and a missing head gives NULL.
    """
    heads = residents.select(F.col("id").alias("_head_id"), F.col("full_name").alias("head_name"))
    joined = households.join(heads, households["head_id"] == heads["_head_id"], "left")
    return joined.select(*[households[c] for c in HOUSEHOLD_COLUMNS], "head_name")


def _named(households: DataFrame, residents: DataFrame) -> DataFrame:
    """Some households with their heads' names, from those residents alone that head one."""
    households = stored(households)
    heads = households.select(F.col("head_id").alias("id")).where("id IS NOT NULL").distinct()
    return with_head_name(households, residents.join(heads, "id", "left_semi"))


def households_with_head(reg: Register) -> DataFrame:
    """Every household with its head's name and its position in household-code order.

    position is the 1-based rank by household_code (code-point order), ties
    broken by id.
    """
    named = with_head_name(reg["household"], reg["resident"])
    return ordinal(named, [F.col("household_code").asc_nulls_last(), F.col("id").asc_nulls_last()])


def household_by_id(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Requested households by id, with their head's name."""
    keys = keys if keys is not None else read_id_targets(reg, "household_by_id")
    return _named(_semi(reg["household"], "id", keys), reg["resident"])


def household_by_code(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Requested households by exact code, with their head's name."""
    keys = keys if keys is not None else read_targets(reg, "household_by_code")
    return _named(_semi(reg["household"], "household_code", keys), reg["resident"])


# ----------------------------------------------------------------- rosters


def _roster(reg: Register, keys: DataFrame | None, order) -> DataFrame:
    keys = keys if keys is not None else read_targets(reg, "household_roster")
    members = _semi(reg["resident"], "household_id", keys)
    return ordinal(members, order, partition_by=["household_id"])


def household_roster(reg: Register, keys: DataFrame | None = None) -> DataFrame:
    """Members of each requested household in roster order.

    position ranks a member within the household by relation_to_head, then
    full_name (each ascending, nulls last, code-point order), then id. A large
    household is ranked across many tasks (see functions.ranking).
    """
    order = [
        F.col("relation_to_head").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
    return _roster(reg, keys, order)


def household_roster_vi(reg: Register, keys: DataFrame | None = None, collation: str = "vi") -> DataFrame:
    """The roster ordered under Vietnamese collation (Unicode Collation Algorithm, CLDR tailoring).

    Đ sorts after D, accents after their base letter, and composed and
    decomposed forms compare equal; ties fall back to code points, then id.
    """
    order = [
        F.collate(F.col("relation_to_head"), collation).asc_nulls_last(),
        F.collate(F.col("full_name"), collation).asc_nulls_last(),
        F.col("relation_to_head").asc_nulls_last(),
        F.col("full_name").asc_nulls_last(),
        F.col("id").asc_nulls_last(),
    ]
    return _roster(reg, keys, order)


# ------------------------------------------------------------ sizes and gaps


def resident_counts(residents: DataFrame) -> DataFrame:
    """Residents per household code (any status): (household_id, resident_count).

    The aggregation is partial per task, so a collective household holding a
    large share of residents is reduced before the shuffle.
    """
    return residents.where(F.col("household_id").isNotNull()).groupBy("household_id").agg(
        F.count(F.lit(1)).alias("resident_count")
    )


def household_sizes(reg: Register) -> DataFrame:
    """Residents of every household: (id, household_code, resident_count)."""
    hh = reg["household"]
    counts = resident_counts(reg["resident"])
    out = hh.join(counts, hh["household_code"] == counts["household_id"], "left")
    return out.select("id", "household_code", F.coalesce("resident_count", F.lit(0)).cast("bigint").alias("resident_count"))


def household_resident_count(reg: Register, ids: DataFrame | None = None) -> DataFrame:
    """For each household id named by a delete request: how many residents block it.

    Unknown ids and empty households give 0.
    """
    ids = ids if ids is not None else write_ids(reg, "delete_households")
    hh = reg["household"].select(F.col("id").alias("_hid"), "household_code")
    codes = ids.join(hh, ids["id"] == hh["_hid"], "left")
    # Only residents of the requested households are counted.
    wanted = codes.select(F.col("household_code").alias("household_id")).where("household_id IS NOT NULL").distinct()
    counts = resident_counts(reg["resident"].join(wanted, "household_id", "left_semi"))
    out = codes.join(counts, codes["household_code"] == counts["household_id"], "left")
    return out.groupBy("id").agg(F.coalesce(F.sum("resident_count"), F.lit(0)).cast("bigint").alias("resident_count"))


def empty_households(reg: Register) -> DataFrame:
    """Households no resident belongs to, with the attendance rows a delete would remove."""
    hh = reg["household"]
    occupied = reg["resident"].select(F.col("household_id").alias("household_code")).distinct()
    empty = hh.join(occupied, "household_code", "left_anti")
    att = reg["attendance"].groupBy("household_id").agg(F.count(F.lit(1)).alias("attendance_rows"))
    out = empty.join(att, empty["household_code"] == att["household_id"], "left")
    return out.select("id", "household_code", F.coalesce("attendance_rows", F.lit(0)).cast("bigint").alias("attendance_rows"))


def meeting_attendance_summary(reg: Register) -> DataFrame:
    """Per meeting: households invited (attendance rows), and how many attended, were absent or are unknown.

    Every meeting appears, with zeros when it has no attendance rows.
    Attendance rows naming no meeting are left out. The counts are a partial
    aggregation, so a ward-wide meeting is reduced map-side before the shuffle.
    """
    att = reg["attendance"].groupBy("meeting_id").agg(
        F.count(F.lit(1)).alias("invited"),
        F.count(F.when(F.col("attended"), 1)).alias("attended"),
        F.count(F.when(~F.col("attended"), 1)).alias("absent"),
        F.count(F.when(F.col("attended").isNull(), 1)).alias("unknown"),
    )
    meetings = reg["meeting"].select("id", "topic", "time")
    out = meetings.join(att, meetings["id"] == att["meeting_id"], "left")
    return out.select(
        "id", "topic", "time",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("invited", "attended", "absent", "unknown")],
    )


# ------------------------------------------------------- reference SQL
# Plain SQL stating what the queries above return, over the register tables
# and register_requests as views of those names. The tests run it with DuckDB
# and compare the results with the Spark jobs.

LIST_ACCOUNTS_SQL = "SELECT * FROM staff_account"
LIST_RESIDENTS_SQL = "SELECT * FROM resident"
LIST_MEETINGS_SQL = "SELECT * FROM meeting"
LIST_ATTENDANCE_SQL = "SELECT * FROM attendance"
LOAD_RESIDENT_SQL = "SELECT * FROM resident"

ACCOUNT_BY_EMAIL_SQL = """
SELECT * FROM staff_account
WHERE email IN (SELECT target FROM register_requests WHERE op = 'account_by_email')
"""

RESIDENT_BY_ID_SQL = """
SELECT * FROM resident
WHERE id IN (
  SELECT TRY_CAST(target AS BIGINT) FROM register_requests
  WHERE op = 'resident_by_id' AND regexp_full_match(target, '[+-]?[0-9]+'))
"""

RESIDENTS_BY_HOUSEHOLD_SQL = """
SELECT * FROM resident
WHERE household_id IN (SELECT target FROM register_requests WHERE op = 'residents_by_household')
"""

MEETING_BY_ID_SQL = """
SELECT * FROM meeting
WHERE id IN (
  SELECT TRY_CAST(target AS BIGINT) FROM register_requests
  WHERE op = 'meeting_by_id' AND regexp_full_match(target, '[+-]?[0-9]+'))
"""

HOUSEHOLDS_WITH_HEAD_SQL = """
SELECT h.id, h.household_code, h.head_id, h.house_number, h.street, r.full_name AS head_name,
       row_number() OVER (ORDER BY h.household_code ASC NULLS LAST, h.id ASC NULLS LAST) AS position
FROM household h LEFT JOIN resident r ON r.id = h.head_id
"""

HOUSEHOLD_BY_ID_SQL = """
SELECT h.id, h.household_code, h.head_id, h.house_number, h.street, r.full_name AS head_name
FROM household h LEFT JOIN resident r ON r.id = h.head_id
WHERE h.id IN (
  SELECT TRY_CAST(target AS BIGINT) FROM register_requests
  WHERE op = 'household_by_id' AND regexp_full_match(target, '[+-]?[0-9]+'))
"""

HOUSEHOLD_BY_CODE_SQL = """
SELECT h.id, h.household_code, h.head_id, h.house_number, h.street, r.full_name AS head_name
FROM household h LEFT JOIN resident r ON r.id = h.head_id
WHERE h.household_code IN (SELECT target FROM register_requests WHERE op = 'household_by_code')
"""

HOUSEHOLD_ROSTER_SQL = """
SELECT *, row_number() OVER (
         PARTITION BY household_id
         ORDER BY relation_to_head ASC NULLS LAST, full_name ASC NULLS LAST, id ASC) AS position
FROM resident
WHERE household_id IN (SELECT target FROM register_requests WHERE op = 'household_roster')
"""

HOUSEHOLD_SIZES_SQL = """
SELECT h.id, h.household_code, count(r.household_id) AS resident_count
FROM household h LEFT JOIN resident r ON r.household_id = h.household_code
GROUP BY ALL
"""

EMPTY_HOUSEHOLDS_SQL = """
SELECT h.id, h.household_code,
       (SELECT count(*) FROM attendance a WHERE a.household_id = h.household_code) AS attendance_rows
FROM household h
WHERE NOT EXISTS (SELECT 1 FROM resident r WHERE r.household_id = h.household_code)
"""

MEETING_ATTENDANCE_SUMMARY_SQL = """
SELECT m.id, m.topic, m.time,
       count(a.meeting_id) AS invited,
       count(*) FILTER (WHERE a.attended) AS attended,
       count(*) FILTER (WHERE NOT a.attended) AS absent,
       count(*) FILTER (WHERE a.meeting_id IS NOT NULL AND a.attended IS NULL) AS unknown
FROM meeting m LEFT JOIN attendance a ON a.meeting_id = m.id
GROUP BY m.id, m.topic, m.time
"""
