"""Integrity rules as data-quality jobs.

Parquet tables enforce none of the register's declared rules, so each rule is
an explicit DataFrame job that lists violations as
(table_name, row_key, column_name, outcome). row_key is the row's id as
decimal text, or ``meeting_id|household_id`` for attendance. Identical
repeated rows report once.

Request-side checks (check_required, check_types) list the fields of write
requests that the change jobs would reject.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ranking import max_before
from wardbook.schema import FOREIGN_KEYS, TABLES, WRITE_OPS
from wardbook.sources.requests import STATE_PREFIX, ingest_json_requests, parse_requests, requests_of
from wardbook.sources.tables import Register

def row_key(table: str) -> Column:
    if table == "attendance":
        return F.concat(
            F.coalesce(F.col("meeting_id").cast("string"), F.lit("")), F.lit("|"), F.coalesce(F.col("household_id"), F.lit(""))
        )
    return F.col("id").cast("string")


def _violations(df: DataFrame, table: str, column: str, outcome: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        row_key(table).alias("row_key"),
        F.lit(column).alias("column_name"),
        F.lit(outcome).alias("outcome"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def _row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, outcome, violated) for every rule that looks at one row only."""
    rules = []
    for col in TABLES[table].columns:
        c = F.col(col.name)
        if col.not_null:
            rules.append((col.name, "null_violation", c.isNull()))
        if col.max_chars:
            rules.append((col.name, "too_long", F.char_length(F.rtrim(c)) > col.max_chars))
        if col.allowed:
            outcome = "invalid_value" if col.name == "role" else "check_violation"
            rules.append((col.name, outcome, c.isNotNull() & ~c.isin(*col.allowed)))
    return rules


def row_violations(reg: Register, outcomes: tuple[str, ...]) -> DataFrame:
    """Violations of the one-row rules with the given outcomes, one scan per table.

    Each table is read once; every rule becomes a conditional struct in one
    array that is exploded, so adding a rule adds no pass over the data.
    """
    parts = []
    for name in TABLES:
        rules = [(col, out, cond) for col, out, cond in _row_rules(name) if out in outcomes]
        if not rules:
            continue
        found = F.array_compact(
            F.array(*[
                F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(col).alias("c"), F.lit(out).alias("o")))
                for col, out, cond in rules
            ])
        )
        parts.append(
            reg[name]
            .select(row_key(name).alias("row_key"), F.explode(found).alias("_v"))
            .select(F.lit(name).alias("table_name"), "row_key", F.col("_v.c").alias("column_name"),
                    F.col("_v.o").alias("outcome"))
        )
    return _union(parts)


def check_not_null(reg: Register) -> DataFrame:
    """NULL in a mandatory column (null_violation); empty strings are not NULL."""
    return row_violations(reg, ("null_violation",))


def check_length(reg: Register) -> DataFrame:
    """Strings over their declared limit in code points, trailing spaces forgiven (too_long)."""
    return row_violations(reg, ("too_long",))


def check_domain(reg: Register) -> DataFrame:
    """Gender and paper type outside their declared lists (check_violation); NULL passes."""
    return row_violations(reg, ("check_violation",))


def _unique_sets(name: str) -> list[tuple[str, ...]]:
    table = TABLES[name]
    if name == "attendance":
        return [table.key]
    return [table.key, *table.unique]


def check_unique(reg: Register) -> DataFrame:
    """Values of unique columns held by more than one row (duplicate_key); every holder is flagged.

    Repeated values are found with a partial aggregation (count per value), so
    a value shared by a huge number of rows is counted map-side; the rows that
    hold a repeated value are then found with a semi join. A table's key names
    its rows by itself, so repeated keys need no such search.
    """
    parts = []
    for name in TABLES:
        df = reg[name]
        for cols in _unique_sets(name):
            cols = list(cols)
            present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
            repeated = present.groupBy(*cols).count().where(F.col("count") > 1).drop("count")
            holders = repeated if tuple(cols) == TABLES[name].key else present.join(repeated, cols, "left_semi")
            parts.append(_violations(holders, name, ",".join(cols), "duplicate_key"))
    return _union(parts)


def check_foreign_keys(reg: Register) -> DataFrame:
    """Non-null references that name no parent row (missing_parent), for all seven relationships."""
    parts = []
    for fk in FOREIGN_KEYS:
        child = reg[fk.child_table]
        parents = reg[fk.parent_table].select(F.col(fk.parent_column).alias(fk.child_column)).distinct()
        orphans = child.where(F.col(fk.child_column).isNotNull()).join(parents, fk.child_column, "left_anti")
        parts.append(_violations(orphans, fk.child_table, fk.child_column, "missing_parent"))
    return _union(parts)


def register_integrity_audit(reg: Register) -> DataFrame:
    """Every violation of every declared rule in the loaded register.

    One pass per table for the one-row rules, one aggregation per unique
    column set, one anti join per relationship.
    """
    one_row = row_violations(reg, ("null_violation", "too_long", "check_violation", "invalid_value"))
    return _union([one_row, check_unique(reg), check_foreign_keys(reg)])


def late_log_entries(reg: Register) -> DataFrame:
    """Change-log rows recorded late: change_date earlier than that of some row with a smaller id.

    Output (id, resident_id, change_date, latest_before), latest_before being
    the latest change_date among rows with smaller ids. Copies of a row count
    once; rows without a change_date are never late. The running latest date
    is computed over range partitions of the id order (functions.ranking), so
    no task holds the whole log.
    """
    log = reg["resident_log"].select("id", "resident_id", "change_date").distinct()
    ranked = max_before(log, "change_date", [F.col("id").asc(), F.col("resident_id").asc_nulls_last()], name="latest_before")
    return ranked.where(F.col("change_date") < F.col("latest_before"))


# The end of an open-ended declaration, for comparisons.
OPEN_END = "9999-12-31"


def stay_leave_overlaps(reg: Register) -> DataFrame:
    """Stay and leave declarations the load rules accept but a clerk should see.

    Output (id, resident_id, start_date, end_date, problem): ``overlap`` when a
    declaration starts on or before the latest end of the resident's earlier
    declarations (ordered by start date, then id; an open end never ends), and
    ``ends_before_start`` when its end date precedes its start date. Copies of
    a row count once; rows without a start date are not compared. The running
    latest end is computed over range partitions (functions.ranking), so a
    resident with very many declarations is still split across tasks.
    """
    rows = reg["stay_leave"].select("id", "resident_id", "start_date", "end_date").distinct()
    dated = rows.where(F.col("start_date").isNotNull()).withColumn(
        "_end", F.coalesce(F.col("end_date"), F.lit(OPEN_END).cast("date"))
    )
    ranked = max_before(dated, "_end", ["start_date", "id"], partition_by=["resident_id"], name="_latest_end")
    overlaps = ranked.where(F.col("start_date") <= F.col("_latest_end")).select(
        "id", "resident_id", "start_date", "end_date", F.lit("overlap").alias("problem")
    )
    backwards = rows.where(F.col("end_date") < F.col("start_date")).select(
        "id", "resident_id", "start_date", "end_date", F.lit("ends_before_start").alias("problem")
    )
    return overlaps.unionByName(backwards)


def audit_summary(violations: DataFrame) -> DataFrame:
    """Violations per table and outcome: (table_name, outcome, rows)."""
    return violations.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


# ------------------------------------------------------------ request checks

def _required_rules() -> Column:
    """Literal map 'op.field' -> 'falsy' (absent, null or falsy fails) or 'absent' (only absence fails)."""
    items = []
    for op in WRITE_OPS.values():
        for f in op.required:
            items += [F.lit(f"{op.name}.{f}"), F.lit("falsy")]
        for f in op.required_present:
            items += [F.lit(f"{op.name}.{f}"), F.lit("absent")]
    return F.create_map(*items)


def check_required(reg: Register, states: DataFrame | None = None) -> DataFrame:
    """Required fields that are absent, null or falsy in write requests: (seq, op, field).

    For ``attended`` only absence counts. Bodies that are not JSON objects are
    skipped. The whole log is checked in one pass over its field states.
    """
    states = states if states is not None else ingest_json_requests(reg.requests)
    rule = F.element_at(_required_rules(), F.concat_ws(".", F.col("op"), F.col("field")))
    failed = ((rule == "falsy") & F.col("state").isin("absent", "null", "falsy")) | (
        (rule == "absent") & (F.col("state") == "absent")
    )
    return states.where(F.col("field").isNotNull() & F.coalesce(failed, F.lit(False))).select("seq", "op", "field")


def check_types(reg: Register, states: DataFrame | None = None) -> DataFrame:
    """Write-request values that cannot become their column type or enumeration: (seq, op, field).

    Absent, null and falsy values are not flagged here; a role that is present
    but not one of the declared roles is.
    """
    states = states if states is not None else ingest_json_requests(reg.requests)
    invalid = states.where(F.col("state") == "invalid").select("seq", "op", "field")
    parts = [invalid]
    for name, op in WRITE_OPS.items():
        for f in op.checks_enum:
            parsed = parse_requests(requests_of(reg.requests, [name]), op)
            bad = (F.col(STATE_PREFIX + f) == "present") & ~F.col(f).isin(*op.column(f).allowed)
            parts.append(parsed.where(bad).select("seq", "op", F.lit(f).alias("field")))
    return reduce(lambda a, b: a.unionByName(b), parts)


# ------------------------------------------------------- reference SQL
# Plain SQL stating each audit over the register tables as views of the same
# names; the tests run it with DuckDB and compare with the Spark jobs.

_ATT_KEY = "coalesce(CAST(meeting_id AS VARCHAR), '') || '|' || coalesce(household_id, '')"

CHECK_NOT_NULL_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'staff_account' AS table_name, CAST(id AS VARCHAR) AS row_key, c AS column_name, 'null_violation' AS outcome
  FROM (SELECT id, 'id' AS c FROM staff_account WHERE id IS NULL
        UNION ALL SELECT id, 'email' FROM staff_account WHERE email IS NULL
        UNION ALL SELECT id, 'password_hash' FROM staff_account WHERE password_hash IS NULL
        UNION ALL SELECT id, 'full_name' FROM staff_account WHERE full_name IS NULL
        UNION ALL SELECT id, 'role' FROM staff_account WHERE role IS NULL)
  UNION ALL
  SELECT 'household', CAST(id AS VARCHAR), c, 'null_violation'
  FROM (SELECT id, 'id' AS c FROM household WHERE id IS NULL
        UNION ALL SELECT id, 'household_code' FROM household WHERE household_code IS NULL)
  UNION ALL
  SELECT 'resident', CAST(id AS VARCHAR), c, 'null_violation'
  FROM (SELECT id, 'id' AS c FROM resident WHERE id IS NULL
        UNION ALL SELECT id, 'household_id' FROM resident WHERE household_id IS NULL
        UNION ALL SELECT id, 'full_name' FROM resident WHERE full_name IS NULL
        UNION ALL SELECT id, 'date_of_birth' FROM resident WHERE date_of_birth IS NULL)
  UNION ALL
  SELECT 'resident_log', CAST(id AS VARCHAR), c, 'null_violation'
  FROM (SELECT id, 'id' AS c FROM resident_log WHERE id IS NULL
        UNION ALL SELECT id, 'resident_id' FROM resident_log WHERE resident_id IS NULL
        UNION ALL SELECT id, 'change_type' FROM resident_log WHERE change_type IS NULL)
  UNION ALL
  SELECT 'stay_leave', CAST(id AS VARCHAR), c, 'null_violation'
  FROM (SELECT id, 'id' AS c FROM stay_leave WHERE id IS NULL
        UNION ALL SELECT id, 'resident_id' FROM stay_leave WHERE resident_id IS NULL
        UNION ALL SELECT id, 'paper_type' FROM stay_leave WHERE paper_type IS NULL
        UNION ALL SELECT id, 'start_date' FROM stay_leave WHERE start_date IS NULL)
  UNION ALL
  SELECT 'meeting', CAST(id AS VARCHAR), c, 'null_violation'
  FROM (SELECT id, 'id' AS c FROM meeting WHERE id IS NULL
        UNION ALL SELECT id, 'topic' FROM meeting WHERE topic IS NULL
        UNION ALL SELECT id, 'location' FROM meeting WHERE location IS NULL
        UNION ALL SELECT id, 'time' FROM meeting WHERE time IS NULL)
  UNION ALL
  SELECT 'attendance', {_ATT_KEY}, 'meeting_id', 'null_violation' FROM attendance WHERE meeting_id IS NULL
  UNION ALL
  SELECT 'attendance', {_ATT_KEY}, 'household_id', 'null_violation' FROM attendance WHERE household_id IS NULL
)
"""

CHECK_LENGTH_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'staff_account' AS table_name, CAST(id AS VARCHAR) AS row_key, 'email' AS column_name, 'too_long' AS outcome
    FROM staff_account WHERE length(rtrim(email, ' ')) > 100
  UNION ALL SELECT 'staff_account', CAST(id AS VARCHAR), 'password_hash', 'too_long' FROM staff_account WHERE length(rtrim(password_hash, ' ')) > 255
  UNION ALL SELECT 'staff_account', CAST(id AS VARCHAR), 'full_name', 'too_long' FROM staff_account WHERE length(rtrim(full_name, ' ')) > 150
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'household_code', 'too_long' FROM household WHERE length(rtrim(household_code, ' ')) > 10
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'house_number', 'too_long' FROM household WHERE length(rtrim(house_number, ' ')) > 50
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'street', 'too_long' FROM household WHERE length(rtrim(street, ' ')) > 150
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'household_id', 'too_long' FROM resident WHERE length(rtrim(household_id, ' ')) > 10
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'full_name', 'too_long' FROM resident WHERE length(rtrim(full_name, ' ')) > 150
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'ethnicity', 'too_long' FROM resident WHERE length(rtrim(ethnicity, ' ')) > 50
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'occupation', 'too_long' FROM resident WHERE length(rtrim(occupation, ' ')) > 150
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'id_number', 'too_long' FROM resident WHERE length(rtrim(id_number, ' ')) > 20
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'relation_to_head', 'too_long' FROM resident WHERE length(rtrim(relation_to_head, ' ')) > 100
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'gender', 'too_long' FROM resident WHERE length(rtrim(gender, ' ')) > 10
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'status', 'too_long' FROM resident WHERE length(rtrim(status, ' ')) > 50
  UNION ALL SELECT 'resident_log', CAST(id AS VARCHAR), 'change_type', 'too_long' FROM resident_log WHERE length(rtrim(change_type, ' ')) > 100
  UNION ALL SELECT 'stay_leave', CAST(id AS VARCHAR), 'declarant_name', 'too_long' FROM stay_leave WHERE length(rtrim(declarant_name, ' ')) > 150
  UNION ALL SELECT 'stay_leave', CAST(id AS VARCHAR), 'paper_type', 'too_long' FROM stay_leave WHERE length(rtrim(paper_type, ' ')) > 20
  UNION ALL SELECT 'meeting', CAST(id AS VARCHAR), 'topic', 'too_long' FROM meeting WHERE length(rtrim(topic, ' ')) > 255
  UNION ALL SELECT 'attendance', {_ATT_KEY}, 'household_id', 'too_long' FROM attendance WHERE length(rtrim(household_id, ' ')) > 10
)
"""

CHECK_DOMAIN_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'resident' AS table_name, CAST(id AS VARCHAR) AS row_key, 'gender' AS column_name, 'check_violation' AS outcome
    FROM resident WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female')
  UNION ALL
  SELECT 'stay_leave', CAST(id AS VARCHAR), 'paper_type', 'check_violation'
    FROM stay_leave WHERE paper_type IS NOT NULL AND paper_type NOT IN ('Temporary leave', 'Temporary stay')
)
"""

CHECK_UNIQUE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'staff_account' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'duplicate_key' AS outcome
    FROM staff_account WHERE id IN (SELECT id FROM staff_account WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'staff_account', CAST(id AS VARCHAR), 'email', 'duplicate_key'
    FROM staff_account WHERE email IN (SELECT email FROM staff_account WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'id', 'duplicate_key'
    FROM household WHERE id IN (SELECT id FROM household WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'household_code', 'duplicate_key'
    FROM household WHERE household_code IN (SELECT household_code FROM household WHERE household_code IS NOT NULL GROUP BY household_code HAVING count(*) > 1)
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'id', 'duplicate_key'
    FROM resident WHERE id IN (SELECT id FROM resident WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'resident', CAST(id AS VARCHAR), 'id_number', 'duplicate_key'
    FROM resident WHERE id_number IN (SELECT id_number FROM resident WHERE id_number IS NOT NULL GROUP BY id_number HAVING count(*) > 1)
  UNION ALL SELECT 'resident_log', CAST(id AS VARCHAR), 'id', 'duplicate_key'
    FROM resident_log WHERE id IN (SELECT id FROM resident_log WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'stay_leave', CAST(id AS VARCHAR), 'id', 'duplicate_key'
    FROM stay_leave WHERE id IN (SELECT id FROM stay_leave WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'meeting', CAST(id AS VARCHAR), 'id', 'duplicate_key'
    FROM meeting WHERE id IN (SELECT id FROM meeting WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'attendance', {_ATT_KEY}, 'meeting_id,household_id', 'duplicate_key'
    FROM attendance WHERE (meeting_id, household_id) IN (
      SELECT (meeting_id, household_id) FROM attendance
      WHERE meeting_id IS NOT NULL AND household_id IS NOT NULL
      GROUP BY meeting_id, household_id HAVING count(*) > 1)
)
"""

CHECK_FOREIGN_KEYS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'resident' AS table_name, CAST(id AS VARCHAR) AS row_key, 'household_id' AS column_name, 'missing_parent' AS outcome
    FROM resident c WHERE household_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM household p WHERE p.household_code = c.household_id)
  UNION ALL SELECT 'household', CAST(id AS VARCHAR), 'head_id', 'missing_parent'
    FROM household c WHERE head_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resident p WHERE p.id = c.head_id)
  UNION ALL SELECT 'resident_log', CAST(id AS VARCHAR), 'resident_id', 'missing_parent'
    FROM resident_log c WHERE resident_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resident p WHERE p.id = c.resident_id)
  UNION ALL SELECT 'stay_leave', CAST(id AS VARCHAR), 'resident_id', 'missing_parent'
    FROM stay_leave c WHERE resident_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM resident p WHERE p.id = c.resident_id)
  UNION ALL SELECT 'meeting', CAST(id AS VARCHAR), 'creator_id', 'missing_parent'
    FROM meeting c WHERE creator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff_account p WHERE p.id = c.creator_id)
  UNION ALL SELECT 'attendance', {_ATT_KEY}, 'meeting_id', 'missing_parent'
    FROM attendance c WHERE meeting_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM meeting p WHERE p.id = c.meeting_id)
  UNION ALL SELECT 'attendance', {_ATT_KEY}, 'household_id', 'missing_parent'
    FROM attendance c WHERE household_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM household p WHERE p.household_code = c.household_id)
)
"""

INVALID_ROLES_SQL = """
SELECT DISTINCT 'staff_account' AS table_name, CAST(id AS VARCHAR) AS row_key, 'role' AS column_name, 'invalid_value' AS outcome
FROM staff_account WHERE role IS NOT NULL AND role NOT IN ('leader', 'deputy', 'officer')
"""

REGISTER_INTEGRITY_AUDIT_SQL = (
    "SELECT DISTINCT * FROM ("
    + " UNION ALL ".join(
        f"({q})" for q in (CHECK_NOT_NULL_SQL, CHECK_LENGTH_SQL, CHECK_DOMAIN_SQL, CHECK_UNIQUE_SQL,
                           CHECK_FOREIGN_KEYS_SQL, INVALID_ROLES_SQL)
    )
    + ")"
)

LATE_LOG_ENTRIES_SQL = """
SELECT id, resident_id, change_date, latest_before FROM (
  SELECT id, resident_id, change_date,
         max(change_date) OVER (ORDER BY id, resident_id NULLS LAST
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM (SELECT DISTINCT id, resident_id, change_date FROM resident_log))
WHERE change_date < latest_before
"""

STAY_LEAVE_OVERLAPS_SQL = """
WITH rows AS (SELECT DISTINCT id, resident_id, start_date, end_date FROM stay_leave),
ranked AS (
  SELECT *, max(coalesce(end_date, DATE '9999-12-31')) OVER (
           PARTITION BY resident_id ORDER BY start_date, id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
  FROM rows WHERE start_date IS NOT NULL)
SELECT id, resident_id, start_date, end_date, 'overlap' AS problem FROM ranked WHERE start_date <= latest_end
UNION ALL
SELECT id, resident_id, start_date, end_date, 'ends_before_start' FROM rows WHERE end_date < start_date
"""
