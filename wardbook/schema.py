"""Declarations of the register: its seven tables, their rules, and the
write operations that change them.

Everything else is driven from these declarations: loading (declared
schemas), the integrity audit (not-null, length, domain, unique and foreign
key rules), request parsing (field lists and types) and the change jobs
(which rules apply to which operation, and in what order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = T.LongType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
BOOLEAN = T.BooleanType()
TASKS = T.ArrayType(T.StringType(), True)
JSON_TEXT = "json"  # a string column that holds JSON text


@dataclass(frozen=True)
class Column:
    name: str
    dtype: object  # a Spark DataType, or JSON_TEXT for a JSON-holding string
    not_null: bool = False
    max_chars: int | None = None
    allowed: tuple[str, ...] | None = None  # CHECK (col IN (...)) or an enum

    @property
    def spark_type(self) -> T.DataType:
        return STRING if self.dtype == JSON_TEXT else self.dtype


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    on_delete: str  # restrict | cascade | set_null | no_action


@dataclass(frozen=True)
class Table:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()  # unique column sets other than the key

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.spark_type, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


# The roles an account may hold.
ROLES = ("leader", "deputy", "officer")
# The genders a resident record may carry.
GENDERS = ("Male", "Female")
# The kinds of temporary-residence paper.
PAPER_TYPES = ("Temporary leave", "Temporary stay")

TABLES: dict[str, Table] = {
    t.name: t
    for t in [
        Table(
            "staff_account",
            (
                Column("id", BIGINT, not_null=True),
                Column("email", STRING, not_null=True, max_chars=100),
                Column("password_hash", STRING, not_null=True, max_chars=255),
                Column("full_name", STRING, not_null=True, max_chars=150),
                Column("role", STRING, not_null=True, allowed=ROLES),
                Column("status", BOOLEAN),
            ),
            key=("id",),
            unique=(("email",),),
        ),
        Table(
            "household",
            (
                Column("id", BIGINT, not_null=True),
                Column("household_code", STRING, not_null=True, max_chars=10),
                Column("head_id", BIGINT),
                Column("house_number", STRING, max_chars=50),
                Column("street", STRING, max_chars=150),
            ),
            key=("id",),
            unique=(("household_code",),),
        ),
        Table(
            "resident",
            (
                Column("id", BIGINT, not_null=True),
                Column("household_id", STRING, not_null=True, max_chars=10),
                Column("full_name", STRING, not_null=True, max_chars=150),
                Column("date_of_birth", DATE, not_null=True),
                Column("place_of_birth", STRING),
                Column("native_place", STRING),
                Column("ethnicity", STRING, max_chars=50),
                Column("occupation", STRING, max_chars=150),
                Column("id_number", STRING, max_chars=20),
                Column("id_issue_date", DATE),
                Column("id_issue_place", STRING),
                Column("registration_date", DATE),
                Column("previous_address", STRING),
                Column("relation_to_head", STRING, max_chars=100),
                Column("gender", STRING, max_chars=10, allowed=GENDERS),
                Column("status", STRING, max_chars=50),
            ),
            key=("id",),
            unique=(("id_number",),),
        ),
        Table(
            "resident_log",
            (
                Column("id", BIGINT, not_null=True),
                Column("resident_id", BIGINT, not_null=True),
                Column("change_type", STRING, not_null=True, max_chars=100),
                Column("change_details", JSON_TEXT),
                Column("note", STRING),
                Column("change_date", TIMESTAMP),
            ),
            key=("id",),
        ),
        Table(
            "stay_leave",
            (
                Column("id", BIGINT, not_null=True),
                Column("resident_id", BIGINT, not_null=True),
                Column("declarant_name", STRING, max_chars=150),
                Column("paper_type", STRING, not_null=True, max_chars=20, allowed=PAPER_TYPES),
                Column("start_date", DATE, not_null=True),
                Column("end_date", DATE),
                Column("reason", STRING),
                Column("approval_date", TIMESTAMP),
            ),
            key=("id",),
        ),
        Table(
            "meeting",
            (
                Column("id", BIGINT, not_null=True),
                Column("topic", STRING, not_null=True, max_chars=255),
                Column("content", STRING),
                Column("tasks", TASKS),
                Column("location", STRING, not_null=True),
                Column("time", TIMESTAMP, not_null=True),
                Column("creator_id", BIGINT),
            ),
            key=("id",),
        ),
        Table(
            "attendance",
            (
                Column("meeting_id", BIGINT, not_null=True),
                Column("household_id", STRING, not_null=True, max_chars=10),
                Column("attended", BOOLEAN),
            ),
            key=("meeting_id", "household_id"),
        ),
    ]
}

REGISTER_TABLES = tuple(TABLES)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", BIGINT, True),
        T.StructField("op", STRING, True),
        T.StructField("target", STRING, True),
        T.StructField("body", STRING, True),
        T.StructField("sent_at", TIMESTAMP, True),
        T.StructField("received_at", TIMESTAMP, True),
    ]
)

# Every relationship of the register. Columns named household_id hold a
# household's code, not its id.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("resident", "household_id", "household", "household_code", "restrict"),
    ForeignKey("household", "head_id", "resident", "id", "set_null"),
    ForeignKey("resident_log", "resident_id", "resident", "id", "cascade"),
    ForeignKey("stay_leave", "resident_id", "resident", "id", "cascade"),
    ForeignKey("meeting", "creator_id", "staff_account", "id", "no_action"),
    ForeignKey("attendance", "meeting_id", "meeting", "id", "cascade"),
    ForeignKey("attendance", "household_id", "household", "household_code", "cascade"),
)

# ---------------------------------------------------------------- write ops

# Outcomes in the order they are tested: the first that applies wins.
OUTCOME_ORDER = (
    "malformed",
    "missing_field",
    "invalid_value",
    "too_long",
    "no_match",
    "null_violation",
    "check_violation",
    "duplicate_key",
    "still_referenced",
    "missing_parent",
    "applied",
)


@dataclass(frozen=True)
class WriteOp:
    """One kind of change request and the rules that judge it.

    kind is insert, update, delete or deactivate. ``key`` names the fields that
    find the target rows of an update or delete. ``required`` fields are
    rejected when absent, null or falsy; ``required_present`` only when absent.
    ``unique`` is the caller-supplied unique column an insert or update claims.
    ``parents`` maps a field to the (table, column) it must reference.
    """

    name: str
    table: str
    kind: str
    fields: tuple[str, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    required_present: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[tuple[str, str, str], ...] = ()
    no_match_first: bool = False
    defaulted: str | None = None
    checks_enum: tuple[str, ...] = ()

    @property
    def written(self) -> tuple[str, ...]:
        """Fields whose values are stored by the operation."""
        if self.kind == "insert":
            return self.fields
        if self.kind == "update":
            return tuple(f for f in self.fields if f not in self.key)
        return ()

    def column(self, name: str) -> Column:
        return TABLES[self.table].column(name)


def _op(name, table, kind, fields, **kw) -> WriteOp:
    return WriteOp(name, table, kind, tuple(fields), **kw)


_RESIDENT_FIELDS = [c for c in TABLES["resident"].column_names if c != "id"]
_MEETING_FIELDS = ["topic", "content", "tasks", "location", "time", "creator_id"]
_PAIR = ("meeting_id", "household_id")
_HOUSEHOLD_PARENT = ("household_id", "household", "household_code")
_RESIDENT_PARENT = ("resident_id", "resident", "id")

WRITE_OPS: dict[str, WriteOp] = {
    o.name: o
    for o in [
        _op("insert_accounts", "staff_account", "insert",
            ["email", "password_hash", "full_name", "role", "status"],
            unique=("email",), checks_enum=("role",)),
        _op("update_accounts", "staff_account", "update",
            ["email", "full_name", "role", "status"], key=("email",), checks_enum=("role",)),
        _op("deactivate_accounts", "staff_account", "deactivate", ["email"], key=("email",)),
        _op("insert_households", "household", "insert",
            ["household_code", "head_id", "house_number", "street"],
            required=("household_code",), unique=("household_code",),
            parents=(("head_id", "resident", "id"),)),
        _op("update_households", "household", "update",
            ["id", "household_code", "head_id", "house_number", "street"], key=("id",),
            unique=("household_code",), parents=(("head_id", "resident", "id"),), no_match_first=True),
        _op("delete_households", "household", "delete", ["id"], key=("id",)),
        _op("insert_residents", "resident", "insert", _RESIDENT_FIELDS,
            required=("household_id", "full_name", "date_of_birth"), unique=("id_number",),
            parents=(_HOUSEHOLD_PARENT,)),
        _op("update_residents", "resident", "update", ["id", *_RESIDENT_FIELDS], key=("id",),
            unique=("id_number",), parents=(_HOUSEHOLD_PARENT,)),
        _op("delete_residents", "resident", "delete", ["id"], key=("id",)),
        _op("insert_meetings", "meeting", "insert", _MEETING_FIELDS, required=tuple(_MEETING_FIELDS),
            parents=(("creator_id", "staff_account", "id"),)),
        _op("update_meetings", "meeting", "update", ["id", *_MEETING_FIELDS], key=("id",),
            required=tuple(_MEETING_FIELDS), parents=(("creator_id", "staff_account", "id"),)),
        _op("delete_meetings", "meeting", "delete", ["id"], key=("id",)),
        _op("insert_attendance", "attendance", "insert", [*_PAIR, "attended"],
            required=_PAIR, required_present=("attended",), unique=_PAIR,
            parents=(("meeting_id", "meeting", "id"), ("household_id", "household", "household_code"))),
        _op("update_attendance", "attendance", "update", [*_PAIR, "attended"], key=_PAIR,
            required=_PAIR, required_present=("attended",)),
        _op("delete_attendance", "attendance", "delete", list(_PAIR), key=_PAIR, required=_PAIR),
        _op("load_resident_log", "resident_log", "insert",
            ["resident_id", "change_type", "change_details", "note", "change_date"],
            parents=(_RESIDENT_PARENT,), defaulted="change_date"),
        _op("load_stay_leave", "stay_leave", "insert",
            ["resident_id", "declarant_name", "paper_type", "start_date", "end_date", "reason",
             "approval_date"],
            parents=(_RESIDENT_PARENT,), defaulted="approval_date"),
    ]
}

# Read operations found in the request log, with the key they look up.
# (op, table, key column, key is an integer id)
READ_OPS: dict[str, tuple[str, str | None, bool]] = {
    "list_accounts": ("staff_account", None, False),
    "list_residents": ("resident", None, False),
    "list_meetings": ("meeting", None, False),
    "list_attendance": ("attendance", None, False),
    "households_with_head": ("household", None, False),
    "account_by_email": ("staff_account", "email", False),
    "resident_by_id": ("resident", "id", True),
    "residents_by_household": ("resident", "household_id", False),
    "meeting_by_id": ("meeting", "id", True),
    "household_by_id": ("household", "id", True),
    "household_by_code": ("household", "household_code", False),
    "household_roster": ("resident", "household_id", False),
}
