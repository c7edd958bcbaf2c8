"""Column expressions that turn JSON request values into typed column values.

A request body is parsed once into a map of field name to VARIANT. Each
field then has a *state* and a *typed value*:

- ``absent``  the key is missing;
- ``null``    the key holds JSON null;
- ``falsy``   "", any numeric zero, or false (``[]``, ``{}``, ``" "`` and ``"0"`` are not falsy);
- ``invalid`` the value cannot become the column's type;
- ``present`` anything else.

Conversions:

- integers from JSON integers, or strings of an optional sign and digits, within 64 bits;
- booleans from JSON booleans, or strings that are (trimmed, any case) true, false,
  t, f, yes, no, on, off, 1 or 0;
- dates only from YYYY-MM-DD strings that name a real day;
- timestamps from ISO 8601 date-time strings, read as UTC when they carry no zone;
- strings from any JSON scalar (its text), never from arrays or objects;
- task lists from arrays whose items are strings or nulls;
- JSON text from any JSON value.

The rules are written as Spark SQL expression text and handed to the JVM in
one call each (``F.expr``), so a wide request schema costs a few calls rather
than thousands; everything runs as built-in expressions inside whole-stage
code generation, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column as SparkColumn
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.schema import BIGINT, BOOLEAN, DATE, JSON_TEXT, STRING, TASKS, TIMESTAMP

# The very end of a string: "$" would also match before a last line feed.
END = "(?!(?s:.))"
INT_PATTERN = "^[+-]?[0-9]+" + END
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}" + END
TIMESTAMP_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?" + END
)
# Strings accepted as booleans, after trimming and lower-casing.
TRUE_WORDS = ("true", "t", "yes", "on", "1")
FALSE_WORDS = ("false", "f", "no", "off", "0")

STATES = ("absent", "null", "falsy", "invalid", "present")


def body_map(body: SparkColumn) -> SparkColumn:
    """Parse a JSON body into map<string, variant>; null unless it is a JSON object.

    A repeated key keeps its last value when the session sets
    spark.sql.variant.allowDuplicateKeys (see wardbook.session).
    """
    return F.try_variant_get(F.try_parse_json(body), "$", "map<string,variant>")


def field_variant(body: SparkColumn, name: str) -> SparkColumn:
    """The VARIANT under key ``name``; SQL NULL when the key is absent."""
    return F.element_at(body, F.lit(name))


class JsonValue:
    """SQL text for typed views of one JSON value.

    ``v`` is SQL for a VARIANT (NULL when the key is absent); ``kind`` and
    ``text`` may name columns already holding ``schema_of_variant(v)`` and its
    text, so that large projections refer to them instead of repeating them.
    """

    def __init__(self, v: str, kind: str | None = None, text: str | None = None):
        self.v = v
        self.kind = kind or f"schema_of_variant({v})"
        self.text = text or f"try_variant_get({v}, '$', 'string')"

    # -- predicates

    @property
    def is_string(self) -> str:
        return f"({self.kind} = 'STRING')"

    @property
    def is_bool(self) -> str:
        return f"({self.kind} = 'BOOLEAN')"

    @property
    def is_integral_number(self) -> str:
        return f"({self.kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') OR {self.kind} LIKE 'DECIMAL(%,0)')"

    @property
    def is_number(self) -> str:
        return f"({self.kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR {self.kind} LIKE 'DECIMAL(%')"

    @property
    def is_scalar(self) -> str:
        return f"({self.is_string} OR {self.is_number} OR {self.is_bool})"

    @property
    def falsy(self) -> str:
        return (
            f"coalesce(({self.is_string} AND {self.text} = '')"
            f" OR ({self.is_number} AND try_variant_get({self.v}, '$', 'double') = 0)"
            f" OR ({self.is_bool} AND NOT try_variant_get({self.v}, '$', 'boolean')), false)"
        )

    # -- conversions: each is NULL where the value does not convert

    def as_bigint(self) -> str:
        return (
            f"CASE WHEN {self.is_integral_number} THEN try_variant_get({self.v}, '$', 'bigint')"
            f" WHEN {self.is_string} AND {self.text} RLIKE '{INT_PATTERN}' THEN try_cast({self.text} AS BIGINT) END"
        )

    def as_boolean(self) -> str:
        def among(words: tuple[str, ...]) -> str:
            return f"{self.text} RLIKE '(?i)^\\\\s*({'|'.join(words)})\\\\s*{END}'"

        return (
            f"CASE WHEN {self.is_bool} THEN try_variant_get({self.v}, '$', 'boolean')"
            f" WHEN {self.is_string} THEN CASE WHEN {among(TRUE_WORDS)} THEN true"
            f" WHEN {among(FALSE_WORDS)} THEN false END END"
        )

    def as_date(self) -> str:
        return (
            f"CASE WHEN {self.is_string} AND {self.text} RLIKE '{DATE_PATTERN}'"
            f" THEN try_to_date({self.text}, 'yyyy-MM-dd') END"
        )

    def as_timestamp(self) -> str:
        return (
            f"CASE WHEN {self.is_string} AND {self.text} RLIKE '{TIMESTAMP_PATTERN}'"
            f" THEN try_cast({self.text} AS TIMESTAMP) END"
        )

    def as_string(self) -> str:
        return f"CASE WHEN {self.is_scalar} THEN {self.text} END"

    def as_tasks(self) -> str:
        return (
            f"CASE WHEN {self.kind} IN ('ARRAY<STRING>', 'ARRAY<VOID>')"
            f" THEN try_variant_get({self.v}, '$', 'array<string>') END"
        )

    def as_json_text(self) -> str:
        return f"CASE WHEN {self.v} IS NOT NULL AND NOT is_variant_null({self.v}) THEN to_json({self.v}) END"

    def convert(self, dtype) -> str:
        if dtype == JSON_TEXT:
            return self.as_json_text()
        if isinstance(dtype, T.LongType):
            return self.as_bigint()
        if isinstance(dtype, T.BooleanType):
            return self.as_boolean()
        if isinstance(dtype, T.DateType):
            return self.as_date()
        if isinstance(dtype, T.TimestampType):
            return self.as_timestamp()
        if isinstance(dtype, T.ArrayType):
            return self.as_tasks()
        if isinstance(dtype, T.StringType):
            return self.as_string()
        raise TypeError(f"no JSON conversion to {dtype}")

    def state(self, dtype, converted: str | None = None) -> str:
        """absent, null, falsy, invalid or present, in that order of precedence.

        ``converted`` is SQL for the typed value when already computed.
        """
        typed = converted or f"({self.convert(dtype)})"
        return (
            f"CASE WHEN {self.v} IS NULL THEN 'absent' WHEN is_variant_null({self.v}) THEN 'null'"
            f" WHEN {self.falsy} THEN 'falsy' WHEN {typed} IS NULL THEN 'invalid' ELSE 'present' END"
        )


TYPE_NAMES = {
    "bigint": BIGINT,
    "boolean": BOOLEAN,
    "date": DATE,
    "timestamp": TIMESTAMP,
    "string": STRING,
    "array<string>": TASKS,
    JSON_TEXT: JSON_TEXT,
}


def type_name(dtype) -> str:
    if dtype == JSON_TEXT:
        return JSON_TEXT
    return dtype.simpleString()


def state_by_type_name(value: JsonValue, type_sql: str) -> str:
    """SQL for the state of ``value`` for a column type chosen per row by name."""
    branches = " ".join(f"WHEN {type_sql} = '{name}' THEN {value.state(dtype)}" for name, dtype in TYPE_NAMES.items())
    return f"CASE {branches} END"


def id_target(target: SparkColumn) -> SparkColumn:
    """A read request's target as a 64-bit id: an optional sign and digits, else NULL."""
    return F.when(target.rlike(INT_PATTERN), target.try_cast("bigint"))
