"""The request log: deduplication and JSON body parsing.

Requests are the rows of register_requests. A redelivered request repeats a
``seq`` with an identical row, so keeping one row per ``seq`` handles every
request exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.values import JsonValue, body_map, field_variant, state_by_type_name, type_name
from wardbook.schema import READ_OPS, WRITE_OPS, WriteOp
from wardbook.session import configure

STATE_PREFIX = "_state_"


def dedupe_redelivered_requests(requests: DataFrame) -> DataFrame:
    """One row per distinct seq, all columns unchanged.

    Copies of a seq are identical, so which copy survives does not matter; the
    aggregation is partial (map-side), so even many copies of one seq never
    meet in one task before being reduced.
    """
    return requests.dropDuplicates(["seq"])


def requests_of(requests: DataFrame, ops: Iterable[str]) -> DataFrame:
    """Distinct requests of the given operations (the filter reaches the Parquet scan)."""
    ops = list(ops)
    configure(requests.sparkSession)
    return dedupe_redelivered_requests(requests.where(F.col("op").isin(ops)))


def write_requests(requests: DataFrame) -> DataFrame:
    return requests_of(requests, WRITE_OPS)


def read_requests(requests: DataFrame) -> DataFrame:
    return requests_of(requests, READ_OPS)


def field_type(op: WriteOp, name: str):
    return op.column(name).dtype


def parse_requests(requests: DataFrame, op: WriteOp) -> DataFrame:
    """Typed columns for one operation's requests.

    Output: seq, op, body, ``_malformed`` (the body is not a JSON object), and
    for every field of the operation its typed value under the field's name and
    its state in ``_state_<field>``. The work is staged over a few projections
    (raw value, then its JSON kind and text, then the typed value, then the
    state) so each expression refers to columns instead of repeating them.
    """
    configure(requests.sparkSession)
    fields = list(op.fields)
    raw = requests.select("seq", "op", "body", body_map(F.col("body")).alias("_body"))
    raw = raw.select(
        "seq", "op", "body", F.col("_body").isNull().alias("_malformed"),
        *[field_variant(F.col("_body"), f).alias(f"_v_{f}") for f in fields],
    )
    described = raw.select(
        "seq", "op", "body", "_malformed",
        *[F.col(f"_v_{f}") for f in fields],
        *[F.expr(f"schema_of_variant(_v_{f})").alias(f"_k_{f}") for f in fields],
        *[F.expr(f"try_variant_get(_v_{f}, '$', 'string')").alias(f"_t_{f}") for f in fields],
    )

    def value(f):
        return JsonValue(f"_v_{f}", f"_k_{f}", f"_t_{f}")

    typed = described.select(
        "*", *[F.expr(value(f).convert(field_type(op, f))).alias(f) for f in fields]
    )
    return typed.select(
        "seq", "op", "body", "_malformed",
        *[F.col(f) for f in fields],
        *[F.expr(value(f).state(field_type(op, f), f"`{f}`")).alias(STATE_PREFIX + f) for f in fields],
    )


def ingest_json_requests(requests: DataFrame) -> DataFrame:
    """Per-field states of every write request: (seq, op, field, state).

    One row per request and field of its operation's field list; a body that
    is not a JSON object gives a single row with field NULL and state
    ``malformed``. The field list comes from a literal map keyed by operation,
    so the whole log is parsed in one pass.
    """
    configure(requests.sparkSession)
    catalog = F.create_map(
        *[
            item
            for op in WRITE_OPS.values()
            for item in (
                F.lit(op.name),
                F.array(
                    *[
                        F.struct(F.lit(f).alias("field"), F.lit(type_name(field_type(op, f))).alias("type"))
                        for f in op.fields
                    ]
                ),
            )
        ]
    )
    reqs = write_requests(requests).select("seq", "op", body_map(F.col("body")).alias("_body"))
    good = (
        reqs.where(F.col("_body").isNotNull())
        .select("seq", "op", "_body", F.explode(F.element_at(catalog, F.col("op"))).alias("_f"))
        .select(
            "seq",
            "op",
            F.col("_f.field").alias("field"),
            F.expr(state_by_type_name(JsonValue("element_at(_body, _f.field)"), "_f.type")).alias("state"),
        )
    )
    bad = reqs.where(F.col("_body").isNull()).select(
        "seq", "op", F.lit(None).cast("string").alias("field"), F.lit("malformed").alias("state")
    )
    return good.unionByName(bad)


# Reference SQL: one row per distinct seq (copies of a seq are identical rows).
DEDUPE_REDELIVERED_REQUESTS_SQL = "SELECT DISTINCT * FROM register_requests"
