"""A plain-Python, one-request-at-a-time model of the register's change rules.

It shares nothing with the Spark code but the declarations in wardbook.schema:
bodies are parsed with the json module, and requests are applied in seq order
to Python lists, so the set-oriented Spark jobs can be checked against it.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

from wardbook.schema import REGISTER_TABLES, TABLES, WRITE_OPS
from wardbook.schema import JSON_TEXT

ABSENT = object()
INT_RE = re.compile(r"[+-]?[0-9]+\Z")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
TS_RE = re.compile(
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\Z"
)
TRUE_WORDS = {"true", "t", "yes", "on", "1"}
FALSE_WORDS = {"false", "f", "no", "off", "0"}


class Num:
    """A JSON number kept as its literal text."""

    def __init__(self, text: str):
        self.text = text

    @property
    def is_double(self):
        return "e" in self.text or "E" in self.text

    @property
    def integral(self):
        if self.is_double:
            return False
        d = Decimal(self.text)
        return d == d.to_integral_value()

    @property
    def value(self):
        return Decimal(self.text)

    def as_text(self):
        if self.is_double:
            return repr(float(self.text))
        d = Decimal(self.text)
        if d == d.to_integral_value():
            return str(int(d))
        return format(d.normalize(), "f")


def _reject_constant(name):
    raise ValueError(name)


def parse_body(body):
    if body is None:
        return None
    try:
        obj = json.loads(
            body,
            parse_float=Num,
            parse_int=Num,
            parse_constant=_reject_constant,
            object_pairs_hook=dict,
        )
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _is_num(v):
    return isinstance(v, Num)


def falsy(v):
    if isinstance(v, bool):
        return v is False
    if _is_num(v):
        return v.value == 0
    if isinstance(v, str):
        return v == ""
    return False


def convert(v, dtype):
    if v is ABSENT or v is None:
        return None
    if dtype == JSON_TEXT:
        return "json"
    name = dtype.simpleString()
    if name == "bigint":
        if _is_num(v) and v.integral:
            i = int(v.value)
            return i if -(2**63) <= i < 2**63 else None
        if isinstance(v, str) and INT_RE.match(v):
            i = int(v)
            return i if -(2**63) <= i < 2**63 else None
        return None
    if name == "boolean":
        if isinstance(v, bool):
            return v
        if isinstance(v, str):
            w = v.strip().lower()
            if w in TRUE_WORDS:
                return True
            if w in FALSE_WORDS:
                return False
        return None
    if name == "date":
        if isinstance(v, str) and DATE_RE.match(v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        return None
    if name == "timestamp":
        if isinstance(v, str) and TS_RE.match(v):
            try:
                t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            except ValueError:
                return None
            if t.tzinfo is not None:
                t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return t
        return None
    if name == "string":
        if isinstance(v, bool):
            return "true" if v else "false"
        if _is_num(v):
            return v.as_text()
        if isinstance(v, str):
            return v
        return None
    if name == "array<string>":
        if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v):
            return list(v)
        return None
    raise TypeError(name)


def state(v, dtype):
    if v is ABSENT:
        return "absent"
    if v is None:
        return "null"
    if falsy(v):
        return "falsy"
    if convert(v, dtype) is None:
        return "invalid"
    return "present"


def load_tables(folder: str) -> dict[str, list[dict]]:
    out = {}
    for name in [*REGISTER_TABLES, "register_requests"]:
        rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for r in rows:
            for k, v in r.items():
                if isinstance(v, dt.datetime) and v.tzinfo is not None:
                    r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out[name] = rows
    return out


def requests_of(tables, op_name):
    seen = {}
    for r in tables["register_requests"]:
        if r["op"] == op_name and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[s] for s in sorted(seen)]


def _too_long(value, limit):
    return isinstance(value, str) and len(value.rstrip(" ")) > limit


def _stored(value, limit):
    if limit and isinstance(value, str) and len(value) > limit:
        return value[:limit]
    return value


def run(tables: dict, op_name: str, as_of=None, exact: bool = False):
    """Apply the requests of ``op_name`` one at a time.

    With ``exact`` an update's unique value collides only with a row holding
    it at that moment; otherwise the batch rule applies (a value belongs to
    its holder before the batch, or to its first valid claimant).
    Returns (outcomes {seq: (outcome, id)}, tables after the batch).
    """
    op = WRITE_OPS[op_name]
    table = TABLES[op.table]
    t = {name: copy.deepcopy(rows) for name, rows in tables.items() if name != "register_requests"}
    before = copy.deepcopy(t)
    ids = [r["id"] for r in t[op.table] if "id" in r and r["id"] is not None]
    next_id = max(ids) if ids else 0
    claims: dict = {}
    results = {}
    parent_sets = {
        (p, c): {r[c] for r in before[p] if r[c] is not None} for _, p, c in op.parents
    }

    for req in requests_of(tables, op_name):
        body = parse_body(req["body"])
        outcome = judge_one(op, table, body, t, before, claims, parent_sets, exact)
        new_id = None
        if outcome == "applied":
            vals = {f: convert(body.get(f, ABSENT), op.column(f).dtype) for f in op.fields}
            for f in op.written:
                vals[f] = _stored(vals[f], op.column(f).max_chars)
                if op.column(f).dtype == JSON_TEXT and body.get(f, ABSENT) not in (ABSENT, None):
                    vals[f] = "json"
            if op.defaulted and body.get(op.defaulted, ABSENT) is ABSENT:
                vals[op.defaulted] = as_of
            new_id = apply_one(op, t, vals, next_id, claims)
            if new_id is not None:
                next_id = new_id
        results[req["seq"]] = (outcome, new_id)
    return results, t


def _key_of(op, vals):
    return tuple(vals[k] for k in op.key)


def judge_one(op, table, body, t, before, claims, parent_sets, exact=False):
    if body is None:
        return "malformed"
    raw = {f: body.get(f, ABSENT) for f in op.fields}
    st = {f: state(raw[f], op.column(f).dtype) for f in op.fields}
    val = {f: convert(raw[f], op.column(f).dtype) for f in op.fields}
    rows = t[op.table]

    def found():
        key = _key_of(op, val)
        if any(k is None for k in key):
            return False
        return any(tuple(r[k] for k in op.key) == key for r in rows)

    unusable = {f for f in op.fields if st[f] in ("falsy", "invalid") and val[f] is None}
    if op.no_match_first:
        if unusable & set(op.key):
            return "invalid_value"
        if not found():
            return "no_match"
    if any(st[f] in ("absent", "null", "falsy") for f in op.required) or any(
        st[f] == "absent" for f in op.required_present
    ):
        return "missing_field"
    checked = [f for f in op.fields if not (op.no_match_first and f in op.key)]
    if unusable & set(checked):
        return "invalid_value"
    for f in op.checks_enum:
        if st[f] in ("present", "falsy") and val[f] not in op.column(f).allowed:
            return "invalid_value"
    written = op.written
    if any(op.column(f).max_chars and _too_long(val[f], op.column(f).max_chars) for f in written):
        return "too_long"
    if op.kind != "insert" and not found():
        return "no_match"
    # Later rules see the value as it would be stored.
    val = {f: (_stored(v, op.column(f).max_chars) if f in written else v) for f, v in val.items()}
    if any(op.column(f).not_null and val[f] is None for f in written):
        return "null_violation"
    for f in written:
        c = op.column(f)
        if c.allowed and f not in op.checks_enum and val[f] is not None and val[f] not in c.allowed:
            return "check_violation"
    if op.unique:
        key = tuple(val[k] for k in op.unique)
        if all(k is not None for k in key):
            if op.kind == "insert":
                if any(tuple(r[k] for k in op.unique) == key for r in rows):
                    return "duplicate_key"
            elif exact:
                if any(r["id"] != val["id"] and tuple(r[k] for k in op.unique) == key for r in rows):
                    return "duplicate_key"
            else:
                holders = {r["id"] for r in before[op.table] if tuple(r[k] for k in op.unique) == key}
                if holders - {val["id"]}:
                    return "duplicate_key"
                owner = claims.get(key)
                if owner is not None and owner != val["id"]:
                    return "duplicate_key"
    if op.name == "delete_households":
        codes = {r["household_code"] for r in rows if r["id"] == val["id"]}
        if codes & {r["household_id"] for r in before["resident"]}:
            return "still_referenced"
    if op.name == "update_households":
        current = {r["household_code"] for r in before["household"] if r["id"] == val["id"]}
        users = {r["household_id"] for r in before["resident"]} | {r["household_id"] for r in before["attendance"]}
        old = next(iter(current))
        if val["household_code"] != old and old in users:
            return "still_referenced"
    for f, p, c in op.parents:
        if val[f] is not None and val[f] not in parent_sets[(p, c)]:
            return "missing_parent"
    return "applied"


def apply_one(op, t, vals, next_id, claims):
    rows = t[op.table]
    table = TABLES[op.table]
    if op.kind == "insert":
        row = {c: vals.get(c) for c in table.column_names}
        new_id = None
        if "id" in table.column_names:
            new_id = next_id + 1
            row["id"] = new_id
        rows.append(row)
        return new_id
    key = _key_of(op, vals)
    if op.kind == "update":
        if op.unique:
            ukey = tuple(vals[k] for k in op.unique)
            if all(k is not None for k in ukey):
                claims.setdefault(ukey, vals["id"])
        for r in rows:
            if tuple(r[k] for k in op.key) == key:
                for f in op.written:
                    r[f] = vals[f]
        return None
    if op.kind == "deactivate":
        for r in rows:
            if r["email"] == vals["email"]:
                r["status"] = False
        return None
    gone = [r for r in rows if tuple(r[k] for k in op.key) == key]
    t[op.table] = [r for r in rows if tuple(r[k] for k in op.key) != key]
    if op.name == "delete_households":
        codes = {r["household_code"] for r in gone}
        t["attendance"] = [r for r in t["attendance"] if r["household_id"] not in codes]
    elif op.name == "delete_meetings":
        t["attendance"] = [r for r in t["attendance"] if r["meeting_id"] != vals["id"]]
    elif op.name == "delete_residents":
        t["resident_log"] = [r for r in t["resident_log"] if r["resident_id"] != vals["id"]]
        t["stay_leave"] = [r for r in t["stay_leave"] if r["resident_id"] != vals["id"]]
        for r in t["household"]:
            if r["head_id"] == vals["id"]:
                r["head_id"] = None
    return None


def run_log(tables: dict, ops=WRITE_OPS):
    """Handle the requests of all ``ops`` one at a time in seq order.

    Returns (outcomes {seq: (op, outcome, id)}, tables afterwards, last ids issued).
    """
    t = {name: copy.deepcopy(rows) for name, rows in tables.items() if name != "register_requests"}
    last = {name: max((r["id"] for r in rows), default=0) for name, rows in t.items() if name != "attendance"}
    results = {}
    log = {r["seq"]: r for r in tables["register_requests"] if r["op"] in ops}
    for seq in sorted(log):
        req, op = log[seq], WRITE_OPS[log[seq]["op"]]
        body = parse_body(req["body"])
        parents = {(p, c): {r[c] for r in t[p] if r[c] is not None} for _, p, c in op.parents}
        outcome, new_id = judge_one(op, TABLES[op.table], body, t, t, {}, parents, exact=True), None
        if outcome == "applied":
            values = {}
            for f in op.fields:
                given, column = body.get(f, ABSENT), op.column(f)
                values[f] = _stored(convert(given, column.dtype), column.max_chars) if f in op.written else convert(given, column.dtype)
            if op.defaulted and body.get(op.defaulted, ABSENT) is ABSENT:
                values[op.defaulted] = req["received_at"]
            new_id = apply_one(op, t, values, last.get(op.table), {})
            if new_id is not None:
                last[op.table] = new_id
        results[seq] = (op.name, outcome, new_id)
    return results, t, last
