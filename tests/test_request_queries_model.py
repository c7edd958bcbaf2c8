"""Queries derived from the request log, checked against plain-Python versions."""

import datetime as dt

import pytest

from fixtures import data_dir
from model import ABSENT, convert, load_tables, parse_body, requests_of, run, state
from wardbook.operators import checks, reads
from wardbook.functions.values import STATES
from wardbook.schema import WRITE_OPS
from wardbook.sources.requests import ingest_json_requests
from wardbook.sources.tables import load_register

AS_OF = dt.datetime(2026, 12, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return load_register(spark, folder), load_tables(folder)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def _bodies(tables, op):
    return [(r, parse_body(r["body"])) for r in requests_of(tables, op)]


def _ids(tables, op):
    out = set()
    for _, body in _bodies(tables, op):
        if body is not None:
            v = convert(body.get("id", ABSENT), WRITE_OPS[op].column("id").dtype)
            if v is not None:
                out.add(v)
    return out


def test_ingest_states(dataset):
    reg, tables = dataset
    expected = []
    for op_name, op in WRITE_OPS.items():
        for r, body in _bodies(tables, op_name):
            if body is None:
                expected.append((r["seq"], op_name, None, "malformed"))
                continue
            for f in op.fields:
                expected.append((r["seq"], op_name, f, state(body.get(f, ABSENT), op.column(f).dtype)))
    got = _bag(ingest_json_requests(reg.requests))
    assert got == sorted(expected, key=lambda t: (t[0], t[1], t[2] or "", t[3]))
    assert {state for *_, state in got} <= {*STATES, "malformed"}


def test_check_required_and_types(dataset):
    reg, tables = dataset
    required, types = [], []
    for op_name, op in WRITE_OPS.items():
        for r, body in _bodies(tables, op_name):
            if body is None:
                continue
            for f in op.fields:
                st = state(body.get(f, ABSENT), op.column(f).dtype)
                if (f in op.required and st in ("absent", "null", "falsy")) or (f in op.required_present and st == "absent"):
                    required.append((r["seq"], op_name, f))
                bad_enum = f in op.checks_enum and st == "present" and convert(body[f], op.column(f).dtype) not in op.column(f).allowed
                if st == "invalid" or bad_enum:
                    types.append((r["seq"], op_name, f))
    assert _bag(checks.check_required(reg)) == sorted(required)
    assert _bag(checks.check_types(reg)) == sorted(types)


def test_household_exists_and_account_status(dataset):
    reg, tables = dataset
    known = {h["id"] for h in tables["household"]}
    assert _bag(reads.household_exists(reg)) == sorted((i, i in known) for i in _ids(tables, "update_households"))

    emails = set()
    for _, body in _bodies(tables, "deactivate_accounts"):
        if body is not None and isinstance(body.get("email", ABSENT), str):
            emails.add(body["email"])
    expected = sorted((a["email"], a["id"], a["status"]) for a in tables["staff_account"] if a["email"] in emails)
    assert sorted(tuple(r) for r in reads.account_status(reg).collect()) == expected
