"""Random batches on a tiny register: the Spark jobs agree with the sequential model."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import EDGE_ROWS, T0, _full, edge_register
from model import run
from wardbook.operators.changes import apply_judged, judge, outcomes
from wardbook.operators.checks import register_integrity_audit
from wardbook.schema import TABLES

AS_OF = dt.datetime(2026, 12, 1)

# Small pools of field values, odd ones included (wrong types, empty and
# over-long strings, padded keys, numbers as strings).
CODES = st.sampled_from(["HK001", "HK002", "HK003", "HK004", "HK009", "hk001", "HK001 ", "HK00000000099", "", None, 5])
IDS = st.sampled_from([1, 2, 3, 4, 5, 6, 99, 0, "3", "x", 1.5, None])
NUMBERS = st.sampled_from(["001", "004", "005", "", "777", "888", None, ["a"]])
NAMES = st.sampled_from(["An", "Đức", "", None, "X" * 151, "Vân  "])
DATES = st.sampled_from(["1990-01-01", "2001-02-29", "", None, "1990-1-1", 19900101])
GENDERS = st.sampled_from(["Male", "Female", "male", None, ""])

MISSING = object()


def _body(draw_fields):
    return {k: v for k, v in draw_fields.items() if v is not MISSING}


def maybe(strategy):
    return st.one_of(strategy, st.just(MISSING))


resident_body = st.fixed_dictionaries({
    "household_id": maybe(CODES), "full_name": maybe(NAMES), "date_of_birth": maybe(DATES),
    "id_number": maybe(NUMBERS), "gender": maybe(GENDERS),
}).map(_body)
resident_update = st.fixed_dictionaries({
    "id": maybe(IDS), "household_id": maybe(CODES), "full_name": maybe(NAMES), "date_of_birth": maybe(DATES),
    "id_number": maybe(NUMBERS), "gender": maybe(GENDERS),
}).map(_body)
household_body = st.fixed_dictionaries({
    "id": maybe(IDS), "household_code": maybe(CODES), "head_id": maybe(IDS), "street": maybe(NAMES),
}).map(_body)

BATCHES = {
    "insert_residents": st.lists(resident_body, min_size=1, max_size=6),
    "update_residents": st.lists(resident_update, min_size=1, max_size=6),
    "insert_households": st.lists(household_body, min_size=1, max_size=6),
    "update_households": st.lists(household_body, min_size=1, max_size=6),
    "delete_households": st.lists(household_body, min_size=1, max_size=6),
}


def _model_tables(reg_requests):
    tables = {name: [dict(zip(TABLES[name].column_names, _full(name, r))) for r in rows] for name, rows in EDGE_ROWS.items()}
    tables["register_requests"] = [r.asDict() for r in reg_requests.collect()]
    return tables


def _rows(table, rows):
    cols = TABLES[table].column_names
    return sorted((tuple(tuple(r[c]) if isinstance(r[c], list) else r[c] for c in cols) for r in rows), key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_random_batches_match_the_model(spark, data):
    op = data.draw(st.sampled_from(sorted(BATCHES)))
    bodies = data.draw(BATCHES[op])
    reg = edge_register(spark, [(op, json.dumps(b, ensure_ascii=False)) for b in bodies])
    expected, model_tables = run(_model_tables(reg.requests), op, as_of=AS_OF)
    judged = judge(reg, op, as_of=AS_OF)
    assert {r["seq"]: (r["outcome"], r["id"]) for r in outcomes(judged).collect()} == expected
    new = apply_judged(reg, op, judged)
    for name in ("household", "resident", "attendance"):
        assert _rows(name, [r.asDict() for r in new[name].collect()]) == _rows(name, model_tables[name])
    # A batch never leaves a violation of the declared rules that was not there before.
    before = {tuple(r) for r in register_integrity_audit(reg).collect()}
    after = {tuple(r) for r in register_integrity_audit(new).collect()}
    assert after <= before
