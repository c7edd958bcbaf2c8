"""The set-oriented change jobs against the one-request-at-a-time model."""

import datetime as dt

import pytest

from fixtures import data_dir
from model import load_tables, run
from wardbook.operators.changes import apply_judged, judge, outcomes
from wardbook.schema import OUTCOME_ORDER, TABLES, WRITE_OPS
from wardbook.sources.tables import load_register

AS_OF = dt.datetime(2026, 12, 1, 0, 0, 0)


def _norm_row(table, row):
    out = []
    for c in TABLES[table].column_names:
        v = row[c]
        if c == "change_details":
            v = v is not None
        elif isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def _sorted_rows(table, rows):
    return sorted((_norm_row(table, r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return load_register(spark, folder), load_tables(folder)


@pytest.mark.parametrize("op", list(WRITE_OPS))
def test_outcomes_and_tables_match_model(dataset, op):
    reg, tables = dataset
    expected, model_tables = run(tables, op, as_of=AS_OF)
    judged = judge(reg, op, as_of=AS_OF)
    got = {r["seq"]: (r["outcome"], r["id"]) for r in outcomes(judged).collect()}
    assert got == expected
    assert {o for o, _ in got.values()} <= set(OUTCOME_ORDER)

    new = apply_judged(reg, op, judged)
    touched = {WRITE_OPS[op].table, "attendance", "household", "resident_log", "stay_leave"}
    for name in sorted(touched):
        spark_rows = [r.asDict() for r in new[name].collect()]
        assert _sorted_rows(name, spark_rows) == _sorted_rows(name, model_tables[name]), name
