"""Mixed request logs handled as if sent one at a time, against the plain model."""

import json
import random

import pyarrow as pa
import pytest
from fixtures import EDGE_ROWS, _full, data_dir, edge_register
from model import load_tables, run_log
from test_changes_model import _sorted_rows

from wardbook.operators import in_order
from wardbook.operators.one_by_one import Cells
from wardbook.schema import TABLES, WRITE_OPS
from wardbook.sources.tables import load_register


def check(reg, tables, ops=WRITE_OPS):
    want, left, last = run_log(tables, ops)
    done = in_order.settle(reg, ops=ops).checkpoint()
    assert {r["seq"]: (r["op"], r["outcome"], r["new_id"]) for r in done.collect()} == want
    new = in_order.apply_settled(reg, done)
    for name, rows in left.items():
        assert _sorted_rows(name, [r.asDict() for r in new[name].collect()]) == _sorted_rows(name, rows), name
    assert new.last_ids == last


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_whole_log(spark, folder):
    check(load_register(spark, data_dir(folder)), load_tables(data_dir(folder)))


def made_up_log(seed: int, n: int) -> list:
    """Invented requests that all fight over a few ids, codes, emails and pairs."""
    pick = random.Random(seed)
    codes, ids = ["HK001", "HK002", "HK003", "HK004", "HK9"], [1, 2, 3, 4, 5, 6, 7, 8]
    value = {
        "id": lambda: pick.choice(ids), "household_code": lambda: pick.choice(codes), "household_id": lambda: pick.choice(codes),
        "head_id": lambda: pick.choice([None, *ids]), "meeting_id": lambda: pick.choice([1, 2, 3, 4]), "resident_id": lambda: pick.choice(ids),
        "creator_id": lambda: pick.choice([1, 2, 3, 4]), "email": lambda: pick.choice(["a@example.org", "c@example.org", "d@example.org"]),
        "id_number": lambda: pick.choice([None, "001", "004", "005", "7"]), "role": lambda: "officer", "status": lambda: pick.choice([True, False]),
        "attended": lambda: pick.choice([True, False, None]), "tasks": lambda: ["x"], "time": lambda: "2026-11-02T10:00:00Z", "gender": lambda: pick.choice(["Male", "F"]),
        "paper_type": lambda: "Temporary stay", "change_details": lambda: {"field": "x"},
    }
    dates = {"date_of_birth", "start_date", "registration_date", "id_issue_date", "end_date"}
    weights = {"update_households": 4, "delete_residents": 2, "delete_households": 3, "insert_households": 3, "delete_attendance": 3, "insert_attendance": 5}
    items = []
    for op in pick.choices(list(WRITE_OPS), [weights.get(o, 1) for o in WRITE_OPS], k=n):
        body = {f: "2000-01-02" if f in dates else value[f]() if f in value else "t" for f in WRITE_OPS[op].fields if f not in ("change_date", "approval_date")}
        if op == "insert_residents":
            body["household_id"] = "HK001"  # others stay free of residents, so that their codes can change
        items.append((op, json.dumps(body)))
    return items


def made_up_register(spark, seed: int, n: int):
    """A small register with such a log, and the same rows for the model."""
    reg = edge_register(spark, made_up_log(seed, n))
    tables = {name: [dict(zip(TABLES[name].column_names, _full(name, r))) for r in rows] for name, rows in EDGE_ROWS.items()}
    tables["register_requests"] = [r.asDict() for r in reg.requests.collect()]
    return reg, tables


@pytest.mark.parametrize("seed", [1, 2])
def test_requests_that_fight_over_few_keys(spark, seed):
    check(*made_up_register(spark, seed, 150))


def test_stretches_of_the_log_are_joined(spark, monkeypatch):
    monkeypatch.setattr(in_order, "STRETCH", 7)
    check(*made_up_register(spark, 1, 80))


def test_no_requests(spark):
    reg = edge_register(spark)
    done = in_order.settle(reg)
    assert done.collect() == []
    assert in_order.apply_settled(reg, done)["resident"].count() == len(EDGE_ROWS["resident"])


def test_a_chain_of_failures_takes_few_rounds(spark, monkeypatch):
    # Made up: the first new household can't be renamed, so no other can take its code, and so on.
    links, last = 10, max(r["id"] for r in EDGE_ROWS["household"])
    rename = [{"id": last + i, "household_code": f"L{i - 1}", "head_id": 999_999 if i == 1 else None, "address": "t"} for i in range(1, links + 1)]
    log = [("insert_households", json.dumps({"household_code": f"L{i}", "address": "t"})) for i in range(1, links + 1)]
    reg = edge_register(spark, log + [("update_households", json.dumps(body)) for body in rename])
    rounds, judge = [], in_order._judge
    monkeypatch.setattr(in_order, "_judge", lambda *given: rounds.append(1) or judge(*given))
    outcomes = [r["outcome"] for r in in_order.settle(reg).orderBy("seq").collect()]
    assert outcomes == ["applied"] * links + ["missing_parent"] + ["duplicate_key"] * (links - 1)
    assert len(rounds) <= 2


def test_what_several_stretches_left_in_a_cell_is_put_together():
    rows = {"cell": ["CHK001"] * 3, "n": [1, 2, None], "left_at": [None, 9, 4], "there": [None, False, True], "left_code": ["", "b", "a"], "left_number": [None] * 3}
    kinds = {"n": pa.int64(), "left_at": pa.int64(), "there": pa.bool_()}
    cells = Cells(pa.table({name: pa.chunked_array([pa.array(values, kinds.get(name, pa.string()))]) for name, values in rows.items()}))
    assert cells.held("CHK001") == 3
    assert cells.row["CHK001"] == (9, False, "b", None)


def test_rows_that_no_request_names_are_not_at_stake(spark):
    first = EDGE_ROWS["meeting"][0]["id"]
    reg = edge_register(spark, [("delete_meetings", json.dumps({"id": first}))])
    part = in_order.rows_at_stake(reg, in_order.settle(reg).checkpoint())
    assert [r["id"] for r in part["meeting"].collect()] == [first]
    assert {r["meeting_id"] for r in part["attendance"].collect()} <= {first}
    assert part["resident"].count() == part["household"].count() == part["staff_account"].count() == 0
