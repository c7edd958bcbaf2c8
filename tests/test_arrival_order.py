"""Mixed logs: requests for one key take effect in the order they arrived."""

import json
import os
import random

from fixtures import EDGE_ROWS, edge_register, requests
from wardbook.plans import workflows


def _pair(meeting, household, **more):
    return {"meeting_id": meeting, "household_id": household, **more}


def _one_at_a_time(items):
    """Outcomes and final rows of attendance requests sent one by one."""
    rows = {(r["meeting_id"], r["household_id"]): r["attended"] for r in EDGE_ROWS["attendance"]}
    out = []
    for op, body in items:
        key = (body["meeting_id"], body["household_id"])
        if op == "insert_attendance":
            known = key[0] in (1, 2) and key[1] in ("HK001", "HK002", "HK003", "HK004")
            out.append("duplicate_key" if key in rows else "applied" if known else "missing_parent")
        else:
            out.append("applied" if key in rows else "no_match")
        if out[-1] == "applied":
            if op == "delete_attendance":
                del rows[key]
            else:
                rows[key] = body["attended"]
    return out, rows


def test_attendance_matches_sending_one_at_a_time(spark):
    pick = random.Random(5)
    items = []
    for _ in range(120):
        op = pick.choice(["insert_attendance", "update_attendance", "delete_attendance"])
        more = {} if op == "delete_attendance" else {"attended": pick.choice([True, False])}
        items.append((op, _pair(pick.choice([1, 2, 9]), pick.choice(["HK001", "HK002", "HK003"]), **more)))
    reg = edge_register(spark, items)
    judged, final = workflows.apply_change_requests(reg)
    want, rows = _one_at_a_time(items)
    assert [r["outcome"] for r in judged.orderBy("seq").collect()] == want
    left = final["attendance"].collect()
    assert len(left) == len(rows) and {(r["meeting_id"], r["household_id"]): r["attended"] for r in left} == rows


def test_deleted_rows_can_be_added_again(spark):
    reg = edge_register(spark, [
        ("delete_attendance", _pair(1, "HK001")),
        ("insert_attendance", _pair(1, "HK001", attended=False)),
        ("insert_households", {"household_code": "HK004"}),  # still taken
        ("delete_households", {"id": 4}),
        ("insert_households", {"household_code": "HK004", "street": "New"}),
        ("insert_households", {"household_code": "HK004"}),
    ])
    out, final = workflows.apply_change_requests(reg)
    got = [(r["outcome"], r["id"]) for r in out.orderBy("seq").collect()]
    assert got == [("applied", None), ("applied", None), ("duplicate_key", None), ("applied", None), ("applied", 5), ("duplicate_key", None)]
    assert final["attendance"].where("meeting_id = 1 AND household_id = 'HK001'").first()["attended"] is False
    assert [(r["id"], r["street"]) for r in final["household"].where("household_code = 'HK004'").collect()] == [(5, "New")]
