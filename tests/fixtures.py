"""A small hand-written register and request batches for edge cases.

All names, emails and codes here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from wardbook.schema import REQUESTS_SCHEMA, TABLES
from wardbook.sources.tables import Register


def data_dir(name: str) -> str:
    """One of the data folders: sf0.001, sf0.01, sf0.1 or odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


T0 = dt.datetime(2026, 11, 1, 8, 0, 0)


def _full(table: str, partial: dict) -> tuple:
    defaults = {
        "staff_account": {"password_hash": "h", "full_name": "Staff", "role": "officer", "status": True},
        "household": {"house_number": "1", "street": "Street 1"},
        "resident": {"date_of_birth": dt.date(1990, 1, 1), "gender": "Male", "status": "Permanent"},
        "resident_log": {"change_type": "Updated", "change_details": "{}", "note": None, "change_date": T0},
        "stay_leave": {"declarant_name": None, "start_date": dt.date(2025, 1, 1), "end_date": None,
                       "reason": "Work", "approval_date": T0},
        "meeting": {"topic": "Topic", "content": "c", "location": "Hall", "time": T0},
        "attendance": {},
    }[table]
    row = {**defaults, **partial}
    return tuple(row.get(c) for c in TABLES[table].column_names)


EDGE_ROWS = {
    "staff_account": [
        {"id": 1, "email": "a@example.org", "role": "leader", "status": True},
        {"id": 2, "email": "b@example.org", "role": "officer", "status": False},
    ],
    "household": [
        {"id": 1, "household_code": "HK001", "head_id": 1},
        {"id": 2, "household_code": "HK002", "head_id": None},
        {"id": 3, "household_code": "HK003", "head_id": 1},
        {"id": 4, "household_code": "HK004", "head_id": None},
    ],
    "resident": [
        {"id": 1, "household_id": "HK001", "full_name": "An", "relation_to_head": "Head", "id_number": "001"},
        {"id": 2, "household_id": "HK001", "full_name": "Vân", "relation_to_head": "Child", "id_number": None},
        {"id": 3, "household_id": "HK001", "full_name": "Đức", "relation_to_head": "Child", "id_number": None},
        {"id": 4, "household_id": "HK001", "full_name": "Bình", "relation_to_head": None, "id_number": "004"},
        {"id": 5, "household_id": "HK002", "full_name": "Em", "relation_to_head": None, "id_number": "005"},
    ],
    "resident_log": [{"id": 1, "resident_id": 1}, {"id": 2, "resident_id": 5}],
    "stay_leave": [{"id": 1, "resident_id": 1, "paper_type": "Temporary leave"}],
    "meeting": [{"id": 1, "tasks": ["a", "b"], "creator_id": 1}, {"id": 2, "tasks": [], "creator_id": 2}],
    "attendance": [
        {"meeting_id": 1, "household_id": "HK001", "attended": True},
        {"meeting_id": 1, "household_id": "HK003", "attended": False},
        {"meeting_id": 2, "household_id": "HK001", "attended": None},
    ],
}


def requests(spark, items):
    """A request log from (op, body or target) pairs; seq follows list order.

    Bodies given as dicts are serialised to JSON; strings are used as given
    (to send malformed text). For read ops the second item is the target.
    """
    rows = []
    for i, (op, payload) in enumerate(items, start=1):
        is_read = not (op.startswith(("insert_", "update_", "delete_", "load_")) or op == "deactivate_accounts")
        body = None if is_read else (payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False))
        target = payload if is_read else None
        rows.append((1000 + i, op, target, body, T0, T0 + dt.timedelta(seconds=i)))
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def edge_register(spark, items=()) -> Register:
    tables = {
        name: spark.createDataFrame([_full(name, r) for r in rows], TABLES[name].schema)
        for name, rows in EDGE_ROWS.items()
    }
    return Register(tables, requests(spark, items))
