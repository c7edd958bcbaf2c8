"""Change logs, histories, calendars and feeds against plain row-by-row versions."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from fixtures import data_dir
from model import load_tables, run, run_log
from test_changes_model import _norm_row
from wardbook.plans import jobs
from wardbook.schema import TABLES
from wardbook.sources.tables import load_register


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return load_register(spark, folder), load_tables(folder)


def text(value):
    return None if value is None else str(value)


def test_feed_leads_from_the_old_register_to_the_new(spark):
    folder = data_dir("sf0.001")
    tables = load_tables(folder)
    _, new, _ = run_log(tables)
    want = {}
    for name, spec in TABLES.items():
        def content(rows):
            found = defaultdict(set)
            for r in rows:
                found["|".join(str(r[k]) for k in spec.key)].add(_norm_row(name, r))
            return found
        old_rows, new_rows = content(tables[name]), content(new[name])
        for key in old_rows.keys() | new_rows.keys():
            if old_rows.get(key) != new_rows.get(key):
                want[name, key] = "inserted" if key not in old_rows else "deleted" if key not in new_rows else "updated"
    got = jobs.register_change_feed(spark, folder).collect()
    assert {(r["table_name"], r["row_key"]): r["change"] for r in got} == want
    assert all((r["changed_columns"] is not None) == (r["change"] == "updated") for r in got)
