"""Duplicate people, merges, repairs and imports against plain row-by-row versions."""

import json
import os
import unicodedata

import pytest
from fixtures import _full, data_dir, edge_register
from model import load_tables
from test_changes_model import _sorted_rows

from wardbook.operators import checks, intake, people
from wardbook.schema import FOREIGN_KEYS, TABLES
from wardbook.sources.tables import load_register


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, spark):
    folder = data_dir(request.param)
    return load_register(spark, folder), load_tables(folder)


def plain(text):
    return unicodedata.normalize("NFC", " ".join((text or "").split())).lower()


def groups_of(residents):
    """A union-find over shared numbers, and shared names with birth dates: {id: least id}."""
    root = {r["id"]: r["id"] for r in residents}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    first = {}
    for r in residents:
        keys = [("number", plain(r["id_number"]))] if plain(r["id_number"]) else []
        if plain(r["full_name"]) and r["date_of_birth"]:
            keys.append((plain(r["full_name"]), r["date_of_birth"]))
        for key in keys:
            a, b = find(first.setdefault(key, r["id"])), find(r["id"])
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_duplicates_are_connected_groups(dataset):
    reg, tables = dataset
    group = groups_of(tables["resident"])
    sizes = {g: list(group.values()).count(g) for g in set(group.values())}
    got = {tuple(r) for r in people.duplicate_residents(reg).collect()}
    assert got == {(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1}


def _people(spark, rows):
    """A register of made-up residents."""
    reg = edge_register(spark)
    return reg.replace(resident=spark.createDataFrame([_full("resident", {"household_id": "HK001", **r}) for r in rows], TABLES["resident"].schema))


def test_long_chains_and_retyped_names(spark):
    """Made-up people: a chain in which each shares something with the next, and names typed in other forms."""
    chain = [{"id": i, "full_name": f"p{i // 2}", "id_number": f"n{(i + 1) // 2}"} for i in range(40, 0, -1)]
    typed = [{"id": 100, "full_name": "Nguyễn  Ân "}, {"id": 101, "full_name": unicodedata.normalize("NFD", "NGUYỄN ÂN")}, {"id": 102, "full_name": "Nguyen An"}]
    blank = [{"id": 200, "full_name": " ", "id_number": ""}, {"id": 201, "full_name": None, "id_number": " "}]
    got = {r["resident_id"]: (r["group_id"], r["group_size"]) for r in people.duplicate_residents(_people(spark, chain + typed + blank)).collect()}
    assert got == {**{i: (1, 40) for i in range(1, 41)}, 100: (100, 2), 101: (100, 2)}


def test_merging_leaves_nobody_twice(dataset):
    reg, tables = dataset
    merged, kept = people.merge_residents(reg)
    assert people.duplicate_residents(merged).isEmpty()
    rows = people.merge_duplicate_residents(reg).collect()
    assert sum(r["entries"] for r in rows) == len(tables["resident"])
    ids = {r["id"] for r in tables["resident"]}
    for name, column in (("resident_log", "log_entries"), ("stay_leave", "declarations")):
        assert sum(r[column] for r in rows) == len({r["id"] for r in tables[name] if r["resident_id"] in ids})
    assert {r["kept_id"] for r in kept.collect()} == {r["id"] for r in rows}


def test_a_merge_can_lead_to_another(spark):
    """Made-up entries: only the first two together have the third one's name and number."""
    reg = _people(spark, [
        {"id": 1, "full_name": "An", "id_number": None, "occupation": " "},
        {"id": 2, "full_name": "An", "id_number": "9", "occupation": "Cook"},
        {"id": 3, "full_name": "Em", "id_number": "9 ", "occupation": "Nurse"},
    ])
    (row,) = people.merge_duplicate_residents(reg).collect()
    assert (row["id"], row["id_number"], row["occupation"], row["entries"]) == (1, "9", "Cook", 3)


def _json(text):
    try:
        json.loads(text, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return False
    return True


def plain_import(tables):
    """Load row by row: (outcomes, loaded rows)."""
    loaded, outcomes = {}, {}
    for table in intake.LOAD_ORDER:
        spec, taken, loaded[table] = TABLES[table], set(), []
        unique = spec.unique or ((spec.key,) if table == "attendance" else ())
        keys = [fk for fk in FOREIGN_KEYS if fk.child_table == table and fk.child_column != "head_id"]
        parents = {fk: {r[fk.parent_column] for r in loaded[fk.parent_table]} for fk in keys}
        seen = set()
        for given in sorted(tables[table], key=lambda r: [r[k] for k in spec.key]):
            key = "|".join(str(given[k]) for k in spec.key)
            if key in seen:
                continue
            seen.add(key)
            row = {c.name: given[c.name][: c.max_chars] if c.max_chars and given[c.name] else given[c.name] for c in spec.columns}
            long = any(c.max_chars and len((given[c.name] or "").rstrip(" ")) > c.max_chars for c in spec.columns)
            values = {(u, tuple(row[c] for c in u)) for u in unique if all(row[c] is not None for c in u)}
            if (row.get("role") is not None and row["role"] not in spec.column("role").allowed) or (row.get("change_details") and not _json(row["change_details"])):
                outcome = "invalid_value"
            elif long:
                outcome = "too_long"
            elif any(c.not_null and row[c.name] is None for c in spec.columns):
                outcome = "null_violation"
            elif any(c.allowed and row[c.name] is not None and row[c.name] not in c.allowed for c in spec.columns):
                outcome = "check_violation"
            elif values & taken:
                outcome = "duplicate_key"
            elif any(row[fk.child_column] is not None and row[fk.child_column] not in parents[fk] for fk in keys):
                outcome = "missing_parent"
            else:
                outcome = "loaded"
                taken |= values
                loaded[table].append(row)
            outcomes[table, key] = outcome
    people_ids = {r["id"] for r in loaded["resident"]}
    for home in loaded["household"]:
        if home["head_id"] is not None and home["head_id"] not in people_ids:
            home["head_id"] = None
            outcomes["household", str(home["id"])] = "head_cleared"
    return outcomes, loaded


def test_import_loads_only_what_keeps_the_rules(dataset):
    reg, tables = dataset
    want, rows = plain_import(tables)
    out, loaded = intake.import_register(reg)
    assert {(r["table_name"], r["row_key"]): r["outcome"] for r in out.collect()} == want
    assert out.count() == len(want)
    for name in TABLES:
        if name != "attendance":  # which of a pair's answers stays is open
            assert _sorted_rows(name, [r.asDict() for r in loaded[name].collect()]) == _sorted_rows(name, rows[name])
    assert checks.register_integrity_audit(loaded).isEmpty()


def test_repairs_find_the_only_value_meant(dataset):
    reg, tables = dataset
    codes = {r["household_code"] for r in tables["household"]} - {None}
    valid = {("resident", "household_id"): codes, ("attendance", "household_id"): codes}
    valid |= {(t, c): set(v) for t, c, v in intake.LISTED}
    want = set()
    for (table, column), values in valid.items():
        meant = {}
        for v in values:
            meant.setdefault(plain(v), []).append(v)
        for row in tables[table]:
            old = row[column]
            if old is not None and old not in values:
                found = meant.get(plain(old), [])
                key = "|".join(str(row[k]) for k in TABLES[table].key)
                want.add((table, key, column, old, found[0] if len(found) == 1 else None))
    out, fixed = intake.repair_register(reg)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)
    again, _ = intake.repair_register(fixed)
    assert again.where("new_value IS NOT NULL").isEmpty()
    assert all(fixed[t].count() == len(tables[t]) for t in TABLES)
