"""Judge the requests of one stretch of a log, one after another.

Each request asks a few cells what they hold, and leaves something in others if
it is applied. See ``in_order`` for what cells are and how stretches are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc

from wardbook.schema import TABLES, WRITE_OPS

START = -1  # the place of what the register holds at first; requests count from 1
# An email, an account, a household's code, a household, the residents under a code, an id number, a resident, a
# meeting, an attendance pair, and the attendance rows under a code.
EMAIL, ACCOUNT, CODE, HOUSEHOLD, MEMBERS, NUMBER, RESIDENT, MEETING, PAIR, ATTENDED = "ACEHMNRTPU"
ATTENDANCE = ("insert_attendance", "update_attendance", "delete_attendance")
WITH_ID = [op for op, o in WRITE_OPS.items() if o.kind == "insert" and "id" in TABLES[o.table].column_names]
SEARCHED = {name for name, o in WRITE_OPS.items() if o.kind != "insert"}
WITH_PARENTS = {name for name, o in WRITE_OPS.items() if o.parents}

JUDGED = pa.schema([
    ("part", pa.int64()), ("at", pa.int64()), ("outcome", pa.string()), ("new_id", pa.int64()), ("code", pa.string()),
    ("cell", pa.string()), ("n", pa.int64()), ("left_at", pa.int64()), ("there", pa.bool_()), ("left_code", pa.string()), ("left_number", pa.string()),
])
NOTHING = (START, False, None, None)
NO_ROW = START - 1


def _values(rows: pa.Table, *names: str) -> list[list]:
    """The values of these columns; text and truth values may be null."""
    return [rows.column(name).to_numpy().tolist() for name in names]


def _judged(**columns: list) -> pa.Table:
    return pa.table({name: pa.array(values, JUDGED.field(name).type) for name, values in columns.items()})


class Cells:
    """What cells hold at present, and what the requests so far changed in them.

    A cell may come in several rows, one for each earlier stretch that changed
    it: their counts add up, and the latest state holds.
    """

    def __init__(self, rows: pa.Table):
        numbers = [pc.fill_null(rows.column(c), without).to_numpy().tolist() for c, without in (("n", 0), ("left_at", NO_ROW))]
        self.count, self.row, self.pairs = {}, {}, defaultdict(set)
        for n, at, cell, there, code, number in zip(*numbers, *_values(rows, "cell", "there", "left_code", "left_number")):
            if n:
                self.count[cell] = self.held(cell) + n
            if at != NO_ROW and at >= self.row.get(cell, NOTHING)[0]:
                self.row[cell] = (at, there, code, number)
                self._note(cell)
        self.added, self.left = defaultdict(int), {}

    def _note(self, cell: str) -> None:
        if cell[0] == PAIR:
            self.pairs[cell[1:].split("|", 1)[0]].add(cell)

    def held(self, cell: str | None) -> int:
        return self.count.get(cell, 0)

    def add(self, kind: str, key: str | None, by: int) -> None:
        if key is not None and by:
            self.count[kind + key] = self.held(kind + key) + by
            self.added[kind + key] += by

    def leave(self, cell: str, at: int, there: bool, code: str | None = None, number: str | None = None) -> None:
        self.row[cell] = self.left[cell] = (at, there, code, number)
        self._note(cell)

    def paired(self, pair: str | None, meeting: str | None, home: str | None) -> bool:
        """Whether an attendance pair is there: its meeting or household may have been deleted since, which took it along."""
        since, there, _, _ = self.row.get(pair, NOTHING)
        held, gone = self.row.get(meeting), self.row.get(home)
        return there and not (held and not held[1] and held[0] > since) and not (gone and gone[0] > since)


def outcome(cells: Cells, r: dict) -> str:
    """The outcome of a request that its own values don't rule out before its target is looked for."""
    op, mine = r["op"], cells.row.get(r["own"], NOTHING)
    paired = op in ATTENDANCE and cells.paired(r["own"], r["parent"], r["home"])
    found = paired if op in ATTENDANCE else cells.held(r["own"]) > 0 if op in ("update_accounts", "deactivate_accounts") else mine[1]
    if op in SEARCHED and not found:
        return "no_match"
    if r["late"]:
        return r["late"]
    kept = op == "update_households" and mine[2] == r["household_code"] or op == "update_residents" and mine[3] is not None and mine[3] == r["id_number"]
    if paired and op == "insert_attendance" or cells.held(r["value"]) > kept:
        return "duplicate_key"
    if op in ("update_households", "delete_households") and mine[2] is not None:
        renamed = op == "update_households" and mine[2] != r["household_code"]
        if (renamed or op == "delete_households") and cells.held(MEMBERS + mine[2]) > 0 or renamed and cells.held(ATTENDED + mine[2]) > 0:
            return "still_referenced"
    if op in WITH_PARENTS and (r["parent"] and not cells.row.get(r["parent"], NOTHING)[1] or r["home"] and cells.held(r["home"]) <= 0):
        return "missing_parent"
    return "applied"


def apply(cells: Cells, r: dict, new_id: int | None) -> None:
    """Leave in the cells what an applied request changes."""
    op, at, own = r["op"], r["at"], r["own"]
    _, _, old_code, old_number = cells.row.get(own, NOTHING)
    if new_id is not None:
        cells.add("#", WRITE_OPS[op].table, 1)
    if op == "insert_accounts":
        cells.add(r["value"][0], r["value"][1:], 1)
        cells.leave(f"{ACCOUNT}{new_id}", at, True)
    elif op in ("insert_households", "update_households"):
        cells.add(CODE, r["household_code"], 1)
        cells.add(CODE, old_code, -1)
        cells.leave(own or f"{HOUSEHOLD}{new_id}", at, True, r["household_code"])
    elif op == "delete_households":
        cells.add(CODE, old_code, -1)
        cells.leave(own, at, False)
        if old_code is not None:  # the attendance under this code goes too
            cells.leave(CODE + old_code, at, False)
            cells.add(ATTENDED, old_code, -cells.held(ATTENDED + old_code))
    elif op in ("insert_residents", "update_residents", "delete_residents"):
        cells.add(NUMBER, old_number, -1)
        cells.add(MEMBERS, old_code, -1)
        if op == "delete_residents":
            cells.leave(own, at, False)
        else:
            cells.add(NUMBER, r["id_number"], 1)
            cells.add(MEMBERS, r["household_id"], 1)
            cells.leave(own or f"{RESIDENT}{new_id}", at, True, r["household_id"], r["id_number"])
    elif op == "insert_meetings":
        cells.leave(f"{MEETING}{new_id}", at, True)
    elif op == "delete_meetings":
        for pair in cells.pairs[own[1:]]:
            code = pair.split("|", 1)[1]
            cells.add(ATTENDED, code, -int(cells.paired(pair, own, CODE + code)))
        cells.leave(own, at, False)
    elif op in ("insert_attendance", "delete_attendance"):
        cells.add(ATTENDED, r["household_id"], 1 if op == "insert_attendance" else -1)
        cells.leave(own, at, op == "insert_attendance")


def judge_stretch(first_ids: dict[str, int]) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """A function that judges a stretch, given what its cells hold when it begins.

    It returns one row per request with its outcome, and one per cell with what
    the whole stretch changed in it. ``first_ids`` holds the last id of each table.
    """

    def judge(key: tuple, requests: pa.Table, rows: pa.Table) -> pa.Table:
        cells, names = Cells(rows), [c for c in requests.column_names if c != "part"]
        requests = requests.sort_by("at")
        results, new_ids, codes = [], [], []
        for values in zip(*_values(requests, *names)):
            r = dict(zip(names, values))
            result, new_id = outcome(cells, r), None
            codes.append(cells.row.get(r["own"], NOTHING)[2])
            if result == "applied":
                if r["op"] in WITH_ID:
                    table = WRITE_OPS[r["op"]].table
                    new_id = first_ids.get(table, 0) + cells.held("#" + table) + 1
                apply(cells, r, new_id)
            results.append(result)
            new_ids.append(new_id)
        settled = _judged(at=requests.column("at").to_pylist(), outcome=results, new_id=new_ids, code=codes)
        changed = list(cells.added.keys() | cells.left.keys())
        at, there, code, number = zip(*[cells.left.get(cell, (None,) * 4) for cell in changed]) if changed else [()] * 4
        left = _judged(cell=changed, n=[cells.added.get(cell, 0) for cell in changed], left_at=at, there=there, left_code=code, left_number=number)
        both = pa.concat_tables([settled, left], promote_options="default")
        return both.append_column("part", pa.repeat(key[0].cast(pa.int64()), len(both))).select(JUDGED.names)

    return judge
