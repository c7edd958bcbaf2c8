"""Apply a log of mixed write requests as if they were sent one at a time.

Whether a request succeeds depends on rows that earlier requests may have added,
changed or removed. These dependencies run over few kinds of *cells*: an id, an
email, a household code, an id number, an attendance pair. Every request asks
some cells what they hold just before it, and leaves something in others if it
is applied.

The log is cut into stretches, and each stretch is judged request by request in
a task of its own. For that it needs to know what its cells hold when it begins:
what the register holds at first, and what all earlier stretches changed. Those
are judged at the same time, so this takes rounds. Each round starts from what
the last one found. The first stretch is right at once, and after each round at
least one more is right for good. Later rounds leave these out. Often few rounds
are needed. It takes one per stretch only where new ids are named in advance, so
that every failed insert changes what later requests refer to.

A stretch grows with the root of the log's length. So neither the requests that
meet in one task nor the number of rounds grow as fast as the log.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.joins import join_found
from wardbook.functions.ranking import materialize, ordinal, stored
from wardbook.operators.one_by_one import ACCOUNT, ATTENDANCE, ATTENDED, CODE, EMAIL, HOUSEHOLD, MEETING, MEMBERS, NUMBER, PAIR, RESIDENT, START, WITH_ID, judge_stretch
from wardbook.schema import REGISTER_TABLES, TABLES, WRITE_OPS
from wardbook.sources.bodies import check_bodies
from wardbook.sources.requests import requests_of
from wardbook.sources.tables import Register

# Requests per stretch of a log of up to LONG requests.
STRETCH = 100_000
LONG = 1_600_000

STATE = "struct<at:bigint,there:boolean,code:string,number:string>"


def _cell(kind: str, key: str) -> str:
    return f"concat('{kind}', {key})"


def _count(kind: str, key: str, by: int) -> str:
    """SQL for what a row means to a cell: ``by`` more rows have this value."""
    return f"struct({_cell(kind, key)} AS cell, {by} AS n, CAST(NULL AS {STATE}) AS state)"


def _there(kind: str, key: str, code: str = "NULL", number: str = "NULL") -> str:
    """SQL for what a row means to a cell: the row with this key is there, with these values."""
    return f"struct({_cell(kind, key)} AS cell, 0 AS n, CAST(struct({START}, true, {code}, {number}) AS {STATE}) AS state)"


PAIR_KEY = "v['meeting_id'] || '|' || v['household_id']"
HH, ID_NUMBER = "v['household_id']", "v['id_number']"
# The cells that a request asks: its target, the unique value it claims, its parents, and who uses its target's code.
QUESTIONS = {
    "insert_accounts": {"value": _cell(EMAIL, "v['email']")},
    "update_accounts": {"own": _cell(EMAIL, "v['email']")},
    "deactivate_accounts": {"own": _cell(EMAIL, "v['email']")},
    "insert_households": {"value": _cell(CODE, "v['household_code']"), "parent": _cell(RESIDENT, "v['head_id']")},
    "update_households": {
        "own": _cell(HOUSEHOLD, "v['id']"), "value": _cell(CODE, "v['household_code']"),
        "parent": _cell(RESIDENT, "v['head_id']"), "users": _cell(MEMBERS, "code"),
    },
    "delete_households": {"own": _cell(HOUSEHOLD, "v['id']"), "users": _cell(MEMBERS, "code")},
    "insert_residents": {"value": _cell(NUMBER, ID_NUMBER), "home": _cell(CODE, HH)},
    "update_residents": {"own": _cell(RESIDENT, "v['id']"), "value": _cell(NUMBER, ID_NUMBER), "home": _cell(CODE, HH)},
    "delete_residents": {"own": _cell(RESIDENT, "v['id']")},
    "insert_meetings": {"parent": _cell(ACCOUNT, "v['creator_id']")},
    "update_meetings": {"own": _cell(MEETING, "v['id']"), "parent": _cell(ACCOUNT, "v['creator_id']")},
    "delete_meetings": {"own": _cell(MEETING, "v['id']")},
    **{op: {"own": _cell(PAIR, PAIR_KEY), "parent": _cell(MEETING, "v['meeting_id']"), "home": _cell(CODE, HH)}
       for op in ("insert_attendance", "update_attendance", "delete_attendance")},
    **{op: {"parent": _cell(RESIDENT, "v['resident_id']")} for op in ("load_resident_log", "load_stay_leave")},
}
ASKED = ("own", "value", "parent", "home", "users", "rank")


def _by_op(choices: dict[str, str]) -> str:
    return "CASE op " + " ".join(f"WHEN '{op}' THEN {sql}" for op, sql in choices.items()) + " END"


def first_facts(reg: Register, requests: DataFrame, more: DataFrame | None = None, ops: Iterable[str] = WRITE_OPS) -> DataFrame:
    """What the cells that requests of ``ops`` ask, and those in ``more``, hold at first: (cell, n, state)."""
    pair = "CAST(meeting_id AS STRING) || '|' || household_id"
    held = {
        "staff_account": {EMAIL: _count(EMAIL, "email", 1), ACCOUNT: _there(ACCOUNT, "id")},
        "household": {CODE: _count(CODE, "household_code", 1), HOUSEHOLD: _there(HOUSEHOLD, "id", "household_code")},
        "resident": {NUMBER: _count(NUMBER, "id_number", 1), MEMBERS: _count(MEMBERS, "household_id", 1), RESIDENT: _there(RESIDENT, "id", "household_id", "id_number")},
        "meeting": {MEETING: _there(MEETING, "id")},
        "attendance": {PAIR: _there(PAIR, pair)},
    }
    # Kinds of cells that nobody asks about needn't be looked up in the tables.
    kinds = {MEMBERS, *(cell.split("'")[1] for op in ops for cell in QUESTIONS[op].values()), *((PAIR, CODE) if more is not None else ())}
    found = []
    for table, by_kind in held.items():
        if effects := [effect for kind, effect in by_kind.items() if kind in kinds]:
            found.append(reg[table].select(F.explode(F.expr(f"array({', '.join(effects)})")).alias("e")).select("e.*"))
    asked = requests.select(F.explode(F.array(*[F.expr(asked_cell(name)) for name in ASKED[:-1]])).alias("cell"))
    written = requests.select(F.expr(_cell(MEMBERS, "v['household_code']")).alias("cell"))  # a household's later codes
    wanted = (asked.union(written) if more is None else asked.union(written).union(more.select("cell"))).where(F.col("cell").isNotNull()).distinct()
    # Stored, their size is known, so that few cells are looked for where the tables lie.
    rows = reduce(DataFrame.union, found).join(stored(wanted), "cell", "left_semi")
    return rows.groupBy("cell").agg(F.sum("n").alias("n"), F.max("state").alias("state"))


def asked_cell(name: str) -> str:
    if name == "rank":  # how many rows were added to the table before
        return _by_op({op: f"'#{WRITE_OPS[op].table}'" for op in WITH_ID})
    return _by_op({op: cells[name] for op, cells in QUESTIONS.items() if name in cells})


def outcome_by_answers() -> Column:
    """The outcome of a request from the answers to its questions."""
    there = F.coalesce("own.state.there", F.lit(False))
    since = F.coalesce("own.state.at", F.lit(START))
    meeting_gone = ~F.coalesce("parent.state.there", F.lit(True)) & (F.col("parent.state.at") > since)
    home_gone = F.coalesce(F.col("home.state.at") > since, F.lit(False))
    paired = there & ~F.coalesce(meeting_gone, F.lit(False)) & ~home_gone
    held = F.coalesce("value.n", F.lit(0))
    op, v = F.col("op"), F.col("v")

    def among(*names: str) -> Column:
        return op.isin(*names)

    found = F.when(among("update_accounts", "deactivate_accounts"), F.coalesce("own.n", F.lit(0)) > 0).when(among(*ATTENDANCE), paired).otherwise(there)
    searched = among(*[name for name, o in WRITE_OPS.items() if o.kind != "insert"])
    own_code = F.when(F.col("own.state.code") == v["household_code"], 1).otherwise(0)
    own_number = F.when(F.col("own.state.number") == v["id_number"], 1).otherwise(0)
    taken = (
        F.when(op == "insert_attendance", paired)
        .when(op == "update_households", held > own_code)
        .when(op == "update_residents", held > own_number)
        .otherwise(held > 0)
    )
    users = F.coalesce("users.n", F.lit(0)) > 0
    moves_code = F.col("own.state.code") != v["household_code"]
    blocked = F.when(op == "delete_households", users).when(op == "update_households", moves_code & (users | F.col("attended")))
    parent = F.coalesce(*[v[f] for f in ("head_id", "creator_id", "meeting_id", "resident_id")])
    orphan = (parent.isNotNull() & ~F.coalesce("parent.state.there", F.lit(False))) | (v["household_id"].isNotNull() & ~(F.coalesce("home.n", F.lit(0)) > 0))
    with_parents = among(*[name for name, o in WRITE_OPS.items() if o.parents])
    return (
        F.when(searched & ~found, "no_match")
        .when(F.col("late").isNotNull(), F.col("late"))
        .when(taken, "duplicate_key")
        .when(blocked, "still_referenced")
        .when(with_parents & orphan, "missing_parent")
        .otherwise("applied")
    )


def _attendance_facts(reg: Register, codes: DataFrame) -> DataFrame:
    """How many attendance pairs name each of these household codes: (cell, n, state)."""
    pairs = reg["attendance"].join(codes, "household_id", "left_semi").select("meeting_id", "household_id").distinct()
    return pairs.groupBy(F.expr(_cell(ATTENDED, "household_id")).alias("cell")).agg(F.count(F.lit(1)).alias("n")).withColumn("state", F.lit(None).cast(STATE))


def _pairs_of_deleted(reg: Register, requests: DataFrame, codes: DataFrame) -> DataFrame:
    """(part, cell) of the attendance pairs, with their codes, that requests to delete meetings may take along."""
    meetings = requests.where("op = 'delete_meetings'").select("part", F.expr("v['id']").alias("meeting_id")).distinct()
    new = requests.where("op = 'insert_attendance'").select(F.expr("v['meeting_id']").alias("meeting_id"), F.expr(HH).alias("household_id"))
    pairs = reg["attendance"].select(F.col("meeting_id").cast("string").alias("meeting_id"), "household_id").union(new)
    pairs = pairs.join(meetings, "meeting_id").join(codes, "household_id", "left_semi")
    cells = F.expr(f"array({_cell(PAIR, 'meeting_id')} || '|' || household_id, {_cell(CODE, 'household_id')})")
    return pairs.select("part", F.explode(cells).alias("cell")).distinct()


def _at_beginning(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """What is known of the cells in ``wanted`` (part, cell) from before that stretch: a row for each stretch that changed one."""
    known = known.select(F.col("part").alias("_in"), F.col("cell").alias("_cell"), "n", "state")
    return wanted.join(known, (F.col("cell") == F.col("_cell")) & (F.col("_in") < F.col("part"))).select("part", "cell", "n", "state")


def _judge(requests: DataFrame, wanted: DataFrame, known: DataFrame, first_ids: dict[str, int]) -> DataFrame:
    """Judge every stretch of ``requests`` from what is known of earlier ones."""
    # Who uses a household's code is asked by the code that it has by then.
    homes = _at_beginning(wanted.where(F.col("cell").startswith(HOUSEHOLD)), known).groupBy("part", "cell").agg(F.max("state").alias("state"))
    users = F.expr(f"array({_cell(MEMBERS, 'state.code')}, {_cell(ATTENDED, 'state.code')})")
    users = homes.where("state.code IS NOT NULL").select("part", F.explode(users).alias("cell"))
    cells = _at_beginning(wanted.union(users).distinct(), known)
    cells = cells.select(F.col("part").alias("_part"), "cell", "n", F.col("state.at").alias("left_at"), "state.there", F.col("state.code").alias("left_code"), F.col("state.number").alias("left_number"))
    asked = [F.expr(asked_cell(name)).alias(name) for name in ("own", "value", "parent", "home")]
    values = [F.col("v")[name].alias(name) for name in ("household_code", "household_id", "id_number")]
    requests = requests.select("part", "at", "op", "late", *asked, *values)
    schema = "part long, at long, outcome string, new_id long, code string, cell string, n long, left_at long, there boolean, left_code string, left_number string"
    return requests.groupBy("part").cogroup(cells.groupBy("_part")).applyInArrow(judge_stretch(first_ids), schema)


def with_codes(reg: Register, requests: DataFrame) -> DataFrame:
    """Requests with ``code``: what the household that they name by id is called in the register."""
    target = F.when(F.col("op").isin("update_households", "delete_households"), F.col("v")["id"])
    requests = requests.withColumn("_target", target)
    homes = reg["household"].select(F.col("id").cast("string").alias("_id"), "household_code")
    homes = homes.join(requests.select(F.col("_target").alias("_id")).distinct(), "_id", "left_semi").groupBy("_id").agg(F.max("household_code").alias("code"))
    return join_found(requests, homes, {"_target": "_id"}, "seq" if "seq" in requests.columns else "at").drop("_target", "_id")


def with_last_ids(reg: Register) -> Register:
    """The register with the last id issued for each table."""
    return reg.remember_ids(*[n for n in REGISTER_TABLES if "id" in TABLES[n].column_names and n not in reg.last_ids])


def settle(reg: Register, requests: DataFrame | None = None, ops: Iterable[str] = WRITE_OPS) -> DataFrame:
    """Every write request of ``ops`` with its outcome, as if all were sent one at a time in ``seq`` order.

    Returns (seq, op, body, v, outcome, new_id, code, at): ``new_id`` is set for
    applied inserts, ``code`` is the household code that a household request
    found, ``at`` the request's place in the log.
    """
    ops, reg = list(ops), with_last_ids(reg)
    arrived = ordinal(requests_of(requests if requests is not None else reg.requests, ops), ["seq"], name="at")
    read = materialize(check_bodies(arrived, ops))
    end = read.agg(F.max("at")).first()[0] or 0
    length = max(1.0, (end / LONG) ** 0.5) * STRETCH
    rows = with_codes(reg, read.where(F.col("early").isNull())).select(F.floor(F.col("at") / length).alias("part"), "at", "op", "v", "late", "code")
    rows = materialize(rows)

    codes = stored(rows.select(F.explode(F.expr("array(code, v['household_code'])")).alias("household_id")).where("household_id IS NOT NULL").distinct())
    taken_along = materialize(_pairs_of_deleted(reg, rows, codes)) if "delete_meetings" in ops else None
    facts = first_facts(reg, rows, taken_along, ops).unionByName(_attendance_facts(reg, codes))
    facts = materialize(facts.select(F.lit(START).cast("long").alias("part"), "cell", "n", "state"))
    written = [F.expr(_cell(kind, "v['household_code']")) for kind in (MEMBERS, ATTENDED)]
    asked = F.array(*[F.expr(asked_cell(name)) for name in ("own", "value", "parent", "home", "rank")], *written)
    wanted = rows.select("part", F.explode(asked).alias("cell")).where(F.col("cell").isNotNull())
    wanted = materialize((wanted if taken_along is None else wanted.union(taken_along)).distinct())

    first, known, judged, seen = 0, facts, None, {}
    for number in count(1):
        new = materialize(_judge(rows.where(F.col("part") >= first), wanted.where(F.col("part") >= first), known, reg.last_ids))
        judged = new if judged is None else judged.where(F.col("part") < first).union(new)
        if first >= end // length:  # the last stretch began with what is true
            break
        changes = judged.where(F.col("cell").isNotNull())
        marks = changes.where(F.col("part") >= first).groupBy("part").agg(F.bit_xor(F.xxhash64("cell", "n", "left_at", "there", "left_code", "left_number")))
        marks = dict(map(tuple, marks.collect()))  # one row per stretch
        other = [part for part in marks.keys() | {p for p in seen if p >= first} if marks.get(part) != seen.get(part)]
        seen |= {part: marks.get(part) for part in other}
        # Stretches up to the first that changed began with what is still true.
        first = min(other, default=None)
        if first is None or first >= end // length:
            break
        first += 1
        # Each round puts its stretches over the older ones; storing them all now and then keeps plans short.
        judged = judged if number % 8 else stored(judged)
        state = F.when(F.col("left_at").isNotNull(), F.struct(F.col("left_at").alias("at"), "there", F.col("left_code").alias("code"), F.col("left_number").alias("number")))
        known = facts.union(judged.where(F.col("cell").isNotNull()).select("part", "cell", "n", state.alias("state")))
    settled = judged.where(F.col("at").isNotNull()).select("at", F.col("outcome").alias("_outcome"), "new_id", "code")
    done = read.join(settled, "at", "left").withColumn("outcome", F.coalesce("early", "_outcome"))
    return done.select("seq", "op", "body", "v", "outcome", "new_id", "code", "at")


# ------------------------------------------------------------------ applying


def _typed(table: str, name: str, value: Column) -> Column:
    """A value read as text, as its column stores it."""
    if name == "tasks":
        return F.from_json(value, "array<string>")
    return value.cast(TABLES[table].column(name).spark_type)


def _new_rows(done: DataFrame, table: str) -> DataFrame:
    """The rows that applied inserts add to ``table``."""
    (op,) = [name for name, o in WRITE_OPS.items() if o.table == table and o.kind == "insert"]
    rows = done.where((F.col("op") == op) & (F.col("outcome") == "applied"))
    columns = [F.col("new_id").alias("id") if c == "id" else _typed(table, c, F.col("v")[c]).alias(c) for c in TABLES[table].column_names]
    return rows.select(*columns)


def _overwritten(rows: DataFrame, done: DataFrame, table: str, op: str) -> DataFrame:
    """``rows`` with the values of the last applied ``op`` on each."""
    key, fields = WRITE_OPS[op].key[0], WRITE_OPS[op].written
    last = done.where((F.col("op") == op) & (F.col("outcome") == "applied")).groupBy(_typed(table, key, F.col("v")[key]).alias("_key"))
    last = last.agg(F.max_by("v", "at").alias("_v"))
    new = {f: F.when(F.col("_v").isNotNull(), _typed(table, f, F.col("_v")[f])).otherwise(F.col(f)) for f in fields}
    return rows.join(last, rows[key] == last["_key"], "left").select(*[new[c].alias(c) if c in new else F.col(c) for c in rows.columns])


def _keys(done: DataFrame, op: str, field: str, kind: str, name: str) -> DataFrame:
    """The distinct values of ``field`` in applied requests of ``op``."""
    return done.where((F.col("op") == op) & (F.col("outcome") == "applied")).select(F.col("v")[field].cast(kind).alias(name)).distinct()


def _attendance(reg: Register, done: DataFrame) -> DataFrame:
    """The attendance rows left: the last insert, update or delete of a pair decides, and deleted meetings and households take theirs along."""
    pair = ["meeting_id", "household_id"]
    applied = done.where(F.col("op").isin(*ATTENDANCE) & (F.col("outcome") == "applied"))
    v = F.col("v")
    last = applied.groupBy(v["meeting_id"].cast("long").alias("meeting_id"), v["household_id"].alias("household_id")).agg(
        F.max_by(F.struct("op", v["attended"].cast("boolean").alias("attended")), "at").alias("_last"),
        F.max(F.when(F.col("op") == "insert_attendance", F.col("at"))).alias("_added"),
        F.bool_or(F.col("op") != "update_attendance").alias("_replaced"),
    )
    wiped = done.where((F.col("op") == "delete_households") & (F.col("outcome") == "applied")).groupBy(F.col("code").alias("household_id")).agg(F.max("at").alias("_wiped"))
    kept = reg["attendance"].join(last, pair, "left").where(~F.coalesce("_replaced", F.lit(False)))
    kept = kept.select(*pair, F.when(F.col("_last").isNotNull(), F.col("_last.attended")).otherwise(F.col("attended")).alias("attended"), F.lit(START).cast("long").alias("_added"))
    new = last.where(F.col("_last.op").isin("insert_attendance", "update_attendance") & F.col("_replaced")).select(*pair, "_last.attended", "_added")
    rows = kept.unionByName(new).join(wiped, "household_id", "left").where(F.coalesce(F.col("_added") > F.col("_wiped"), F.lit(True)))
    rows = rows.join(_keys(done, "delete_meetings", "id", "long", "meeting_id"), "meeting_id", "left_anti")
    return rows.select(*reg["attendance"].columns)


# The tables that a delete changes besides its own.
ALONG = {"delete_households": ["attendance"], "delete_meetings": ["attendance"], "delete_residents": ["resident_log", "stay_leave", "household"]}


def rows_at_stake(reg: Register, done: DataFrame) -> Register:
    """The register with only those rows that ``apply_settled`` may change or remove.

    Applied requests name them, or the rows that take them along. Rows with the
    same id stay together.
    """
    v = F.col("v")
    named = done.where((F.col("outcome") == "applied") & ~F.col("op").isin(WITH_ID)).select(
        "op", "code", v["id"].try_cast("long").alias("id"), v["email"].alias("email"), v["meeting_id"].try_cast("long").alias("meeting_id"), v["household_id"].alias("household_id")
    )
    named = stored(named)  # so that they are known to be few next to a large table

    def of(*ops: str, **columns: str) -> DataFrame:
        return named.where(F.col("op").isin(*ops)).select(*[F.col(c).alias(name) for name, c in columns.items()]).dropna().distinct()

    gone = "delete_residents"
    sets = {
        "staff_account": [of("update_accounts", "deactivate_accounts", email="email")],
        "household": [of("update_households", "delete_households", id="id"), of(gone, head_id="id")],
        "resident": [of("update_residents", gone, id="id")],
        "resident_log": [of(gone, resident_id="id")],
        "stay_leave": [of(gone, resident_id="id")],
        "meeting": [of("update_meetings", "delete_meetings", id="id")],
    }
    tables = {}
    for name, values in sets.items():
        ids = [s if s.columns == ["id"] else reg[name].join(s, s.columns, "left_semi").select("id") for s in values]
        tables[name] = reg[name].join(reduce(DataFrame.union, ids), "id", "left_semi").select(*reg[name].columns)
    rows, found = reg["attendance"], F.lit(False)
    for kind, values in {
        "_pair": of(*ATTENDANCE, meeting_id="meeting_id", household_id="household_id"),
        "_meeting": of("delete_meetings", meeting_id="id"), "_home": of("delete_households", household_id="code"),
    }.items():
        rows, found = rows.join(values.withColumn(kind, F.lit(True)), values.columns, "left"), found | F.col(kind).isNotNull()
    return reg.replace(**tables, attendance=rows.where(found).select(*reg["attendance"].columns))


def apply_settled(reg: Register, done: DataFrame) -> Register:
    """The register after the applied requests of ``settle`` took effect, with the last id issued for each table.

    Tables that no applied request touches stay as they are.
    """
    reg = with_last_ids(reg)
    applied = done.where(F.col("outcome") == "applied").groupBy("op").agg(F.max("new_id").alias("id")).collect()  # one row per operation at most
    touched = {t for r in applied for t in [WRITE_OPS[r["op"]].table, *ALONG.get(r["op"], [])]}
    people = _keys(done, "delete_residents", "id", "long", "_gone")

    def grown(name: str) -> DataFrame:
        return reg[name].unionByName(_new_rows(done, name))

    def accounts() -> DataFrame:
        rows = _overwritten(grown("staff_account"), done, "staff_account", "update_accounts")
        last = done.where(F.col("op").isin("update_accounts", "deactivate_accounts") & (F.col("outcome") == "applied")).groupBy(F.col("v")["email"].alias("_email"))
        off = last.agg(F.max_by("op", "at").alias("_op")).where("_op = 'deactivate_accounts'")
        return rows.join(off, rows["email"] == off["_email"], "left").withColumn("status", F.when(F.col("_op").isNotNull(), False).otherwise(F.col("status")))

    def households() -> DataFrame:
        rows = _overwritten(grown("household"), done, "household", "update_households").join(_keys(done, "delete_households", "id", "long", "id"), "id", "left_anti")
        return rows.join(people, F.col("head_id") == F.col("_gone"), "left").withColumn("head_id", F.when(F.col("_gone").isNull(), F.col("head_id")))

    def meetings() -> DataFrame:
        return _overwritten(grown("meeting"), done, "meeting", "update_meetings").join(_keys(done, "delete_meetings", "id", "long", "id"), "id", "left_anti")

    new = {
        "staff_account": accounts,
        "household": households,
        "resident": lambda: _overwritten(grown("resident"), done, "resident", "update_residents").join(people, F.col("id") == F.col("_gone"), "left_anti"),
        "resident_log": lambda: grown("resident_log").join(people, F.col("resident_id") == F.col("_gone"), "left_anti"),
        "stay_leave": lambda: grown("stay_leave").join(people, F.col("resident_id") == F.col("_gone"), "left_anti"),
        "meeting": meetings,
        "attendance": lambda: _attendance(reg, done),
    }
    tables = {name: new[name]().select(*TABLES[name].column_names) for name in REGISTER_TABLES if name in touched}
    return reg.replace(**tables).with_last_ids(**{WRITE_OPS[r["op"]].table: r["id"] for r in applied if r["id"] is not None})
