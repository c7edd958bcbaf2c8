"""Batch change jobs: judge a batch of write requests and apply the accepted ones.

A batch holds the requests of one write operation. Each request gets exactly
one outcome, the first of these that applies:

    malformed, missing_field, invalid_value, too_long, no_match,
    null_violation, check_violation, duplicate_key, still_referenced,
    missing_parent, applied

(update_households looks for its target right after checking that the id is
an integer, before it looks at the rest of the body). The result aims to equal
sending the requests one at a time in ``seq`` order:

- inserts claiming one unique value: the lowest seq that passes every other
  check wins; later ones are duplicate_key, and a rejected request claims nothing;
- updates: every valid request is applied, and the highest seq decides the row;
  a unique value belongs to the row that held it before the batch, or else to
  the row of its first valid claim;
- deletes: the first request for a key is applied and repeats are no_match.

Every rule is a projection or a join against distinct keys of the register,
so no table rows reach the Spark driver and a hot key is reduced map-side
before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ranking import materialize, ordinal
from wardbook.schema import TABLES, WRITE_OPS, WriteOp
from wardbook.sources.requests import STATE_PREFIX, parse_requests, requests_of
from wardbook.sources.tables import Register

MISSING_STATES = ("absent", "null", "falsy")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def _all_eq(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b, [left[lc] == right[rc] for lc, rc in pairs])


def _state(name: str) -> Column:
    return F.col(STATE_PREFIX + name)


def _unusable(name: str) -> Column:
    """A value was given, but it can't become the column's type: ``""`` is no date, number or boolean."""
    return (_state(name) == "invalid") | ((_state(name) == "falsy") & F.col(name).isNull())


def wanted_keys(df: DataFrame, cols: list[str], names: list[str]) -> DataFrame:
    """The distinct non-null values of ``cols`` that the batch mentions, renamed to ``names``."""
    return (
        df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])
        .where(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
        .distinct()
    )


def flag_exists(df: DataFrame, left_cols: list[str], keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether (left_cols) equals some row of ``keys``.

    The register side is first cut down to the keys the batch mentions (a
    semi join that adaptive execution broadcasts when the batch's keys are
    small, so the large table is filtered as it is scanned instead of being
    shuffled), then made distinct with a map-side partial aggregation, so a
    key held by many rows never piles up in one task. Null keys never match.
    """
    names = [f"_k{i}_{flag}" for i in range(len(left_cols))]
    wanted = wanted_keys(df, left_cols, names)
    right = keys.toDF(*names).join(wanted, names, "left_semi").distinct().withColumn(flag, F.lit(True))
    joined = df.join(right, _all_eq(df, right, list(zip(left_cols, names))), "left")
    return joined.drop(*names).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def stored_text(value: Column, max_chars: int) -> Column:
    """The text a column of ``max_chars`` stores: an excess of trailing spaces is cut."""
    return F.when(F.char_length(value) > max_chars, F.substring(value, 1, max_chars)).otherwise(value)


def over_limit(value: Column, max_chars: int) -> Column:
    """True when ``value`` exceeds the limit by more than trailing spaces."""
    return F.coalesce(F.char_length(F.rtrim(value)) > max_chars, F.lit(False))


def _parsed(reg: Register, op: WriteOp, requests: DataFrame | None) -> DataFrame:
    source = requests if requests is not None else reg.requests
    if source is None:
        raise ValueError("no requests: load the register with its request log or pass requests")
    return parse_requests(requests_of(source, [op.name]), op)


def _row_flags(df: DataFrame, op: WriteOp) -> DataFrame:
    """Rules that look only at the request itself."""
    written = op.written
    missing = [_state(f).isin(*MISSING_STATES) for f in op.required] + [
        _state(f) == "absent" for f in op.required_present
    ]
    invalid_fields = [f for f in op.fields if not (op.no_match_first and f in op.key)]
    invalid = [_unusable(f) for f in invalid_fields] + [
        (_state(f).isin("present", "falsy") & ~F.col(f).isin(*op.column(f).allowed)) for f in op.checks_enum
    ]
    too_long = [over_limit(F.col(f), op.column(f).max_chars) for f in written if op.column(f).max_chars]
    null_violation = [F.col(f).isNull() for f in written if op.column(f).not_null]
    check_violation = [
        F.coalesce(F.col(f).isNotNull() & ~F.col(f).isin(*op.column(f).allowed), F.lit(False))
        for f in written
        if op.column(f).allowed and f not in op.checks_enum
    ]
    key_invalid = [_unusable(f) for f in op.key] if op.no_match_first else []
    return df.select(
        "*",
        F.col("_malformed").alias("_f_malformed"),
        _any(missing).alias("_f_missing"),
        _any(key_invalid).alias("_f_key_invalid"),
        _any(invalid).alias("_f_invalid"),
        _any(too_long).alias("_f_too_long"),
        _any(null_violation).alias("_f_null"),
        _any(check_violation).alias("_f_check"),
    )


def _as_stored(df: DataFrame, op: WriteOp) -> DataFrame:
    """Written strings as the table would store them; uniqueness and references compare these."""
    limits = {f: op.column(f).max_chars for f in op.written if op.column(f).max_chars}
    return df.select(*[stored_text(F.col(c), limits[c]).alias(c) if c in limits else F.col(c) for c in df.columns])


def _target_flags(df: DataFrame, reg: Register, op: WriteOp) -> DataFrame:
    """Whether the target row of an update/delete exists, and what it holds now."""
    table = reg[op.table]
    if op.kind == "insert":
        return df.withColumn("_f_found", F.lit(True))
    if op.name in ("update_households", "delete_households"):
        # The household's current code decides blocked deletes and code changes.
        current = table.select(F.col("id").alias("_cur_id"), F.col("household_code").alias("_cur_code"))
        current = current.join(wanted_keys(df, ["id"], ["_cur_id"]), "_cur_id", "left_semi")
        current = current.groupBy("_cur_id").agg(F.min("_cur_code").alias("_cur_code"))
        out = df.join(current, df["id"] == current["_cur_id"], "left")
        return out.withColumn("_f_found", F.col("_cur_id").isNotNull()).drop("_cur_id")
    return flag_exists(df, list(op.key), table.select(*op.key), "_f_found")


def _parent_flags(df: DataFrame, reg: Register, op: WriteOp) -> DataFrame:
    conds = []
    for i, (field, parent, column) in enumerate(op.parents):
        flag = f"_f_parent{i}"
        df = flag_exists(df, [field], reg[parent].select(column), flag)
        conds.append(F.col(field).isNull() | F.col(flag))
    ok = reduce(lambda a, b: a & b, conds) if conds else F.lit(True)
    return df.withColumn("_f_parents_ok", ok)


def _referenced_flags(df: DataFrame, reg: Register, op: WriteOp) -> DataFrame:
    """still_referenced: a household delete with residents, or a code change in use."""
    if op.name == "delete_households":
        df = flag_exists(df, ["_cur_code"], reg["resident"].select("household_id"), "_f_ref")
        return df.withColumn("_f_blocked", F.col("_f_ref"))
    if op.name == "update_households":
        users = reg["resident"].select("household_id").unionByName(reg["attendance"].select("household_id"))
        df = flag_exists(df, ["_cur_code"], users, "_f_ref")
        changed = F.coalesce(~F.col("household_code").eqNullSafe(F.col("_cur_code")), F.lit(False))
        return df.withColumn("_f_blocked", changed & F.col("_f_ref"))
    return df.withColumn("_f_blocked", F.lit(False))


def _taken_flags(df: DataFrame, reg: Register, op: WriteOp) -> DataFrame:
    """duplicate_key against rows that exist before the batch."""
    if not op.unique:
        return df.withColumn("_f_taken", F.lit(False))
    table = reg[op.table]
    if op.kind == "insert":
        return flag_exists(df, list(op.unique), table.select(*op.unique), "_f_taken")
    # An update may keep its own value; it collides only with another row's.
    (col,) = op.unique
    holders = (
        table.where(F.col(col).isNotNull())
        .join(wanted_keys(df, [col], [col]), col, "left_semi")
        .groupBy(col)
        .agg(F.min("id").alias("_h_min"), F.max("id").alias("_h_max"))
        .withColumnRenamed(col, "_h_value")
    )
    out = df.join(holders, df[col] == holders["_h_value"], "left")
    other = out["_h_value"].isNotNull() & ~((out["_h_min"] == out["id"]) & (out["_h_max"] == out["id"]))
    return out.withColumn("_f_taken", F.coalesce(other, F.lit(False))).drop("_h_value", "_h_min", "_h_max")


def first_outcome(op: WriteOp) -> Column:
    """The first outcome among the rules before duplicate_key; NULL when all pass."""
    chain = F.when(F.col("_f_malformed"), F.lit("malformed"))
    if op.no_match_first:
        chain = chain.when(F.col("_f_key_invalid"), F.lit("invalid_value")).when(
            ~F.col("_f_found"), F.lit("no_match")
        )
    chain = (
        chain.when(F.col("_f_missing"), F.lit("missing_field"))
        .when(F.col("_f_invalid"), F.lit("invalid_value"))
        .when(F.col("_f_too_long"), F.lit("too_long"))
        .when(~F.col("_f_found"), F.lit("no_match"))
        .when(F.col("_f_null"), F.lit("null_violation"))
        .when(F.col("_f_check"), F.lit("check_violation"))
    )
    return chain


def _later_outcome() -> Column:
    return (
        F.when(F.col("_f_blocked"), F.lit("still_referenced"))
        .when(~F.col("_f_parents_ok"), F.lit("missing_parent"))
        .otherwise(F.lit("applied"))
    )


def _claims(df: DataFrame, op: WriteOp) -> DataFrame:
    """In-batch unique claims: later claimants of a value taken earlier are duplicate_key."""
    if not op.unique:
        return df
    keys = list(op.unique)
    open_ = F.col("_outcome0").isNull() & reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    winners_src = df.where(open_ & (F.col("_outcome1") == "applied"))
    if op.kind == "insert":
        winners = winners_src.groupBy(*keys).agg(F.min("seq").alias("_w_seq"))
        names = [f"_w_{k}" for k in keys]
        winners = winners.toDF(*names, "_w_seq")
        out = df.join(winners, _all_eq(df, winners, list(zip(keys, names))), "left")
        lost = open_ & out["_w_seq"].isNotNull() & (out["seq"] > out["_w_seq"])
        return out.withColumn("_f_lost", F.coalesce(lost, F.lit(False))).drop(*names, "_w_seq")
    # update: the first valid claim fixes the owner; another row claiming later loses
    (k,) = keys
    winners = winners_src.groupBy(k).agg(
        F.min("seq").alias("_w_seq"), F.min_by("id", "seq").alias("_w_owner")
    ).withColumnRenamed(k, "_w_value")
    out = df.join(winners, df[k] == winners["_w_value"], "left")
    lost = open_ & out["_w_seq"].isNotNull() & (out["seq"] > out["_w_seq"]) & (out["id"] != out["_w_owner"])
    return out.withColumn("_f_lost", F.coalesce(lost, F.lit(False))).drop("_w_value", "_w_seq", "_w_owner")


def _repeat_deletes(df: DataFrame, op: WriteOp) -> DataFrame:
    """Only the first applicable delete of a key applies; repeats find nothing."""
    keys = list(op.key)
    firsts = (
        df.where(F.col("_outcome") == "applied")
        .groupBy(*keys)
        .agg(F.min("seq").alias("_first_seq"))
        .toDF(*[f"_d_{k}" for k in keys], "_first_seq")
    )
    out = df.join(firsts, _all_eq(df, firsts, [(k, f"_d_{k}") for k in keys]), "left")
    repeat = (out["_outcome"] == "applied") & (out["seq"] > out["_first_seq"])
    return out.withColumn("_outcome", F.when(repeat, F.lit("no_match")).otherwise(out["_outcome"])).drop(
        *[f"_d_{k}" for k in keys], "_first_seq"
    )


def base_id(reg: Register, table: str) -> Column:
    """The last id issued for ``table``: the largest id present, or the saved one if larger.

    The largest id is a scalar subquery, computed once inside the plan.
    """
    largest = F.coalesce(reg[table].select(F.max("id")).scalar(), F.lit(0))
    if table in reg.last_ids:
        return F.greatest(F.lit(int(reg.last_ids[table])), largest)
    return largest


def assess(reg: Register, op_name: str, requests: DataFrame | None = None) -> DataFrame:
    """Requests of ``op_name`` with every rule evaluated against ``reg``.

    ``_outcome_pre`` is the first failed rule before duplicate_key (NULL when
    all pass), ``_f_taken`` whether the unique value is held by another row
    before the batch, and ``_outcome1`` the outcome of the rules after it
    (still_referenced, missing_parent or applied).
    """
    op = WRITE_OPS[op_name]
    df = _parsed(reg, op, requests)
    df = _row_flags(df, op)
    # Parsed once: every rule below reads the batch again for the keys it mentions.
    df = materialize(_as_stored(df, op))
    df = _target_flags(df, reg, op)
    df = _taken_flags(df, reg, op)
    df = _referenced_flags(df, reg, op)
    df = _parent_flags(df, reg, op)
    return df.withColumn("_outcome_pre", first_outcome(op)).withColumn("_outcome1", _later_outcome())


def judge(
    reg: Register,
    op_name: str,
    requests: DataFrame | None = None,
    *,
    as_of=None,
    with_ids: bool = True,
) -> DataFrame:
    """Judge a batch of ``op_name`` requests against ``reg``.

    Returns one row per distinct seq: seq, outcome, new_id (the new id of an
    applied insert; left out for inserts when ``with_ids`` is false), body, then the
    values the operation would store (strings cut to their limits where only
    trailing spaces overflow, defaults filled) and the field states.
    """
    op = WRITE_OPS[op_name]
    df = assess(reg, op_name, requests)
    df = df.withColumn(
        "_outcome0",
        F.when(F.col("_outcome_pre").isNotNull(), F.col("_outcome_pre")).when(
            F.col("_f_taken"), F.lit("duplicate_key")
        ),
    )
    df = _claims(df, op)
    lost = F.col("_f_lost") if op.unique else F.lit(False)
    df = df.withColumn(
        "_outcome",
        F.when(F.col("_outcome0").isNotNull(), F.col("_outcome0"))
        .when(lost, F.lit("duplicate_key"))
        .otherwise(F.col("_outcome1")),
    )
    if op.kind == "delete":
        df = _repeat_deletes(df, op)
    return finish(reg, op_name, df, as_of=as_of, with_ids=with_ids)


def finish(reg: Register, op_name: str, df: DataFrame, *, as_of=None, with_ids: bool = True) -> DataFrame:
    """The judged form of requests whose ``_outcome`` is decided: stored values, states and new ids."""
    op = WRITE_OPS[op_name]
    table = TABLES[op.table]
    stored = []
    for f in op.fields:
        value = F.col(f)
        if op.defaulted == f:
            if as_of is None:
                raise ValueError(f"{op.name} needs as_of, the batch time that fills an omitted {f}")
            value = F.when(_state(f) == "absent", F.lit(as_of).cast("timestamp")).otherwise(value)
        stored.append(value.alias(f))
    states = [_state(f) for f in op.fields]
    extra = ["_cur_code"] if "_cur_code" in df.columns else []
    out = df.select("seq", F.col("_outcome").alias("outcome"), "body", *stored, *states, *extra)

    if with_ids and op.kind == "insert" and "id" in table.column_names:
        # Judge once; the ids and the outcomes then read the same stored rows.
        out = materialize(out)
        applied = out.where(F.col("outcome") == "applied").select("seq")
        ranks = ordinal(applied, ["seq"], name="_rank").select(
            F.col("seq").alias("_r_seq"), (base_id(reg, op.table) + F.col("_rank")).alias("new_id")
        )
        out = out.join(ranks, out["seq"] == ranks["_r_seq"], "left").drop("_r_seq")
    elif op.kind == "insert" and "id" in table.column_names:
        # No ids were asked for: the column is left out, so these rows cannot be applied.
        return out.select("seq", "outcome", *[c for c in out.columns if c not in ("seq", "outcome")])
    else:
        out = out.withColumn("new_id", F.lit(None).cast("bigint"))
    return out.select("seq", "outcome", "new_id", *[c for c in out.columns if c not in ("seq", "outcome", "new_id")])


def outcomes(judged: DataFrame) -> DataFrame:
    """The public outcome rows: (seq, outcome, id)."""
    new_id = F.col("new_id") if "new_id" in judged.columns else F.lit(None).cast("bigint")
    return judged.select("seq", "outcome", new_id.alias("id"))


def request_outcomes(reg: Register, op_name: str, requests: DataFrame | None = None, *, as_of=None) -> DataFrame:
    """One outcome per distinct request of ``op_name``: (seq, outcome, id)."""
    return outcomes(judge(reg, op_name, requests, as_of=as_of))


# ------------------------------------------------------------------ applying


def _winners(applied: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """Per key, the field values of the highest-seq applied request (map-side reduced)."""
    return applied.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.col("seq")).alias("_new")
    )


def apply_judged(reg: Register, op_name: str, judged: DataFrame) -> Register:
    """The register after the applied requests of ``judged`` take effect.

    For inserts, ``judged`` must carry new ids, that is come from
    ``judge(..., with_ids=True)`` (the default).
    """
    op = WRITE_OPS[op_name]
    table = TABLES[op.table]
    current = reg[op.table]
    applied = judged.where(F.col("outcome") == "applied")

    if op.kind == "insert":
        if "id" in table.column_names and "new_id" not in judged.columns:
            raise ValueError("judged inserts carry no new ids; judge them with with_ids=True")
        new_rows = applied.select(
            *[
                (
                    F.col("new_id") if c == "id"
                    else F.col(c) if c in op.fields
                    else F.lit(None).cast(table.column(c).spark_type)
                ).alias(c)
                for c in table.column_names
            ]
        )
        new_rows = new_rows.select(*[F.col(c).cast(table.column(c).spark_type) for c in table.column_names])
        return reg.replace(**{op.table: current.unionByName(new_rows)})

    if op.kind == "update":
        keys = list(op.key)
        fields = list(op.written)
        winners = _winners(applied, keys, fields).toDF(*[f"_u_{k}" for k in keys], "_new")
        joined = current.join(winners, _all_eq(current, winners, [(k, f"_u_{k}") for k in keys]), "left")
        matched = F.col("_new").isNotNull()
        cols = [
            (F.when(matched, F.col(f"_new.{c}")).otherwise(current[c]) if c in fields else current[c]).alias(c)
            for c in table.column_names
        ]
        return reg.replace(**{op.table: joined.select(*cols)})

    if op.kind == "deactivate":
        emails = applied.select(F.col("email").alias("_x_email")).distinct()
        joined = current.join(emails, current["email"] == emails["_x_email"], "left")
        cols = [
            (F.when(F.col("_x_email").isNotNull(), F.lit(False)).otherwise(current["status"]) if c == "status" else current[c]).alias(c)
            for c in table.column_names
        ]
        return reg.replace(**{op.table: joined.select(*cols)})

    # delete, with the declared cascades
    keys = list(op.key)
    gone = applied.select(*keys).distinct()
    remaining = current.join(gone, keys, "left_anti")
    changed = {op.table: remaining}
    if op.name == "delete_households":
        codes = current.join(gone, keys, "left_semi").select(F.col("household_code").alias("household_id"))
        changed["attendance"] = reg["attendance"].join(codes.distinct(), "household_id", "left_anti")
    elif op.name == "delete_meetings":
        changed["attendance"] = reg["attendance"].join(
            gone.select(F.col("id").alias("meeting_id")), "meeting_id", "left_anti"
        )
    elif op.name == "delete_residents":
        ids = gone.select(F.col("id").alias("resident_id"))
        changed["resident_log"] = reg["resident_log"].join(ids, "resident_id", "left_anti")
        changed["stay_leave"] = reg["stay_leave"].join(ids, "resident_id", "left_anti")
        heads = gone.select(F.col("id").alias("_gone_head"))
        hh = reg["household"]
        joined = hh.join(heads, hh["head_id"] == heads["_gone_head"], "left")
        changed["household"] = joined.select(
            *[
                (F.when(F.col("_gone_head").isNotNull(), F.lit(None).cast("bigint")).otherwise(hh["head_id"]) if c == "head_id" else hh[c]).alias(c)
                for c in TABLES["household"].column_names
            ]
        )
    return reg.replace(**changed)


def run_batch(reg: Register, op_name: str, requests: DataFrame | None = None, *, as_of=None):
    """Judge and apply one batch: returns (outcomes, judged rows, new register)."""
    judged = judge(reg, op_name, requests, as_of=as_of)
    return outcomes(judged), judged, apply_judged(reg, op_name, judged)
