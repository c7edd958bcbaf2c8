"""Take in a register exported from elsewhere: repair mistyped values, load what keeps the rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.joins import join_found
from wardbook.functions.ranking import materialize
from wardbook.functions.texts import plain_text
from wardbook.operators.changes import over_limit, stored_text
from wardbook.operators.checks import row_key
from wardbook.schema import FOREIGN_KEYS, GENDERS, JSON_TEXT, PAPER_TYPES, ROLES, TABLES
from wardbook.session import configure
from wardbook.sources.tables import Register

# Parents before children; heads are set at the end, since they are residents of households.
LOAD_ORDER = ("staff_account", "household", "resident", "resident_log", "stay_leave", "meeting", "attendance")


def _row_fault(table: str) -> Column:
    """The first rule that a row breaks by itself, or null. Enumerated types and JSON are checked before lengths."""
    columns = TABLES[table].columns

    def any_of(conditions: list[Column]) -> Column:
        return F.coalesce(reduce(lambda a, b: a | b, conditions, F.lit(False)), F.lit(False))

    listed = [c for c in columns if c.allowed]
    unusable = [~F.col(c.name).isin(*c.allowed) for c in listed if c.name == "role"]
    unusable += [F.col(c.name).isNotNull() & F.try_parse_json(c.name).isNull() for c in columns if c.dtype == JSON_TEXT]
    return (
        F.when(any_of([F.coalesce(u, F.lit(False)) for u in unusable]), "invalid_value")
        .when(any_of([over_limit(F.col(c.name), c.max_chars) for c in columns if c.max_chars]), "too_long")
        .when(any_of([F.col(c.name).isNull() for c in columns if c.not_null]), "null_violation")
        .when(any_of([F.coalesce(~F.col(c.name).isin(*c.allowed), F.lit(False)) for c in listed if c.name != "role"]), "check_violation")
    )


def _load(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of a table, cut to their limits, with ``row_key`` and ``outcome``, given the parents loaded so far.

    A value belongs to the first row that has it and keeps all other rules. So a
    rejected row claims nothing, and a rejected parent rejects its children.
    """
    declared = TABLES[table]
    limits = {c.name: c.max_chars for c in declared.columns if c.max_chars}
    order = F.struct(*declared.key)
    rows = rows.select("*", row_key(table).alias("row_key"), order.alias("_order"), _row_fault(table).alias("_fault"))
    rows = rows.withColumns({name: stored_text(F.col(name), limit) for name, limit in limits.items()})
    orphan = F.lit(False)
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child_table == table and fk.child_column != "head_id"):
        parents = loaded[fk.parent_table].select(F.col(fk.parent_column).alias(f"_p{i}")).distinct()
        rows = join_found(rows, parents, {fk.child_column: f"_p{i}"}, "row_key")
        orphan = orphan | (F.col(fk.child_column).isNotNull() & F.col(f"_p{i}").isNull())
    rows = rows.withColumn("_orphan", orphan)
    taken = F.lit(False)
    unique = declared.unique or ((declared.key,) if table == "attendance" else ())
    for i, columns in enumerate(unique):
        sound = rows.where(F.col("_fault").isNull() & ~F.col("_orphan"))
        first = sound.groupBy(*[F.col(c).alias(f"_u{i}{c}") for c in columns]).agg(F.min("_order").alias(f"_first{i}"))
        rows = join_found(rows, first, {c: f"_u{i}{c}" for c in columns}, "row_key")
        taken = taken | F.coalesce(F.col("_order") > F.col(f"_first{i}"), F.lit(False))
    outcome = F.coalesce(F.col("_fault"), F.when(taken, "duplicate_key"), F.when(F.col("_orphan"), "missing_parent"), F.lit("loaded"))
    return materialize(rows.select(*declared.column_names, "row_key", outcome.alias("outcome")))


def import_register(reg: Register) -> tuple[DataFrame, Register]:
    """Load a register under every declared rule: (outcomes (table_name, row_key, outcome), the loaded register).

    Copies of a row load once; of an attendance pair with several answers, one
    stays. A head that isn't a loaded resident is cleared (``head_cleared``).
    """
    configure(reg.spark)
    loaded, outcomes = {}, []
    for table in LOAD_ORDER:
        columns = TABLES[table].column_names
        judged = _load(table, reg[table].dropDuplicates(list(TABLES[table].key)), loaded)
        loaded[table] = judged.where("outcome = 'loaded'").select(*columns)
        outcomes.append(judged.select(F.lit(table).alias("table_name"), "row_key", "outcome"))
    heads = loaded["resident"].select(F.col("id").alias("_head"))
    homes = loaded["household"].join(heads, F.col("head_id") == F.col("_head"), "left")
    cleared = homes.where(F.col("head_id").isNotNull() & F.col("_head").isNull()).select(F.col("id").cast("string").alias("row_key"), F.lit(True).alias("_cleared"))
    loaded["household"] = homes.withColumn("head_id", F.col("_head")).select(*TABLES["household"].column_names)
    household = outcomes[LOAD_ORDER.index("household")].join(cleared, "row_key", "left")
    outcomes[LOAD_ORDER.index("household")] = household.select("table_name", "row_key", F.when(F.col("_cleared"), "head_cleared").otherwise(F.col("outcome")).alias("outcome"))
    return reduce(DataFrame.unionByName, outcomes), Register(loaded, reg.requests)


# Columns whose values must be one of few, besides household codes: (table, column, valid values).
LISTED = (("staff_account", "role", ROLES), ("resident", "gender", GENDERS), ("stay_leave", "paper_type", PAPER_TYPES))
CODED = ("resident", "attendance")


def _corrections(reg: Register) -> dict[tuple[str, str], DataFrame]:
    """For every checked column, each invalid value met and its correction, null if there is none."""
    codes = reg["household"].select(F.col("household_code").alias("valid")).where("valid IS NOT NULL").distinct()
    found = {}
    for table, column, valid in [*((t, "household_id", codes) for t in CODED), *LISTED]:
        if not isinstance(valid, DataFrame):
            valid = reg.spark.createDataFrame([(v,) for v in valid], "valid string")
        met = reg[table].select(F.col(column).alias("old_value")).where("old_value IS NOT NULL").distinct()
        wrong = met.join(valid, met["old_value"] == valid["valid"], "left_anti").withColumn("_plain", plain_text(F.col("old_value")))
        plain = valid.withColumn("_plain", plain_text(F.col("valid"))).groupBy("_plain").agg(F.min("valid").alias("new_value"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
        found[table, column] = wrong.join(plain, "_plain", "left").select("old_value", "new_value")
    return found


def repair_register(reg: Register) -> tuple[DataFrame, Register]:
    """Correct values that differ from a valid one only in case, Unicode form or white space.

    Returns (every invalid value (table_name, row_key, column_name, old_value,
    new_value), the corrected register). ``new_value`` is null where no valid
    value fits, or several do; such values stay as they are.
    """
    reports, tables = [], {}
    for (table, column), fixes in _corrections(reg).items():
        rows = reg[table].select(row_key(table).alias("row_key"), F.col(column).alias("old_value")).join(fixes, "old_value").distinct()
        reports.append(rows.select(F.lit(table).alias("table_name"), "row_key", F.lit(column).alias("column_name"), "old_value", "new_value"))
        current = tables.get(table, reg[table])
        fixed = current.join(fixes.where("new_value IS NOT NULL"), F.col(column) == F.col("old_value"), "left")
        tables[table] = fixed.withColumn(column, F.coalesce("new_value", column)).select(*TABLES[table].column_names)
    return reduce(DataFrame.unionByName, reports), reg.replace(**tables)
