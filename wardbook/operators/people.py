"""People registered more than once: find them, and merge their entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.groups import connected_groups
from wardbook.functions.ranking import materialize
from wardbook.functions.texts import plain_text
from wardbook.schema import TABLES
from wardbook.sources.tables import Register

BLANK = r"(?U)^\s*$"
FIELDS = [c for c in TABLES["resident"].column_names if c != "id"]


def _same_person(residents: DataFrame) -> DataFrame:
    """(resident_id, group_id) of everyone who shares an id number, or name and birth date, with someone else."""
    number, name = plain_text(F.col("id_number")), plain_text(F.col("full_name"))
    plain = residents.select("id", number.alias("number"), name.alias("name"), F.col("date_of_birth").cast("string").alias("born"))
    keys = F.array(
        F.when(F.col("number") != "", F.concat(F.lit("#"), "number")),
        F.when(F.col("name") != "", F.concat(F.col("born"), F.lit(" "), "name")),
    )
    members = plain.select(F.col("id").alias("node"), F.explode(keys).alias("key")).where(F.col("key").isNotNull())
    return connected_groups(members).toDF("resident_id", "group_id")


def duplicate_residents(reg: Register) -> DataFrame:
    """Residents registered more than once: (resident_id, group_id, group_size).

    Two entries belong together if they share an id number, or both name and
    birth date, and so do all that are connected through others. Case, Unicode
    form and white space don't matter; null and blank values link nobody.
    """
    groups = _same_person(reg["resident"])
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("resident_id", "group_id", "group_size")


def merge_residents(reg: Register) -> tuple[Register, DataFrame]:
    """The register with one entry per person, and (id, kept_id) for every resident given.

    The least id of a group stays. Each of its null or blank columns takes the
    value of the next id that has one. That can link further entries, so rounds
    repeat until no group is left. Log entries, declarations and headships
    follow the entry that their resident was merged into.
    """
    people = reg["resident"]
    kept = materialize(people.select("id", F.col("id").alias("kept_id")))
    while True:
        groups = materialize(_same_person(people))
        if groups.isEmpty():
            break
        rows = people.join(groups, people["id"] == groups["resident_id"], "left").withColumn("_to", F.coalesce("group_id", "id"))
        filled = [F.when(~F.col(c).cast("string").rlike(BLANK), F.col("id")) for c in FIELDS]
        merged = rows.groupBy("_to").agg(
            *[F.coalesce(F.min_by(c, has), F.min_by(F.struct(c), "id")[c]).alias(c) for c, has in zip(FIELDS, filled, strict=True)]
        )
        people = materialize(merged.withColumnRenamed("_to", "id").select("id", *FIELDS))
        moves = groups.select(F.col("resident_id").alias("kept_id"), "group_id")
        kept = materialize(kept.join(moves, "kept_id", "left").select("id", F.coalesce("group_id", "kept_id").alias("kept_id")))

    def follow(table: str, column: str) -> DataFrame:
        moved = kept.where("id <> kept_id").select(F.col("id").alias(column), "kept_id")
        rows = reg[table].join(moved, column, "left").withColumn(column, F.coalesce("kept_id", column))
        return rows.select(*TABLES[table].column_names)

    new = {"resident_log": follow("resident_log", "resident_id"), "stay_leave": follow("stay_leave", "resident_id"), "household": follow("household", "head_id")}
    return reg.replace(resident=people, **new), kept


def merge_duplicate_residents(reg: Register) -> DataFrame:
    """One row per person: columns after merging, entries merged, log entries and declarations that now name it."""
    new, kept = merge_residents(reg)
    entries = kept.groupBy(F.col("kept_id").alias("id")).agg(F.count(F.lit(1)).alias("entries"))
    result = new["resident"].join(entries, "id")
    for table, name in (("resident_log", "log_entries"), ("stay_leave", "declarations")):
        counts = new[table].select("id", "resident_id").distinct().groupBy(F.col("resident_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, "id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return result.select("id", *FIELDS, "entries", "log_entries", "declarations")
