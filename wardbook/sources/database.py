"""Register tables in a relational database, over JDBC.

Every save writes tables with the version in their names and then appends one
row to ``register_versions``. Readers take the highest version in that table, so
they never see half a save. Reads are split by ranges of a key, one query each.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.schema import REGISTER_TABLES, TABLES
from wardbook.sources.tables import Register, conform

VERSIONS = "register_versions"
# Rows sent or fetched at a time.
BATCH = 10_000


def versioned(name: str, version: int) -> str:
    return f"{name}_v{version}"


def split_by_key(name: str, least: int | None, most: int | None, parts: int) -> dict[str, str]:
    """Options that read a table in ``parts`` ranges of its first key column; none for an empty or one-valued key."""
    if least is None or most is None or least == most or parts < 2:
        return {}
    bounds = {"partitionColumn": TABLES[name].key[0], "lowerBound": least, "upperBound": most + 1, "numPartitions": min(parts, most - least + 1)}
    return {option: str(value) for option, value in bounds.items()}


def _reader(spark: SparkSession, url: str, table: str, options: dict):
    return spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=BATCH, **options)


def load_table(spark: SparkSession, url: str, name: str, table: str | None = None, *, parts: int = 64, **options: str) -> DataFrame:
    """Read one register table (stored as ``table``) under its declared schema, in up to ``parts`` queries at once."""
    table = table or name
    key = TABLES[name].key[0]
    least, most = _reader(spark, url, f"(SELECT min({key}) AS least, max({key}) AS most FROM {table}) bounds", options).load().first()
    rows = _reader(spark, url, table, {**options, **split_by_key(name, least, most, parts)}).load()
    if name == "meeting" and isinstance(rows.schema["tasks"].dataType, T.StringType):
        rows = rows.withColumn("tasks", F.from_json("tasks", "array<string>"))  # as save_tables writes them
    return conform(rows, TABLES[name].schema, name)


def load_current(spark: SparkSession, url: str, *, parts: int = 64, **options: str) -> Register:
    """The register as the last complete save left it."""
    newest = _reader(spark, url, VERSIONS, options).load().orderBy(F.desc("version")).first()
    if newest is None:
        raise LookupError(f"no saved register in {VERSIONS}")
    tables = {name: load_table(spark, url, name, versioned(name, newest["version"]), parts=parts, **options) for name in REGISTER_TABLES}
    return Register(tables, None, json.loads(newest["last_ids"]))


def save_tables(reg: Register, url: str, version: int, **options: str) -> None:
    """Write all tables as a new ``version``, then make it the current one.

    The tables of a version that was begun but never finished make the save
    fail; take the next number then.
    """
    reg = reg.remember_ids(*[name for name in REGISTER_TABLES if "id" in TABLES[name].column_names])
    for name in REGISTER_TABLES:
        rows = reg[name].withColumn("tasks", F.to_json("tasks")) if name == "meeting" else reg[name]
        rows.write.format("jdbc").options(url=url, dbtable=versioned(name, version), batchsize=BATCH, **options).mode("errorifexists").save()
    row = reg.spark.createDataFrame([(version, json.dumps(reg.last_ids, sort_keys=True))], "version bigint, last_ids string")
    row.write.format("jdbc").options(url=url, dbtable=VERSIONS, **options).mode("append").save()
