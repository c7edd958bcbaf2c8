"""Reading register tables under their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.schema import REQUESTS_SCHEMA, TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    # Instants may be stored without a zone marker; they are read as UTC.
    if isinstance(declared, T.TimestampType) and isinstance(stored, T.TimestampNTZType):
        return True
    # Narrower integers widen losslessly to the declared 64-bit ids.
    if isinstance(declared, T.LongType) and isinstance(stored, (T.IntegerType, T.ShortType, T.ByteType)):
        return True
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return False


def conform(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    """Select the declared columns, in declared order, failing on any gap.

    Columns are matched by name; a missing column or one of an incompatible
    type raises SchemaMismatch rather than turning into nulls.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(stored[f.name], f.dataType):
            problems.append(f"column {f.name} is {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(
        *[
            (F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load_table(
    spark: SparkSession,
    name: str,
    folder: str | None = None,
    *,
    path: str | None = None,
) -> DataFrame:
    """Read one register table with its declared column names and types.

    The source is a Parquet file or folder (``folder``/<name>.parquet, or an
    explicit ``path``). The stored schema is checked against the declaration;
    nothing is inferred, trimmed or dropped. For database tables see
    ``sources.database``.
    """
    schema = REQUESTS_SCHEMA if name == "register_requests" else TABLES[name].schema
    return conform(spark.read.parquet(path or table_path(folder, name)), schema, name)


def load_requests(spark: SparkSession, folder: str, *, path: str | None = None) -> DataFrame:
    """Read the raw request log (register_requests) under its declared schema."""
    return load_table(spark, "register_requests", folder, path=path)


class Tables(dict):
    """Tables by name; those not yet known are loaded when they are first asked for."""

    def __init__(self, known: dict[str, DataFrame], load: Callable[[str], DataFrame] | None = None):
        super().__init__(known)
        self.load = load or getattr(known, "load", None)

    def __missing__(self, name: str) -> DataFrame:
        if self.load is None:
            raise KeyError(name)
        self[name] = self.load(name)
        return self[name]


class Register:
    """The seven register tables (and optionally the request log) as DataFrames.

    A Register is an immutable value: change jobs return a new one.
    ``last_ids`` holds the last id issued per table when a snapshot saved it,
    ``stored`` where the tables lie that are still as a snapshot holds them.
    """

    def __init__(self, tables: dict[str, DataFrame], requests: DataFrame | None = None, last_ids: dict[str, int] | None = None, stored: dict[str, str] | None = None):
        self.tables = Tables(tables)
        if requests is not None:
            self.tables["register_requests"] = requests
        self.last_ids = dict(last_ids or {})
        self.stored = dict(stored or {})

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def requests(self) -> DataFrame:
        return self.tables["register_requests"]

    @property
    def spark(self) -> SparkSession:
        return next((df.sparkSession for df in self.tables.values()), None) or SparkSession.active()

    def replace(self, **tables: DataFrame) -> "Register":
        new = Register(self.tables, None, self.last_ids, {name: path for name, path in self.stored.items() if name not in tables})
        new.tables.update(tables)
        return new

    def with_requests(self, requests: DataFrame) -> "Register":
        return Register(self.tables, requests, self.last_ids, self.stored)

    def with_last_ids(self, **ids: int) -> "Register":
        return Register(self.tables, None, {**self.last_ids, **ids}, self.stored)

    def remember_ids(self, *names: str) -> "Register":
        """Count the largest ids now in these tables as issued, so that a delete doesn't free them."""
        if not names:
            return self
        tables = [self[name].agg(F.lit(name).alias("name"), F.max("id").alias("id")) for name in names]
        largest = {r["name"]: r["id"] or 0 for r in reduce(DataFrame.union, tables).collect()}
        return self.with_last_ids(**{n: max(v, self.last_ids.get(n) or 0) for n, v in largest.items()})


def load_register(spark: SparkSession, folder: str) -> Register:
    """The register and the request log in ``folder``, which holds one <table>.parquet for each.

    Every table is opened when it is first used. A saved snapshot root (see
    sources.snapshot) can be read with snapshot.load_current instead.
    """
    return Register(Tables({}, lambda name: load_table(spark, name, folder)))
