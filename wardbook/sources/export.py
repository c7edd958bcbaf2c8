"""JSON documents for other systems: staff accounts and the household directory.

Documents are compact JSON objects with a fixed key order. NULL values are
written as null, never dropped, and non-ASCII text is written as itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.reads import households_with_head
from wardbook.sources.tables import Register

KEEP_NULLS = {"ignoreNullFields": "false"}
# Keys of an exported account document, in order; the password hash is never exported.
ACCOUNT_KEYS = ("id", "email", "full_name", "role", "status")
# Keys of a household directory document, in order.
DIRECTORY_KEYS = ("id", "household_code", "head_id", "house_number", "street", "head_name")


def to_document(columns) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]), KEEP_NULLS)


def export_json(reg: Register) -> DataFrame:
    """One JSON document per account row: (id, json); repeated rows stay repeated."""
    return reg["staff_account"].select("id", to_document(ACCOUNT_KEYS).alias("json"))


def household_directory_export(reg: Register) -> DataFrame:
    """The household directory with heads' names as (position, json)."""
    return households_with_head(reg).select("position", to_document(DIRECTORY_KEYS).alias("json"))


def write_json_lines(docs: DataFrame, folder: str, order_by: str | None = None) -> None:
    """Write the ``json`` column as JSON lines into ``folder``.

    With ``order_by``, the rows are range partitioned and sorted first, so the
    part files, read in name order, list the documents in that order.
    """
    if order_by:
        docs = docs.orderBy(order_by)
    docs.select("json").write.mode("errorifexists").text(folder)
