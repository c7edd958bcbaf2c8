"""Running totals and id-ordered blocks that never need a whole group in one task."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a number strictly between 0 and 1."""
    return (F.shiftrightunsigned(hashed, 11) + F.lit(0.5)) / F.lit(float(2**53))


def start_positions(df: DataFrame, group: str, order: str, value: str, start: str, parts: int = 1024) -> DataFrame:
    """Add ``start``: the sum of ``value`` over the group's rows before this one.

    ``order`` holds 64-bit hashes that fix the order of rows in a group. The
    hash range is cut into ``parts`` equal parts: only sums per part are
    brought together, and a task orders the rows of single parts, so a group
    may hold most of the table. Null groups count as one group. Rows that are
    equal in ``order`` and ``value`` follow each other in no fixed order.
    """
    part = F.floor(unit_interval(F.col(order)) * parts).cast("int")
    rows = df.withColumn("_part", part)
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        rows.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p"))
        .agg(F.sum(value).alias("_total"))
        .withColumn("_before", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    )
    inside = Window.partitionBy(group, "_part").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return (
        placed.join(totals, placed[group].eqNullSafe(totals["_g"]) & (placed["_part"] == totals["_p"]))
        .withColumn(start, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_part", "_g", "_p", "_total", "_before", "_inside")
    )


def in_blocks(df: DataFrame, key: str, text: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Add ``block``: ranges of ``key``, in its order, of about ``block_bytes`` of text each.

    Returns the rows and the number of blocks. Only one number per block
    reaches the driver. Equal keys share a block; null keys go to the last.
    """
    size, rows = df.agg(F.sum(F.octet_length(text)), F.count(F.lit(1))).first()
    blocks = max(1, min(math.ceil((size or 0) / block_bytes), rows or 1))
    bounds = []
    if blocks > 1:
        steps = [i / blocks for i in range(1, blocks)]
        bounds = sorted(set(df.select(F.col(key).cast("double").alias("k")).approxQuantile("k", steps, 1 / (8 * blocks))))
    if not bounds:
        return df.withColumn("block", F.lit(0)), 1
    splits = [-math.inf, *bounds, math.inf]
    cut = Bucketizer(splits=splits, inputCol="_key", outputCol="_block", handleInvalid="keep")
    placed = cut.transform(df.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(math.inf))))
    return placed.withColumn("block", F.col("_block").cast("int")).drop("_key", "_block"), len(splits) - 1
