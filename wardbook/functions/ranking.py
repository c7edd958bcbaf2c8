"""Positions in a sort order, computed without sending a whole group to one task.

``row_number()`` over a window partitioned by a group key puts every row of
that group into a single task; one large household (or a global ranking with
no group at all) would then run on one core. Here the rows are range
partitioned on (group, order) instead, so a large group spreads over many
balanced partitions. Each partition numbers its own rows after sorting, and a
small table of per-(partition, group) counts supplies the offset of rows that
earlier partitions hold.

The range-partitioned rows are read twice (for the counts and for the
numbering), and Spark samples range bounds afresh for every exchange it
plans, so they are computed once and stored (see ``materialize``). The order must be total
(end it with a unique column) for positions to repeat on a rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir


_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_sort(c) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


_SCOPES: list[list[DataFrame]] = []


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it, so that every later use reads the same rows.

    With a checkpoint folder configured (as a cluster should), the rows are
    checkpointed there: one job computes and writes them, lost executors lose
    nothing, and the session's cache stays empty. Without one they are
    persisted; inside ``released_after()`` they are unpersisted when the block
    ends.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    if _SCOPES:
        _SCOPES[-1].append(stored)
    return stored


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` as a table of its own below the checkpoint folder, and read it back.

    Plans made from it know its true size, so a small one is broadcast to a
    large table instead of shuffling both. ``by`` names a column whose values
    get folders of their own, so that filters on it read nothing else. The files stay
    until that folder is cleaned. Without one, this is ``materialize``.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return materialize(df)
    path = f"{folder}/table-{uuid.uuid4().hex}"
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def released_after():
    """Unpersist, on leaving the block, what ``materialize`` kept inside it.

    Use it around work that writes its results, so nothing built inside is
    read again afterwards.
    """
    _SCOPES.append([])
    try:
        yield
    finally:
        for df in _SCOPES.pop():
            df.unpersist()


def ordinal(
    df: DataFrame,
    order: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order`` within ``partition_by``.

    ``order`` holds column names (ascending) or sort expressions such as
    ``F.col("x").asc_nulls_last()``. The result keeps all input columns.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + [_as_sort(c) for c in order]

    ranged = materialize(
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn(
            "_rank_row",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_rank_part").cast("long"), _ROW_BITS),
        )
    )
    # One row per (partition, group): where the group starts in the partition
    # and how many of its rows the partition holds. At most one row per group
    # plus one per partition boundary, so it stays small next to the data.
    renamed = [f"_rank_g{i}" for i in range(len(groups))]
    spans = (
        ranged.groupBy("_rank_part", *groups)
        .agg(F.min("_rank_row").alias("_rank_first"), F.count(F.lit(1)).alias("_rank_rows"))
        .toDF("_rank_span", *renamed, "_rank_first", "_rank_rows")
    )
    before = Window.partitionBy(*renamed).orderBy("_rank_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_rank_offset", F.coalesce(F.sum("_rank_rows").over(before), F.lit(0)))
    cond = [F.col("_rank_part") == F.col("_rank_span")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(groups, renamed)]
    return ranged.join(spans, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        (F.col("_rank_offset") + F.col("_rank_row") - F.col("_rank_first") + 1).alias(name),
    )


def sum_before(
    df: DataFrame,
    weight: str,
    order: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows before each row, by ``order``, within its group.

    Same layout as ``ordinal``: range partitions split a large group, a window
    sums within each (partition, group) piece, and per-piece totals of earlier
    partitions are added as offsets. The order must be total.
    """
    return _fold_before(df, weight, order, partition_by, name, num_partitions, "sum")


def max_before(
    df: DataFrame,
    value: str,
    order: Sequence,
    partition_by: Sequence[str] = (),
    name: str = "before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows before each row (NULL when none), like ``sum_before``."""
    return _fold_before(df, value, order, partition_by, name, num_partitions, "max")


def _fold_before(df, weight, order, partition_by, name, num_partitions, how):
    fold = F.sum if how == "sum" else F.max
    empty = F.lit(0) if how == "sum" else F.lit(None)
    combine = (lambda a, b: a + b) if how == "sum" else (lambda a, b: F.greatest(a, b))
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_last() for g in groups] + [_as_sort(c) for c in order]
    ranged = materialize(df.repartitionByRange(n, *sort_keys).withColumn("_sum_part", F.spark_partition_id()))
    local = Window.partitionBy("_sum_part", *groups).orderBy(*[_as_sort(c) for c in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged_local = ranged.withColumn("_sum_local", F.coalesce(fold(weight).over(local), empty))
    renamed = [f"_sum_g{i}" for i in range(len(groups))]
    spans = (
        ranged.groupBy("_sum_part", *groups)
        .agg(fold(weight).alias("_sum_total"))
        .toDF("_sum_span", *renamed, "_sum_total")
    )
    earlier = Window.partitionBy(*renamed).orderBy("_sum_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_sum_offset", F.coalesce(fold("_sum_total").over(earlier), empty)).drop("_sum_total")
    cond = [F.col("_sum_part") == F.col("_sum_span")] + [F.col(g).eqNullSafe(F.col(r)) for g, r in zip(groups, renamed)]
    return ranged_local.join(spans, cond, "inner").select(
        *[F.col(c) for c in df.columns], combine(F.col("_sum_offset"), F.col("_sum_local")).alias(name)
    )
