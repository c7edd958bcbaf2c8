"""Spread records over weighted shards by rendezvous hashing of their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm.ordering import read_table, start_positions, unit_interval


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard with the highest score for this key.

    Each shard draws a number u from the hash of (key, shard) and scores
    -weight / ln(u), so it wins in proportion to its weight. Scores of the
    other shards don't depend on a shard that is added or removed: an added
    shard only takes records, a removed one only gives its own away.
    """
    text = F.coalesce(key.cast("string"), F.lit(""))
    scores = [
        F.struct((F.lit(-float(weight)) / F.log(unit_interval(F.xxhash64(text, F.lit(shard))))).alias("score"), F.lit(shard).alias("shard"))
        for shard, weight in enumerate(weights)
        if weight > 0
    ]
    return F.array_max(F.array(*scores))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], grown: Sequence[float] | None = None) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, 2, ... within the shard) and, with ``grown`` weights, ``grown_shard``.

    Columns of these names in the input are replaced, all others come back
    whatever their names. A null key counts as an
    empty one; rows with equal keys share a shard. Every row of the input
    comes back once, and an empty input gives an empty result.
    """
    rows = df.drop("shard", "slot", "grown_shard")
    shard = {"shard": rendezvous_shard(F.col(key), weights)}
    if grown is not None:
        shard["grown_shard"] = rendezvous_shard(F.col(key), grown)
    numbers = [F.col(c) for c, kind in rows.dtypes if c != key and kind in ("bigint", "int")]
    hashed = F.xxhash64(F.coalesce(F.col(key).cast("string"), F.lit("")), *numbers)
    # The given columns travel as one, so that none clashes with those added on the way.
    numbered = rows.select(F.struct("*").alias("_row"), *[c.alias(name) for name, c in shard.items()], hashed.alias("_order"), F.lit(1).alias("_one"))
    return start_positions(numbered, "shard", "_order", "_one", "slot").select("_row.*", *shard, "slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in equal shards decided by id, and where one more shard would put them."""
    docs = read_table(spark, data_dir, "documents")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(rows, "doc_id", [1.0] * shards, [1.0] * (shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
