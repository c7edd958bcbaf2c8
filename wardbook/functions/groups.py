"""Connected groups of rows that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ranking import materialize


def connected_groups(members: DataFrame) -> DataFrame:
    """(node, group) of every node that shares a key with another, directly or through others.

    ``members`` holds (node, key) rows; ``group`` is the least node connected.
    Nodes of one key meet through the least label among them, never in pairs, and
    every round also follows each label to its own label, so that long chains
    need few rounds.
    """
    shared = members.groupBy("key").agg(F.min("node").alias("_a"), F.max("node").alias("_b")).where("_a <> _b").select("key")
    rows = materialize(members.join(shared, "key", "left_semi").distinct())
    labels = materialize(rows.select("node", F.col("node").alias("group")).distinct())
    while True:
        least = rows.join(labels, "node").groupBy("key").agg(F.min("group").alias("group"))
        met = rows.join(least, "key").groupBy("node").agg(F.min("group").alias("_met"))
        onward = labels.select(F.col("node").alias("_met"), F.col("group").alias("_onward"))
        new = met.join(onward, "_met").join(labels, "node").select("node", F.least("_met", "_onward").alias("_new"), "group")
        new = materialize(new)
        if new.where("_new <> group").isEmpty():
            return labels
        labels = new.select("node", F.col("_new").alias("group"))
