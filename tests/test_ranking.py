"""Positions from the skew-safe ranking against a plain sort, with a hot group."""

import random

from pyspark.sql import functions as F

from wardbook.functions.ranking import ordinal


def test_positions_match_a_sort_with_one_hot_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(50)}"
        name = rng.choice(["An", "Bình", None, "Đức", "an", ""])
        rows.append((i, group, name))
    df = spark.createDataFrame(rows, "id long, grp string, name string")
    got = ordinal(df, [F.col("name").asc_nulls_last(), "id"], partition_by=["grp"], num_partitions=7)
    positions = {r["id"]: r["position"] for r in got.collect()}

    expected = {}
    by_group = {}
    for i, g, n in rows:
        by_group.setdefault(g, []).append((n is None, n or "", i))
    for g, items in by_group.items():
        for pos, (_, _, i) in enumerate(sorted(items), start=1):
            expected[i] = pos
    assert positions == expected


def test_global_positions_have_no_gaps(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = ordinal(df, ["k"], num_partitions=9).select("k", "position").collect()
    assert sorted((r["k"], r["position"]) for r in got) == [(k, k + 1) for k in range(5000)]
