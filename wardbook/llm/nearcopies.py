"""Group documents whose sets of word shingles are alike, by b-bit MinHash.

1. A document keeps the low ``BITS`` bits of its set's minima under ``HASHES``
   hash functions, and bands of whole minima. Equal sets are brought together
   at once and only one of them goes on.
2. Documents that share a band are candidates. Packed signatures are compared
   by bit counts, corrected for minima that agree by chance, and each document
   is confirmed on the full sets with the likest ones it met. That links most
   of a group with a few comparisons each.
3. What is still apart although it shares a band is compared again. The bands
   with the same largest component form a hub; the documents outside that
   component meet all others of the hub, in slices of bounded size, and are
   confirmed there. So no link is left out because a group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm import rolling
from wardbook.llm.ordering import read_table
from wardbook.llm.runs import slabs
from wardbook.session import ensure_checkpoint_dir

HASHES, BITS = 256, 4
BANDS, BAND_ROWS = 20, 4
SLICE = 2048
# A link may look this much less alike by signature than it is: over 5 standard deviations.
MARGIN = 0.15
FACTORS = (np.random.default_rng(11).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)).astype(np.uint32)
LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit hash of every distinct shingle, in order.

    A-Z are lower-cased. A text with fewer words is one shingle; one without
    words has none.
    """
    owners, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for first, _, data, begins in slabs(texts):
        data = np.frombuffer(data.tobytes().translate(LOWER), np.uint8)
        start, end = rolling.words(data)
        if not len(start):
            continue
        owner = np.searchsorted(begins, start, "right") - 1
        sums = rolling.running(rolling.mix(rolling.between(rolling.running(data), start, end)))
        until = np.minimum(np.arange(len(start)) + words, np.searchsorted(owner, owner, "right"))
        opens = np.concatenate(([True], owner[1:] != owner[:-1]))
        whole = (until - np.arange(len(start)) == words) | opens
        at = np.flatnonzero(whole)
        hashes, owner = rolling.mix(rolling.between(sums, at, until[at])), owner[at]
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        owners.append(owner[new] + first)
        found.append(hashes[new])
    return np.concatenate(owners), np.concatenate(found)


def signatures(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text with shingles: packed low bits of its minima, and its bands."""
    starts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
    low = (hashes >> np.uint64(16)).astype(np.uint32)
    minima = np.stack([np.minimum.reduceat(low * a, starts) for a in FACTORS], axis=1)
    bits = (minima >> np.uint32(3)).astype(np.uint8) & (2**BITS - 1)
    packed = bits[:, ::2] << BITS | bits[:, 1::2]
    rows = minima[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    bands = np.zeros(rows.shape[:2], np.uint64)
    for i in range(BAND_ROWS):
        bands = rolling.mix(bands * np.uint64(31) + rows[:, :, i] + np.uint64(i + 1))
    return packed, bands ^ np.arange(BANDS, dtype=np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The likeness of packed signatures, given as 64-bit words along the last axis."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    apart = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=-1, dtype=np.int64)
    chance = 2.0**-BITS
    return ((1 - apart / HASHES) - chance) / (1 - chance)


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), 512):
                batch = whole.slice(begin, 512)
                owner, hashes = shingles([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], words)
                size = np.bincount(owner, minlength=len(batch))
                packed, bands, names = [None] * len(batch), [[]] * len(batch), np.zeros(len(batch), np.uint64)
                if len(owner):
                    np.add.at(names, owner, rolling.mix(hashes + np.uint64(1)))
                    for i, p, b in zip(np.flatnonzero(size).tolist(), *signatures(owner, hashes), strict=True):
                        packed[i], bands[i] = p.tobytes(), b.view(np.int64)
                columns = [batch.column(0), pa.array(size, pa.int64()), pa.array(names.view(np.int64)), pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "size", "name", "signature", "bands"])

    return sign


def _shingle_sets(words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, len(whole), 512):
                batch = whole.slice(begin, 512)
                owner, hashes = shingles([t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()], words)
                ends = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["key", "set"])

    return collect


def _words_of(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(len(column), -1)


def _likest(least: float):
    """For every row of a slice, the likest row before it, if like enough."""

    def likest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "slice", "key"])
        keys, packed, out = rows["key"].to_numpy(), _words_of(rows["signature"]), []
        bands, slices = rows["band"].to_numpy(), rows["slice"].to_numpy()
        opens = np.flatnonzero(np.concatenate(([True], (bands[1:] != bands[:-1]) | (slices[1:] != slices[:-1]), [True])))
        # Second rows have one row before them; they are compared all at once.
        second = opens[:-1][np.diff(opens) > 1] + 1
        near = estimate(packed[second - 1], packed[second])
        out = [*zip(keys[second - 1][near >= least], keys[second][near >= least], near[near >= least], strict=True)]
        for begin, end in zip(opens[:-1].tolist(), opens[1:].tolist(), strict=True):
            for i in range(begin + 2, end):
                near = estimate(packed[begin:i], packed[i])
                best = int(near.argmax())
                if near[best] >= least:
                    out.append((keys[begin + best], keys[i], near[best]))
        return pd.DataFrame(out, columns=["a", "b", "near"])

    return likest


def _still_linked(least: float, percent: int):
    """Confirmed links between the queries and the members of each slice, one for each other component."""

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        rows["set"] = [x.view(np.uint64) for x in rows["set"]]  # sorted as unsigned numbers
        for _, part in rows.groupby(["hub", "member_slice", "query_slice"], sort=False):
            queries, members = part[part["query"]], part[~part["query"]]
            if not len(queries) or not len(members):
                continue
            keys, component, sets = members["key"].to_numpy(), members["component"].to_numpy(), members["set"].to_numpy()
            packed, sizes = _words_of(members["signature"]), np.array([len(x) for x in sets])
            for key, own, mine, signature in zip(queries["key"], queries["component"], queries["set"], _words_of(queries["signature"]), strict=True):
                near = estimate(packed, signature)
                short, long = np.minimum(sizes, len(mine)), np.maximum(sizes, len(mine))
                found = {own}
                maybe = np.flatnonzero((near >= least) & (component != own) & (100 * short >= percent * long))
                for i in maybe[np.argsort(-near[maybe])].tolist():
                    if component[i] not in found:
                        at = np.searchsorted(mine, sets[i])
                        both = int((mine[np.minimum(at, len(mine) - 1)] == sets[i]).sum())
                        if 100 * both >= percent * (len(mine) + sizes[i] - both):
                            found.add(component[i])
                            out.append((key, keys[i]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return linked


def _in_parts(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """Add ``part``: many small groups of equal ``columns`` for one call, about ``rows`` rows of stored ``df``."""
    return df.withColumn("part", F.pmod(F.xxhash64(*columns), F.lit(df.count() // rows + 1)))


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(key, component): the least key that can be reached over links (a, b).

    Every node points to the least node it knows. Each round it looks at its
    neighbours' pointers and then at its pointer's pointer, so distances halve.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct().checkpoint()
    linked = both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("b")).select("key", F.least("key", "b").alias("component")).checkpoint()
    while True:
        seen = both.join(linked, both["b"] == linked["key"]).groupBy(F.col("a").alias("key")).agg(F.min("component").alias("seen"))
        least = linked.join(seen, "key").select("key", F.least("component", "seen").alias("least"), F.col("component").alias("before"))
        target = linked.select(F.col("key").alias("least"), F.col("component").alias("further"))
        moved = least.join(target, "least", "left").select("key", "before", F.least("least", "further").alias("component")).checkpoint()
        linked = moved.select("key", "component")
        if moved.filter(F.col("component") != F.col("before")).isEmpty():
            break
    return nodes.select("key").join(linked, "key", "left").select("key", F.coalesce("component", "key").alias("component"))


def near_copies(df: DataFrame, key: str, text: str, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``n_shingles``, and as ``component`` the least key of its group.

    Two rows are linked if their sets of ``words``-word shingles share at least
    ``percent`` of their union; a group is all that can be reached over links.
    ``key`` is an integer and names a row; rows without one are linked with
    nothing and have no component, and rows that repeat a key count as one node.
    Texts that are null or without words are linked with nothing. Other columns
    are left out.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs, signature = rows.filter("key is not null"), "key long, size long, name long, signature binary, bands array<long>"
    signed = docs.mapInArrow(_sign(words), signature).checkpoint()
    nameless = rows.filter("key is null").mapInArrow(_sign(words), signature)
    least = percent / 100 - MARGIN

    # Equal sets are one node from here on.
    first = signed.filter("size > 0").groupBy("name", "size").agg(F.min("key").alias("node"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
    banded = first.select(F.col("node").alias("key"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("many")).filter("many > 1")
    slices = F.ceil(F.col("many") / SLICE).cast("int")
    met = banded.join(shared, "band").withColumn("slices", slices).withColumn("slice", F.pmod(F.xxhash64("key", "band"), F.col("slices")).cast("int"))
    met = met.join(first.select(F.col("node").alias("key"), "signature"), "key").select("band", "slice", "slices", "key", "signature").checkpoint()

    pairs = _in_parts(met, 20_000, "band", "slice").groupBy("part").applyInPandas(_likest(least), "a long, b long, near double")
    best = pairs.groupBy("b").agg(F.max_by("a", "near").alias("a")).checkpoint()

    # Full sets, only of documents that share a band.
    wanted = met.select("key").distinct()
    sets = docs.join(wanted, "key", "left_semi").mapInArrow(_shingle_sets(words), "key long, set array<long>").dropDuplicates(["key"]).checkpoint()
    links = _confirmed(best, sets, percent).checkpoint()
    nodes = met.select("key").distinct()
    known = components(nodes, links).checkpoint()

    labelled = met.join(known, "key").select("band", "key", "component")
    sizes = labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("hub"), F.count(F.lit(1)).alias("kinds")).filter("kinds > 1")
    around = labelled.join(mixed.select("band", "hub"), "band").select("hub", "key", "component").distinct().checkpoint()
    outside = F.col("component") != F.col("hub")
    sliced = around.join(
        around.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("members"), F.ceil(F.count_if(outside) / SLICE).cast("int").alias("queries")), "hub"
    )
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    columns = ["hub", "key", "component"]
    members = sliced.select(*columns, F.lit(False).alias("query"), own("members").alias("member_slice"), every("queries").alias("query_slice"))
    queries = sliced.filter(outside).select(*columns, F.lit(True).alias("query"), every("members").alias("member_slice"), own("queries").alias("query_slice"))
    asked = _in_parts(members.union(queries).checkpoint(), 4_000, "hub", "member_slice", "query_slice")
    full = asked.join(sets, "key").join(first.select(F.col("node").alias("key"), "signature"), "key")
    more = full.groupBy("part").applyInPandas(_still_linked(least, percent), "a long, b long")
    final = components(nodes, links.union(more))

    named = signed.join(first.select("name", "size", "node"), ["name", "size"], "left")
    placed = named.join(final.withColumnRenamed("key", "node"), "node", "left")
    component = F.when(F.col("size") > 0, F.coalesce("component", "node")).otherwise(F.col("key"))
    found = placed.select("key", "size", component.alias("component")).union(nameless.select("key", "size", F.col("key").alias("component")))
    return found.withColumnsRenamed({"key": key, "size": "n_shingles"})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike enough."""
    left, right = sets.select(F.col("key").alias("a"), F.col("set").alias("x")), sets.select(F.col("key").alias("b"), F.col("set").alias("y"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b")
    both = F.size(F.array_intersect("x", "y"))
    return joined.filter(100 * both >= percent * (F.size("x") + F.size("y") - both)).select("a", "b")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near copies by four-word shingles; the least id of a group is kept, and so is every row without an id."""
    found = near_copies(read_table(spark, data_dir, "documents"), "doc_id", "text", words=4)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))
