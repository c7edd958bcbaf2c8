"""Nearest neighbours by greedy search in pruned graphs, one for each shard.

Each shard's vectors form a directed graph. New points search the graph built so
far for neighbours; pruning keeps a neighbour only if no kept one is clearly
nearer to it, so edges point in many directions. A query walks every shard's
graph with a beam, and the shards' answers are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.ordering import read_table

DEGREE, BEAM, RELAX = 32, 128, 1.2
ENTRIES = 16


class Graph:
    """A searchable graph over distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.squares = (self.vectors**2).sum(axis=1)
        count = len(vectors)
        self.edges = np.full((count, DEGREE), -1, np.int32)
        order = np.random.default_rng(5).permutation(count)
        self.entries = order[:ENTRIES]
        done = min(count, DEGREE)
        first = order[:done]
        for i, point in enumerate(first):
            self.edges[point, : done - 1] = np.delete(first, i)
        while done < count:
            batch = order[done : done + min(512, done)]
            found, near = self.search(self.vectors[batch])
            self.edges[batch] = self._prune(found, near)
            self._link_back(batch)
            done += len(batch)

    def _distances(self, points: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distances of each row of vectors to the vectors numbered in that row."""
        found = self.vectors[others]
        return (points**2).sum(axis=1)[:, None] + self.squares[others] - 2 * np.einsum("bd,bkd->bk", points, found)

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and squared distances of the ``BEAM`` nearest found, nearest first; -1 where there are fewer."""
        rows = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.vectors) + 1), bool)
        ids = np.full((len(points), BEAM), -1, np.int32)
        near = np.full(ids.shape, np.inf, np.float32)
        ids[:, : len(self.entries)] = self.entries
        near[:, : len(self.entries)] = self._distances(points, np.broadcast_to(self.entries, (len(points), len(self.entries))))
        seen[:, self.entries] = True
        seen[:, -1] = True
        closed = ids < 0
        active = np.arange(len(points))
        while len(active):
            best = np.where(closed[active], np.inf, near[active]).argmin(axis=1)
            going = ~closed[active, best]
            active, best = active[going], best[going]
            if not len(active):
                break
            closed[active, best] = True
            new = self.edges[ids[active, best]]
            known = seen[active[:, None], new]
            seen[active[:, None], new] = True
            seen[:, -1] = True
            gap = np.where(known, np.inf, self._distances(points[active], new))
            all_ids, all_near = np.concatenate((ids[active], new), axis=1), np.concatenate((near[active], gap), axis=1)
            all_closed = np.concatenate((closed[active], known), axis=1)
            keep = np.argpartition(all_near, BEAM - 1, axis=1)[:, :BEAM]
            ids[active], near[active] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(all_near, keep, 1)
            closed[active] = np.take_along_axis(all_closed, keep, 1) | np.isinf(near[active])
        order = np.argsort(near, axis=1, kind="stable")
        near = near[rows, order]
        return np.where(np.isinf(near), -1, ids[rows, order]), near

    def _prune(self, found: np.ndarray, near: np.ndarray) -> np.ndarray:
        """At most ``DEGREE`` of each row's candidates (sorted by distance), none much nearer to a kept one."""
        vectors = self.vectors[found]
        squares = self.squares[found]
        between = squares[:, :, None] + squares[:, None, :] - 2 * vectors @ vectors.transpose(0, 2, 1)
        left = (found >= 0) & np.isfinite(near)
        out, rows = np.full((len(found), DEGREE), -1, np.int32), np.arange(len(found))
        for i in range(DEGREE):
            pick = left.argmax(axis=1)
            some = left[rows, pick]
            if not some.any():
                break
            out[some, i] = found[rows, pick][some]
            left &= ~((RELAX**2 * between[rows, pick] <= near) & some[:, None])
            left[rows, pick] = False
        return out

    def _link_back(self, batch: np.ndarray) -> None:
        """Add edges to the new points from their neighbours, which are pruned again."""
        targets = self.edges[batch]
        source = np.repeat(batch, DEGREE)[targets.ravel() >= 0]
        target = targets.ravel()[targets.ravel() >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        points, first, many = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, many)
        for begin in range(0, int(many.max(initial=0)), DEGREE):
            here = (place >= begin) & (place < begin + DEGREE)
            now = np.unique(target[here])
            found = np.full((len(now), 2 * DEGREE), -1, np.int32)
            found[:, :DEGREE] = self.edges[now]
            found[np.searchsorted(now, target[here]), DEGREE + place[here] - begin] = source[here]
            near = np.where(found >= 0, self._distances(self.vectors[now], found), np.inf)
            order = np.argsort(near, axis=1, kind="stable")
            self.edges[now] = self._prune(np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1))


class Shard:
    """A shard's vectors: equal ones are one point with its least keys."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray, nearest: int):
        order = np.argsort(keys, kind="stable")
        self.vectors, place = np.unique(vectors[order], axis=0, return_inverse=True)
        by_point = np.argsort(place.ravel(), kind="stable")
        starts = np.searchsorted(place.ravel()[by_point], np.arange(len(self.vectors) + 1))
        self.keys = [keys[order][by_point[a : min(b, a + nearest + 1)]] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        self.nearest, self.graph = nearest, Graph(self.vectors)

    def answer(self, keys: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(query, key, distance) of the nearest found for each query but itself, measured on the given vectors."""
        for begin in range(0, len(keys), 256):
            part = vectors[begin : begin + 256]
            found, _ = self.graph.search(part.astype(np.float32))
            for key, vector, points in zip(keys[begin : begin + 256].tolist(), part, found, strict=True):
                points = points[points >= 0]
                gaps = np.sqrt(((self.vectors[points] - vector) ** 2).sum(axis=1))
                best = []
                for i in np.argsort(gaps, kind="stable").tolist():
                    if len(best) > self.nearest and gaps[i] > best[self.nearest][0]:
                        break
                    best += [(float(gaps[i]), other) for other in self.keys[points[i]].tolist() if other != key]
                    best.sort()
                yield from ((key, other, gap) for gap, other in best[: self.nearest])


def _usable(vector: str):
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(df: DataFrame, key: str, vector: str, asked, *, nearest: int = 10, shards: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score) for every row that meets the condition ``asked``.

    Candidates are all rows but the query's own; ``score`` is the Euclidean
    distance in double precision, ties go to the smaller key. ``key`` is an
    integer. Rows without a key and vectors that are null, all zero or hold null
    or non-finite numbers take no part. Vectors are compared with those of their
    own length. Repeated vectors are points of their own in the result.

    Every query asks every shard, so by default shards grow in number only with
    the root of the rows: 16 times more rows are in 4 times as many shards.
    """
    rows = df.filter(F.col(key).isNotNull() & _usable(vector)).select(
        F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(asked, F.lit(False)).alias("asked"), F.size(vector).alias("length")
    )
    shards = shards or max(1, round(math.sqrt(rows.count()) / 16))
    points = rows.select(F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard"), "length", F.lit(False).alias("query"), "key", "vector")
    queries = rows.filter("asked").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "length", F.lit(True).alias("query"), "key", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard and length, its points before its queries."""
        group, points, shard = None, [], None
        for batch in batches:
            heads = list(zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
            cuts = [i for i in range(len(heads)) if i == 0 or heads[i] != heads[i - 1]] + [len(heads)]
            for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
                part = batch.slice(begin, end - begin)
                keys = part.column(3).to_numpy()
                vectors = part.column(4).flatten().to_numpy().reshape(len(part), -1)
                if heads[begin][:2] != group:
                    group, points, shard = heads[begin][:2], [], None
                if not heads[begin][2]:
                    points.append((keys, vectors))
                elif points:
                    shard = shard or Shard(*(np.concatenate(x) for x in zip(*points, strict=True)), nearest)
                    found = list(shard.answer(keys, vectors))
                    if found:
                        columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.float64()), strict=True)]
                        yield pa.RecordBatch.from_arrays(columns, names=["query_id", "vec_id", "score"])

    placed = points.union(queries).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "length", "query")
    found = placed.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)
