"""Ranked search for many queries at once.

Queries share terms, so they are evaluated together. Terms that the same
queries hold form one set; sets that most queries hold come first, and queries
that begin with the same sets share that beginning. For every document the sets
are summed once, then each shared beginning once, and a query's score is read
where its path ends. All scores are whole numbers, so the order of adding
doesn't matter.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.llm.ordering import read_table
from wardbook.llm.words import split_words

# Queries evaluated together: what a task must hold grows with their number.
BLOCK = 2000
DOCUMENTS = 256


@dataclass
class SharedQueries:
    """How the scores of queries are put together from those of terms.

    ``terms`` lists the terms set by set, ``sets`` where each set begins. A step
    of ``levels`` adds sets to the sums of the level before; ``ends`` names the
    level and place where each query's score stands.
    """

    terms: list[bytes]
    sets: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    ends: list[tuple[np.ndarray, np.ndarray]]


def share(queries: list[set[bytes]]) -> SharedQueries:
    """Mine the term sets that queries share and the beginnings that they have in common."""
    holders = defaultdict(list)
    for query, terms in enumerate(queries):
        for term in terms:
            holders[term].append(query)
    together = defaultdict(list)
    for term in sorted(holders):
        together[tuple(holders[term])].append(term)
    order = sorted(together, key=lambda who: (-len(who), who))
    paths = [[] for _ in queries]
    for number, who in enumerate(order):
        for query in who:
            paths[query].append(number)
    sizes = [len(together[who]) for who in order]
    shared = SharedQueries([t for who in order for t in together[who]], np.cumsum([0, *sizes])[:-1], [], [])
    at = {query: 0 for query, path in enumerate(paths) if path}
    depth = 0
    while at:
        places: dict[tuple[int, int], int] = {}
        moved = {q: places.setdefault((before, paths[q][depth]), len(places)) for q, before in at.items()}
        before, added = zip(*places, strict=True)
        shared.levels.append((np.array(before), np.array(added)))
        depth += 1
        done = [q for q in moved if len(paths[q]) == depth]
        shared.ends.append((np.array(done, int), np.array([moved[q] for q in done], int)))
        at = {q: place for q, place in moved.items() if len(paths[q]) > depth}
    return shared


def combine(shared: SharedQueries, terms: np.ndarray, queries: int) -> np.ndarray:
    """Scores of all queries (rows) for some documents, from those of the terms."""
    scores = np.zeros((queries, terms.shape[1]), np.int64)
    if not len(shared.sets):
        return scores
    sets = np.add.reduceat(terms, shared.sets, axis=0)
    sums = np.zeros((1, terms.shape[1]), np.int64)
    for (before, added), (query, place) in zip(shared.levels, shared.ends, strict=True):
        sums = sums[before] + sets[added]
        scores[query] = sums[place]
    return scores


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best(found: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows (query, score, document) of each query, highest first, ties by document."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - starts < top]


def _statistics(terms: list[bytes]):
    """Per task: the documents that hold each term, then the documents with a term and the number of all terms."""
    number = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                words = Counter(split_words(text.as_py()))
                documents += bool(words)
                length += words.total()
                holding.update(number[w] for w in words.keys() & number.keys())
        holding[len(terms)], holding[len(terms) + 1] = documents, length
        yield pa.RecordBatch.from_arrays([pa.array(holding.keys(), pa.int64()), pa.array(holding.values(), pa.int64())], names=["term", "n"])

    return count


def _search(shared: SharedQueries, weights: np.ndarray, queries: int, documents: int, length: int, top: int):
    number = {term: i for i, term in enumerate(shared.terms)}

    def scored(keys: list[int], texts: list[bytes | None]) -> np.ndarray:
        counts = np.zeros((len(weights), len(texts)), np.int64)
        sizes = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = Counter(split_words(text))
            sizes[i] = words.total()
            for word in words.keys() & number.keys():
                counts[number[word], i] = words[word]
        term, doc = np.nonzero(counts)
        tf, m = counts[term, doc], 10 + 90 * sizes[doc] * documents // length if length else 10
        counts[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        scores = combine(shared, counts, queries)
        query, doc = np.nonzero(scores)
        return np.stack([query, scores[query, doc], np.array(keys, np.int64)[doc]], axis=1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, 3), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                some = batch.slice(at, DOCUMENTS)
                found = best(np.concatenate([found, scored(some.column(0).to_pylist(), some.column(1).to_pylist())]), top)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["query", "score", "doc"])

    return search


def search_terms(docs: DataFrame, key: str, text: str, items: DataFrame, item: str, item_text: str, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item that share terms with it: item, rank, document key and score.

    Terms are runs of ASCII letters, digits and characters outside ASCII; only
    A to Z are lower-cased. A term counts more the fewer documents hold it, and
    less in long documents. Equal scores are ordered by key. ``key`` must hold
    whole numbers; documents without one count in the statistics but can't be
    found. Null and empty texts have no terms; an item without terms has no
    results. Repeated documents are ranked each for itself, and so are repeated
    items. Other columns are ignored, whatever their names.

    Documents are read once for each 2000 items, and twice for the scores: the
    items of one such block are what the driver and the tasks hold.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    asked = items.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text"))
    blocks = max(1, -(-asked.count() // BLOCK))
    block_of = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    result = None
    for block in range(blocks):
        queries = asked.where(block_of == block).collect()
        found = _search_block(spark, rows, [set(split_words(q["text"])) for q in queries], top)
        names = spark.createDataFrame([(i, q["item"]) for i, q in enumerate(queries)], f"query long, item {asked.schema['item'].dataType.simpleString()}")
        named = found.join(F.broadcast(names), "query").select(F.col("item").alias(item), "rank", F.col("doc").alias(key), "score")
        result = named if result is None else result.unionByName(named)
    return result


def _search_block(spark: SparkSession, rows: DataFrame, queries: list[set[bytes]], top: int) -> DataFrame:
    shared = share(queries)
    terms = len(shared.terms)
    counted = rows.select("text").mapInArrow(_statistics(shared.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = dict(counted.collect())  # a row for each term of the block, and two more
    documents, length = counts.get(terms, 0), counts.get(terms + 1, 0)
    weights = np.array([term_weight(documents, counts.get(i, 0)) for i in range(terms)], np.int64)
    found = rows.where(F.col("doc").isNotNull()).mapInArrow(_search(shared, weights, len(queries), documents, length, top), "query long, score long, doc long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in wording to each benchmark item, to find leaked ones."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = search_terms(docs, "doc_id", "text", items, "item_id", "text")
    return found.select("item_id", "rank", "doc_id", "score")
