"""Pack whole documents into as few sequences as possible.

Best-fit decreasing: the longest document goes first, each into the open
sequence with the least room that still holds it. A segment tree over the
remaining capacities finds that room in logarithmic time. Documents of one
length are interchangeable, so the plan is made from the number of documents of
each length: it equals packing all documents one by one, and its size depends
on the length of a sequence, not on the number of documents.
"""

from __future__ import annotations

import functools
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.ordering import read_table
from wardbook.session import ensure_checkpoint_dir

# Printable Latin characters, none of which combine: normalizing only lower-cases them.
LATIN = re.compile("[!-~\u00a1-\u00ac\u00ae-\u024f]*")
LATIN_TEXT = re.compile("[\t\n\r -~\u00a1-\u00ac\u00ae-\u024f]*")
# Byte-level vocabularies write printable bytes as themselves and the others, in order, as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_NAMES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - PRINTABLE))}
# Remembered parts of texts are forgotten when they take this much.
CACHE_BYTES = 384 << 20


class WordTokenizer:
    """Token ids of a vocabulary that drops white space, as little-endian 32-bit numbers.

    Such a vocabulary never joins characters across white space, so a text's
    ids are those of its parts between ASCII white space. Parts are encoded
    together when they are first met, and remembered.
    """

    def __init__(self, tokenizer_json: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.bpe = self.tokenizer.model
        described = json.loads(tokenizer_json)
        self.added = re.compile("|".join(re.escape(t["content"]) for t in described["added_tokens"]) or "(?!)")
        self.words_of = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.held = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held > CACHE_BYTES:
            self.parts, self.words, self.held = {}, {}, 0
        lowered = (t.lower() if LATIN_TEXT.fullmatch(t) and not self.added.search(t) else t for t in texts)
        split = [t.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") for t in lowered]
        self._learn_parts(set().union(*split).difference(self.parts))
        return [b"".join(map(self.parts.__getitem__, parts)) for parts in split]

    def _learn_parts(self, new: set[str]) -> None:
        plain = {part: self.words_of(part.lower()) for part in new if LATIN.fullmatch(part) and not self.added.search(part)}
        self._learn_words(set().union(*plain.values()).difference(self.words))
        for part, words in plain.items():
            self.parts[part] = b"".join(map(self.words.__getitem__, words))
        for part in new.difference(plain):
            self.parts[part] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        self.held += sum(150 + 5 * len(part) for part in new)

    def _learn_words(self, new: set[str]) -> None:
        tokenize = self.bpe.tokenize
        for word in new:
            named = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_NAMES)
            self.words[word] = array("I", [token.id for token in tokenize(named)]).tobytes()
        self.held += sum(150 + 5 * len(word) for word in new)


@functools.lru_cache(1)
def tokenizer_of(tokenizer_json: bytes) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that they share the parts it knows."""
    return WordTokenizer(tokenizer_json)


class Capacities:
    """A segment tree over capacities that tells which of them some open sequence has."""

    def __init__(self, largest: int):
        self.leaves = 1 << largest.bit_length()
        self.filled = [False] * (2 * self.leaves)

    def mark(self, capacity: int, filled: bool) -> None:
        node = capacity + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def tightest(self, need: int) -> int | None:
        """The least capacity of at least ``need``."""
        node = need + self.leaves
        while not self.filled[node]:
            while node & 1:  # nothing to the right below this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


class Run(NamedTuple):
    """Where equally long pieces go: those from ``rank`` on, ``each`` to a sequence, from ``sequence`` on."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_runs(counts: dict[int, int], size: int) -> list[Run]:
    """Best-fit decreasing for ``counts`` pieces of each length, none longer than ``size``."""
    tree = Capacities(size)
    open_by_capacity: dict[int, list[tuple[int, int]]] = {}
    runs, opened = [], 0

    def put(capacity: int, first: int, end: int) -> None:
        if first < end and capacity:
            open_by_capacity.setdefault(capacity, []).append((first, end))
            tree.mark(capacity, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, first = size, opened
                opened = end = first + -(-left // (size // length))
            else:
                first, end = open_by_capacity[capacity].pop()
                if not open_by_capacity[capacity]:
                    tree.mark(capacity, False)
            # A sequence that takes a piece has the least room from then on, so it takes more until it is full.
            each = min(capacity // length, left)
            sequences = min(end - first, left // each)
            runs.append(Run(length, rank, first, each, size - capacity))
            put(capacity - each * length, first, first + sequences)
            put(capacity, first + sequences, end)
            rank += sequences * each
            left -= sequences * each
    return runs


def pack_whole(df: DataFrame, key: str, text: str, tokenizer: str, *, size: int = 4096, end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: which sequence it lies in, and where.

    ``tokenizer`` is the path of a vocabulary in JSON that drops white space; it
    is read once and sent to the tasks. A document is its text's ids and
    ``end_id``, so a null or empty text has one token. Documents longer than
    ``size`` are cut into pieces of that length, the last one may be shorter;
    all others stay whole, however long the text. Equal rows are packed each
    for itself; keys may be null and of any type. Other columns are ignored,
    whatever their names. Sequence ids are gapless from 0. An empty table gives
    no rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    with open(tokenizer, "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    longs = ["piece", "start", "length", "ids_crc32", "part", "nth"]
    fields = [T.StructField("key", rows.schema["key"].dataType), *(T.StructField(n, T.LongType()) for n in longs)]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = tokenizer_of(vocabulary.value).encode, TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                of, found = [], []
                for i, ids in enumerate(encode(some.column(1).to_pylist())):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids) // 4, size)):
                        one = ids[4 * start : 4 * (start + size)]
                        length = len(one) // 4
                        of.append(i)
                        found.append((piece, start, length, zlib.crc32(one), part, seen[length], np.frombuffer(one, "<i4") if with_ids else None))
                        seen[length] += 1
                *numbers, ids = zip(*found, strict=True)
                columns = [some.column(0).take(pa.array(of)), *(pa.array(x, pa.int64()) for x in numbers)]
                columns += [pa.array(ids, pa.list_(pa.int32()))] if with_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    # Stored, since a piece's number among the equally long ones of its task must not change.
    pieces = rows.mapInArrow(cut, T.StructType(fields)).checkpoint()
    spread = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spread = spread.select("length", "part", "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in spread.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    most = max(counts.values(), default=0)
    plan = df.sparkSession.sparkContext.broadcast(np.array(sorted(plan_runs(counts, size)), np.int64).reshape(-1, 5))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        starts = runs[:, 0] * most + runs[:, 1]  # in order of length and rank
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            _, first_rank, first, each, offset = runs[np.searchsorted(starts, length * most + rank, "right") - 1].T
            nth = rank - first_rank
            placed = {"sequence_id": first + nth // each, "offset": offset + nth % each * length}
            yield pa.RecordBatch.from_arrays([batch.column(n) if n not in placed else pa.array(placed[n]) for n in names], names=names)

    names = ["key", *longs[:4], "sequence_id", "offset"] + (["ids"] if with_ids else [])
    types = {f.name: f.dataType for f in fields}
    ranked = pieces.join(spread.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth")).drop("before", "nth", "part")
    schema = T.StructType([T.StructField(n, types.get(n, T.LongType())) for n in names])
    return ranked.mapInArrow(place, schema).withColumnRenamed("key", key)


def pack_documents_whole(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in as few sequences of at most 4096 tokens as best fit finds.

    ``tokenizer`` defaults to word_bpe_49k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_whole(read_table(spark, data_dir, "documents"), "doc_id", "text", path, with_ids=False)
