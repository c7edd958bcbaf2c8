"""Pack tokenized examples into training sequences under several limits at once.

Vector bin packing: an example uses up tokens, one segment and loss-bearing
tokens. An open sequence takes the waiting example whose needs point most the
way of the room that is left (largest dot product). When nothing fits whole, an
example is cut to fill the sequence.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm.ordering import read_table

# How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPLIT_RUNS = SPLIT.removesuffix(r"|\s+") + r"|\s+(?!\S)|\s+"
RUN_OF_SPACE = re.compile(r"\s\s")


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


def byte_ranks(tokenizer_json: bytes) -> dict[bytes, int]:
    """The merge ranks of a byte-level vocabulary, by the bytes of each token.

    The file writes printable bytes as themselves and the others, in order,
    as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(tokenizer_json)
    added = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}


class ByteTokenizer:
    """Token ids of a byte-level vocabulary.

    The names of its added tokens, such as an end-of-text mark, stand for these
    tokens wherever a text has them; the parts between are encoded each for
    itself. Only parts with runs of white space need the slower split with
    look-ahead.
    """

    def __init__(self, tokenizer_json: bytes):
        import tiktoken

        ranks = byte_ranks(tokenizer_json)
        self.plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.runs = tiktoken.Encoding("runs", pat_str=SPLIT_RUNS, mergeable_ranks=ranks, special_tokens={})
        self.added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        names = sorted(self.added, key=len, reverse=True)
        self.names = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None

    def __call__(self, text: str) -> list[int]:
        if self.names is None or not self.names.search(text):
            return self._ordinary(text)
        return [i for part in self.names.split(text) for i in ([self.added[part]] if part in self.added else self._ordinary(part))]

    def _ordinary(self, text: str) -> list[int]:
        return (self.runs if RUN_OF_SPACE.search(text) else self.plain).encode_ordinary(text)


@dataclass
class Example:
    """A tokenized example; the tokens before ``loss_from`` bear no loss."""

    key: object
    ids: np.ndarray
    loss_from: int = 0
    start: int = 0  # where its next piece begins

    def loss(self, end: int) -> int:
        return max(0, end - max(self.start, self.loss_from))


@dataclass
class Packer:
    """Packs a stream of examples; at most ``waiting`` of them are held."""

    limits: Limits
    first_id: int
    waiting: int = 2048
    pool: list[Example] = field(default_factory=list)
    made: int = 0

    def add(self, example: Example) -> Iterator[tuple]:
        room = min(self.limits.tokens, self.limits.loss_tokens)
        while len(example.ids) - example.start >= room:
            yield self._piece(example, example.start + room, self.first_id + self.made, 0)
            self.made += 1
        if example.start < len(example.ids):
            self.pool.append(example)
        if len(self.pool) >= self.waiting:
            yield from self._pack(self.waiting // 2)

    def finish(self) -> Iterator[tuple]:
        yield from self._pack(0)

    def _piece(self, example: Example, end: int, sequence: int, offset: int) -> tuple:
        ids = example.ids[example.start : end]
        out = (example.key, example.start, len(ids), ids, len(example.ids), sequence, offset)
        example.start = end
        return out

    def _pack(self, keep: int) -> Iterator[tuple]:
        """Close sequences until at most ``keep`` examples wait."""
        most = np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens], float)
        pool = self.pool
        needs = np.array([(len(e.ids) - e.start, 1, e.loss(len(e.ids))) for e in pool], float).reshape(-1, 3) / most
        live = np.ones(len(pool), bool)
        left = len(pool)
        while left > keep:
            room, offset = most.copy(), 0
            while left and room[0] >= 1 and room[1] >= 1:
                free = room / most + 1e-9
                fits = live & (needs <= free).all(axis=1)
                if room[1] == 1 and left > 1:  # the last segment should fill the sequence
                    fits &= needs[:, 0] >= room[0] / most[0] - 1e-9
                score = needs @ free
                best = int(np.argmax(np.where(fits, score, -1)))
                if fits[best]:
                    end = len(pool[best].ids)
                else:
                    best = int(np.argmax(np.where(live, needs[:, 0], -1)))
                    example = pool[best]
                    end = min(example.start + int(room[0]), max(example.start, example.loss_from) + int(room[2]), len(example.ids))
                    if end == example.start:
                        break
                example = pool[best]
                loss = example.loss(end)
                piece = self._piece(example, end, self.first_id + self.made, offset)
                yield piece
                offset += piece[2]
                room -= (piece[2], 1, loss)
                if end == len(example.ids):
                    live[best] = False
                    left -= 1
                else:
                    needs[best] = np.array((end and len(example.ids) - end, 1, example.loss(len(example.ids)))) / most
            self.made += 1
        self.pool = [e for e, alive in zip(pool, live, strict=True) if alive]


def pack_examples(
    df: DataFrame, key: str, text: str, tokenizer: str, *, prompt: str | None = None, end_id: int = 1, limits: Limits = Limits(), with_ids: bool = True
) -> DataFrame:
    """One row per piece of an example: which sequence it lies in, and where.

    ``tokenizer`` is the path of a byte-level vocabulary in JSON, read once and
    sent to the tasks. An example is its prompt, whose tokens bear no loss, its
    text and ``end_id``. Null texts and prompts count as empty, so every row
    has at least one token; equal rows are packed each for itself. Every task
    packs its own rows and leaves at most one sequence unfilled. Sequence ids
    are unique, not gapless. An empty table gives no rows.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = df.sparkSession.sparkContext.broadcast(file.read())
    columns = [F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")]
    if prompt:
        columns.append(F.coalesce(F.col(prompt), F.lit("")).alias("prompt"))
    rows = df.select(*columns)
    longs = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    fields = [T.StructField(key, rows.schema["key"].dataType), *(T.StructField(n, T.LongType()) for n in longs)]
    fields += [T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []

    def to_batch(pieces: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        keys, starts, lengths, ids, totals, sequences, offsets = zip(*pieces, strict=True)
        columns = [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())]
        columns += [pa.array(x, pa.int64()) for x in (totals, sequences, offsets)]
        if with_ids:
            ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, pieces = ByteTokenizer(vocabulary.value), Packer(limits, TaskContext.get().partitionId() << 40), []
        key_type = None
        for batch in batches:
            key_type = batch.schema.field(0).type
            prompts = batch.column(2) if prompt else None
            for i, (k, x) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                before = encode(prompts[i].as_py()) if prompts is not None else []
                ids = np.array([*before, *encode(x.as_py()), end_id] if before else encode(x.as_py()) + [end_id], "<u4")
                pieces.extend(packer.add(Example(k.as_py(), ids, len(before))))
                if len(pieces) >= 4096:
                    yield to_batch(pieces, key_type)
                    pieces = []
        pieces.extend(packer.finish())
        if pieces:
            yield to_batch(pieces, key_type)

    return rows.mapInArrow(pack, T.StructType(fields))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of at most 2048 tokens.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_examples(read_table(spark, data_dir, "documents"), "doc_id", "text", path, with_ids=False)
