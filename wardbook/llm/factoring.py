"""Remove passages that an earlier document already has, by relative Lempel-Ziv parsing.

Documents lie in blocks ordered by key. The blocks are the references: each is
indexed by the fingerprints of all its phrases (windows of ``phrase_words``
words). Every phrase of a document is looked up in all blocks. A factor copies
words for as long as the same block is the first to have the next phrase. Every
factor is at least a phrase long, and the words in between are new.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm import rolling
from wardbook.llm.ordering import in_blocks, read_table
from wardbook.llm.runs import bucket_edges, covered, ordered, pack_run, ranks, slabs, unpack_run


def _phrases(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every phrase of a block its fingerprint, text number and first word; and each text's number of words."""
    found, counts = [], np.zeros(len(texts), np.int64)
    for first, last, data, begins in slabs(texts):
        start, end = rolling.words(data)
        owner = np.searchsorted(begins, start, "right") - 1
        counts[first:last] = np.bincount(owner, minlength=last - first)
        if len(start) < length:
            continue
        hashes = rolling.windows(rolling.running(rolling.mix(rolling.between(rolling.running(data), start, end))), length)
        whole = owner[: len(hashes)] == owner[length - 1 :]
        number = np.arange(len(start)) - np.concatenate(([0], np.cumsum(counts[first:last])))[owner]
        found.append((hashes[whole], owner[: len(hashes)][whole] + first, number[: len(hashes)][whole]))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), counts
    return *(np.concatenate(x) for x in zip(*found, strict=True)), counts


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct values, where each occurs first, and each item's place among them."""
    order = np.argsort(hashes, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = hashes[order[1:]] != hashes[order[:-1]]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return hashes[order[new]], order[new], place


def _index(length: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def index(table: pa.Table) -> pa.Table:
        keys, texts = ordered(table)
        distinct = _distinct(_phrases(texts, length)[0])[0]
        edges = bucket_edges(distinct, buckets)
        full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
        runs = [pack_run(distinct[edges[b] : edges[b + 1]]) for b in full]
        return pa.table({"bucket": pa.array(full, pa.int32()), "block": pa.array([table["block"][0].as_py()] * len(full), pa.int32()), "run": pa.array(runs, pa.binary())})

    return index


def _first_blocks(table: pa.Table) -> pa.Table:
    """For every run of a bucket, the first block that has each of its phrases."""
    table = table.sort_by("block")
    blocks = np.array(table["block"].to_pylist(), np.int32)
    runs = [unpack_run(r.as_py()) for r in table["run"]]
    owner = np.repeat(blocks, [len(r) for r in runs])
    _, first, place = _distinct(np.concatenate(runs))
    sources = owner[first][place].astype("<i4")
    ends = np.cumsum([0, *map(len, runs)])
    answers = []
    for i, block in enumerate(blocks):
        own = sources[ends[i] : ends[i + 1]]
        seen = own < block
        answers.append(len(own).to_bytes(4, "little") + np.packbits(seen).tobytes() + own[seen].tobytes())
    return pa.table({"block": pa.array(blocks), "bucket": table["bucket"], "answer": pa.array(answers, pa.binary())})


def _read_answers(table: pa.Table, block: int) -> np.ndarray:
    """The first block of each distinct phrase, in the order in which the block sent them."""
    parts = [np.empty(0, np.int32)]
    for answer in table.sort_by("bucket")["answer"].to_pylist():
        size = int.from_bytes(answer[:4], "little")
        seen = np.unpackbits(np.frombuffer(answer, np.uint8, (size + 7) // 8, 4), count=size).astype(bool)
        source = np.full(size, block, np.int32)
        source[seen] = np.frombuffer(answer, "<i4", offset=4 + (size + 7) // 8)
        parts.append(source)
    return np.concatenate(parts)


def factor_documents(df: DataFrame, key: str, text: str, *, phrase_words: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Per row: ``n_words``, its ``factors`` and the text ``kept`` without them.

    A word goes if some phrase over it also begins in a row with a smaller key.
    Words are runs of anything but ASCII white space; kept words are joined by
    one space. Each factor has the number of its first word, its length and the
    reference block that it copies. Null texts have no words. Rows with equal
    keys don't count as earlier than each other; null keys come last. Other
    columns are left out.
    """
    key_type = df.schema[key].dataType
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed, blocks = in_blocks(rows, "key", "text", block_bytes)
    placed = placed.select("block", "key", "text")
    index = placed.groupBy("block").applyInArrow(_index(phrase_words, blocks), "bucket int, block int, run binary")
    answers = index.groupBy("bucket").applyInArrow(_first_blocks, "block int, bucket int, answer binary")

    def parse(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys, texts = ordered(table)
        block = table["block"][0].as_py()
        hashes, owner, number, counts = _phrases(texts, phrase_words)
        _, first, place = _distinct(hashes)
        rank = ranks(keys)
        source = _read_answers(replies, block)[place] if len(place) else np.empty(0, np.int32)
        known = (source < block) | (rank[owner] > rank[owner[first][place]])
        text_start = np.concatenate(([0], np.cumsum(counts)))
        at, source, owner = (text_start[owner] + number)[known], source[known], owner[known]
        gone = covered(at, phrase_words, int(text_start[-1]))
        # A factor goes on while the next phrase is in the same reference block.
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (source[1:] != source[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(new)
        until = np.append(begin[1:], len(at))[: len(begin)] - 1
        spans = np.searchsorted(owner[begin], np.arange(len(texts) + 1))
        starts = at[begin] - text_start[owner[begin]]
        lengths = at[until] - at[begin] + phrase_words if len(begin) else at[begin]
        factors = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(source[begin], pa.int32())], names=["start", "words", "block"])
        kept, removed = [], np.add.reduceat(np.append(gone, False).astype(np.int64), text_start[:-1]) * (counts > 0)
        for i, data in enumerate(texts):
            parts = data.split()
            kept.append(b" ".join(compress(parts, ~gone[text_start[i] : text_start[i + 1]]) if removed[i] else parts))
        return pa.table(
            {
                key: pa.array(keys, table["key"].type),
                "n_words": pa.array(counts),
                "n_removed": pa.array(removed, pa.int64()),
                "factors": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), factors),
                "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            }
        )

    factor = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("words", T.LongType()), T.StructField("block", T.IntegerType())]))
    fields = [(key, key_type), ("n_words", T.LongType()), ("n_removed", T.LongType()), ("factors", factor), ("kept", T.StringType())]
    return placed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, T.StructType([T.StructField(*f) for f in fields]))


def drop_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 13-word phrases that earlier documents have."""
    found = factor_documents(read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
