"""Fingerprint documents so that two versions show which passages differ.

A fingerprint is an invertible Bloom lookup sketch of the passages' digests:
every digest goes into three cells that keep a count and the digests' exclusive
or. Subtracting two sketches leaves the passages that only one version has, and
peeling cells with a single digest recovers them. If too many differ for the
size, both sketches are made again, larger.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import rolling
from wardbook.llm.ordering import in_blocks, read_table

HASHES = 3
CELLS = 24
FINE_WORDS = 16
MEAN_WORDS = 8
REACH, MEAN_PIECE = 24, 16  # bytes that decide on a cut without white space, and between such cuts


def _pieces(data: np.ndarray, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, with long runs without white space cut where the hash of the bytes just before says so."""
    long = np.flatnonzero(end - start > REACH)
    if not len(long):
        return start, end
    many = end[long] - start[long] - REACH
    at = np.arange(many.sum()) + np.repeat(start[long] + REACH - np.cumsum(many) + many, many)
    at = at[data[at] & 0xC0 != 0x80]  # only between characters
    cuts = at[rolling.mix(rolling.between(sums, at - REACH, at)) % np.uint64(MEAN_PIECE) == 0]
    return np.sort(np.concatenate((start, cuts))), np.sort(np.concatenate((end, cuts)))


def passage_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every passage of the texts, the text's number and a 64-bit digest.

    Passages end at line ends and after every eighth word or so, chosen by the
    word's own hash, so an edit moves no other passage's ends. Pieces of long
    runs without white space, as in Chinese or Thai, count as words. The first words
    are passages of their own; short texts have enough passages that way. The
    second, third, ... of equal passages in a text get digests of their own.
    The top 16 bits of a digest check the others.
    """
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    start, end = rolling.words(data)
    if not len(start):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    sums = rolling.running(data)
    start, end = _pieces(data, sums, start, end)
    owner = np.searchsorted(begins, start, "right") - 1
    at = np.arange(len(start))
    opens = np.concatenate(([True], owner[1:] != owner[:-1]))
    number = at - np.maximum.accumulate(np.where(opens, at, 0))
    lines = np.concatenate(([0], np.cumsum(data == 10)))
    ends = (rolling.mix(rolling.between(sums, start, end)) % np.uint64(MEAN_WORDS) == 0) | (number < FINE_WORDS)
    ends[:-1] |= lines[start[1:]] > lines[end[:-1]]
    ends[-1] = True
    last = np.flatnonzero(ends)
    first = np.concatenate(([0], last[:-1] + 1))
    plain, owner = rolling.mix(rolling.between(sums, start[first], end[last])), owner[first]
    order = np.lexsort((plain, owner))
    plain, owner = plain[order], owner[order]
    at = np.arange(len(plain))
    new = np.concatenate(([True], (plain[1:] != plain[:-1]) | (owner[1:] != owner[:-1])))
    return owner, _checked(plain + (at - np.maximum.accumulate(np.where(new, at, 0))).astype(np.uint64))


def _checked(x: np.ndarray) -> np.ndarray:
    low = x & np.uint64(2**48 - 1)
    return low | (rolling.mix(low) & np.uint64(0xFFFF << 48))


def _places(digests: np.ndarray, row: np.ndarray, cells: int) -> np.ndarray:
    """The digests' cells, one in each third of their text's sketch."""
    third = np.uint64(cells // HASHES)
    spread = rolling.mix(digests)
    return np.stack([((spread >> np.uint64(21 * i)) % third).astype(np.int64) + row * cells + i * int(third) for i in range(HASHES)])


def sketches(owner: np.ndarray, digests: np.ndarray, texts: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Counts and exclusive ors of the digests in each cell; ``cells`` for every text, in a row."""
    counts, keys = np.zeros(texts * cells, np.int64), np.zeros(texts * cells, np.uint64)
    for place in _places(digests, owner, cells):
        counts += np.bincount(place, minlength=len(counts))
        np.bitwise_xor.at(keys, place, digests)
    return counts, keys


def peel(counts: np.ndarray, keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover what subtracted sketches hold: text numbers, digests and signs; and which texts are complete."""
    counts, keys = counts.copy(), keys.copy()
    rows, digests, signs = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    look = np.flatnonzero(np.abs(counts) == 1)
    for _ in range(4 * cells):
        found = keys[look]
        good = _checked(found) == found
        look, found = look[good], found[good]
        places = _places(found, look // cells, cells)
        same = (keys[places] == found) & (np.abs(counts[places]) == 1)
        real = same.any(axis=0) & (places[same.argmax(axis=0), np.arange(len(look))] == look)
        look, found, places = look[real], found[real], places[:, real]
        if not len(look):
            break
        sign = counts[look]
        for place in places:
            np.subtract.at(counts, place, sign)
            np.bitwise_xor.at(keys, place, found)
        rows.append(look // cells)
        digests.append(found)
        signs.append(sign)
        look = np.unique(places)
        look = look[np.abs(counts[look]) == 1]
    whole = ~((counts != 0) | (keys != 0)).reshape(-1, cells).any(axis=1)
    return np.concatenate(rows), np.concatenate(digests), np.concatenate(signs), whole


def differing(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages in which text i of ``a`` and text i of ``b`` differ: i, digest, 1 if it is in ``a`` or -1.

    Pairs whose difference can't be peeled are sketched again, four times larger.
    """
    out, cells, open_ = [], CELLS, np.arange(texts)
    while len(open_):
        number = np.full(texts, -1)
        number[open_] = np.arange(len(open_))
        (na, ka), (nb, kb) = (sketches(number[o][number[o] >= 0], d[number[o] >= 0], len(open_), cells) for o, d in (a, b))
        rows, digests, signs, whole = peel(na - nb, ka ^ kb, cells)
        kept = whole[rows]
        out.append((open_[rows[kept]], digests[kept], signs[kept]))
        open_, cells = open_[~whole], cells * 4
    return tuple(np.concatenate(x) for x in zip(*out, strict=True)) if out else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], texts: int) -> np.ndarray:
    """Shared passages among all passages of each pair of versions; 1 if neither has any."""
    apart = np.bincount(differing(a, b, texts)[0], minlength=texts)
    both = np.bincount(a[0], minlength=texts) + np.bincount(b[0], minlength=texts)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def encode(counts: np.ndarray, keys: np.ndarray) -> list[str]:
    """Each text's sketch as a string."""
    rows = np.concatenate((counts.reshape(-1, CELLS).astype("<u2").view(np.uint8), keys.reshape(-1, CELLS).astype("<u8").view(np.uint8)), axis=1)
    return [base64.b64encode(row.tobytes()).decode() for row in rows]


def edited(text: str, other: str) -> str:
    """``text`` with its last quarter replaced by the beginning of ``other``."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + other[:quarter]


def with_next(df: DataFrame, key: str, text: str, block_bytes: int = 8 << 20) -> DataFrame:
    """Rows (block, closing, key, text) partitioned by block and sorted by key in it.

    The row after a block's last one is the first of the next block; it comes
    once more as the block's ``closing`` row. The last block closes with the
    first row of all. Null keys come last, null texts are empty.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    placed, _ = in_blocks(rows, "key", "text", block_bytes)
    heads = sorted((r["block"], r["key"]) for r in placed.groupBy("block").agg(F.min("key").alias("key")).collect())
    if not heads:
        return placed.withColumn("closing", F.lit(False)).select("block", "closing", "key", "text")
    before = {block: heads[i - 1][0] for i, (block, _) in enumerate(heads)}
    last = max(before)
    key_at = F.array(*[F.lit(dict(heads).get(b)) for b in range(last + 1)])
    before_at = F.array(*[F.lit(before.get(b)) for b in range(last + 1)])
    at = F.col("block") + 1
    is_head = F.element_at(key_at, at).eqNullSafe(F.col("key"))
    here = F.struct(F.col("block"), F.lit(False).alias("closing"))
    there = F.struct(F.element_at(before_at, at).alias("block"), F.lit(True).alias("closing"))
    copies = placed.withColumn("at", F.explode(F.when(is_head, F.array(here, there)).otherwise(F.array(here))))
    return (
        copies.select("at.block", "at.closing", "key", "text").repartitionById(last + 1, F.col("block"))
        .sortWithinPartitions("block", "closing", F.col("key").asc_nulls_last())
    )


RESULT = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows of ``with_next``: each text's fingerprint beside those of its edited text and the next text."""
    names = [column.split()[0] for column in RESULT.split(", ")]
    held, closed = [], None
    for batch in batches:
        for begin in range(0, len(batch), 256):
            for block, closing, key, text in zip(*(c.to_pylist() for c in batch.slice(begin, 256).columns), strict=True):
                if not closing or closed != block:  # of equal closing keys, the first is the next row
                    held.append((closing, key, text))
                closed = block if closing else closed
            if len(held) > 1:
                yield pa.RecordBatch.from_arrays(_compared(held), names=names)
            held = [] if held[-1][0] else held[-1:]


def _compared(rows: list[tuple]) -> list[pa.Array]:
    """Results for every row but the closing ones and the last, which only serve as next texts."""
    texts = [text for _, _, text in rows]
    here = [i for i, (closing, _, _) in enumerate(rows[:-1]) if not closing]
    changed = [edited(texts[i], texts[i + 1]) for i in here]
    owner, digests = passage_digests(texts)
    number = np.full((2, len(rows)), -1)
    number[0, here], number[1, np.array(here) + 1] = np.arange(len(here)), np.arange(len(here))
    mine, following = ((n[owner][n[owner] >= 0], digests[n[owner] >= 0]) for n in number)
    new = passage_digests(changed)
    size = len(here)
    return [
        pa.array([rows[i][1] for i in here], pa.int64()),
        pa.array([len(texts[i]) for i in here], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed]),
        pa.array(encode(*sketches(*mine, size))),
        pa.array(encode(*sketches(*new, size))),
        pa.array(likeness(mine, new, size)),
        pa.array(likeness(mine, following, size)),
    ]


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited text and of the next document."""
    docs = read_table(spark, data_dir, "documents")
    return with_next(docs, "doc_id", "text").mapInArrow(compare_with_edits, RESULT)
