"""Remove long byte strings that already occur earlier in a collection.

Sorting every suffix would move a hundred times the text. Only places that can
match are sorted: each window of ``length`` bytes has an anchor, the 32-byte seed
in it with the least hash, so equal windows have equal seeds. Neighbouring
windows with the same anchor form a chunk, which is a suffix of the text up to
the end of its last window.

1. Blocks exchange the fingerprints of seeds and chunks. A chunk that an earlier
   block has is repeated as a whole; one whose seed nobody else has is new.
2. The others are sorted as strings. Blocks exchange front-coded sorted runs,
   and a loser tree merges them by common prefixes. Windows inside the prefix
   shared with the string before are known; those after it are named by hash.
   The earliest of equal windows stays, the others are repeated.
3. The blocks remove every byte that a repeated window covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardbook.llm import rolling
from wardbook.llm.merging import front_code, merge_runs
from wardbook.llm.ordering import in_blocks, read_table
from wardbook.llm.runs import SLAB_BYTES, bucket_edges, ordered, pack_run, slabs, text_order, unpack_run

SEED = 32
PLACE = np.uint64(2**24 - 1)
NEW, SEEN, OPEN = 0, 1, 2


@dataclass
class Chunks:
    """The chunks of a block in text order, and which of them are the first of their kind."""

    seed: np.ndarray
    name: np.ndarray
    start: np.ndarray  # in the block's texts, one after another
    windows: np.ndarray
    order: np.ndarray  # the distinct chunks by seed and name: where each is first
    place: np.ndarray  # each chunk's number among the distinct ones

    @property
    def first(self) -> np.ndarray:
        return self.order[self.place] == np.arange(len(self.place))


def chunks_of(texts: list[bytes], length: int) -> Chunks:
    width = length - SEED + 1
    begins = np.cumsum([0, *map(len, texts)])
    found = []
    for first, last, data, at in slabs(texts):
        if len(data) < length:
            continue
        sums = rolling.running(data)
        hashes = rolling.windows(sums, SEED)
        numbers = np.arange(len(hashes), dtype=np.uint64)
        least = rolling.sliding_minimum((hashes & ~PLACE) | (numbers & PLACE), width)
        numbers = numbers[: len(least)]
        anchor = (numbers + ((least - numbers) & PLACE)).astype(np.int64)
        # Windows that end in another text than they begin in don't count.
        size = np.diff(at) - 1
        change = np.zeros(len(least) + length + 1, np.int32)
        long = size >= length
        np.add.at(change, at[:-1][long], 1)
        np.add.at(change, (at[:-1] + size - length + 1)[long], -1)
        inside = np.flatnonzero(np.cumsum(change[: len(least)]) > 0)
        if not len(inside):
            continue
        new = np.ones(len(inside), bool)
        new[1:] = anchor[inside[1:]] != anchor[inside[:-1]]
        begin = np.flatnonzero(new)
        start, count = inside[begin], np.diff(np.append(begin, len(inside)))
        shape = ((anchor[start] - start) * 256 + count).astype(np.uint64)
        name = rolling.mix(rolling.between(sums, start, start + count - 1 + length) ^ rolling.mix(shape))
        owner = np.searchsorted(at, start, "right") - 1
        found.append((hashes[anchor[start]], name, start - at[owner] + begins[first + owner], count))
    seed, name, start, count = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2
    order = np.lexsort((name, seed))
    new = np.ones(len(order), bool)
    new[1:] = (seed[order[1:]] != seed[order[:-1]]) | (name[order[1:]] != name[order[:-1]])
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    return Chunks(seed, name, start, count, order[new], place)


def _send_names(length: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(table: pa.Table) -> pa.Table:
        chunks = chunks_of(ordered(table)[1], length)
        seed, name = chunks.seed[chunks.order], chunks.name[chunks.order].astype("<u8")
        edges = bucket_edges(seed, buckets)
        full = [b for b in range(buckets) if edges[b] < edges[b + 1]]
        block = pa.array([table["block"][0].as_py()] * len(full), pa.int32())
        seeds = [pack_run(seed[edges[b] : edges[b + 1]]) for b in full]
        names = [name[edges[b] : edges[b + 1]].tobytes() for b in full]
        return pa.table({"bucket": pa.array(full, pa.int32()), "block": block, "seeds": pa.array(seeds, pa.binary()), "names": pa.array(names, pa.binary())})

    return send


def _judge_names(table: pa.Table) -> pa.Table:
    """Whether each chunk of a bucket was seen in an earlier block, is new, or is open."""
    table = table.sort_by("block")
    seeds = [unpack_run(x) for x in table["seeds"].to_pylist()]
    seed, name = np.concatenate(seeds), np.frombuffer(b"".join(table["names"].to_pylist()), "<u8")
    order = np.lexsort((name, seed))
    other_seed = np.ones(len(order) + 1, bool)
    other_seed[1:-1] = seed[order[1:]] != seed[order[:-1]]
    other_name = other_seed[:-1].copy()
    other_name[1:] |= name[order[1:]] != name[order[:-1]]
    group = np.cumsum(other_seed[:-1]) - 1
    kinds = np.bincount(group, other_name)
    state = np.empty(len(order), np.uint8)
    state[order] = np.where(~other_name, SEEN, np.where(kinds[group] > 1, OPEN, NEW))
    ends = np.cumsum([0, *map(len, seeds)])
    answers = [state[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table({"block": table["block"], "bucket": table["bucket"], "strings": pa.array([False] * len(table)), "answer": pa.array(answers, pa.binary())})


def _states(answers: pa.Table) -> np.ndarray:
    """The states of a block's distinct chunks, in their order."""
    names = answers.filter(pa.compute.invert(answers["strings"])).sort_by("bucket")
    return np.frombuffer(b"".join(names["answer"].to_pylist()), np.uint8)


def _send_strings(length: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, texts = ordered(table)
        chunks = chunks_of(texts, length)
        open_ = chunks.order[_states(answers) == OPEN]
        data = b"".join(texts)
        edges = bucket_edges(chunks.seed[open_], buckets)
        rows = []
        for bucket in range(buckets):
            part = open_[edges[bucket] : edges[bucket + 1]]
            if len(part):
                ends = chunks.start[part] + chunks.windows[part] - 1 + length
                strings = sorted((data[a:b], n) for a, b, n in zip(chunks.start[part].tolist(), ends.tolist(), part.tolist(), strict=True))
                shared = front_code([s for s, _ in strings])
                rest = b"".join(s[h:] for (s, _), h in zip(strings, shared, strict=True))
                rows.append((bucket, bytes(shared), bytes(len(s) for s, _ in strings), np.array([n for _, n in strings], "<u4").tobytes(), rest))
        bucket, shared, sizes, numbers, rest = zip(*rows, strict=True) if rows else ([],) * 5
        block = pa.array([table["block"][0].as_py()] * len(rows), pa.int32())
        columns = {"shared": shared, "sizes": sizes, "numbers": numbers, "rest": rest}
        return pa.table({"bucket": pa.array(bucket, pa.int32()), "block": block} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    return send


def _decode(shared: bytes, sizes: bytes, rest: bytes) -> list[bytes]:
    strings, last, at = [], b"", 0
    for same, size in zip(shared, sizes, strict=True):
        last = last[:same] + rest[at : at + size - same]
        at += size - same
        strings.append(last)
    return strings


def _window_names(strings: Iterator[tuple[bytes, int, int]], begins: np.ndarray, length: int) -> np.ndarray:
    """A hash for each window of sorted strings, given as (string, number, bytes shared with the one before).

    Windows inside the shared prefix take the names that the string before has;
    only the rest is hashed. String i has its names from ``begins[i]`` on.
    """
    names = np.empty(begins[-1], np.uint64)
    before, held, size = 0, [], 0

    def name_held() -> None:
        nonlocal before
        for first, last, data, at in slabs([part for part, _, _, _ in held]):
            values = rolling.windows(rolling.running(data), length)
            for (_, number, known, windows), own in zip(held[first:last], at.tolist(), strict=False):
                start = begins[number]
                names[start : start + known] = names[before : before + known]
                names[start + known : start + windows] = values[own : own + windows - known]
                before = start

    for string, number, shared in strings:
        windows = len(string) - length + 1
        known = min(max(shared - length + 1, 0), windows)
        held.append((string[known:], number, known, windows))
        size += len(string) - known
        if size > SLAB_BYTES:
            name_held()
            held, size = [], 0
    name_held()
    return names


def _repeated(names: np.ndarray, parts: int = 16) -> np.ndarray:
    """Which names occur before; one part of their range is sorted at a time."""
    repeated, part_of = np.zeros(len(names), bool), (names >> np.uint64(60)).astype(np.uint8)
    for part in range(parts):
        places = np.flatnonzero(part_of == part)
        places = places[np.argsort(names[places], kind="stable")]
        repeated[places[1:]] = names[places[1:]] == names[places[:-1]]
    return repeated


def _judge_strings(length: int) -> Callable[[pa.Table], pa.Table]:
    def judge(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        numbers = [np.frombuffer(x, "<u4") for x in table["numbers"].to_pylist()]
        runs = [(_decode(h, n, r), h) for h, n, r in zip(*(table[c].to_pylist() for c in ("shared", "sizes", "rest")), strict=True)]
        base = np.cumsum([0, *map(len, numbers)])
        # In a run strings are sorted; their windows are laid out in text order, so that the first of equal ones stays.
        in_text = [np.argsort(x) for x in numbers]
        place_of = np.empty(base[-1], np.int64)
        for start, order in zip(base[:-1], in_text, strict=True):
            place_of[start + order] = start + np.arange(len(order))
        sizes = np.concatenate([np.frombuffer(x, np.uint8)[order] for x, order in zip(table["sizes"].to_pylist(), in_text, strict=True)])
        windows = sizes.astype(np.int64) - length + 1
        begins = np.concatenate(([0], np.cumsum(windows)))
        merged = ((runs[run][0][place], int(place_of[base[run] + place]), shared) for run, place, shared in merge_runs(runs))
        repeated = _repeated(_window_names(merged, begins, length))
        answers = []
        for first, last, order, own in zip(base[:-1].tolist(), base[1:].tolist(), in_text, numbers, strict=True):
            bits = np.zeros((last - first, 8 * ((length + 7) // 8)), bool)
            bits[np.arange(bits.shape[1]) < windows[first:last, None]] = repeated[begins[first] : begins[last]]
            answers.append((last - first).to_bytes(4, "little") + own[order].tobytes() + np.packbits(bits, axis=1).tobytes())
        return pa.table({"block": table["block"], "bucket": table["bucket"], "strings": pa.array([True] * len(table)), "answer": pa.array(answers, pa.binary())})

    return judge


def _removed(chunks: Chunks, answers: pa.Table, size: int, length: int) -> np.ndarray:
    """Which bytes of a block a repeated window covers."""
    states = _states(answers)
    change = np.zeros(size + 1, np.int32)
    whole = ~chunks.first | (states[chunks.place] == SEEN) if len(states) else np.zeros(0, bool)
    np.add.at(change, chunks.start[whole], 1)
    np.add.at(change, (chunks.start + chunks.windows - 1 + length)[whole], -1)
    for answer in answers.filter(answers["strings"])["answer"].to_pylist():
        many = int.from_bytes(answer[:4], "little")
        numbers = np.frombuffer(answer, "<u4", many, 4)
        bits = np.unpackbits(np.frombuffer(answer, np.uint8, offset=4 + 4 * many).reshape(many, -1), axis=1)
        row, offset = np.nonzero(bits)
        starts = chunks.start[numbers[row]] + offset
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _whole_characters(gone: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Let UTF-8 characters go as a whole if one of their bytes does."""
    number = np.cumsum((data & 0xC0) != 0x80)
    return (np.bincount(number, gone) > 0)[number] if len(data) else gone


def remove_repeats(
    df: DataFrame, key: str, text: str, *, length: int = 100, block_bytes: int = 8 << 20, carry: tuple[str, ...] = (), whole_characters: bool = False
) -> DataFrame:
    """Per row: ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes.

    A byte goes if some string of ``length`` bytes over it also starts earlier,
    in a row before or further left in the same row; overlaps count. ``length``
    is 64 to 140. Rows follow each other by key, then text, null keys last. Null
    texts are empty. Strings are judged on the input, so what is left doesn't
    depend on the order of removal. With ``whole_characters`` a character that
    loses a byte goes with it, so ``kept`` is text again. The columns named in
    ``carry`` come along, others are left out.
    """
    carried = [F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)]
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), *carried)
    whole, blocks = in_blocks(rows, "key", "text", block_bytes)
    placed = whole.select("block", "key", "text")
    answer = "block int, bucket int, strings boolean, answer binary"
    names = placed.groupBy("block").applyInArrow(_send_names(length, blocks), "bucket int, block int, seeds binary, names binary")
    states = names.groupBy("bucket").applyInArrow(_judge_names, answer)
    strings = placed.groupBy("block").cogroup(states.groupBy("block")).applyInArrow(
        _send_strings(length, blocks), "bucket int, block int, shared binary, sizes binary, numbers binary, rest binary"
    )
    answers = states.union(strings.groupBy("bucket").applyInArrow(_judge_strings(length), answer))

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, texts = ordered(table)
        begins = np.cumsum([0, *map(len, texts)])
        gone = _removed(chunks_of(texts, length), answers, int(begins[-1]), length)
        if whole_characters:
            gone = _whole_characters(gone, np.frombuffer(b"".join(texts), np.uint8))
        kept, spans = [], []
        for data, a, b in zip(texts, begins[:-1].tolist(), begins[1:].tolist(), strict=True):
            edge = np.flatnonzero(np.diff(gone[a:b], prepend=False, append=False)).reshape(-1, 2)
            spans.append([{"start": s, "end": e} for s, e in edge.tolist()])
            kept.append(np.frombuffer(data, np.uint8)[~gone[a:b]].tobytes() if len(edge) else data)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        found = {key: pa.array(keys, table["key"].type), "n_bytes": pa.array(np.diff(begins)), "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())}
        order = text_order(table) if carry else None
        return pa.table(found | {c: table[f"carried_{i}"].take(order) for i, c in enumerate(carry)})

    span = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
    fields = [(key, df.schema[key].dataType), ("n_bytes", T.LongType()), ("spans", span), ("kept", T.BinaryType()), *((c, df.schema[c].dataType) for c in carry)]
    rows = whole.select("block", "key", "text", *(f"carried_{i}" for i in range(len(carry))))
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, T.StructType([T.StructField(*f) for f in fields]))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the 100-byte strings that start earlier."""
    found = remove_repeats(read_table(spark, data_dir, "documents"), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
