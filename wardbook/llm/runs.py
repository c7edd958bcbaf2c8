"""Exchange sorted runs of 64-bit fingerprints between blocks of documents.

Documents lie in blocks that follow the order of their keys. Each block sends
its distinct fingerprints, sorted and packed as differences, one run for each
bucket of the fingerprints' range. A bucket therefore holds a fingerprint once
for every block at most, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20


def pack_run(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as one byte for a width, the first number, and differences of that width."""
    if not len(values):
        return b""
    steps = np.diff(values)
    width = max(1, (int(steps.max()).bit_length() + 7) // 8) if len(steps) else 1
    return bytes([width]) + values[:1].astype("<u8").tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_run(data: bytes) -> np.ndarray:
    if not data:
        return np.empty(0, np.uint64)
    width = data[0]
    body = np.frombuffer(data, np.uint8, offset=9).reshape(-1, width)
    steps = np.zeros((len(body) + 1, 8), np.uint8)
    steps[1:, :width] = body
    steps[0] = np.frombuffer(data, np.uint8, 8, 1)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def bucket_edges(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Where each of ``buckets`` equal ranges begins and ends in sorted fingerprints."""
    lower = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    return np.append(np.searchsorted(fingerprints, lower), len(fingerprints))


def slabs(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Neighbouring texts as one array of bytes of about a megabyte, a space after each.

    Yields the first text's number, the number after the last, the bytes and
    where each text begins in them. A longer text is a slab of its own.
    """
    first, size = 0, 0
    for i in range(len(texts) + 1):
        if i == len(texts) or size + len(texts[i]) > SLAB_BYTES and i > first:
            if i > first:
                part = texts[first:i]
                yield first, i, np.frombuffer(b" ".join([*part, b""]), np.uint8), np.cumsum([0, *(len(t) + 1 for t in part)])
            first, size = i, 0
        if i < len(texts):
            size += len(texts[i]) + 1


def text_order(table: pa.Table) -> list[int]:
    """Places of a block's rows in order of key and text, null keys last."""
    keys, texts = table["key"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()
    return sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i] if keys[i] is not None else 0, texts[i]))


def ordered(table: pa.Table) -> tuple[list, list[bytes]]:
    """Keys and UTF-8 texts of a block's rows in that order."""
    order = text_order(table)
    keys, texts = table["key"].to_pylist(), table["text"].cast(pa.binary()).to_pylist()
    return [keys[i] for i in order], [texts[i] or b"" for i in order]


def ranks(keys: list) -> np.ndarray:
    """0, 1, 2, ... along sorted keys; equal keys have equal ranks."""
    return np.cumsum([0, *(a != b for a, b in zip(keys[1:], keys[:-1], strict=True))]) if keys else np.empty(0, np.int64)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` items lie in a window of ``length`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
