"""Words of UTF-8 texts, cut without decoding them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

# Every byte that isn't part of a word becomes a space: words are ASCII letters,
# digits and all characters outside ASCII. Only A to Z are lower-cased.
BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

SLICE = 1 << 20


def split_words(text: bytes | None) -> Iterable[bytes]:
    """The words of a text in order; null has none. Long texts are cut slice by slice."""
    if text is None:
        return []
    if len(text) <= SLICE:
        return text.translate(BYTES).split()
    return chain.from_iterable(_slices(text))


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """Words of a long text, from slices that end where a word ends."""
    rest = b""
    for start in range(0, len(text), SLICE):
        part = rest + text[start : start + SLICE].translate(BYTES)
        end = part.rfind(b" ") + 1
        yield part[:end].split()
        rest = part[end:]
    yield rest.split()
