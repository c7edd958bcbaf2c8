"""Merge sorted runs of byte strings without comparing a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the common prefix of two strings that agree in ``known`` bytes."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (apart.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> list[int]:
    """For each sorted string, how many bytes it shares with the one before."""
    return [0, *(shared_prefix(a, b) for a, b in zip(strings[:-1], strings[1:], strict=True))] if strings else []


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> Iterator[tuple[int, int, int]]:
    """Run, place in the run, and bytes shared with the string before, in sorted order.

    Each run has its sorted strings and their ``front_code``. The loser tree
    keeps for every waiting string how much it shares with the last one that
    went out. Of two strings, the one that shares more is smaller, and only if
    they share as much are they compared, from there on.
    """
    leaves = 1 << max(0, (len(runs) - 1).bit_length())
    head: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (leaves - len(runs))
    place, shared, losers = [0] * leaves, [0] * leaves, [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share is then the one with the winner."""
        x, y = head[a], head[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        both = shared_prefix(x, y, shared[a])
        first = both == len(x) or both < len(y) and x[both] < y[both]
        winner, loser = (a, b) if first else (b, a)
        shared[loser] = both
        return winner, loser

    up = [0] * leaves + [*range(leaves)]
    for node in range(leaves - 1, 0, -1):
        up[node], losers[node] = play(up[2 * node], up[2 * node + 1])
    winner = up[1] if leaves > 1 else 0
    while head[winner] is not None:
        yield winner, place[winner], shared[winner]
        strings, codes = runs[winner]
        place[winner] += 1
        at = place[winner]
        head[winner], shared[winner] = (strings[at], codes[at]) if at < len(strings) else (None, 0)
        node = (winner + leaves) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
