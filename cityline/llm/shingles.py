"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
with fewer words than a shingle has its whole word sequence as one shingle; a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_SPREAD = np.random.default_rng(20260101).integers(1, 2**63, 256, dtype=np.uint64)
_SPREAD[ord("A") : ord("Z") + 1] = _SPREAD[ord("a") : ord("z") + 1]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
_TOGETHER = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = powers(BASE, 2 * _TOGETHER), powers(pow(BASE, -1, 2**64), 2 * _TOGETHER)


def word_hashes(data: bytes, between: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and a hash of its bytes: a difference of running sums, moved to the word's start.

    ``between`` marks the byte values that part words.
    """
    codes = np.frombuffer(data, np.uint8)
    up, down = (_UP, _DOWN) if len(data) < _UP.size else (powers(BASE, len(data) + 1), powers(pow(BASE, -1, 2**64), len(data) + 1))
    blank = np.ones(codes.size + 2, bool)
    blank[1:-1] = between[codes]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(codes.size + 1, np.uint64)
    np.cumsum(_SPREAD[codes] * up[: codes.size], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def together(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > _TOGETHER:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data) + 1
    if held:
        yield held


def shingle_sets(texts: Iterable[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of all its runs of ``words`` words."""
    for held in together(texts):
        starts, hashes = word_hashes(b"\n".join(held))
        ends = np.searchsorted(starts, np.cumsum([len(data) + 1 for data in held]))
        runs = hashes[: max(0, hashes.size - words + 1)]
        for k in range(1, words):
            runs = mix(runs) + hashes[k : k + runs.size]
        first = 0
        for end in ends.tolist():
            if end - first >= words:
                own = np.sort(runs[first : end - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif end > first:
                short = hashes[first : first + 1]
                for k in range(first + 1, end):
                    short = mix(short) + hashes[k]
                yield mix(short + np.uint64(end - first))
            else:
                yield hashes[:0]
            first = end
