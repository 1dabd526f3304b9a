"""Vectorised hashing of words, word sequences and bytes of whole texts.

Words are maximal runs without ASCII white space; A-Z count as a-z.  Hashes are 64 bits wide and
depend on the text alone, so they agree between executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_tables = {"up": _powers(_ODD, 1 << 12), "down": _powers(pow(_ODD, -1, 1 << 64), 1 << 12)}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64; grown when a longer block comes."""
    if len(_tables["up"]) < count:
        size = 1 << (count - 1).bit_length()
        _tables.update(up=_powers(_ODD, size), down=_powers(pow(_ODD, -1, 1 << 64), size))
    return _tables["up"], _tables["down"]


def _blocks(raw: bytes) -> Iterator[bytes]:
    """Cut at blanks into blocks of about a megabyte, to bound the memory a long text needs."""
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + BLOCK_BYTES)
        end = len(raw) if end < 0 else end
        yield raw[at:end]
        at = end


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order; none for null and blank texts."""
    parts = []
    for block in _blocks((text or "").encode("utf-8", "replace").lower()):
        raw = np.frombuffer(block, np.uint8)
        inside = np.concatenate(([False], ~IS_SPACE[raw], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _power_tables(len(raw) + 1)
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[raw] * up[: len(raw)], out=total[1:])
        parts.append(mix((total[last] - total[first]) * down[first] + (last - first).astype(np.uint64)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """The distinct runs of ``width`` words as sorted hashes.

    A text with fewer words has its whole word sequence as the only element; a text without
    words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    factors = _power_tables(width + 1)[0][1:]
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        runs += words[k : len(words) - width + 1 + k] * factors[k]
    return np.unique(mix(runs))
