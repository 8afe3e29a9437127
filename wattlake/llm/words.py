"""Words and shingles of whole texts as 64-bit numbers, computed a block of documents at a time.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z
lower-cased.  Arrow hands over the UTF-8 bytes of a batch without copying them, so a block
of texts is hashed with a few passes over its bytes instead of a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are taken together up to this many bytes; a longer text makes a block of its own."""

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = _BYTE.copy()
LOWER[ord("A") : ord("Z") + 1] = LOWER[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Block(NamedTuple):
    """Texts `first` to `first + len(offsets) - 2` of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string array into blocks of about `size` bytes; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, chars = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(chars, dtype=np.uint8) if chars is not None and chars.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        yield Block(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


_POWERS = (powers(_BASE, BLOCK_BYTES + 1), powers(_INVERSE, BLOCK_BYTES + 1))


class Strings:
    """Numbers for any strings data[start:end], after one pass over the data."""

    def __init__(self, data: np.ndarray, letters: np.ndarray = _BYTE):
        n = len(data)
        up, self.down = _POWERS if n <= BLOCK_BYTES else (powers(_BASE, n + 1), powers(_INVERSE, n + 1))
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(letters[data] * up[:n], out=self.total[1:])

    def numbers(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts])


def block_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each string data[start:end]; upper and lower case differ."""
    return Strings(data).numbers(starts, ends)


class Words(NamedTuple):
    """Every word of a block: its number, its bytes data[start:end], and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def words(block: Block) -> Words:
    """The words of every text; those of text i are entries offsets[i] to offsets[i + 1]."""
    n = len(block.data)
    gap = _SPACE[block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    before = np.concatenate([[True], gap])
    after = np.concatenate([gap, [True]])
    starts = np.flatnonzero(~gap & (before[:n] | edge[:n]))
    ends = np.flatnonzero(~gap & (after[1:] | edge[1:])) + 1
    return Words(Strings(block.data, LOWER).numbers(starts, ends), starts, ends, np.searchsorted(starts, block.offsets))


def shingles(found: Words, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all runs of n words within a text, and where each text's runs begin.

    A text of one to n - 1 words has one run, the whole of it; a text without words has none.
    Runs are not yet distinct.
    """
    counts = np.diff(found.offsets)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(runs)])
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(offsets[-1]) - offsets[owner] + found.offsets[owner]
    length = np.minimum(counts, n)[owner]
    out = length.astype(np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = mix(out * np.uint64(_BASE) + np.where(k < length, padded[at + k], np.uint64(0)))
    return out, offsets
