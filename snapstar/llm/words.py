"""Whole texts as arrays of word hashes.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Hashing works on the bytes of many
texts at once, so its cost follows the bytes and not the number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
#: A group of texts with the separators between them still counts as one chunk.
_WHOLE = CHUNK_BYTES + (CHUNK_BYTES >> 2)

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_GAP = re.compile(rb"[\x20\x09-\x0D]")
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_BASE))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; only a table of a chunk's length is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, _WHOLE + 1), base % 2**64, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if n <= _WHOLE + 1:
            _powers[base] = table
    return table[:n]


def slices(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(position, part) of a long text, cut at white space so that no word is split."""
    at = 0
    while len(data) - at > _WHOLE and (gap := _GAP.search(data, at + CHUNK_BYTES)):
        yield at, data[at : gap.end()]
        at = gap.end()
    yield at, data[at:] if at else data


def window_hashes(values: np.ndarray, size: int, base: int = 0xD1342543DE82EF95) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values; empty if there are fewer."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= _U64(base)
        out += values[i : i + n]
    return mix(out)


@dataclass
class Words:
    """The words of several texts, in order.

    ``first`` has, for each text, the number of its first word, and the total at
    the end. ``start`` and ``end`` are byte positions within the word's text.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    prefixes: tuple[np.ndarray, ...] = ()

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i] : self.first[i + 1]]


def _hash_part(data: np.ndarray, lower: bool, prefixes: Sequence[int], ends: np.ndarray) -> list[np.ndarray]:
    """Start and end of each word, and the hashes of the words and of their prefixes."""
    space = np.concatenate([[True], ends[data], [True]])
    edge = np.flatnonzero(space[1:] != space[:-1])
    start, end = edge[::2], edge[1::2]
    codes = _BYTE[_LOWER[data] if lower else data]
    codes *= powers(_BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    inverse = powers(pow(_BASE, -1, 2**64), len(data) + 1)[start]
    part = lambda stop: mix((sums[stop] - sums[start]) * inverse + (stop - start).astype(np.uint64))
    return [start, end, part(end), *(part(np.minimum(end, start + n)) for n in prefixes)]


def hash_words(texts: Sequence[bytes], lower: bool = False, prefixes: Sequence[int] = (), ends: np.ndarray = SPACE) -> Words:
    """Find and hash the words of UTF-8 texts; ``lower`` folds A-Z first.

    ``prefixes`` asks for the hashes of the words' first bytes, so many for each
    item; a shorter word counts as its own prefix. ``ends`` marks the bytes that
    end a word; white space is always among them. A long text is hashed in parts,
    so its cost in memory follows the number of its words.
    """
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    parts = []
    for at, part in slices(b"\n".join(texts) + b"\n"):
        found = _hash_part(np.frombuffer(part, np.uint8), lower, prefixes, ends)
        parts.append([found[0] + at, found[1] + at, *found[2:]])
    start, end, hashes, *begun = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts, strict=True))
    first = np.searchsorted(start, offsets)
    shift = np.repeat(offsets[:-1], np.diff(first))
    return Words(hashes, first, start - shift, end - shift, tuple(begun))


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, UTF-8 texts) in groups of about ``most`` bytes.

    A null text counts as empty. A longer text makes a group of its own.
    """
    group: list[bytes] = []
    at = size = 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if group and size + len(data) > most:
            yield at, group
            group, at, size = [], i, 0
        group.append(data)
        size += len(data)
    if group:
        yield at, group
