"""Vectorised words of whole texts: one numpy pass over a batch of UTF-8 text.

A word is a longest run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. These six are single bytes in UTF-8, so words are found on
bytes, and a word's identity is a 64-bit hash of its bytes. Two different words share a
hash with a probability of about 2^-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values (splitmix64's finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the odd multiplier and of its inverse, modulo 2^64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span data[start:end], the same wherever the span lies."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * down[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * up[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of several texts.

    Text i has the bytes lo[i]:hi[i] of `data` and the words first[i]:first[i + 1];
    `starts` and `ends` are the words' byte positions in `data`. `known` holds measures of the texts
    that were already taken, with one value for each text in the last dimension.
    """

    data: np.ndarray
    lo: np.ndarray
    hi: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    known: dict[str, np.ndarray] = field(default_factory=dict)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Each word's text number."""
        return np.repeat(np.arange(len(self.lo)), self.counts)

    def take(self, chosen: np.ndarray) -> Words:
        """The texts where `chosen` is true, renumbered from 0 and without the bytes of the others."""
        words, lo, hi = np.repeat(chosen, self.counts), self.lo[chosen], self.hi[chosen]
        data = np.concatenate([self.data[:0], *(self.data[a:b] for a, b in zip(lo.tolist(), hi.tolist(), strict=True))])
        first, bounds = (np.concatenate([[0], np.cumsum(n)]) for n in (self.counts[chosen], hi - lo))
        moved = np.repeat(lo - bounds[:-1], self.counts[chosen])
        return Words(data, bounds[:-1], bounds[1:], self.starts[words] - moved, self.ends[words] - moved, first,
                     self.hashes[words], {name: values[..., chosen] for name, values in self.known.items()})

    def byte_sums(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(marked, out=sums[1:])
        return sums[self.hi] - sums[self.lo]

    def word_sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value of each of its words."""
        sums = np.zeros(len(values) + 1, dtype=values.dtype if values.dtype.kind == "f" else np.int64)
        np.cumsum(values, out=sums[1:])
        return sums[self.first[1:]] - sums[self.first[:-1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of `size` words inside one text: its first word's number and its hash."""
        if len(self.hashes) < size:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        last = len(self.hashes) - size + 1
        joined = np.zeros(last, dtype=np.uint64)
        for step in range(size):
            joined *= _ODD
            joined += self.hashes[step:last + step]
        ends = np.repeat(self.first[1:], self.counts)[:last]
        at = np.flatnonzero(np.arange(last) + size <= ends)
        return at, mix(joined[at])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes as one array and each text's bounds in it; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """All words of the texts; `lower` turns A to Z, and no other letters, to lower case.

    `gaps` marks the bytes between words, white space unless others are given.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = ~gaps[data]
    change = inside[1:] != inside[:-1]
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:] = change & inside[1:]
    begins[0] = inside[0]
    stops = np.zeros(len(data) + 1, dtype=bool)
    stops[1:] = change & inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts - 1]]  # two texts that meet without white space
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(data, bounds[:-1], bounds[1:], starts, ends, np.searchsorted(starts, bounds),
                 span_hashes(data, starts, ends))


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `size` bytes of text; a longer text is a slice of its own."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def hashed_words(texts: pa.Array, size: int = CHUNK_BYTES // 4) -> Words:
    """The texts' words by their hashes alone, without bytes and positions, from about `size` bytes of text at a time."""
    counts, hashes = [np.zeros(1, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for part in chunks(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", size):
        words = words_of(part["text"])
        counts.append(words.counts)
        hashes.append(words.hashes)
    none = np.zeros(0, dtype=np.int64)
    bounds = np.zeros(len(texts), dtype=np.int64)
    return Words(none.astype(np.uint8), bounds, bounds, none, none, np.cumsum(np.concatenate(counts)), np.concatenate(hashes))


def code_points(data: np.ndarray) -> np.ndarray:
    """For each byte position, including the end, how many characters start before it."""
    counts = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=counts[1:])
    return counts
