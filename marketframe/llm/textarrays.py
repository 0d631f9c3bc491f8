"""Words of many texts at once as numpy arrays.

A batch of texts arrives as one Arrow string array: a byte buffer with offsets.
Words are maximal runs of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return. Each word gets a 64-bit hash from a running
polynomial over the buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SAME = np.arange(1, 257, dtype=np.uint64)
LOWER = SAME.copy()
LOWER[65:91] += np.uint64(32)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, BLOCK + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offset at which each text starts (and the last ends); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``most_bytes`` of text, or one longer row."""
    offsets = buffers(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are sorted and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, origin + BLOCK, "right")))
        stop = int(ends[to - 1])
        power, inverse = _power_table(_BASE, stop - origin + 1), _power_table(_INVERSE, stop - origin + 1)
        total = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(codes[data[origin:stop]] * power[:stop - origin], out=total[1:])
        s, e = starts[at:to] - origin, ends[at:to] - origin
        out[at:to] = (total[e] - total[s]) * inverse[s]
        at = to
    return mix(out)


@dataclass
class Words:
    """All words of a batch in order: the text each belongs to, its byte range and its hash."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.per_doc) - self.per_doc


def runs(data: np.ndarray, offsets: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run without gap bytes; runs end where their text ends."""
    inside = np.concatenate(([False], ~gap[data], [False]))
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges + 1]
    stops[edges - 1] |= inside[edges]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """The words of each text; with ``lower``, hashes ignore the case of A to Z."""
    start, end = runs(data, offsets, SPACE)
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(doc, start, end, hash_runs(data, start, end, LOWER if lower else SAME), np.bincount(doc, minlength=len(offsets) - 1))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(w.doc[:n] == w.doc[size - 1:])
    h = w.hash[:n].copy()
    for i in range(1, size):
        h = h * np.uint64(0x9FB21C651E98DF25) + w.hash[i:n + i]
    return mix(h[first]), first


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of its distinct runs of ``size`` words, by text, then hash.

    A text with fewer words gives its whole sequence as one.
    """
    h, first = windows(w, size)
    doc = w.doc[first]
    short = np.flatnonzero((w.per_doc > 0) & (w.per_doc < size))
    if len(short):
        begin, whole = w.first[short], np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            there = w.per_doc[short] > i
            whole[there] = whole[there] * np.uint64(0x9FB21C651E98DF25) + w.hash[begin[there] + i]
        h = np.concatenate((h, mix(whole ^ w.per_doc[short].astype(np.uint64))))
        doc = np.concatenate((doc, short))
        order = np.argsort(doc, kind="stable")
        doc, h = doc[order], h[order]
    edges = np.flatnonzero(np.diff(doc, prepend=-1, append=-1))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        h[a:b].sort()
    keep = np.ones(len(h), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
    return doc[keep], h[keep]
