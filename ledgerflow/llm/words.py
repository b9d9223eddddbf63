"""Words of whole texts as arrays of 64-bit hashes, computed batch by batch on the UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing runs over the Arrow buffer itself, so no
Python object is made per word; the functions here are the small shared core of
the operators that compare word sequences.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 3_000_000
# What operators keep in this worker between tasks; tasks of other operators empty it first.
MEMOS: list[dict] = []
# Bytes hashed at a time (the size of the power tables).
_SPAN = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Power tables, made on first use in each Python worker."""

    byte: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def of_bytes(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.byte is None:
            cls.byte = _powers(_BASE, _SPAN), _powers(pow(_BASE, -1, 2**64), _SPAN)
        return cls.byte


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """Words of consecutive texts; text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0) and bytes of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or data is None:
        return np.zeros(len(column) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    return bounds - bounds[0], np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]


def release_memory() -> None:
    """Return freed memory to the system.

    Python workers live on between stages, and what their allocators hold back is
    missing to the rest of the executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def slices(
    batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES, keep_memos: bool = False
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text at most, keeping texts whole.

    Only tasks that use the worker's memos keep them; others need the memory.
    """
    for memo in () if keep_memos else MEMOS:
        memo.clear()
    for batch in batches:
        bounds, _ = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        del batch
        release_memory()


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    power, inverse = _Tables.of_bytes()
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        base = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, base + _SPAN, side="right")))
        stop = int(end[to - 1])
        if stop - base > _SPAN:  # one word longer than the tables: fold it span by span
            h = 0
            for a in range(base, stop, _SPAN):
                part = data[a : min(a + _SPAN, stop)].astype(np.uint64) + np.uint64(1)
                h = (h * _WORD_BASE + int((part * power[: len(part)]).sum(dtype=np.uint64))) % 2**64
            out[at] = h
        else:
            total = np.zeros(stop - base + 1, dtype=np.uint64)
            np.cumsum((data[base:stop].astype(np.uint64) + np.uint64(1)) * power[: stop - base], out=total[1:])
            s, e = start[at:to] - base, end[at:to] - base
            out[at:to] = (total[e] - total[s]) * inverse[np.minimum(s, _SPAN - 1)]
        at = to
    return mix(out)


def words_of(column: pa.Array | pa.ChunkedArray, lower_ascii: bool = False) -> Words:
    """Hash every word of every text; ``lower_ascii`` first lower-cases A to Z."""
    bounds, data = utf8(column)
    if lower_ascii:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(_hash_words(data, start, end), np.searchsorted(start, bounds), start, end, data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words (runs may cross texts; the caller masks those)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    if size <= 8:
        for k in range(size):
            out = out * np.uint64(_WORD_BASE) + hashes[k : k + n]
        return mix(out)
    # Doubling: runs of 1, 2, 4 ... words, joined by the binary digits of ``size``.
    run, width, done = hashes, 1, 0
    while True:
        if size & width:
            out = out * np.uint64(pow(_WORD_BASE, width, 2**64)) + run[done : done + n]
            done += width
        if width * 2 > size:
            return mix(out)
        run = run[:-width] * np.uint64(pow(_WORD_BASE, width, 2**64)) + run[width:]
        width *= 2


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions whose window of ``size`` words lies inside one text."""
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
    return np.flatnonzero(left >= size)


def covered(starts: np.ndarray, length: np.ndarray | int, total: int) -> np.ndarray:
    """Which of ``total`` positions lie in a span [start, start + length)."""
    delta = np.bincount(starts, minlength=total + 1).astype(np.int64)
    delta -= np.bincount(starts + length, minlength=total + 1)[: total + 1]
    return np.cumsum(delta[:total]) > 0
