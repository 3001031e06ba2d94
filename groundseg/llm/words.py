"""Vectorised words of Arrow text columns: 64-bit word and n-gram hashes without a Python loop over words.

A word's hash is a polynomial over its bytes modulo 2**64, read from running
sums, so one pass over a batch's bytes hashes every word in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; the arrays of a step take about 30 times as much.
SLICE_BYTES = 1 << 18

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _byte_values(fold: bool) -> np.ndarray:
    """A 64-bit value for each byte; with ``fold``, A-Z have those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold:
        values[65:91] = values[97:123]
    return values


_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base, and of its inverse, modulo 2**64, for ``n`` places at least."""
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((int(_ODD), pow(int(_ODD), -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the bounds of its rows in them; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, bounds, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes each; a longer row stands alone."""
    lo = 0
    while lo < len(bounds) - 1:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + size, "right")) - 1)
        yield lo, hi
        lo = hi


def word_bytes(separators: bytes) -> np.ndarray:
    """A table of the bytes that belong to words, given all that do not."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


def word_spans(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in bytes, of the words of some rows; no word reaches over a row's end."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]] - bounds[0]
    first[starts] = inside[starts]
    ends = bounds[1:][bounds[:-1] < bounds[1:]] - 1 - bounds[0]
    last[ends] = inside[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of ascending spans; with ``fold``, A-Z count as a-z.

    Different words share a hash about once in 2**64 pairs.
    """
    out, values, i = np.zeros(len(starts), np.uint64), _byte_values(fold), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES, "right")))
        lo, hi = starts[i], ends[j - 1]
        power, inverse = _power_tables(int(hi - lo) + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * power[: hi - lo], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - lo] - sums[starts[i:j] - lo]) * inverse[starts[i:j] - lo]
        i = j
    return mix(out)


def word_hashes(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some rows, and the bounds of the rows in them."""
    part = data[bounds[0] : bounds[-1]]
    starts, ends = word_spans(part, bounds, is_word)
    return span_hashes(part, starts, ends, fold), np.searchsorted(starts, bounds - bounds[0])


def ngrams(hashes: np.ndarray, gaps: tuple[int, ...] = (1,)) -> np.ndarray:
    """Hashes of word sequences: from each word on, the words at the given further distances.

    The last ``sum(gaps)`` places have no sequence and are left out; callers
    drop those that reach over a row's end.
    """
    reach = sum(gaps)
    if len(hashes) <= reach:
        return np.zeros(0, np.uint64)
    out, at = hashes[: len(hashes) - reach], 0
    for gap in gaps:
        at += gap
        out = mix(out * _ODD + hashes[at : len(hashes) - reach + at])
    return out


def _with_places(places: np.ndarray, more: np.ndarray, size: int) -> np.ndarray:
    """Both sets of places from 0 to ``size``, ascending."""
    marked = np.zeros(size + 1, bool)
    marked[places] = marked[more] = True
    return np.flatnonzero(marked)


class WordMemo:
    """What a slow function gives for each word, worked out once for each distinct word that a task meets.

    ``compute`` takes a list of words and returns a list of integer sequences.  The
    memo is emptied when it holds more than ``limit`` words.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 250_000):
        self.compute, self.limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self.slot: dict[int, int] = {}
        self.values, self.starts, self.counts = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0

    @staticmethod
    def _room(array: np.ndarray, n: int) -> np.ndarray:
        return array if n <= len(array) else np.concatenate([array, np.zeros(max(n - len(array), len(array)), array.dtype)])

    def look_up(self, data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of some rows where its values start in ``values`` and how many they are; and the rows' bounds.

        ``cuts`` are places in the rows, between two bytes of words, where another word begins.
        """
        if len(self.slot) > self.limit:
            self._clear()
        part = data[bounds[0] : bounds[-1]]
        starts, ends = word_spans(part, bounds, is_word)
        if cuts is not None:
            starts, ends = _with_places(starts, cuts, len(part)), _with_places(ends, cuts, len(part))
        distinct, first, back = np.unique(span_hashes(part, starts, ends, fold=False), return_index=True, return_inverse=True)
        slots = np.fromiter((self.slot.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            raw = part.tobytes()
            found = self.compute([raw[starts[i] : ends[i]].decode("utf-8", "replace") for i in first[new]])
            slots[new] = np.arange(len(self.slot), len(self.slot) + len(new))
            counts = np.fromiter(map(len, found), np.int64, len(found))
            total, known = int(counts.sum()), len(self.slot)
            self.values, self.starts, self.counts = self._room(self.values, self.used + total), self._room(self.starts, known + len(new)), self._room(self.counts, known + len(new))
            if total:
                self.values[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.int64, total)
            self.starts[slots[new]] = self.used + np.cumsum(counts) - counts
            self.counts[slots[new]] = counts
            self.used += total
            self.slot.update(zip(distinct[new].tolist(), slots[new].tolist(), strict=True))
        slots = slots[back]
        return self.starts[slots], self.counts[slots], np.searchsorted(starts, bounds - bounds[0])


def gathered(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``counts`` values from each start on, one after another, and their bounds."""
    bounds = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
    return values[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)], bounds


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values, read from one prefix sum."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


#: Bytes of words that only ASCII white space divides.
WHITE_SPACE = word_bytes(b" \t\n\v\f\r")
