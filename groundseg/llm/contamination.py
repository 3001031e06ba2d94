"""Benchmark passages in documents: a prefix-filtered join of word windows that checks every match word by word.

An item is cut into windows of consecutive words.  A window that occurs in a
document has all its shingles there, so it is enough to look for one of them:
the one that is rarest in the whole corpus.  Where a document has it, the
window's place is fixed; it must fit into the document, and then all its words
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundseg.llm.rows import longs, with_columns
from groundseg.llm.words import ngrams, row_slices, utf8, word_bytes, word_hashes

#: Words are runs of digits, letters and anything beyond ASCII.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122)))
#: Windows in one block of the index (about 200 bytes each); a larger benchmark takes several blocks, one after another.
BLOCK_WINDOWS = 200_000


@dataclass
class _Index:
    """Windows of one block, sorted by the shingle they are looked up with."""

    token: np.ndarray
    size: np.ndarray  # words in that shingle
    offset: np.ndarray  # its place in the window
    words: np.ndarray  # a row for each window, filled up with zeros
    length: np.ndarray
    item: np.ndarray
    names: list[str]


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    return ngrams(words, (1,) * (size - 1)) if size > 1 else words


def _windows(items: pa.Table, width: int, shingle: int) -> list[tuple[int, np.ndarray]]:
    """Item number and words of each distinct window of each item."""
    found: dict[tuple[int, bytes], np.ndarray] = {}
    for i, words in enumerate(items["words"]):
        words = words.values.to_numpy().view(np.uint64) if words.is_valid else np.zeros(0, np.uint64)
        for at in range(max(1, len(words) - width + 1) if len(words) else 0):
            window = words[at : at + width]
            found.setdefault((i, window.tobytes()), window)
    return [(i, window) for (i, _), window in found.items()]


def _token_counts(docs: DataFrame, tokens: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each shingle of the block occurs in all documents; the result is no longer than the block."""
    sent = docs.sparkSession.sparkContext.broadcast(tokens)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {size: np.zeros(len(t), np.int64) for size, t in sent.value.items()}
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            for lo, hi in row_slices(bounds):
                words, _ = word_hashes(data, bounds[lo : hi + 1], ALPHANUMERIC)
                for size, known in sent.value.items():
                    _, at = _found(_shingles(words, size), known)
                    sums[size] += np.bincount(at, minlength=len(known))
        for size, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(sent.value[size][total > 0].view(np.int64)), pa.array(total[total > 0])], ["token", "n"])

    counts = docs.select("text").mapInArrow(step, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    return dict(zip(counts["token"].to_numpy().view(np.uint64).tolist(), counts["n"].to_pylist(), strict=True))


def _found(tokens: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of tokens that are in the sorted array ``known``, and where they stand there."""
    if not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coarse = np.zeros(1 << 20, bool)
    coarse[known >> np.uint64(44)] = True
    maybe = np.flatnonzero(coarse[tokens >> np.uint64(44)])
    at = np.minimum(np.searchsorted(known, tokens[maybe]), len(known) - 1)
    hit = known[at] == tokens[maybe]
    return maybe[hit], at[hit]


def _index(docs: DataFrame, items: pa.Table, width: int, shingle: int) -> _Index:
    windows = _windows(items, width, shingle)
    sizes = [min(shingle, len(w)) for _, w in windows]
    every = [_shingles(w, s) for (_, w), s in zip(windows, sizes, strict=True)]
    tokens = {s: np.unique(np.concatenate([t for t, z in zip(every, sizes, strict=True) if z == s])) for s in set(sizes)}
    counts = _token_counts(docs, tokens)
    offset = np.array([min(range(len(t)), key=lambda i, t=t: (counts.get(int(t[i]), 0), int(t[i]))) for t in every], np.int64)
    token = np.array([t[o] for t, o in zip(every, offset, strict=True)], np.uint64)
    order = np.lexsort((token, sizes))
    words = np.zeros((len(windows), width), np.uint64)
    for i, (_, w) in enumerate(windows):
        words[i, : len(w)] = w
    length, item = np.array([len(w) for _, w in windows], np.int64), np.array([i for i, _ in windows], np.int64)
    return _Index(token[order], np.array(sizes, np.int64)[order], offset[order], words[order], length[order], item[order], items["item"].to_pylist())


def _matches(words: np.ndarray, at: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of a window in some rows' words."""
    starts, windows = [], []
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    for size in np.unique(index.size):
        lo, hi = np.searchsorted(index.size, [size, size + 1])
        tokens = index.token[lo:hi]
        known = np.unique(tokens)
        place, which = _found(_shingles(words, int(size)), known)
        first, last = np.searchsorted(tokens, known), np.searchsorted(tokens, known, "right")
        count = (last - first)[which]
        window = lo + np.repeat(first[which] - np.cumsum(count) + count, count) + np.arange(count.sum())
        place = np.repeat(place, count)
        start = place - index.offset[window]
        fits = (start >= at[row[place]]) & (start + index.length[window] <= at[row[place] + 1])
        start, window = start[fits], window[fits]
        place = np.arange(index.words.shape[1])
        same = words[np.minimum(start[:, None] + place, len(words) - 1)] == index.words[window]
        same |= place >= index.length[window][:, None]
        starts.append(start[same.all(axis=1)])
        windows.append(window[same.all(axis=1)])
    return (np.concatenate(starts), np.concatenate(windows)) if starts else (np.zeros(0, np.int64),) * 2


def marked(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", width: int = 10, shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark windows), ``hits`` (a bit for each word) and ``items``.

    A null or empty text has no words and no hits; items without words are
    never found.  An item without an id counts under the name "".  Rows of one
    item id count as one item.  Documents are not shuffled; ``items`` is in no
    order.
    """
    items = with_columns(benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), "text"), "words array<long>", _item_words, keep=["item"])
    total = items.agg(F.sum(F.greatest(F.size("words") - width + 1, F.lit(1)))).first()[0] or 0
    blocks = -(-total // BLOCK_WINDOWS) or 1
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_words", "n_hit", "hits", "items")]
    out = docs.select(F.col("text").alias("__text"), *names, F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).distinct().toArrow()
        out = _marked_by(out, docs.sparkSession.sparkContext.broadcast(_index(docs, part, width, shingle)))
    return out.drop("__text")


def _item_words(text: pa.Array) -> list:
    words, at = word_hashes(*utf8(text), ALPHANUMERIC)
    return [longs(words, at)]


def _marked_by(docs: DataFrame, sent) -> DataFrame:
    """Add the matches of one block to the columns that the blocks before it have filled."""
    schema = StructType(docs.schema.fields)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            before, known = batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1).to_pylist()
            n_words, n_hit, hits = [], [], []
            for lo, hi in row_slices(bounds):
                words, at = word_hashes(data, bounds[lo : hi + 1], ALPHANUMERIC)
                start, window = _matches(words, at, index)
                edge = np.bincount(start, minlength=len(words) + 1)[: len(words) + 1] - np.bincount(start + index.length[window], minlength=len(words) + 1)
                inside = np.cumsum(edge)[: len(words)] > 0
                row = np.searchsorted(at, start, "right") - 1
                for r, item in set(zip(row.tolist(), index.item[window].tolist(), strict=True)):
                    known[lo + r] = list({*known[lo + r], index.names[item]})
                n_words.append(np.diff(at))
                for i in range(hi - lo):
                    own, old = inside[at[i] : at[i + 1]], before[lo + i].as_py()
                    if old is not None:
                        own = own | np.unpackbits(np.frombuffer(old, np.uint8), count=len(own)).astype(bool)
                    n_hit.append(int(own.sum()))
                    hits.append(np.packbits(own).tobytes() if n_hit[-1] else None)
            filled = [pa.array(np.concatenate(n_words) if n_words else [], pa.int64()), pa.array(n_hit, pa.int64()), pa.array(hits, pa.binary()), pa.array(known, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-4], *filled], batch.schema.names)

    return docs.mapInArrow(step, schema)
