"""Token sequences packed into few training sequences, with a certificate of how few there can be.

Documents are tokenized where they lie.  Their pieces are dealt into groups that
are packed side by side, each by best-fit decreasing.  Dual feasible functions
turn a group's lengths into a lower bound on its number of sequences.  Groups
that have more than that open their sequences that are not full; those pieces
are dealt anew, so groups exchange documents, and packed again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from groundseg.llm.rows import free_memory, kept, staged
from groundseg.llm.words import WHITE_SPACE, WordMemo, gathered, row_slices, utf8

#: Pieces that are packed by one task.
GROUP_PIECES = 20_000


#: A splitter that keeps letters, single digits and other symbols apart; only endings like 's mix them.
LETTERS_APART = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What normalizing and splitting leave as it is: small letters of ASCII and Latin-1.
SMALL_LETTERS = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
#: 1 for ASCII letters, 2 for digits, 3 for other visible symbols, 0 for bytes that tell nothing by themselves.
KINDS = np.array([0 if not 32 < b < 127 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def _special_strings(spec: dict) -> list[bytes] | None:
    """The special strings of a tokenizer that ignores capitals and keeps letters apart from other symbols; None for any other."""
    steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    split, *others = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    words = {"type": "Split", "pattern": {"Regex": LETTERS_APART}, "behavior": "Removed", "invert": True}
    if steps != ["NFC", "Replace", "Lowercase"] or split != words or [(o["type"], o["add_prefix_space"], o["use_regex"]) for o in others] != [("ByteLevel", False, False)]:
        return None
    names = [t["content"] for t in spec["added_tokens"]]
    # Such names are cut themselves, so no part of a word can become one.
    return [n.encode() for n in names] if all(re.fullmatch(r"<\|[a-z]+\|>", n) for n in names) else None


class _WordIds:
    """Token ids of words, or of parts of words that the tokenizer never looks across.

    Parts recur far more often than words with their capitals and punctuation,
    so fewer are encoded, and most of them need neither normalizing nor splitting.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.special = _special_strings(json.loads(tokenizer))
        whole = Tokenizer.from_str(tokenizer)
        self.encode = self.encode_small = whole.encode_batch_fast
        if self.special is not None:
            # Both use one vocabulary in memory.
            small = Tokenizer(whole.model)
            small.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.encode_small = small.encode_batch_fast
        self.memo = WordMemo(self._ids)

    def _ids(self, words: list[str]) -> list[list[int]]:
        small = [SMALL_LETTERS.fullmatch(w) is not None for w in words]
        ids = [iter(encode([w for w, s in zip(words, small, strict=True) if s == which], add_special_tokens=False)) for which, encode in ((False, self.encode), (True, self.encode_small))]
        return [next(ids[s]).ids for s in small]

    def look_up(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``WordMemo.look_up`` for words between white space, or their parts."""
        data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
        if self.special is None or len(data) < 2 or any(s in data.tobytes() for s in self.special):
            return self.memo.look_up(data, bounds, WHITE_SPACE)
        kind = KINDS[data]
        # Latin-1 letters are two bytes, the first of them 0xC3; two of that row are signs.
        second = np.flatnonzero(data[:-1] == 0xC3) + 1
        second = second[(data[second] != 0x97) & (data[second] != 0xB7)]
        kind[second] = kind[second - 1] = 1
        left, right = kind[:-1], kind[1:]
        cuts = np.flatnonzero((left > 0) & (right > 0) & ((left != right) | (left == 2)) & (data[:-1] != ord("'"))) + 1
        capital = (data >= ord("A")) & (data <= ord("Z"))
        capital[second] = data[second] < 0x9F
        # A capital may form one letter with an accent after it where its small letter does not, or the other way round.
        capital[:-1] &= (right > 0) | (data[1:] < 128)
        return self.memo.look_up(data + 32 * capital.astype(np.uint8), bounds, WHITE_SPACE, cuts)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, keep: list[str] | None = None) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``capacity`` ids where they are more.

    Adds ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids`` (little-endian unsigned 32-bit) to the columns of ``docs``.  A
    null or empty text has the end id alone.  The tokenizer must not look over
    white space, so distinct words, or parts of words, are encoded and not texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("piece", "start", "length", "ids")]
    docs = docs.select(F.col("text").alias("__text"), *names)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(_WordIds, sent.value)
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            for lo, hi in row_slices(bounds):
                starts, counts, at = words.look_up(data, bounds[lo : hi + 1])
                ids, ends = gathered(words.memo.values, starts, counts)
                cuts = ends[at]
                ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
                cuts = cuts + np.arange(len(cuts))
                pieces = -(-np.diff(cuts) // capacity)
                row = np.repeat(np.arange(hi - lo), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.diff(cuts)[row] - start, capacity)
                packed = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(np.append(0, 4 * np.cumsum(length)).astype(np.int32)), pa.py_buffer(ids)])
                rows = [c.take(pa.array(lo + row)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(piece), pa.array(start), pa.array(length), packed], [*names, "piece", "start", "length", "ids"])
        # New words leave much behind that is free again.
        free_memory()

    added = StructType.fromDDL("piece long, start long, length long, ids binary")
    return docs.mapInArrow(step, StructType([*docs.schema.fields[1:], *added.fields]))


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the bins for ``counts[n]`` items of each size n up to ``capacity``.

    The greatest bound of two families of dual feasible functions: one counts
    items over capacity - e whole and drops those under e, the other rounds
    sizes down to parts of 1/k.
    """
    size = np.arange(capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * size))
    e = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - e + 1]
    middle = total[capacity - e + 1] - total[e]
    best = int((large + -(-middle // capacity)).max())
    for k in range(1, 33):
        whole = (k + 1) * size % capacity == 0
        parts = np.where(whole, k * (k + 1) * size // capacity, (k + 1) * size // capacity * (k + 1))
        best = max(best, -(-int((counts * parts).sum()) // (k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each item's bin and its place there."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit i of rooms: there is a bin with room i
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_, used = capacity, used, used + 1
        bins[i], offsets[i] = bin_, capacity - room
        if room > n:
            by_room[room - n].append(bin_)
            rooms |= 1 << (room - n)
    return bins, offsets


def _sequences(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def _packed_once(pieces: DataFrame, capacity: int, turn: int, rows: int) -> DataFrame:
    """Every piece with a sequence of its group, its place, how full the sequence is, and whether its group has the fewest there can be."""
    groups = -(-rows // GROUP_PIECES) or 1
    schema = StructType([*pieces.schema.fields, *(StructField(c, LongType()) for c in ("sequence_id", "offset", "filled")), StructField("certified", BooleanType())])

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        length = table["length"].to_numpy()
        bins, offsets = best_fit(length, capacity)
        filled = np.bincount(bins, length).astype(np.int64)[bins]
        table = table.drop_columns(["__group"]).append_column("sequence_id", pa.array((turn << 56) + (key[0].as_py() << 28) + bins))
        certified = bins.max() < least_bins(np.bincount(length, minlength=capacity + 1), capacity)
        return table.append_column("offset", pa.array(offsets)).append_column("filled", pa.array(filled)).append_column("certified", pa.array(np.full(len(bins), certified)))

    # Any spread will do; rows are dealt by all their values, so repeated rows stay together and a retry deals alike.
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(F.lit(turn), *pieces.columns), F.lit(groups)))
    return dealt.groupBy("__group").applyInArrow(pack, schema)


def packed(pieces: DataFrame, capacity: int, least_gain: float = 0.001) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and their ``offset`` in it; sequences have no gaps and at most ``capacity`` ids.

    ``pieces`` has a ``length`` from 1 to ``capacity``; other columns are kept,
    those with the added names replaced.  Groups exchange pieces until all are
    certified or a turn saves less than ``least_gain`` of the opened sequences;
    a turn that saves none is not taken.
    """
    # Only lengths are packed; ids and other columns move once, to where the pieces have gone.
    pieces = staged(pieces.drop("sequence_id", "offset", "filled", "__piece").withColumn("__piece", F.monotonically_increasing_id()), "pieces")
    waiting = pieces.select("__piece", "length")
    columns, done, opened, before, turn = waiting.columns, [], None, 0, 0
    while True:
        out = staged(_packed_once(waiting, capacity, turn, waiting.count()), "packed")
        saved = before - _sequences(out)
        if opened is not None and saved <= 0:
            done.append(opened)
            break
        if opened is not None and saved < least_gain * before:
            done.append(out)
            break
        final = F.col("certified") | (F.col("filled") == capacity)
        done.append(out.where(final))
        opened, turn = out.where(~final), turn + 1
        before, waiting = _sequences(opened), opened.select(columns)
        if not before:
            break
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return pieces.join(result.select("__piece", "sequence_id", "offset"), "__piece").drop("__piece")
