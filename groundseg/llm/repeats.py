"""Removes text that stands in a corpus more than once: every byte covered by a long enough string that occurs again.

Comparing all suffixes of a corpus with each other would move the text many
times over, so only those that can match meet:

* Each window of the wanted length names an anchor, its smallest n-gram.  Equal
  windows name the same one, at the same place in them.
* Windows with a common anchor form blocks.  The bytes that all windows of a
  block share, its core, must occur twice before anything else is looked at.
* The contexts of one core, a core with the bytes around it, are lined up.  From
  the last column to the first, each round puts one symbol before every suffix,
  which gives the Burrows-Wheeler transform of that column, the order of the
  longer suffixes, and how far neighbours agree.  A window is repeated if a
  neighbour agrees with it to its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from groundseg.llm.rows import BROADCAST_KEYS, staged
from groundseg.llm.words import SLICE_BYTES, mix, span_hashes, utf8

#: Contexts that one task lines up at a time, about, and the most different ones of a core for that.
TASK_CONTEXTS, HOT_CORE = 10_000, 2_500


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` bytes; a block has ``starts`` of them, next to each other."""

    length: int

    @property
    def gram(self) -> int:
        return max(1, self.length // 12)

    @property
    def starts(self) -> int:
        return (self.length - self.gram + 2) // 2

    @property
    def core(self) -> int:
        return self.length - self.starts + 1


def _anchors(data: np.ndarray, w: Windows) -> np.ndarray:
    """For each window of some bytes, the place of its smallest n-gram, the first one of equals."""
    grams = len(data) - w.gram + 1
    starts = np.arange(grams)
    # The low bits hold the place: smaller places win among equal hashes, and the minimum tells where it stands.
    low = np.uint64((1 << int(grams).bit_length()) - 1)
    least = (span_hashes(data, starts, starts + w.gram, fold=False) & ~low) | starts.astype(np.uint64)
    size, reach = 1, w.length - w.gram + 1
    while size < reach:
        step = min(size, reach - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return (least & low).astype(np.int64)


def _block_places(data: np.ndarray, bounds: np.ndarray, w: Windows) -> np.ndarray:
    """The last window of every block of some rows, ascending."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(data) - w.length + 1, SLICE_BYTES):
        anchor = at + _anchors(data[at : at + SLICE_BYTES + w.length - 1], w)
        start = at + np.arange(len(anchor))
        whole = start + w.length <= bounds[np.searchsorted(bounds, start, "right")]
        anchor, start = anchor[whole], start[whole]
        last = anchor - (anchor - start) // w.starts * w.starts
        found.append(np.unique(last))
    return np.unique(np.concatenate(found))


def _blocks(docs: DataFrame, w: Windows) -> DataFrame:
    """A row for each block: its text's ``key`` and ``size``, its last window ``at``, and hashes of its core and context."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            last = _block_places(data, bounds, w)
            row = np.searchsorted(bounds, last, "right") - 1
            first = last - w.starts + 1
            start, end = np.maximum(first, bounds[row]), np.minimum(last + w.length, bounds[row + 1])
            core = span_hashes(data, last, first + w.length, fold=False)
            # Contexts that a text's start cuts elsewhere differ, even if their bytes are equal.
            context = mix(span_hashes(data, start, end, fold=False) + mix((last - start).astype(np.uint64)))
            texts = [batch.column(i).take(pa.array(row)) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([*texts, pa.array(last - bounds[row]), pa.array(core.view(np.int64)), pa.array(context.view(np.int64))], ["key", "size", "at", "core", "context"])

    return docs.select("text", *_text_key()).mapInArrow(step, "key long, size int, at long, core long, context long")


def _text_key() -> list[Column]:
    """Equal texts count as one: a hash and the number of bytes."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return [F.xxhash64(text).alias("key"), F.octet_length(text).alias("size")]


def repeated_windows(symbols: np.ndarray, core: np.ndarray) -> np.ndarray:
    """Which windows of lined-up contexts occur in another one: a row for each start, a column for each context.

    ``symbols`` holds the columns of the bytes before and after the cores, as
    many on either side; the core counts as one symbol.  A window that starts
    n columns before the core ends n columns before the last.
    """
    starts = len(symbols) // 2 + 1
    columns = 2 * starts - 1
    order, agree = np.arange(len(core)), np.full(len(core) + 1, columns)
    found = np.zeros((starts, len(core)), bool)
    for column in range(columns - 1, -1, -1):
        transform = (core if column == starts - 1 else symbols[column - (column >= starts)])[order]
        step = np.argsort(transform, kind="stable")
        # Suffixes that get the same symbol agree as far as all that stood between them did.
        between = np.minimum.reduceat(agree, step + 1)[:-1]
        transform, order = transform[step], order[step]
        agree[1:-1] = np.where(transform[1:] == transform[:-1], between, column)
        if column < starts:
            near = agree[1:-1] >= starts + column
            found[column, order[1:][near]] = True
            found[column, order[:-1][near]] = True
    return found


def _lined_up(parts: pa.ChunkedArray, width: int, from_end: bool) -> np.ndarray:
    """Strings of up to ``width`` bytes as columns of symbols; 0 stands where a string has none."""
    data, bounds = utf8(parts)
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    column = np.arange(len(data)) - np.repeat(bounds[:-1], size)
    out = np.zeros((width, len(size)), np.uint16)
    out[column + (width - size[row] if from_end else 0), row] = data.astype(np.uint16) + 1
    return out


def _runs(found: np.ndarray) -> pa.Array:
    """For each column its runs of true rows: first, end, first, end ..."""
    edge = np.diff(np.pad(found.T, ((0, 0), (1, 1))).astype(np.int8), axis=1) != 0
    place = np.nonzero(edge)[1].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(edge.sum(axis=1))).astype(np.int32)), pa.array(place))


def _in_contexts(contexts: DataFrame, w: Windows) -> DataFrame:
    """``core``, ``context`` and ``runs`` of repeated windows, for contexts of cores that occur seldom enough for one task."""
    groups = -(-contexts.count() // TASK_CONTEXTS) or 1

    def compare(table: pa.Table) -> pa.Table:
        symbols = np.concatenate([_lined_up(table["left"], w.starts - 1, True), _lined_up(table["right"], w.starts - 1, False)])
        core = np.unique(np.stack([table["core"].to_numpy(), table["check"].to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        found = repeated_windows(symbols, core) | (table["n"].to_numpy() > 1)
        return pa.table([table["core"], table["context"], _runs(found)], ["core", "context", "runs"])

    dealt = contexts.select("*", F.pmod(F.xxhash64("core"), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(compare, "core long, context long, runs array<int>")


def _by_window(contexts: DataFrame, w: Windows) -> DataFrame:
    """The same for cores that occur very often: each window is counted by itself, so no task holds all contexts of a core."""
    whole = F.concat("left", "middle", "right")
    hashes = F.transform(F.sequence(F.lit(1), F.octet_length(whole) - w.length + 1), lambda i: F.xxhash64(F.substring(whole, i, F.lit(w.length))))
    windows = contexts.select("core", "context", "n", (w.starts - 1 - F.octet_length("left")).alias("skipped"), F.posexplode(hashes).alias("i", "window"))
    windows = staged(windows.withColumn("start", F.col("i") + F.col("skipped")).drop("i", "skipped"), "windows")
    # Equal windows stand at the same place of their contexts; one text position may be in the contexts of two cores.
    same = ["core", "start", "window"]
    often = windows.groupBy(same).agg(F.sum("n").alias("total")).where("total > 1").drop("total")
    places = windows.join(often, same).groupBy("core", "context").agg(F.collect_list("start").alias("starts"))
    after = F.transform("starts", lambda s: s + 1)
    first, end = (F.array_sort(F.array_except(*c)) for c in (("starts", after), (after, "starts")))
    return places.select("core", "context", F.flatten(F.zip_with(first, end, lambda a, b: F.array(a, b))).cast("array<int>").alias("runs"))


def _repeated_spans(docs: DataFrame, w: Windows) -> DataFrame:
    """For each text (``key``, ``size``) with repeated windows, the ``places`` that these cover."""
    blocks = staged(_blocks(docs, w), "blocks")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("context").alias("a"), F.max("context").alias("b"))
    # Written out, so that the join has shuffled rows alone on either side and Spark can split a core that is very common.
    cores = staged(cores.where("n > 1").select("core", (F.col("a") != F.col("b")).alias("several")), "cores")
    blocks = staged(blocks.join(cores, "core"), "repeated-blocks")

    # One text with each context is enough to read its bytes from.
    contexts = staged(blocks.where("several").groupBy("core", "context").agg(F.count("*").alias("n"), F.min(F.struct("key", "size", "at")).alias("one")), "different-contexts")
    hot = contexts.groupBy("core").agg(F.count("*").alias("contexts")).where(F.col("contexts") > HOT_CORE).select("core", F.lit(True).alias("hot"))
    contexts = contexts.join(hot, "core", "left").select("core", "context", "n", F.coalesce("hot", F.lit(False)).alias("hot"), "one")
    wanted = staged(contexts.groupBy("one.key", "one.size").agg(F.collect_list(F.struct("core", "context", "n", "hot", "one.at")).alias("contexts")), "context-places")
    texts = docs.select(*_text_key(), F.col("text").cast("binary").alias("text")).where(F.col("size") >= w.length)
    if wanted.count() <= BROADCAST_KEYS:
        # Only texts that are read from are moved.
        texts = texts.join(F.broadcast(wanted.select("key", "size")), ["key", "size"], "left_semi")
    texts = texts.groupBy("key", "size").agg(F.any_value("text").alias("text"))

    def parts(c: Column) -> Column:
        at, text = c["at"].cast("int"), F.col("text")
        before = F.least(at, F.lit(w.starts - 1))
        middle = F.substring(text, at + 1, F.lit(w.core))
        return F.struct(*(c[n].alias(n) for n in ("core", "context", "n", "hot")), F.substring(text, at - before + 1, before).alias("left"), middle.alias("middle"), F.substring(text, at + w.core + 1, F.lit(w.starts - 1)).alias("right"))

    contexts = texts.join(wanted, ["key", "size"]).select(F.inline(F.transform("contexts", parts)))
    contexts = staged(contexts.withColumn("check", F.xxhash64("middle")).withColumn("middle", F.when(F.col("hot"), F.col("middle"))), "contexts")
    runs = _in_contexts(contexts.where("not hot").drop("middle", "hot"), w).union(_by_window(contexts.where("hot"), w))

    # A core with one context only is repeated with all that is around it.
    every = blocks.where("not several").select("key", "size", "at", F.lit(0).alias("first"), F.lit(w.starts).alias("end"))
    pairs = F.explode(F.expr("transform(sequence(0, size(runs) div 2 - 1), i -> struct(runs[2 * i] as first, runs[2 * i + 1] as end))"))
    some = blocks.where("several").join(runs.where("size(runs) > 0").select("core", "context", pairs.alias("run")), ["core", "context"])
    found = every.union(some.select("key", "size", "at", "run.first", "run.end"))
    origin = F.col("at") - w.starts + 1
    found = found.select("key", "size", F.greatest(origin + F.col("first"), F.lit(0)).cast("int").alias("start"), F.least(origin + F.col("end") - 1 + w.length, F.col("size")).cast("int").alias("end"))
    found = found.where(F.col("end") - F.col("start") >= w.length).groupBy("key", "size", "start").agg(F.max("end").alias("end"))
    return found.groupBy("key", "size").agg(F.collect_list(F.struct("start", "end")).alias("places"))


def without_repeats(docs: DataFrame, length: int = 400, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, the ``removed`` runs of bytes (start and end) and the bytes ``kept``.

    A byte goes if a string of ``length`` bytes over it starts anywhere else
    too, in the same text or another; all copies go, and none is judged by what
    is left of others.  A null text counts as empty, and texts shorter than
    ``length`` stay whole.  The bytes kept need not be valid UTF-8.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ("n_bytes", "removed", "kept", "__key", "__size", "__places")]
    places = staged(_repeated_spans(docs, Windows(length)), "repeated-places").toDF("__key", "__size", "__places")
    rows = docs.select(F.col("text").alias("__text"), *(docs[c] for c in names), *(c.alias(f"__{n}") for c, n in zip(_text_key(), ("key", "size"), strict=True)))
    key = ["__key", "__size"]
    if places.count() <= BROADCAST_KEYS:
        # Texts without repeats stay where they are.
        known = F.broadcast(places.select(key))
        rest = rows.join(known, key, "left_anti").withColumn("__places", F.lit(None).cast(places.schema["__places"].dataType))
        rows = rows.join(known, key, "left_semi").join(places, key).unionByName(rest)
    else:
        rows = rows.join(places, key, "left")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            places = batch.column(batch.num_columns - 1)
            sizes, removed, kept = np.diff(bounds), [], []
            for i in range(batch.num_rows):
                own = data[bounds[i] : bounds[i + 1]]
                edge = np.zeros(len(own) + 1, np.int64)
                if places[i].is_valid:
                    start, end = (places[i].values.field(n).to_numpy() for n in (0, 1))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, end, -1)
                gone = np.cumsum(edge)[:-1] > 0
                change = np.flatnonzero(np.diff(np.pad(gone, 1).astype(np.int8)))
                removed.append([{"start": a, "end": b} for a, b in change.reshape(-1, 2).tolist()])
                kept.append(own[~gone].tobytes())
            added = [pa.array(sizes), pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:-1], *added], out.names)

    added = StructType.fromDDL("n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    out = StructType([*docs.select(*(docs[c] for c in names)).schema.fields, *added.fields])
    return rows.select("__text", *names, "__places").mapInArrow(step, out)
