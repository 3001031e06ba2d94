"""Documents whose word shingles overlap almost wholly: an exact set join by prefixes and token combinations.

A token is the hash of a shingle; all sets are ordered by it.  With k tokens
more than the least prefix, two similar sets share k tokens of their prefixes.

1. Single tokens: the extended prefixes are indexed by token.  Tokens found in
   one set only are rare; a set with fewer than k others has no partner and
   goes.  This drops almost all documents that have no near copy.
2. Token combinations: in what is left, tokens are frequent by themselves
   (passages, boilerplate, families of copies).  There the tokens are dealt
   into one class more than two similar sets can differ in, so they agree on
   all tokens of some class; the combination of a class's tokens is the index.
3. Sets that share an index entry are compared by size and by parity bits,
   which never reject a true pair: first few bits, then twice as many as a set
   has tokens.  What is left is verified on all tokens.

Of a large family of copies not all pairs are verified.  Each set is first paired
with the most alike of its neighbours in the index, then again and again with the
most alike set that it is not connected to, while that finds links.  Only then are
all pairs that are still apart verified; index entries without any are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.components import components
from groundseg.llm.rows import BROADCAST_KEYS, few_parts, longs, staged, with_columns
from groundseg.llm.words import WHITE_SPACE, gathered, mix, ngrams, row_slices, run_sums, utf8, word_hashes

#: Parity bits of a set: bit i tells if an odd number of tokens falls on it.
PARITY_BITS = 512
#: Rows of one index entry that are compared in one piece; larger entries are split into pairs of pieces.
PIECE = 4096
#: Places on either side of a set in an index entry that the first turn compares it with.
NEIGHBOURS = 16
#: Candidate pairs that a task hands on at a time.
PAIRS = 500_000
#: Index rows, and sets with a partner to look at, that are worth a task of their own.
TASK_ENTRIES, TASK_SETS = 100_000, 2_000


@dataclass(frozen=True)
class Similarity:
    """Sets of ``width``-word shingles are linked from ``percent`` hundredths of their union in common."""

    width: int = 5
    percent: int = 80

    def missing(self, n: np.ndarray) -> np.ndarray:
        """How many of a set's n tokens a similar set may lack."""
        return n - -(-n * self.percent // 100)

    def extra(self, n: np.ndarray) -> np.ndarray:
        """Tokens beyond the least prefix; grows with n."""
        return self.missing(n) * 6 // 10 + 1

    def shared_least(self, n: np.ndarray) -> np.ndarray:
        """How many prefix tokens a set of n shares with any similar set, at least."""
        return self.extra(-(-n * self.percent // 100))

    def levels(self, largest: int) -> np.ndarray:
        """Bounds of size levels: similar sets lie in the same level or in neighbours."""
        out = [0, 1]
        while out[-1] <= largest:
            out.append(out[-1] * 100 // self.percent + 1)
        return np.array([*out, out[-1] * 100 // self.percent + 1, 1 << 62])

    def classes(self, size: int) -> int:
        """Token classes for sets up to ``size``: two more than similar sets can differ in, so they agree in two."""
        return 2 * size * (100 - self.percent) // (100 + self.percent) + 2


def _token_sets(text: pa.Array, like: Similarity) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of rows: their range, their sorted distinct tokens, and the rows' bounds in those."""
    data, bounds = utf8(text)
    for lo, hi in row_slices(bounds):
        words, at = word_hashes(data, bounds[lo : hi + 1], WHITE_SPACE)
        row, reach = np.repeat(np.arange(hi - lo), np.diff(at)), like.width - 1
        tokens = ngrams(words, (1,) * reach) if reach else words
        whole = row[: len(tokens)] == row[reach:] if len(tokens) else np.zeros(0, bool)
        tokens, row = tokens[whole], row[: len(whole)][whole]
        # A text of fewer words is one token by itself.
        few = [i for i in np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < like.width))]
        if few:
            short = np.array([np.bitwise_xor.reduce(mix(words[at[i] : at[i + 1]] + np.arange(1, at[i + 1] - at[i] + 1, dtype=np.uint64))) for i in few], np.uint64)
            tokens, row = np.concatenate([tokens, short]), np.concatenate([row, few])
        order = np.lexsort((tokens, row))
        tokens, row = tokens[order], row[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (row[1:] != row[:-1])
        tokens, row = tokens[new], row[new]
        yield lo, hi, tokens, np.searchsorted(row, np.arange(hi - lo + 1))


def _set_keys(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, the same for equal sets."""
    return mix(run_sums(mix(tokens + np.uint64(7)), bounds)).view(np.int64)


def keyed(docs: DataFrame, like: Similarity, keep: list[str] | None = None) -> DataFrame:
    """Each document's set size ``n``, the ``key`` of its set (null without words) and the ``probe`` tokens of its prefix.

    The probe is given once for equal sets that one task reads.
    """
    seen: set[int] = set()

    def compute(text: pa.Array) -> list:
        sizes, keys, probes, ends = [], [], [], [np.zeros(1, np.int64)]
        for _, _, tokens, at in _token_sets(text, like):
            n, key = np.diff(at), _set_keys(tokens, at)
            fresh = np.zeros(len(n), bool)
            fresh[np.unique(key, return_index=True)[1]] = True
            fresh &= np.array([k not in seen for k in key.tolist()], bool) & (n > 0)
            seen.update(key[fresh].tolist())
            length = np.where(fresh, np.minimum(n, like.missing(n) + like.extra(n)), 0)
            probe, bounds = gathered(tokens, at[:-1], length)
            sizes.append(n), keys.append(key), probes.append(probe), ends.append(bounds[1:] + ends[-1][-1])
        n = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        return [pa.array(n), pa.array(key, mask=n == 0), longs(np.concatenate(probes) if probes else np.zeros(0, np.uint64), np.concatenate(ends))]

    return with_columns(docs, "n long, key long, probe array<long>", compute, keep=keep)


def _with_partners(sets: DataFrame, like: Similarity) -> DataFrame:
    """Keys of the sets that share enough prefix tokens with other sets to have a similar one.

    A token found in one set only names that set, so what a set shares is its
    prefix less such tokens, and tokens never have to be joined back to sets.
    """
    single = sets.select("key", F.explode("probe").alias("token"))
    rare = single.groupBy("token").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
    rare = rare.groupBy("key").agg(F.count("*").alias("rare"))
    prefixes = sets.where("size(probe) > 0").groupBy("key").agg(F.max("n").alias("n"), F.max(F.size("probe")).alias("length"))
    shared = F.col("length") - F.coalesce("rare", F.lit(0))
    # Similarity.shared_least as column arithmetic.
    least = F.floor((F.col("n") * like.percent + 99) / 100)
    missing = least - F.floor((least * like.percent + 99) / 100)
    return prefixes.join(rare, "key", "left").where(shared >= F.floor(missing * 6 / 10) + 1).select("key")


def _whole_sets(docs: DataFrame, wanted: DataFrame, like: Similarity) -> DataFrame:
    """All tokens and the parity bits, few and ``wide``, of the wanted sets, one row a set."""
    seen: set[int] = set()

    def compute(text: pa.Array) -> list:
        keys, sizes, sets, parities, wide = [], [], [], [], []
        for _, _, tokens, at in _token_sets(text, like):
            row = np.repeat(np.arange(len(at) - 1), np.diff(at))
            odd = np.bincount(row * PARITY_BITS + (tokens % np.uint64(PARITY_BITS)).astype(np.int64), minlength=(len(at) - 1) * PARITY_BITS) & 1
            bits = np.packbits(odd.astype(np.uint8).reshape(-1, PARITY_BITS), axis=1)
            for i, key in enumerate(_set_keys(tokens, at).tolist()):
                fresh = key not in seen and at[i + 1] > at[i]
                seen.add(key)
                keys.append(key if fresh else None)
                sizes.append(int(at[i + 1] - at[i]))
                sets.append(tokens[at[i] : at[i + 1]].tobytes() if fresh else None)
                parities.append(bits[i].tobytes() if fresh else None)
                wide.append(_wide_parity(tokens[at[i] : at[i + 1]]).tobytes() if fresh else None)
        return [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), *(pa.array(c, pa.binary()) for c in (sets, parities, wide))]

    full = with_columns(docs, "key long, n long, tokens binary, parity binary, wide binary", compute, keep=[]).where("key is not null")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    return full.join(wanted, "key", "left_semi").groupBy("key").agg(*(F.first(c).alias(c) for c in ("n", "tokens", "parity", "wide")))


def _combinations(sets: DataFrame, like: Similarity) -> DataFrame:
    """Index entries of each set: for its own size level and the next, one for each token class."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, entries, owners = batch["key"].to_numpy(), [], []
            for i, packed in enumerate(batch["tokens"]):
                tokens = np.frombuffer(packed.as_buffer(), np.uint64)
                levels = like.levels(len(tokens))
                own = int(np.searchsorted(levels, len(tokens), "right"))
                for level in (own, own + 1):
                    count = like.classes(int(levels[level]) - 1)
                    part = (mix(tokens + np.uint64(level)) % np.uint64(count)).astype(np.int64)
                    order = np.argsort(part, kind="stable")
                    at = np.searchsorted(part[order], np.arange(count + 1))
                    sums = run_sums(mix(tokens[order] + np.uint64(3)), at)
                    empty = at[1:] == at[:-1]
                    entry = mix(sums + mix(np.arange(count, dtype=np.uint64) + np.uint64(level << 32)))
                    # Similar sets agree in two classes, so one that both lack may be left out.
                    entries.append(entry[~empty] if empty.sum() <= 1 else entry)
                    owners.append(np.full(len(entries[-1]), keys[i]))
            if entries:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(owners)), pa.array(np.concatenate(entries).view(np.int64))], ["key", "entry"])

    return sets.select("key", "tokens").mapInArrow(step, "key long, entry long")


def _compared(columns: dict[str, np.ndarray], like: Similarity, reach: int | None, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row pairs in one cell that may be similar and are not yet connected, with their unlike parity bits.

    Rows are sorted by entry, cell and size; ``reach`` bounds how many places
    apart two rows may stand.  Gives each row's most alike partner, or with
    ``every`` all pairs, some at a time.
    """
    entry, cell, piece, n, group, parity = (columns[c] for c in ("entry", "cell", "piece", "n", "component", "parity"))
    at, step, found, waiting = np.arange(len(n)), 0, [], 0
    # The bits and the partner's row in one number, so that the least one is the most alike.
    best = np.full(len(n), 1 << 62)
    while reach is None or step < reach:
        step += 1
        at = at[at + step < len(n)]
        other = at + step
        same = (entry[at] == entry[other]) & (cell[at] == cell[other]) & (n[at] * 100 >= n[other] * like.percent)
        at, other = at[same], other[same]  # sizes ascend, so a row that is too small now stays so
        if not len(at):
            break
        use = (group[at] != group[other]) & ((piece[at] != piece[other]) | (cell[at] == piece[at] * (1 << 20) + piece[at]))
        a, b = at[use], other[use]
        unlike = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1).astype(np.int64)
        near = unlike * (100 + like.percent) <= (n[a] + n[b]) * (100 - like.percent)
        a, b, unlike = a[near], b[near], unlike[near]
        if every:
            found.append((a, b, unlike))
            waiting += len(a)
            if waiting > PAIRS:
                yield tuple(np.concatenate(c) for c in zip(*found, strict=True))
                found, waiting = [], 0
        else:
            np.minimum.at(best, a, (unlike << 40) + b)
            np.minimum.at(best, b, (unlike << 40) + a)
    if found:
        yield tuple(np.concatenate(c) for c in zip(*found, strict=True))
    if not every:
        has = np.flatnonzero(best < 1 << 62)
        yield has, best[has] & ((1 << 40) - 1), best[has] >> 40


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the ``component`` of their set; a set without links is one by itself."""
    if labels is None:
        return rows.withColumn("component", F.col("key"))
    return rows.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))


def _open_entries(index: DataFrame, labels: DataFrame) -> DataFrame:
    """The index without entries whose sets are all connected."""
    ends = _labelled(index, labels).groupBy("entry").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    count = index.count()
    ends = staged(few_parts(ends.where("a <> b").select("entry"), count, TASK_ENTRIES), "open-entries")
    return staged(few_parts(index.join(ends, "entry"), count, TASK_ENTRIES), "set-index")


def _candidates(index: DataFrame, sets: DataFrame, like: Similarity, labels: DataFrame | None = None, reach: int | None = None, every: bool = False) -> DataFrame:
    """Pairs ``a`` > ``b`` of set keys to verify that ``labels`` leave apart: the most alike one of each set, or ``every`` one."""
    traits = _labelled(sets.select("key", "n", "parity"), labels)
    pieces = F.ceil(F.col("size") / PIECE)
    rows = index.join(traits, "key").withColumn("piece", F.when(pieces > 1, F.pmod(F.xxhash64("key"), pieces)).otherwise(F.lit(0)))
    # Neighbours are looked for within a piece only.
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)) if reach is None else F.col("piece"))
    rows = rows.withColumn("cell", F.least("piece", "other") * (1 << 20) + F.greatest("piece", "other"))
    rows = rows.select("entry", "cell", "piece", "n", "key", "component", "parity").repartition("entry", "cell")
    rows = few_parts(rows, index.count(), TASK_ENTRIES).sortWithinPartitions("entry", "cell", "n", "key")
    names = ["entry", "cell", "piece", "n", "key", "component"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for batch in _and_end(batches):
            table = rest if batch is None else pa.concat_tables([rest, pa.table(batch)]) if rest is not None else pa.table(batch)
            if table is None or not table.num_rows:
                continue
            entry, cell = table["entry"].to_numpy(), table["cell"].to_numpy()
            # The last cell may go on in the next batch.
            end = len(entry) if batch is None else int(np.argmax((entry == entry[-1]) & (cell == cell[-1])))
            rest = table.slice(end).combine_chunks()
            table = table.slice(0, end)
            columns = {c: table[c].to_numpy() for c in names} | {"parity": np.frombuffer(utf8(table["parity"])[0], np.uint64).reshape(-1, PARITY_BITS // 64)}
            for a, b, unlike in _compared(columns, like, reach, every):
                x, y = columns["key"][a], columns["key"][b]
                if every:
                    # Two sets share several entries of a batch.
                    x, y = np.maximum(x, y), np.minimum(x, y)
                    once = np.unique(mix(x.view(np.uint64)) + y.view(np.uint64), return_index=True)[1]
                    x, y, unlike = x[once], y[once], unlike[once]
                yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array(unlike)], ["a", "b", "unlike"])

    pairs = rows.mapInArrow(step, "a long, b long, unlike long")
    if not every:
        pairs = pairs.groupBy("a").agg(F.min(F.struct("unlike", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _wide_parity(tokens: np.ndarray) -> np.ndarray:
    """Parity bits of a set, a power of two and at least twice as many as its tokens."""
    bits = 1 << max(6, (2 * len(tokens) - 1).bit_length())
    return np.packbits((np.bincount((tokens % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def _folded(parity: np.ndarray, size: int) -> np.ndarray:
    """The same set's parity bits in ``size`` bytes: halves add up modulo two."""
    while len(parity) > size:
        parity = parity[: len(parity) // 2] ^ parity[len(parity) // 2 :]
    return parity


def _plausible(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs that may be similar by their wide parity bits, a thirtieth of the size of their tokens."""

    traits = sets.select("key", "n", "wide")
    both = pairs.join(traits.toDF("a", "n", "left"), "a").join(traits.toDF("b", "m", "right"), "b").select("a", "b", F.expr("n + m").alias("total"), "left", "right")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unlike = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint8), np.frombuffer(right.as_buffer(), np.uint8)
                size = min(len(x), len(y))
                unlike.append(int(np.bitwise_count(_folded(x, size) ^ _folded(y, size)).sum()))
            near = np.array(unlike, np.int64) * (100 + like.percent) <= batch["total"].to_numpy() * (100 - like.percent)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(near)), batch["b"].filter(pa.array(near))], ["a", "b"])

    return few_parts(both, sets.count(), TASK_SETS).mapInArrow(step, "a long, b long")


def _in_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sets that some pair names, found where they lie; all sets if very many are named."""
    named = staged(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "paired-keys")
    return sets.join(F.broadcast(named), "key", "left_semi") if named.count() <= BROADCAST_KEYS else sets


def _verified(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs that are similar by all their tokens."""
    count = sets.count()
    pairs = staged(_plausible(pairs, sets, like), "plausible-pairs")
    # Tokens are most of what there is to move, and most sets are in no pair of a later turn.
    sets = _in_pairs(sets.select("key", "tokens"), pairs)
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                keep.append(common * 100 >= (len(x) + len(y) - common) * like.percent)
            yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(keep, pa.bool_())), batch["b"].filter(pa.array(keep, pa.bool_()))], ["a", "b"])

    return few_parts(both, count, TASK_SETS).mapInArrow(step, "a long, b long")


def similar_groups(docs: DataFrame, like: Similarity, doc_id: str = "doc_id") -> DataFrame:
    """Each row's id, set size ``n_shingles``, set ``key`` and ``component_id``, the smallest id reachable by links.

    Equal sets are linked.  A text without words has no set: size 0, no key,
    linked with nothing.  Rows with one id and different texts join their
    groups; a null id is never the smallest of a group that has others.

    Gives groups only, not the links or their number: sets that are already
    connected are not compared with each other.
    """
    docs = docs.select(F.col(doc_id).alias("id"), F.col("text"))
    sets = staged(keyed(docs, like, keep=["id"]), "set-prefixes")
    whole = staged(_whole_sets(docs.select("text"), staged(_with_partners(sets, like), "set-keys"), like), "sets")
    index = _combinations(whole, like)
    common = index.groupBy("entry").agg(F.count("*").alias("size")).where("size > 1")
    index = staged(index.join(common, "entry"), "set-index")
    labels = components(staged(_verified(_candidates(index, whole, like, reach=NEIGHBOURS), whole, like), "set-links"))
    for every in (False, True):
        while True:
            if not every:
                index = _open_entries(index, labels)
            more = staged(_verified(_candidates(index, whole, like, labels, every=every), whole, like), "set-links")
            if not more.head(1):
                break
            labels = components(labels.toDF("a", "b").union(more))
            if every:
                break
    first = sets.where("key is not null").groupBy("key").agg(F.min("id").alias("first"))
    group = first.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = group.groupBy("component").agg(F.min("first").alias("smallest"))
    found = group.join(smallest, "component").select("key", "smallest")
    out = sets.select("id", "n", "key").join(found, "key", "left")
    return out.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), "key", F.coalesce("smallest", "id").alias("component_id"))


def one_of_each_group(docs: DataFrame, like: Similarity, doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of similar texts: one with the smallest id.

    Texts without words all stay.  Each row is judged by its own text, so rows
    with one id, or without an id, go or stay independently of each other.
    """
    row = F.struct(F.col(doc_id).isNull().alias("last"), F.col(doc_id).alias("id"), F.xxhash64("text").alias("print"))
    found = staged(similar_groups(docs.select(row.alias("row"), "text"), like, "row"), "set-groups").where("key is not null")
    marks = found.groupBy(F.col("row.id").alias("__id"), F.col("row.print").alias("__print")).agg(F.max(F.col("row") != F.col("component_id")).alias("__gone"), F.count("*").alias("__rows"))
    marks = staged(marks.where("__gone or __rows > 1").drop("__rows"), "set-marks")
    if marks.count() <= BROADCAST_KEYS:
        marks = F.broadcast(marks)
    out = docs.join(marks, docs[doc_id].eqNullSafe(marks["__id"]) & (F.xxhash64(docs["text"]) == marks["__print"]), "left")
    once = out.where("__gone is null").select(docs.columns)
    repeated = out.where("not __gone").select(docs.columns).dropDuplicates([doc_id, "text"])
    return once.unionByName(repeated)
