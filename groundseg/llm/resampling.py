"""Importance resampling: draw the documents whose words look most like those of a target collection.

Words are hashed into buckets.  How much commoner a bucket is in the target
than in the documents is its gain; a document's weight sums the gains of its
words.  Random noise of the Gumbel distribution turns "the highest scores" into
a draw without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.contamination import ALPHANUMERIC
from groundseg.llm.rows import staged, with_columns
from groundseg.llm.words import WordMemo, gathered, row_slices, run_sums, utf8

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


@dataclass(frozen=True)
class Draw:
    """``percent`` of the documents with ``least_words`` words or more are drawn; ``seed`` fixes the noise."""

    percent: int = 10
    least_words: int = 20
    buckets: int = 10_000
    seed: int = 2024


def _buckets(n: int) -> WordMemo:
    """The bucket of each word, A-Z in lower case."""
    return WordMemo(lambda words: [np.array([zlib.crc32(w.encode().translate(_LOWER)) % n]) for w in words])


def _bucket_runs(text: pa.Array, memo: WordMemo) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words of some rows, and the rows' bounds in them."""
    data, bounds = utf8(text)
    for lo, hi in row_slices(bounds):
        starts, counts, at = memo.look_up(data, bounds[lo : hi + 1], ALPHANUMERIC)
        yield gathered(memo.values, starts, counts)[0], at


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many words of all texts fall in each bucket: one array, whatever the number of documents."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, total = _buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _ in _bucket_runs(batch.column(0), memo):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = docs.select("text").mapInArrow(step, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return out


def gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much commoner each bucket is in the target, one added to every count."""
    n, docs_total, target_total = len(docs), int(docs.sum()), int(target.sum())
    ratio = [(t + 1) * (docs_total + n) / ((s + 1) * (target_total + n)) for s, t in zip(docs.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weighted(docs: DataFrame, target: DataFrame, draw: Draw = Draw(), keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_features`` (words), ``weight`` and ``score``; a text without words has weight 0, a null id the noise of ""."""
    sent = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(docs, draw.buckets), bucket_counts(target, draw.buckets)))
    memo = []

    def compute(text: pa.Array) -> list:
        if not memo:
            memo.append(_buckets(draw.buckets))
        words, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for found, at in _bucket_runs(text, memo[0]):
            words.append(np.diff(at))
            weights.append(run_sums(sent.value[found], at))
        return [np.concatenate(words), np.concatenate(weights)]

    out = with_columns(docs, "n_features long, weight long", compute, keep=[c for c in (docs.columns if keep is None else keep) if c.lower() != "score"])
    digest = F.sha2(F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return out.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, 1 for the best: ranges of the order are sorted apart, then moved up by the sizes of those before."""
    # Rows that are equal in score and id stand in the order they were written.
    best = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("__row")]
    rows = staged(rows.repartitionByRange(*best).sortWithinPartitions(*best).withColumn("__at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("__at", 33)
    before, total = [], 0
    for number, size in sorted(rows.groupBy(part).count().collect()):
        before.append((number, total))
        total += size
    starts = rows.sparkSession.createDataFrame(before, "__part long, __before long")
    position = F.col("__at").bitwiseAND((1 << 33) - 1)
    # One row for each partition, so it is small enough to send to all tasks.
    return rows.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn("rank", F.col("__before") + position + 1).drop("__at", "__part", "__before")


def drawn(scored: DataFrame, draw: Draw = Draw(), error: float = 0.001) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 ... for the documents drawn, null for the others.

    A quantile sketch gives two scores that should enclose the cutoff.  Exact
    counts outside them tell whether they do; if not, the bracket widens.  Only
    the rows in it are sorted to find the cutoff, and then those drawn to number them.
    """
    rows = staged(scored.withColumn("__row", F.monotonically_increasing_id()), "scores")
    able = rows.where(F.col("n_features") >= draw.least_words)
    total = able.count()
    wanted = draw.percent * total // 100
    if not wanted:
        return rows.drop("__row").withColumn("rank", F.lit(None).cast("long"))
    share, above, inside = 1 - wanted / total, 0, 0
    while not above < wanted <= above + inside:
        ends = [max(0.0, share - 2 * error), min(1.0, share + 2 * error)]
        low, high = able.agg(F.percentile_approx("score", ends, math.ceil(1 / error))).first()[0]
        if ends == [0.0, 1.0]:
            low, high = able.agg(F.min("score"), F.max("score")).first()
        above, inside = able.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        error *= 4
    cut = _numbered(able.where(F.col("score").between(low, high))).where(F.col("rank") == wanted - above).first()
    # The cutoff row itself is the last one drawn.
    at_cut = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("__row")) <= F.struct(F.lit(cut.doc_id is None), F.lit(cut.doc_id).cast(rows.schema["doc_id"].dataType), F.lit(cut["__row"]).cast("long"))
    taken = (F.col("n_features") >= draw.least_words) & ((F.col("score") > cut.score) | ((F.col("score") == cut.score) & at_cut))
    return _numbered(rows.where(taken)).unionByName(rows.where(~taken).withColumn("rank", F.lit(None).cast("long"))).drop("__row")
