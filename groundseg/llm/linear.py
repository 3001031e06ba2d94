"""Linear text classifiers over hashed word n-grams, fitted by follow-the-regularised-leader steps.

Each shard of a bounded sample of labelled rows is fitted by itself, on its own
executor; the model is the mean of the shards' weights.  L1 leaves most weights
at exactly zero, so the model is a short list of (bucket, weight) and is small
enough to send to every executor: never over 2**bits entries of 12 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.rows import with_columns
from groundseg.llm.words import mix, ngrams, row_slices, span_hashes, utf8, word_spans

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_SYMBOLS = np.ones(256, np.uint8) - _LETTERS
_SYMBOLS[[9, 10, 11, 12, 13, 32]] = 0
_AGAIN = np.uint64(0xA5A5F00DCAFE1234)


@dataclass(frozen=True)
class Recipe:
    """What a classifier looks at and how it is fitted.

    sequences: each a tuple of distances between the words of a sequence; () is
        a single word, (1,) two neighbours, (2,) a pair that skips one word.
    symbols: runs of punctuation count as words of their own.
    repeats: a word that repeats the one before it counts as one common mark.
    alpha, beta, l1, l2: step size and regularisation of each coordinate.
    balance: power of the classes' ratio by which the rarer class counts more.
    sample_rows: about how many labelled rows are fitted at most.
    shards: parts that are fitted side by side.
    """

    sequences: tuple[tuple[int, ...], ...] = ((), (1,))
    bits: int = 20
    symbols: bool = False
    repeats: bool = False
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    balance: float = 0.0
    epochs: int = 3
    sample_rows: int = 20_000
    shards: int = 4


def features(data: np.ndarray, bounds: np.ndarray, recipe: Recipe) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row number of every word sequence of whole rows."""
    part, low = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    starts, ends = word_spans(part, bounds, _LETTERS.astype(bool))
    hashes = span_hashes(part, starts, ends)
    if recipe.symbols:
        more = word_spans(part, bounds, _SYMBOLS.astype(bool))
        order = np.argsort(np.concatenate([starts, more[0]]), kind="stable")
        hashes = np.concatenate([hashes, span_hashes(part, *more)])[order]
        starts = np.concatenate([starts, more[0]])[order]
    at = np.searchsorted(starts, low)
    row = np.repeat(np.arange(len(low) - 1), np.diff(at))
    if recipe.repeats and len(hashes):
        same = np.zeros(len(hashes), bool)
        same[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        hashes = np.where(same, _AGAIN, hashes)
    buckets, rows = [], []
    for i, gaps in enumerate(recipe.sequences):
        reach = sum(gaps)
        grams = ngrams(hashes, gaps) if gaps else hashes
        inside = row[: len(row) - reach] == row[reach:] if reach else np.ones(len(row), bool)
        grams = grams[inside[: len(grams)]]
        buckets.append(mix(grams + np.uint64(i)) >> np.uint64(64 - recipe.bits))
        rows.append(row[: len(inside)][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(rows)


def _fit_shard(table: pa.Table, recipe: Recipe) -> pa.Table:
    """Follow-the-regularised-leader over one shard of labelled rows: the weights that are not zero."""
    table = table.sort_by([("order", "ascending")])
    labels = table["label"].to_numpy()
    data, bounds = utf8(table["text"])
    examples: list[np.ndarray] = []
    bias = 1 << recipe.bits
    for lo, hi in row_slices(bounds):
        buckets, rows = features(data, bounds[lo : hi + 1], recipe)
        key = np.unique(rows << recipe.bits | buckets)
        cuts = np.searchsorted(key, np.arange(hi - lo + 1) << recipe.bits)
        examples += [np.append(key[a:b] & (bias - 1), bias).astype(np.int32) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= recipe.l1, 0.0, -(z - np.sign(z) * recipe.l1) / ((recipe.beta + np.sqrt(n)) / recipe.alpha + recipe.l2))

    ones = max(int(labels.sum()), 1) / max(len(labels) - int(labels.sum()), 1)
    weight = {1.0: max(1.0, 1 / ones) ** recipe.balance, 0.0: max(1.0, ones) ** recipe.balance}
    for epoch in range(recipe.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            at = examples[i]
            za, na = z[at], n[at]
            w = weights(za, na)
            g = weight[labels[i]] * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i])
            z[at] = za + g - (np.sqrt(na + g * g) - np.sqrt(na)) / recipe.alpha * w
            n[at] = na + g * g
    w = weights(z, n)
    kept = np.flatnonzero(w)
    return pa.table({"bucket": kept.astype(np.int64), "weight": w[kept]})


@dataclass
class Model:
    """A fitted classifier: bucket numbers in ascending order, and their weights."""

    recipe: Recipe
    buckets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def dense(self) -> np.ndarray:
        """All weights by bucket; the last is the constant term."""
        out = np.zeros((1 << self.recipe.bits) + 1, np.float32)
        out[self.buckets] = self.weights
        return out


def fit(docs: DataFrame, labels: DataFrame, label: str, recipe: Recipe, doc_id: str = "doc_id") -> Model:
    """Fit a classifier on the texts of ``docs`` that ``labels`` marks 0 or 1 in column ``label``.

    Of more than ``recipe.sample_rows`` labels a share is taken by a hash of the
    id; these few are sent to where the documents are.  Null ids, labels and
    texts are left out.  Nothing to learn from: a model that scores all 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label"))
    share = min(1.0, recipe.sample_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).distinct()
    rows = docs.select(F.col(doc_id).alias("id"), "text").where("text is not null").join(F.broadcast(sample), "id")
    rows = rows.select("text", "label", F.xxhash64("id", "text").alias("order"))
    parts = rows.groupBy(F.pmod("order", F.lit(recipe.shards)).alias("shard")).applyInArrow(lambda t: _fit_shard(t, recipe), "bucket long, weight double")
    found = parts.groupBy("bucket").agg((F.sum("weight") / recipe.shards).alias("weight")).toArrow().sort_by("bucket")
    return Model(recipe, found["bucket"].to_numpy(), found["weight"].to_numpy())


def _sums(buckets: np.ndarray, rows: np.ndarray, dense: np.ndarray, count: int) -> np.ndarray:
    """Each row's sum of weights over its distinct buckets; few weights are not zero, so few places are compared."""
    found = np.flatnonzero(dense[buckets])
    key = np.unique(rows[found] * len(dense) + buckets[found])
    return np.bincount(key // len(dense), dense[key % len(dense)], minlength=count)


def scored(docs: DataFrame, model: Model, name: str = "score", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the classifier's probability of label 1 for each whole text as column ``name``.

    A null or empty text scores as the constant term alone.  A column that is
    already called ``name`` is replaced.
    """
    sent, recipe = docs.sparkSession.sparkContext.broadcast((model.buckets, model.weights)), model.recipe

    def score(text: pa.Array) -> list:
        dense = Model(recipe, *sent.value).dense()
        data, bounds = utf8(text)
        sums = np.full(len(text), float(dense[-1]))
        for lo, hi in row_slices(bounds):
            sums[lo:hi] += _sums(*features(data, bounds[lo : hi + 1], recipe), dense, hi - lo)
        return [1 / (1 + np.exp(-np.clip(sums, -35, 35)))]

    return with_columns(docs, f"{name} double", score, keep=keep)
