"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations, with multiprobe buckets.

A rotation flips signs at random and applies a Hadamard transform, three times.
A rotated vector's hash is its largest coordinate and that one's sign.  Each
vector goes to its own bucket and to the next likeliest ones; vectors that meet
are compared in double precision, and a pair counts where it meets first.  The
number of tables follows from trial pairs at the least cosine, so that about one
pair in 500 is missed there, and fewer of closer ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.components import components
from groundseg.llm.rows import longs, staged

#: Rows of a bucket that one task compares with as many others at a time.
PIECE = 1024
#: Mean rows in a bucket above which one more hash is joined to the bucket's number.
BUCKET_ROWS = 1000


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotate(x: np.ndarray, seed: int) -> np.ndarray:
    n, rng = x.shape[1], np.random.default_rng(seed)
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], n)
        step = 1
        while step < n:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
            step *= 2
    return x / n**1.5


@dataclass(frozen=True)
class Buckets:
    """``tables`` tables of ``hashes`` joined hashes; each vector goes to ``probes`` buckets in each."""

    hashes: int
    tables: int
    probes: int = 4

    def of(self, unit: np.ndarray) -> np.ndarray:
        """Bucket numbers: rows x tables x probes, the own bucket first."""
        size = 1 << max(1, int(unit.shape[1] - 1).bit_length())
        x = np.pad(unit, ((0, 0), (0, size - unit.shape[1])))
        out = np.full((len(x), self.tables, self.probes), -1)  # small vectors have fewer probes
        for table in range(self.tables):
            codes, losses = [], []
            for h in range(self.hashes):
                y = _rotate(x, table * 64 + h)
                best = np.argsort(-np.abs(y), axis=1, kind="stable")[:, : self.probes]
                value = np.take_along_axis(y, best, 1)
                codes.append(best * 2 + (value < 0))
                losses.append(np.abs(value[:, :1]) - np.abs(value))
            weight = [(2 * size) ** h for h in range(self.hashes)]
            own = sum(c[:, 0] * w for c, w in zip(codes, weight, strict=True))
            # A probe replaces one hash by its next best; the smallest losses come first.
            others = np.concatenate([own[:, None] + (c[:, 1:] - c[:, :1]) * w for c, w in zip(codes, weight, strict=True)], axis=1)
            order = np.argsort(np.concatenate([x[:, 1:] for x in losses], axis=1), axis=1, kind="stable")[:, : self.probes - 1]
            probes = np.take_along_axis(others, order, 1)
            out[:, table, 0] = own
            out[:, table, 1 : 1 + probes.shape[1]] = probes
        return out


def _meetings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether pairs of rows meet in each table: one's own bucket is among the other's probes."""
    return (a[:, :, :1] == b).any(axis=2) | (b[:, :, :1] == a).any(axis=2)


def planned(rows: int, size: int, cosine: float, missed: float = 0.002) -> Buckets:
    """Enough tables for ``rows`` vectors of ``size`` numbers, found with trial pairs at the least cosine."""
    codes = 2 << max(1, int(size - 1).bit_length())
    hashes = 1
    while rows / codes**hashes > BUCKET_ROWS:
        hashes += 1
    rng = np.random.default_rng(0)
    x, y = _unit(rng.normal(size=(4000, size))), rng.normal(size=(4000, size))
    y = cosine * x + np.sqrt(1 - cosine**2) * _unit(y - (x * y).sum(axis=1, keepdims=True) * x) if size > 1 else x
    met = np.zeros(len(x), bool)
    trial = Buckets(hashes, 64)
    meets = _meetings(trial.of(x), trial.of(y))
    for tables in range(1, 65):
        met |= meets[:, tables - 1]
        if (~met).mean() <= missed:
            break
    return Buckets(hashes, tables)


def _vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _compare(table: pa.Table, cosine: float) -> pa.Table:
    """Links of each vector in one cell of a bucket that it has not met before, and the smallest class in reach."""
    key, piece, home, weight = (table[c].to_numpy() for c in ("key", "piece", "home", "weight"))
    here, bucket, cell = table["table"][0].as_py(), table["bucket"][0].as_py(), table["cell"][0].as_py()
    unit = _unit(_vectors(table["vector"]))
    probes = table["probes"].combine_chunks().flatten().to_numpy().reshape(len(key), -1, table["n_probes"][0].as_py())
    links, reach = np.zeros(len(key), np.int64), np.arange(len(key))
    order = np.argsort(key, kind="stable")
    rank = np.empty(len(key), np.int64)
    rank[order] = np.arange(len(key))
    reach, found = rank.copy(), []
    for lo in range(0, len(key), 512):
        i, j = np.nonzero(unit[lo : lo + 512] @ unit.T >= cosine)
        i = i + lo
        use = (i < j) & (home[i] | home[j]) & ((piece[i] != piece[j]) | (cell == piece[i] * (1 << 20) + piece[i]))
        i, j = i[use], j[use]
        for at in range(0, len(i), 100_000):
            a, b = i[at : at + 100_000], j[at : at + 100_000]
            first = ~_meetings(probes[a, :here], probes[b, :here]).any(axis=1)
            # In one table two vectors may meet in both their buckets: the smaller one counts.
            pa_, pb = probes[a, here], probes[b, here]
            other = np.where(home[a], pb[:, 0], pa_[:, 0])
            twice = (pa_[:, 0] != pb[:, 0]) & (pa_[:, :1] == pb).any(axis=1) & (pb[:, :1] == pa_).any(axis=1)
            first &= ~(twice & (other < bucket))
            a, b = a[first], b[first]
            np.add.at(links, a, weight[b])
            np.add.at(links, b, weight[a])
            found.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    while True:
        before = reach.copy()
        np.minimum.at(reach, a, reach[b])
        np.minimum.at(reach, b, reach[a])
        reach = np.minimum(reach, reach[order[reach]])
        if (before == reach).all():
            break
    use = np.flatnonzero(links)
    return pa.table({"key": key[use], "links": links[use], "near": key[order[reach[use]]]})


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each row's id with ``n_links`` (other rows from ``cosine`` on), ``component_id`` and ``kept``.

    Equal vectors are compared once.  A vector that is null, empty, zero or has
    null or non-finite parts is linked with nothing; so are vectors of
    different lengths.
    """
    x = F.col("x")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))) | ~F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("x"))
    rows = rows.withColumn("key", F.when(x.isNotNull() & ~F.coalesce(bad, F.lit(True)), F.xxhash64(x, F.size(x))))
    classes = staged(rows.where("key is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("weight"), F.first("x").alias("vector")), "vector-classes")
    found = None
    for size, count in classes.groupBy(F.size("vector")).count().collect():  # one row for each length of vector
        part = _linked_classes(classes.where(F.size("vector") == size), planned(count, size, cosine), cosine)
        found = part if found is None else found.union(part)
    if found is None:
        return rows.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = staged(found, "vector-links")
    groups = classes.join(components(found.select(F.col("key").alias("a"), F.col("near").alias("b"))).withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = groups.join(smallest, "component").join(links, "key", "left").select("key", "smallest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n"))
    out = rows.select("id", "key").join(known, "key", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return out.select(F.col("id").alias(vec_id), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _linked_classes(classes: DataFrame, plan: Buckets, cosine: float) -> DataFrame:
    """``key``, new ``links`` and a linked class ``near`` for each cell in which a class has links."""

    def hashed(batches):
        for batch in batches:
            if batch.num_rows:
                codes = plan.of(_unit(_vectors(batch["vector"]))).reshape(batch.num_rows, -1)
                probes = longs(codes.ravel(), np.arange(batch.num_rows + 1) * codes.shape[1])
                yield pa.RecordBatch.from_arrays([batch["key"], batch["weight"], batch["vector"], probes], ["key", "weight", "vector", "probes"])

    rows = staged(classes.select("key", "weight", "vector").mapInArrow(hashed, "key long, weight long, vector array<double>, probes array<long>"), "vector-buckets")
    each = rows.select("*", F.posexplode("probes").alias("at", "bucket")).withColumn("table", F.floor(F.col("at") / plan.probes).cast("int")).withColumn("home", F.col("at") % plan.probes == 0).where("bucket >= 0")
    sizes = each.groupBy("table", "bucket").agg(F.count("*").alias("size")).where("size > 1")
    pieces = F.ceil(F.col("size") / PIECE)
    each = each.join(sizes, ["table", "bucket"]).withColumn("piece", F.pmod(F.xxhash64("key"), pieces))
    each = each.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))).withColumn("cell", F.least("piece", "other") * (1 << 20) + F.greatest("piece", "other"))
    each = each.withColumn("n_probes", F.lit(plan.probes)).drop("at", "size", "other")
    return each.groupBy("table", "bucket", "cell").applyInArrow(lambda t: _compare(t, cosine), "key long, links long, near long")
