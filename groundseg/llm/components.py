"""Connected components of a link table, by alternating star contractions (no graph leaves Spark)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.rows import few_parts, staged

#: Links that a task contracts at a time.
TASK_LINKS = 500_000


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some links as stars: every node but the smallest of each component, and that smallest one."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    leaf = root != np.arange(len(root))
    return nodes[leaf], nodes[root[leaf]]


def _contracted_in_tasks(links: DataFrame) -> DataFrame:
    """Links (``u``, ``v``) that connect the same nodes, fewer and shorter paths of them."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= TASK_LINKS:
                yield stars(waiting)
                waiting, rows = [], 0
        if rows:
            yield stars(waiting)

    def stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        found = contracted(*(np.concatenate([b.column(i).to_numpy() for b in batches]) for i in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["u", "v"])

    return links.mapInArrow(step, "u long, v long")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller node, which has none itself."""
    ends = edges.select("u", "v", F.lit(False).alias("below")).union(edges.select("v", F.lit(None), F.lit(True)))
    nodes = ends.groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"), F.max("below").alias("below"))
    return not nodes.where("least <> most or below and least is not null").head(1)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of links (``a``, ``b``: long).

    Each task first contracts the links that it reads.  Then each round hangs
    every node's neighbours on its smallest neighbour, first the larger ones,
    then the smaller ones, until all components are stars; a path of n nodes
    takes about log n rounds.  Rounds are written out, so an executor that is
    lost costs one round at most.  Minima are combined before the shuffle; the
    joins after them are plain ones, whose large keys Spark splits.
    """
    edges = staged(_contracted_in_tasks(links.where("a <> b").select("a", "b")), "links")
    count = edges.count()
    while not _all_stars(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        large = staged(few_parts(large.distinct(), count, TASK_LINKS), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        edges = staged(few_parts(small.distinct(), count, TASK_LINKS), "links")
    return staged(few_parts(edges.union(edges.select("v", "v")).distinct(), 2 * count, TASK_LINKS), "components").toDF("node", "component")
