"""Linked vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from groundseg.llm import vectors


@pytest.mark.parametrize(("piece", "size"), [(1024, 64), (40, 10)])
def test_links_equal_all_pairs(spark, monkeypatch, piece, size):
    monkeypatch.setattr(vectors, "PIECE", piece)
    rng = np.random.default_rng(piece)
    centres = rng.normal(size=(25, size))
    x = np.concatenate([c + rng.normal(size=(n, size)) * rng.uniform(0.05, 0.35) for c, n in zip(centres, [150, *[12] * 24])])
    x = np.concatenate([x, x[:9], x[20:25] * 1e-3, [x[3]] * 30])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * size), (9002, [float("nan")] * size), (9003, [None, *[1.0] * (size - 1)]), (9004, []), (9005, [1.0, 2.0]), (9006, [2.0, 4.0])]
    got = {r["vec_id"]: r for r in vectors.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as kept"), 0.9).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    true, found = near.sum(axis=1) - 1, np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= true).all() and found.sum() >= 0.99 * true.sum()
    assert [got[i]["n_links"] for i, _ in odd] == [0, 0, 0, 0, 0, 1, 1]
    for i in range(len(x)):
        assert got[i]["component_id"] <= i and got[i]["kept"] == (got[i]["component_id"] == i)


def test_empty_table(spark):
    assert vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
