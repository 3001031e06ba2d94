"""Classifiers on made-up texts whose label follows from a few words."""

from __future__ import annotations

import random

import pytest

from groundseg.llm.linear import fit, scored
from groundseg.llm.quality import QUALITY
from groundseg.llm.toxicity import TOXICITY


def made_up(kind, n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5)))
    rows = []
    for i in range(n):
        words, bad = [word() for _ in range(rng.randint(5, 60))], rng.random() < 0.3
        if bad and kind == "toxic":
            words[rng.randrange(len(words))] = rng.choice(["Zork", "glumph"])  # stand-ins for abuse
        if bad and kind == "quality":
            words = [w + rng.choice(["%%%", "&&&"]) for w in words]
        rows.append((i, " ".join(words), int(bad if kind == "toxic" else not bad)))
    return rows


@pytest.mark.parametrize(("kind", "recipe"), [("toxic", TOXICITY), ("quality", QUALITY)])
def test_new_texts_are_told_apart(spark, kind, recipe):
    rows = made_up(kind, 1500, 1)
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {kind} int")
    odd = spark.createDataFrame([(None, "x", 1), (5000, None, 1), (1, "a", None), (0, "again", 0)], frame.schema)
    model = fit(frame.union(odd), frame.union(odd), kind, recipe)
    assert 0 < len(model.buckets) < 5000
    new = spark.createDataFrame([*made_up(kind, 300, 2), (9000, None, 0), (9001, "", 0), (9002, "word " * 50_000, 0)], frame.schema).withColumnRenamed("doc_id", "score")
    got = scored(new.withColumnRenamed("score", "doc_id").selectExpr("*", "'clash' as Score"), model).collect()
    assert all(0 <= r["score"] <= 1 for r in got) and len(got) == 303
    assert sum((r["score"] >= 0.5) == r[kind] for r in got if r["doc_id"] < 9000) >= 290


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in scored(docs, fit(docs, labels, "toxic", TOXICITY)).collect()] == [0.5]
