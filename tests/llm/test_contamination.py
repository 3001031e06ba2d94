"""Benchmark matches against a plain word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from groundseg.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width=10):
    out = []
    for doc, text in docs:
        w, hit, names = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for window in {tuple(p[i : i + width]) for i in range(max(1, len(p) - width + 1))} if p else ():
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        names.add("" if item is None else str(item))
        out.append((doc, len(w), len(hit), sorted(names)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [200_000, 7])
def test_marks_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", block)
    rng = random.Random(4)
    some = lambda n: [rng.choice(["a", "bé", "c3", "dd", "Ee", "fgh", "ij"]) for _ in range(n)]
    passages = [some(n) for n in (60, 10, 11, 4, 2, 30)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(1, "again another text of item one with more than ten words in it"), (7, None), (8, "..."), (None, "zz yy xx")]
    docs = [(1, None), (2, ""), (3, "?!"), (4, "ZZ, yy--XX"), (4, "ZZ, yy--XX")]
    for i in range(40):
        text = some(rng.randint(0, 50))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            text += p[rng.randint(0, len(p) // 2) :] + some(3)
        docs.append((10 + i, rng.choice([" ", ", ", "\n"]).join(text)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'clash' as items", "1 as n_hit").repartition(3)
    got = contamination.marked(frame, spark.createDataFrame(items, "item_id long, text string")).select("doc_id", "n_words", "n_hit", "items").collect()
    assert sorted(((r[0], r[1], r[2], sorted(r[3])) for r in got), key=str) == expected(docs, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit) for r in contamination.marked(docs, none).collect()] == [(2, 0)]
    assert contamination.marked(docs.limit(0), none).count() == 0
