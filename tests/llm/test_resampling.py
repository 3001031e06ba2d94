"""Weights, scores and ranks of a draw against plain counting and sorting."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from groundseg.llm.resampling import Draw, drawn, weighted


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, target, draw):
    bucket = lambda w: zlib.crc32(w.encode()) % draw.buckets
    s, t = (Counter(bucket(w) for text in texts for w in words(text)) for texts in ([d[1] for d in docs], target))
    n, m = sum(s.values()) + draw.buckets, sum(t.values()) + draw.buckets
    rows = []
    for doc, text in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n / ((s[b] + 1) * m))) for b in map(bucket, words(text)))
        h = int(hashlib.sha256(f"{draw.seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= draw.least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    taken = able[: draw.percent * len(able) // 100]
    left = Counter(rows) - Counter(taken)
    return sorted([(*r, i + 1) for i, r in enumerate(taken)] + [(*r, None) for r in left.elements()], key=str)


@pytest.mark.parametrize("draw", [Draw(), Draw(percent=50, least_words=3, buckets=7), Draw(percent=100, least_words=0), Draw(percent=0)])
def test_equals_plain_draw(spark, draw):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["Alpha", "bé", "c3", "dd-e", "FGH", "ij", "日本"]) for _ in range(n))
    docs = [(i, some(rng.randint(0, 60))) for i in range(400)] + [(900, None), (901, ""), (902, "?!"), (None, some(30))]
    docs += [(500, "dd bé " * 15)] * 200
    target = [some(5), "c3 c3 c3", None]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "'y' as weight").repartition(5)
    got = drawn(weighted(frame, spark.createDataFrame([(t,) for t in target], "text string"), draw, keep=["doc_id", "score"]), draw)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_features", "weight", "score", "rank").collect()), key=str) == expected(docs, target, draw)


def test_bracket_widens_until_it_holds_the_cutoff(spark):
    scores = spark.range(5000).selectExpr("id as doc_id", "30L as n_features", "id % 3 as score")
    got = drawn(scores, Draw(percent=40), error=0.0001).where("rank IS NOT NULL").collect()
    best = sorted(((-(i % 3), i) for i in range(5000)))[:2000]
    assert [r.doc_id for r in sorted(got, key=lambda r: r["rank"])] == [i for _, i in best]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert drawn(weighted(none, none)).count() == 0
