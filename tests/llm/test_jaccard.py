"""The set join against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from groundseg.llm import jaccard
from groundseg.llm.components import contracted
from groundseg.llm.jaccard import Similarity, _folded, _wide_parity, one_of_each_group, similar_groups


def expected(rows, like):
    sets = {}
    for i, text in enumerate(t for _, t in rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + like.width]) for j in range(max(1, len(words) - like.width + 1))} if words else set()
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= like.percent * len(sets[i] | sets[j]):
                group[root(i)] = root(j)
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc)
    return sorted(((doc, len(sets[i]), min(ids[root(i)])) for i, (doc, _) in enumerate(rows)), key=str)


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéf") for _ in range(rng.randint(1, 4)))
    passage = [word() for _ in range(40)]
    rows = [(10**12, None), (1, ""), (2, " \t\n"), (3, "One"), (4, "one"), (5, "two words"), (6, "Words two"), (7, "x " * 4000), (8, "x " * 4001)]
    for family in range(12):
        base = [word() for _ in range(rng.choice([3, 8, 30, 200, 700]))] + passage * (family % 3 == 0)
        for _ in range(rng.randint(1, 14)):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 25))):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = [word()]
            rows.append((100 + len(rows), " ".join(text)))
    return rows


@pytest.mark.parametrize(("like", "piece", "neighbours"), [(Similarity(3, 90), 4096, 16), (Similarity(5, 80), 4096, 16), (Similarity(5, 80), 3, 1)])
def test_groups_equal_all_pairs(spark, monkeypatch, like, piece, neighbours):
    monkeypatch.setattr(jaccard, "PIECE", piece)
    monkeypatch.setattr(jaccard, "NEIGHBOURS", neighbours)
    rows = made_up_texts(like.width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("clash")).withColumn("n", F.lit(1)).repartition(5)
    got = similar_groups(docs, like).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted((tuple(r) for r in got), key=str) == expected(rows, like)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string"), Similarity()).count() == 0


def test_parity_never_counts_more_than_the_difference():
    rng = np.random.default_rng(1)
    for size in (1, 40, 1000, 5000):
        left = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64))
        right = np.unique(np.append(left[: size * 9 // 20], rng.integers(0, 1 << 63, 3).astype(np.uint64)))
        x, y = _wide_parity(left), _wide_parity(right)
        least = min(len(x), len(y))
        assert 0 < np.bitwise_count(_folded(x, least) ^ _folded(y, least)).sum() <= len(np.setxor1d(left, right))


def test_rows_of_one_id_are_judged_by_their_own_texts(spark):
    rng = random.Random(9)
    some = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(60))
    first, second, third, clean, other = (some() for _ in range(5))
    stay = [(1, first), (7, clean), (7, other), (7, ""), (7, None), (None, second), (3, third), (None, "")]
    go = [(7, first + " end"), (None, second + " end"), (None, second), (7, third), (None, first), (3, third)]
    left = one_of_each_group(spark.createDataFrame(stay + go, "doc_id long, text string").repartition(3), Similarity(5, 80)).collect()
    left = [(r["doc_id"], r["text"]) for r in left]
    either = {(None, second), (None, second + " end")}  # neither has the smaller id
    assert len(left) == len(stay) and len(either & set(left)) == 1
    assert set(left) - either == set(stay) - either


def test_only_sets_in_pairs_are_moved_for_verification(spark, monkeypatch):
    sets = spark.createDataFrame([(n, bytes(8)) for n in range(9)], "key long, tokens binary")
    pairs = spark.createDataFrame([(5, 2), (7, 2)], "a long, b long")
    keys = lambda: sorted(r["key"] for r in jaccard._in_pairs(sets, pairs).collect())
    assert keys() == [2, 5, 7]
    monkeypatch.setattr(jaccard, "BROADCAST_KEYS", 2)
    assert keys() == list(range(9))


def test_contracted_links_are_stars_of_the_same_groups():
    rng = np.random.default_rng(4)
    path = rng.permutation(1000)
    a, b = np.append(path[:-1], [2000, 2002]), np.append(path[1:], [2001, 2001])
    node, root = contracted(a, b)
    assert sorted(zip(node.tolist(), root.tolist(), strict=True)) == [*((n, 0) for n in range(1, 1000)), (2001, 2000), (2002, 2000)]
