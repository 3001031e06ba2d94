"""Removed runs against a plain search for strings that start twice."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from groundseg.llm import repeats


def expected(docs, length):
    raw = [(d, (t or "").encode()) for d, t in docs]
    seen = Counter(b[i : i + length] for _, b in raw for i in range(len(b) - length + 1))
    out = []
    for doc, b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((doc, len(b), sum(g and not before for g, before in zip(gone, [False, *gone])), bytes(c for c, g in zip(b, gone) if not g)))
    return sorted(out, key=str)


def corpus(rng, length, letters):
    some = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [some(length + d) for d in (-1, 0, 1, length // 2, 3 * length)]
    docs = [(1, None), (2, ""), (3, "é"), (4, "x" * 3 * length), (5, "x" * length), (6, "\x00" * length), (7, "ab" * length)]
    for i in range(120):
        text = some(rng.randint(0, 2 * length))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice(passages) + some(rng.randint(0, length))
        docs.append((10 + i, text))
    docs += docs[20:30] + [(None, docs[40][1])]
    return docs


@pytest.mark.parametrize(("length", "letters", "hot"), [(40, "abcdé", 1000), (40, "abcdé", 3), (7, "ab", 1000), (400, "ab", 2)])
def test_equals_plain_search(spark, monkeypatch, length, letters, hot):
    monkeypatch.setattr(repeats, "HOT_CORE", hot)
    monkeypatch.setattr(repeats, "TASK_CONTEXTS", 100)
    docs = corpus(random.Random(length), length, letters)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as kept", "1 as n_bytes").repartition(3)
    got = [(r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in repeats.without_repeats(frame, length).collect()]
    assert sorted(got, key=str) == expected(docs, length)


def test_long_texts_have_the_same_blocks_in_slices(monkeypatch):
    rng = np.random.default_rng(8)
    data, bounds = rng.integers(97, 100, 9000).astype(np.uint8), np.array([0, 30, 5000, 5000, 5399, 9000])
    data[6000:7000] = 97
    whole = repeats._block_places(data, bounds, repeats.Windows(400))
    for size in (1, 333, 4096):
        monkeypatch.setattr(repeats, "SLICE_BYTES", size)
        assert (repeats._block_places(data, bounds, repeats.Windows(400)) == whole).all()
    assert len(whole) > 40


def test_columns_give_the_windows_of_lined_up_contexts():
    rng = np.random.default_rng(3)
    symbols, core = rng.integers(0, 2, (8, 60)).astype(np.uint16), rng.integers(0, 2, 60)
    found = repeats.repeated_windows(symbols, core)
    rows = np.concatenate([symbols[:4], core[None], symbols[4:]]).T.tolist()
    for start in range(5):
        seen = Counter(tuple(r[start : start + 5]) for r in rows)
        assert found[start].tolist() == [seen[tuple(r[start : start + 5])] > 1 for r in rows]


def test_empty_table(spark):
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_neighbouring_windows_of_a_common_core_are_one_run(spark):
    w = repeats.Windows(40)
    side, core = "abcdefghijklmnopqrstuvwxyz"[: w.starts - 1], "-" * w.core
    contexts = [(1, 1, 1, side, core, side), (1, 2, 1, side, core, side[:5] + "?" * (w.starts - 6))]
    frame = spark.createDataFrame(contexts, "core long, context long, n long, left string, middle string, right string")
    frame = frame.selectExpr("core", "context", "n", *(f"cast({c} as binary) {c}" for c in ("left", "middle", "right")))
    assert [r.runs for r in repeats._by_window(frame, w).collect()] == [[0, 6], [0, 6]]
