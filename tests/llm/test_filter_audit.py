"""Filter audits against applying every order of the filters to every row."""

from __future__ import annotations

import re
from itertools import permutations

from groundseg.llm.filter_audit import failures, filter_orders


def fails(doc, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, _ in docs),
    }


def expected(docs, labels):
    out = {}
    good, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    rows = [(d, s or "", fails(d, t or "", docs)) for d, t, s in docs]
    for part in {s for _, s, _ in rows}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [(d, f) for d, s, f in rows if s == part]
            for i, letter in enumerate(order):
                gone = [(d, f) for d, f in left if f[letter]]
                everyone = [f for _, s, f in rows if s == part and f[letter]]
                left = [(d, f) for d, f in left if not f[letter]]
                shapley[letter] += len(gone)
                out[part, "".join(order), i + 1] = [len(left), len(gone), len(everyone) - len(gone), sum(sum(f.values()) == 1 for f in everyone), sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
        for key in out:
            if key[0] == part:
                out[key].append(shapley[key[1][key[2] - 1]])
    return {k: tuple(v) for k, v in out.items()}


def test_equals_applying_each_order(spark):
    plain = " ".join(f"word{i}" for i in range(60))
    texts = [plain, plain, plain + " #", "SHOUT " * 70, "é" * 40, "", None, "short", "a b c\x0bd " * 20, plain.upper(), "same same " * 30, plain + " x"]
    docs = [(i, t, ["web", "books", None, ""][i % 4]) for i, t in enumerate(texts * 2)]
    docs += [(None, plain, "web"), (None, plain, "web"), (3, "short", "only"), (3, "short", "only")]
    labels = [(0, 1, 0), (0, 1, 0), (1, 0, 1), (2, 1, 1), (3, None, 1), (7, 1, None), (None, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "'x' as mask", "5 as n_words", "true as first_id")
    got = filter_orders(failures(frame), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(docs, labels)
    assert len(got) == 600 * len({s or "" for *_, s in docs})


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_orders(failures(none), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
