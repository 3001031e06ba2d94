"""Personal data against the plain patterns in Python; all names, numbers and addresses are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from groundseg.llm.private_data import base_spans, private_spans, sanitised

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [(k, s, e) for s, _, e, k in sorted(found)]


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["ann.lee@mail.example", "_x@y.zz", "@", ".", "1.2.3.4", "300.1.1.1", "007.0.0.255", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+1", "é", "😀", " ", "-", "77", "a", "\n", "%", "+", "5"]
    texts = [None, "", "a@b@c.d", "1 " * 20_000, "9" * 30_000, "a" * 50_000 + "@", "x@y.z " * 3000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", F.lit("clash"))
    for r in base_spans(docs).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["base"]] == expected(texts[r["doc_id"]]), texts[r["doc_id"]][:200]


def test_revealing_terms_are_masked(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["river", "stone", "light", "paper", "green", "cloud"])
    some = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{some(9)} Quillfeather {some(2)} q.f@mail.example, {some(9)} end") for i in range(6)] + [(100 + i, some(60)) for i in range(50)] + [(200, None), (None, "text")]
    rows += [rows[0]]
    out = private_spans(spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))).withColumn("clean", sanitised()).collect()
    assert len(out) == len(rows)
    for r in out:
        if r["doc_id"] is not None and r["doc_id"] < 100:
            assert "Quillfeather" not in r["clean"] and "[EMAIL]" in r["clean"] and "@" not in r["clean"]
            assert {s["kind"] for s in r["spans"]} == {"email", "secret"}
        else:
            assert r["clean"] == r["text"] and not r["spans"]


def made_up_words(seed, letters="abcdefgh"):
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(60)]
    return lambda n: " ".join(rng.choice(words) for _ in range(n))


def cleaned(spark, rows):
    out = private_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).withColumn("clean", sanitised()).collect()
    return {r["doc_id"]: r["clean"] for r in out}


def test_revealing_terms_are_masked_wherever_they_stand(spark):
    some = made_up_words(7)
    rows = [(i, f"{some(3)} Quillfeather {some(300)} q.f@mail.example {some(5)}") for i in range(30)]
    rows += [(100, f"{some(20)} QUILLFEATHER {some(20)} Quillfeather, {some(9)}")] + [(200 + i, some(60)) for i in range(300)]
    clean = cleaned(spark, rows)
    assert not any("quillfeather" in text.lower() for text in clean.values())
    assert all(clean[i] == text for i, text in rows if i >= 200)


def test_words_that_meet_a_frequent_value_by_chance_stay(spark):
    some = made_up_words(8)
    footer = " desk@mail.example"
    rows = [(i, some(40) + (" marble" if i < 20 else "") + (footer if i % 2 or i < 18 else "")) for i in range(200)]
    clean = cleaned(spark, rows)
    assert all(clean[i] == text.replace("desk@mail.example", "[EMAIL]") for i, text in rows)


def test_short_names_and_names_at_the_ends_of_a_text_are_terms(spark):
    some = made_up_words(9)
    rows = [(i, f"Lee {some(20)} k.l@mail.example {some(20)} 李") for i in range(8)] + [(100 + i, some(40)) for i in range(200)]
    clean = cleaned(spark, rows)
    assert all(clean[i] == text.replace("Lee", "").replace("李", "").replace("k.l@mail.example", "[EMAIL]") for i, text in rows)


def test_empty_table(spark):
    assert private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_texts_with_very_many_values(spark):
    """Made-up addresses; masking them must not take time with the square of their number."""
    text = "".join(f"é {i} a{i}@mail.example, " for i in range(30_000))
    row = base_spans(spark.createDataFrame([(text,)], "text string")).withColumn("spans", F.col("base")).select(sanitised().alias("text")).head()
    assert row["text"] == "".join(f"é {i} [EMAIL], " for i in range(30_000))
