"""Token counts against the tokenizer library; packing against its own rules and a certified optimum."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from groundseg.llm import packing
from groundseg.llm.token_counts import Transducer, token_counts
from groundseg.llm.words import gathered, utf8
from groundseg.sources.files import read_table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts():
    rng = random.Random(3)
    letters = "aeiournstlhd'0.,é<|>ΣßŒ中-́ \n  \x01"
    rows = [None, "", " \n ", "<|endoftext|>", "x<|startoftext|><|ENDOFTEXT|>", "it's IT'LL ''s", "ΣΑΣ İstanbul", "👩‍👩‍👧 日本語", "a" * 9000, "the cat " * 5000]
    return rows + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(500)]


def frame(spark, data_root):
    made = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    return made.union(read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")).selectExpr("*", "'clash' as n_tokens", "0 as length").repartition(4)


def test_counts_equal_the_library(spark, data_root):
    library = Tokenizer.from_file(FILE)
    docs = frame(spark, data_root)
    got = token_counts(docs, FILE, keep=["doc_id", "text"]).collect()
    assert len(got) == docs.count()
    for r in got:
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids), r["text"]
        assert r["n_bytes"] == len((r["text"] or "").encode())


def test_every_letter_counts_as_in_the_library():
    words = [f"a{chr(c)}B" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000 and not chr(c).isspace()]
    with open(FILE, encoding="utf-8") as file:
        count = Transducer(file.read()).count
    library = Tokenizer.from_file(FILE).encode_batch_fast(words, add_special_tokens=False)
    assert [w for w, e in zip(words, library, strict=True) if count(w) != len(e.ids)] == []


def test_pieces_join_to_the_librarys_ids(spark, data_root):
    library = Tokenizer.from_file(FILE)
    docs = frame(spark, data_root).withColumn("doc_id", F.monotonically_increasing_id()).persist()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    ids = {}
    for r in sorted(packing.token_pieces(docs, FILE, 100, 1, keep=["doc_id"]).collect(), key=lambda r: (r["doc_id"], r["piece"])):
        have = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(have) == 100 * r["piece"] and 0 < r["length"] <= 100 and r["length"] * 4 == len(r["ids"])
        have += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}


def look_up(words, texts):
    data, bounds = utf8(pa.array(texts))
    starts, counts, at = words.look_up(data, bounds)
    ids, ends = gathered(words.memo.values, starts, counts)
    return [ids[ends[a] : ends[b]].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]


def test_capitals_and_signs_make_no_new_words_to_encode():
    with open(FILE, encoding="utf-8") as file:
        words = packing._WordIds(file.read())
    look_up(words, ["house été 7", "House, HOUSE! (house) house--house Été. ÉTÉ, 77house"])
    assert len(words.memo.slot) == len(["house", "été", "7", ",", "!", "(", ")", "--", "."])


def test_parts_of_words_have_the_librarys_ids():
    with open(FILE, encoding="utf-8") as file:
        words = packing._WordIds(file.read())
    rng = random.Random(5)
    # Accents that stand alone are joined to the letter before them, some to capitals only and some to small letters only.
    letters = [*"aehijstlvmdAEHIJSTLVMD''17.,;!=_éßÉÀ×÷ÿÞŒ中²\u0301\u0307\u0331\u0338\xa0\x85\x01 \n", "'s", "'LL", "endoftext", "<|", "|>"]
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(20_000)]
    library = Tokenizer.from_file(FILE).encode_batch_fast(texts, add_special_tokens=False)
    got = [ids for i in range(0, len(texts), 50) for ids in look_up(words, texts[i : i + 50])]
    assert [t for t, g, e in zip(texts, got, library, strict=True) if g != e.ids] == []


@pytest.mark.parametrize("largest", [30, 100])
def test_sequences_are_whole_and_few(spark, monkeypatch, largest):
    monkeypatch.setattr(packing, "GROUP_PIECES", 200)
    rng = random.Random(largest)
    sizes = [rng.randint(1, largest) for _ in range(700)] + [7] * 50
    pieces = spark.createDataFrame([(i // 2, n) for i, n in enumerate(sizes)], "doc_id long, length long").selectExpr("*", "'clash' as offset")
    got = packing.packed(pieces, 100).collect()
    assert sorted((r["doc_id"], r["length"]) for r in got) == sorted((i // 2, n) for i, n in enumerate(sizes))
    bins = {}
    for r in sorted(got, key=lambda r: r["offset"]):
        assert bins.get(r["sequence_id"], 0) == r["offset"]
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 100
    least = packing.least_bins(np.bincount(sizes, minlength=101), 100)
    assert -(-sum(sizes) // 100) <= least <= len(bins) <= least * 1.02 + 1


def test_lower_bound_is_never_above_the_optimum():
    for seed in range(200):
        rng = random.Random(seed)
        cuts = [sorted(rng.sample(range(1, 20), rng.randint(0, 4))) for _ in range(rng.randint(1, 6))]
        sizes = [b - a for c in cuts for a, b in zip([0, *c], [*c, 20])]  # fills len(cuts) bins exactly
        assert packing.least_bins(np.bincount(sizes, minlength=21), 20) <= len(cuts)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(none, FILE).count() == 0
    assert packing.packed(packing.token_pieces(none, FILE, 100, 1).drop("ids"), 100).count() == 0
