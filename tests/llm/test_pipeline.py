"""The corpus pipeline on made-up documents: bad ones go, clean ones stay."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_each_stage_removes_only_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    some = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))
    item, base = some(30), some(80)
    rows = [(i, some(40) + (" zork glumph" if i % 4 == 0 else "")) for i in range(800)]  # stand-ins for abuse
    rows += [(1001, base), (1002, base), (1003, base + " end"), (1004, f"{some(20)} {item} {some(9)}"), (1005, some(30) + " a.b@mail.example"), (1006, None), (1007, ""), (1001, base), (None, some(20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' as lang", "'s' as source", "cast(length(text) as long) as n_chars", "1 as score", "2 as base")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean, left = {i for i in range(800) if i % 4} | {1001, 1005, 1006, 1007, None}, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "base"]
        left.append(docs.count())
    assert left == [609, 606, 605, 605]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert set(texts) == clean and texts[1005].endswith(" [EMAIL]") and texts[1001] == base
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in out.select("doc_id").distinct().collect()} == clean
    assert out.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
