"""Row-wise steps over texts."""

from __future__ import annotations

import gc

import pyarrow as pa
from groundseg.llm import packing, rows
from groundseg.llm.jobs import tokenizer_file
from groundseg.llm.rows import staged, with_columns


def test_texts_are_worked_on_a_few_at_a_time(spark):
    docs = spark.createDataFrame([(i,) for i in range(100)], "id long").coalesce(1).selectExpr("id", "if(id = 7, null, repeat('x', 100000)) as text")
    at_once = with_columns(docs, "rows long", lambda text: [[len(text)] * len(text)], keep=["id"]).collect()
    assert sorted(r["id"] for r in at_once) == list(range(100)) and max(r["rows"] for r in at_once) <= rows.PIECE_BYTES // 99_000


def test_workers_keep_no_tokenizer_for_other_stages(spark):
    docs = spark.range(0, 80, 1, 8).selectExpr("id", "'some words' as text")
    assert packing.token_pieces(docs, tokenizer_file(), 100, 1).count() == 80
    tokenizers = lambda text: [[sum(type(x) is packing._WordIds for x in gc.get_objects())] * len(text)]
    assert {r["n"] for r in with_columns(docs, "n long", tokenizers, keep=[]).collect()} == {0}


def test_stages_are_written_from_small_batches(spark):
    docs = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 200000) as text")
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches)
    found = [r["n"] for r in staged(docs.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(found) > 200 * 200_000 and max(found) <= 2 * rows.BATCH_BYTES
    assert spark.conf.get(rows._BATCH_BYTES_CONF, None) is None
