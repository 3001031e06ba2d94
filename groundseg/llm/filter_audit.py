"""How quality filters interact: what each one removes at its place in every order they can be applied in.

Documents are first counted by the set of filters they fail, a bit mask; all
figures of all orders follow from those few cells.  A recursive query extends
prefixes of filter letters by the letters they lack.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groundseg.llm.rows import staged, with_columns
from groundseg.llm.words import WHITE_SPACE, mix, row_slices, run_sums, utf8, word_hashes

#: When a document fails a filter, by its letter: too short, repetitive, shouting, cluttered, a copy.
FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_characters",
    "D": "n_symbols > 0",
    "E": "doc_id > first_id",
}

#: Bytes that count as symbols in ``n_symbols``.
SYMBOLS = b"#$%&*|"

#: Every prefix of every order with the bits of the filters before its last letter, joined to the cells by mask.
#: A prefix meets each mask once, so a part has all its rows even where nothing is removed.
ORDERS_SQL = """
WITH RECURSIVE prefixes(prefix, letter, step, bit, before) AS (
  SELECT '', '', 0, 0, 0
  UNION ALL
  SELECT concat(prefix, l.letter), l.letter, step + 1, shiftleft(1, instr(:letters, l.letter) - 1), before | bit
  FROM prefixes, LATERAL explode(filter(split(:letters, ''), c -> instr(prefix, c) = 0)) AS l(letter)
),
steps AS (
  SELECT /*+ BROADCAST(s) */ part, prefix, letter, step,
    sum(if(mask & (before | bit) = 0, n, 0)) AS kept,
    sum(if(mask & bit <> 0 AND mask & before = 0, n, 0)) AS removed,
    sum(if(mask & bit <> 0 AND mask & before <> 0, n, 0)) AS redundant,
    sum(if(mask = bit, n, 0)) AS unique_fails,
    sum(if(mask & bit <> 0 AND mask & before = 0, n_good, 0)) AS good_lost,
    sum(if(mask & bit <> 0 AND mask & before = 0, n_toxic, 0)) AS toxic_lost
  FROM {cells} JOIN (
    SELECT *, explode(sequence(0, shiftleft(1, length(:letters)) - 1)) AS mask FROM prefixes WHERE step > 0
  ) s USING (mask)
  GROUP BY part, prefix, letter, step
),
orders AS (
  SELECT prefix AS filter_order, left(prefix, k) AS prefix
  FROM prefixes, LATERAL explode(sequence(1, length(:letters))) AS p(k) WHERE step = length(:letters)
)
SELECT /*+ BROADCAST(orders) */ part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
  sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM steps JOIN orders USING (prefix)
"""


def _measures(text: pa.Array) -> list:
    data, bounds = utf8(text)
    words, distinct = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lo, hi in row_slices(bounds):
        hashes, at = word_hashes(data, bounds[lo : hi + 1], WHITE_SPACE, fold=False)
        row = np.repeat(np.arange(hi - lo), np.diff(at))
        # A word's hash is mixed with its row, so that one sort tells the distinct words of all rows.
        _, first = np.unique(mix(hashes + mix(row.astype(np.uint64))), return_index=True)
        words.append(np.diff(at))
        distinct.append(np.bincount(row[first], minlength=hi - lo))
    capitals = run_sums(((data >= 65) & (data <= 90)).astype(np.int64), bounds)
    characters = run_sums((data & 0xC0 != 0x80).astype(np.int64), bounds)
    symbols = run_sums(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)).astype(np.int64), bounds)
    return [np.concatenate(words), np.concatenate(distinct), capitals, characters, symbols]


def failures(docs: DataFrame, filters: dict[str, str] = FILTERS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the figures that filters judge and ``mask``, whose bit i is set if the i-th filter fails the row.

    A null text counts as empty.  ``first_id`` is the smallest id of the rows
    with the same text if there are several, else null; a row without an id is
    no copy of another, and rows that share an id are not copies of each other.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256))
    added = ["n_words", "n_distinct", "n_capitals", "n_characters", "n_symbols"]
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (*added, "first_id", "mask", "__digest")]
    same = docs.select("doc_id", digest.alias("__digest")).groupBy("__digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("__n"))
    # Written out, so that Spark can split the rows of a text with very many copies when it joins them.
    same = staged(same.where("__n > 1").drop("__n"), "copied-texts")
    rows = with_columns(docs.select("text", *(c for c in names if c != "text"), digest.alias("__digest")), ", ".join(f"{c} long" for c in added), _measures, keep=[*names, "__digest"])
    rows = rows.join(same, "__digest", "left").drop("__digest")
    bits = [f"if({rule}, {1 << i}, 0)" for i, rule in enumerate(filters.values())]
    return rows.withColumn("mask", F.expr(" | ".join(bits)))


def filter_orders(failed: DataFrame, labels: DataFrame, part: str = "source", letters: str = "".join(FILTERS)) -> DataFrame:
    """What each filter removes at each step of every order, for each value of ``part``.

    ``failed`` has ``doc_id``, ``mask`` and the part (null counts as ""); labels
    say which documents are good or toxic, and several rows of one id count as
    one.  ``shapley`` sums what a filter removes over all orders.  Only the
    cells are shuffled after they are counted, however many documents there are.
    """
    marks = labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id")
    marks = marks.agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("bad"))
    rows = failed.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "mask").join(marks, "doc_id", "left")
    cells = rows.groupBy("part", "mask").agg(F.count("*").alias("n"), F.count_if(F.col("good") == 1).alias("n_good"), F.count_if(F.col("bad") == 1).alias("n_toxic"))
    return failed.sparkSession.sql(ORDERS_SQL, args={"letters": letters}, cells=cells)
