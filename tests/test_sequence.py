"""Skew-safe ordered scans agree with a single-window computation over each whole history."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groundseg.operators import sequence

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def history(spark):
    # Made-up histories: one busy satellite spanning many buckets, sparse ones, gaps and tied times.
    rng = random.Random(3)
    rows = []
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    for sat, n, step in (("HOT", 400, 7), ("A", 40, 61), ("B", 5, 3600), ("", 3, 1)):
        t = t0
        for i in range(n):
            t += dt.timedelta(seconds=rng.choice([step, step, 0, 5 * step]))
            rows.append((sat, t, rng.choice(["X", "Y", None]), float(i), rng.choice([0, 1])))
    return spark.createDataFrame(rows, "sat string, ts timestamp, state string, v double, flag int")


def test_neighbours_and_counts_match_whole_window(history):
    order = ["ts", "state", "v"]
    r = sequence.neighbours(
        history, "sat", order, prev=["v", "state"], nxt=["v"], bucket_seconds=600,
        counts={"cum": F.col("flag") == 1},
        counts_at={"cum_at_x": (F.col("state") == "X", "cum"), "idx_at_flag": (F.col("flag") == 1, "seq_idx")},
    )
    got = {(x.sat, x.v): x for x in r.collect()}

    w = Window.partitionBy("sat").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    numbered = history.withColumns({"idx": F.row_number().over(w), "cum": F.sum("flag").over(upto)})
    ref = numbered.select(
        "sat", "v", F.lag("v").over(w).alias("pv"), F.lag("state").over(w).alias("ps"),
        F.lead("v").over(w).alias("nv"), "idx", "cum",
        F.last(F.when(F.col("state") == "X", F.col("cum")), True).over(before).alias("at_x"),
        F.last(F.when(F.col("flag") == 1, F.col("idx")), True).over(before).alias("at_flag"),
    ).collect()
    assert len(got) == len(ref)
    for e in ref:
        g = got[(e.sat, e.v)]
        assert (g.prev_v, g.next_v, g.seq_idx, g.cum, g.cum_at_x, g.idx_at_flag) == (e.pv, e.nv, e.idx, e.cum, e.at_x, e.at_flag)
        assert g.has_prev == (e.idx > 1) and g.has_next == (e.nv is not None)
        if e.idx > 1:
            assert g.prev_state == e.ps


def test_hot_key_is_split_across_buckets(history):
    d = sequence.with_bucket(history, "ts", 600)
    buckets = d.filter("sat = 'HOT'").select(sequence.BUCKET).distinct().count()
    assert buckets >= 5


def test_rows_are_shuffled_once(history):
    d = sequence.distinct_by_bucket(history, "sat", "ts", 600)
    r = sequence.neighbours(d, "sat", ["ts", "state", "v"], prev=["v"], bucket_seconds=600, counts={"c": F.col("flag") == 1})
    r.collect()
    plan = r._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    lines = [ln.strip(" :+-") for ln in final.splitlines()]
    # Above the row-level windows there is never a second exchange of the rows:
    # only the per-bucket summaries are shuffled again.
    for i, ln in enumerate(lines):
        if ln.startswith("Window [row_number") or ln.startswith("Window [count("):
            assert not any(x.startswith("Exchange") for x in lines[max(0, i - 3):i]), "\n".join(lines)
    row_shuffles = [ln for ln in lines if "REPARTITION_BY_COL" in ln and not ln.startswith("ReusedExchange")]
    assert len(row_shuffles) == 1, "\n".join(lines)
    # The shuffled rows are read twice: for the summary and for the result.
    assert len([ln for ln in lines if "ReusedExchange" in ln or "REPARTITION_BY_COL" in ln]) == 2, "\n".join(lines)


def test_sub_keys_clustered_on_leading_key(history):
    d = sequence.distinct_by_bucket(history.withColumn("k", F.col("flag")), "sat", "ts", 600)
    order = ["ts", "state", "v"]
    n = sequence.neighbours(d, ["sat", "k"], order, prev=["v"], bucket_seconds=600, cluster=["sat"])
    got = {(x.sat, x.v): (x.prev_v, x.seq_idx) for x in n.collect()}
    w = Window.partitionBy("sat", "flag").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    ref = history.select("sat", "v", F.lag("v").over(w).alias("pv"), F.row_number().over(w).alias("idx")).collect()
    assert got == {(e.sat, e.v): (e.pv, e.idx) for e in ref}
    n.collect()
    final = n._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    row_shuffles = [ln for ln in final.splitlines() if "REPARTITION_BY_COL" in ln and "ReusedExchange" not in ln]
    assert len(row_shuffles) == 1
    assert "hashpartitioning(sat#" in final and "hashpartitioning(sat#" in row_shuffles[0]


def test_nearest_values_equal_plain_search_without_reading_on_to_the_end(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    at = lambda i: start + dt.timedelta(minutes=7 * i)
    known = {i for i in range(60) if i % 9 == 4 or 20 < i < 24}
    rows = [("SAT", i, at(i), (at(i), i) if i in known else None) for i in range(60)]
    df = spark.createDataFrame(rows, "k string, i int, at timestamp, v struct<at: timestamp, i: int>")
    got = sequence.nearest_values(df, "k", ["at", "i"], "v")
    for r in got.select("i", "before.i", "after.i").toDF("i", "before", "after").collect():
        assert r.before == max((j for j in known if j <= r.i), default=None)
        assert r.after == min((j for j in known if j >= r.i), default=None)
    plan = got._jdf.queryExecution().optimizedPlan().toString().lower()
    # Such a frame is read anew for every row, which takes time with the square of a busy hour's rows.
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
