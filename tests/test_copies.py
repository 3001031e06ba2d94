"""Differences between copies against counting rows, and days that are equal are not read."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

from groundseg.sources import copies, loads

DDL = "id BIGINT, at TIMESTAMP, x STRUCT<a: DOUBLE, b: DOUBLE>, tags ARRAY<STRING>"
NAN = float("nan")


def at(day):
    return dt.datetime(2026, 3, day, 12)


def stored(spark, *parts):
    table = f"copies.t_{uuid.uuid4().hex[:8]}"
    copies.create_counted_table(spark, table, DDL, "at")
    for rows in parts:
        copies.append(spark.createDataFrame(rows, DDL).repartition(2), table)
    return table


def test_planted_differences_are_found(spark, monkeypatch):
    equal = [(i, at(1), (0.5, None), ["a"]) for i in range(50)] + [(i, at(2), (NAN, 0.0), None) for i in range(50)]
    first = [(1, at(3), (1.0, None), []), (1, at(3), (1.0, None), []), (2, at(3), None, [None]), (3, at(4), (0.0, NAN), ["x", "y"]), (4, at(5), (1.0, 1.0), None)]
    second = [(1, at(3), (1.0, None), []), (1, at(3), (None, 1.0), []), (2, at(3), None, [None]), (3, at(4), (-0.0, NAN), ["x", "y"]), (5, at(6), None, None)]
    a, b = stored(spark, equal + first), stored(spark, second, equal[::-1])
    loads.compact(spark, b)
    read, real = [], loads.scan
    monkeypatch.setattr(loads, "scan", lambda s, table, days=None, **k: read.append(days) or real(s, table, days, **k))
    got = Counter((r.id, r["at"], str(r.x), r.copies_first, r.copies_second) for r in copies.difference(spark, a, b).collect())
    row = lambda x: None if x is None else f"Row(a={x[0]}, b={x[1]})"
    assert got == Counter([(1, at(3), row((1.0, None)), 2, 1), (1, at(3), row((None, 1.0)), 0, 1), (4, at(5), row((1.0, 1.0)), 1, 0), (5, at(6), "None", 0, 1)])
    assert not {dt.date(2026, 3, 1), dt.date(2026, 3, 2)} & {d for days in read if days is not None for d in days}
    swapped = Counter((r.id, r["at"], str(r.x), r.copies_second, r.copies_first) for r in copies.difference(spark, b, a).collect())
    assert swapped == got


def test_equal_copies_have_no_difference(spark):
    rows = [(i, at(1 + i % 3), (NAN, None), ["t"]) for i in range(30)]
    a, b = stored(spark, rows), stored(spark, rows[:7], rows[7:])
    assert copies.difference(spark, a, b).count() == 0


def test_rows_of_a_stopped_append_are_counted_by_the_next(spark):
    rows = [(i, at(1), None, None) for i in range(9)]
    a, b = stored(spark, rows), stored(spark)
    loads.append(spark.createDataFrame(rows[:5], DDL), b)  # as if the run had stopped before it counted them
    copies.append(spark.createDataFrame(rows[5:], DDL), b)
    assert copies.difference(spark, a, b).count() == 0
