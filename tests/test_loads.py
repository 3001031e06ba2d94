"""Tables with several writers: nothing is lost, repeated or seen half-written, wherever a writer stops."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from groundseg.sources import loads

DDL = "id BIGINT, at TIMESTAMP"


@pytest.fixture(params=["parquet", "orc"])
def table(spark, request):
    name = f"loads.t_{uuid.uuid4().hex[:8]}"
    loads.create_table(spark, name, DDL, "at", request.param)
    return name


def frame(spark, ids):
    return spark.createDataFrame([(i, None if i % 7 == 0 else dt.datetime(2026, 3, 1 + i % 3, 12)) for i in ids], DDL)


def ids(df):
    return sorted(r.id for r in df.collect())


def test_repeated_loads_and_compaction(spark, table):
    assert ids(loads.scan(spark, table)) == []
    assert loads.write_load(frame(spark, range(10)), table, "a", 0)
    assert not loads.write_load(frame(spark, range(10)), table, "a", 0)
    loads.append(frame(spark, range(5)), table)
    loads.append(frame(spark, range(5)), table)
    before = loads.scan(spark, table)
    want = sorted([*range(10), *range(5), *range(5)])
    loads.compact(spark, table)
    loads.compact(spark, table)
    assert not loads.write_load(frame(spark, range(10)), table, "a", 0)
    assert ids(before) == ids(loads.scan(spark, table)) == want
    loads.append(frame(spark, [20, 21]), table)
    loads.compact(spark, table, everything=True)
    loads.forget_replaced(spark, table)
    assert ids(loads.scan(spark, table)) == [*want, 20, 21]
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 4
    assert ids(loads.scan(spark, table, [dt.date(2026, 3, 2)])) == sorted(i for i in [*want, 20, 21] if i % 3 == 1 and i % 7)


def test_load_that_stopped_is_not_seen(spark, table, monkeypatch):
    loads.append(frame(spark, range(6)), table)
    with monkeypatch.context() as m:
        m.setattr(loads, "_record", lambda *a: 1 / 0)
        for write in (lambda: loads.append(frame(spark, range(10, 20)), table), lambda: loads.compact(spark, table)):
            with pytest.raises(ZeroDivisionError):
                write()
    assert ids(loads.scan(spark, table)) == [0, 1, 2, 3, 4, 5]
    loads.append(frame(spark, [31]), table)
    loads.compact(spark, table)
    assert ids(loads.scan(spark, table)) == [0, 1, 2, 3, 4, 5, 31]
