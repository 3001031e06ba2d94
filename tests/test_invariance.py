"""Results do not depend on how the work is cut: bucket width or input partitioning."""

from __future__ import annotations

import pytest

from groundseg.operators import ingest
from groundseg.sources.files import read_messages, read_table
from tests.compare import same_rows, spark_rows


def _rows(df):
    return spark_rows(df)


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    return read_table(spark, f"{data_root}/odd", "telemetry_bronze")


def test_ingest_does_not_depend_on_partitioning(spark, data_root):
    raw = read_messages(spark, f"{data_root}/odd")
    ok, msg = same_rows(_rows(ingest.to_bronze(raw)), _rows(ingest.to_bronze(raw.repartition(7))))
    assert ok, msg
