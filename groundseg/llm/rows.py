"""Row-wise Arrow steps and written stages shared by the text operators."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from groundseg.session import new_work_dir

#: Bytes of text whose columns are made at a time, about; Spark's batches count rows, so those of long texts are large.
PIECE_BYTES = 2 << 20
#: Keys (8 or 16 bytes each) that are sent to every executor at most; more are joined by a shuffle.
BROADCAST_KEYS = 1_000_000
#: Bytes of rows that go to Python at a time, about, while a stage is written; the JVM and Python each hold them more than once.
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

T = TypeVar("T")
_kept: dict[object, object] = {}


def free_memory() -> None:
    """Return what is free in this process to the system; the C library and Arrow hold on to most of it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def forget_other_stages() -> None:
    """Drop what tasks of other stages have kept in this Python worker, which lives as long as the application."""
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if _kept.get("stage") != stage:
        _kept.clear()
        _kept["stage"] = stage
        gc.collect()
        free_memory()


def kept(make: Callable[..., T], *args: object) -> T:
    """``make(*args)``, made once for all tasks of a stage that one Python worker runs."""
    forget_other_stages()
    if (make, args) not in _kept:
        _kept[make, args] = make(*args)
    return _kept[make, args]


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of as many rows as have about ``PIECE_BYTES`` in its first column."""
    size = max(1, batch.num_rows * PIECE_BYTES // max(batch.column(0).nbytes, 1))
    for at in range(0, batch.num_rows, size):
        yield batch.slice(at, size)


def with_columns(docs: DataFrame, added: str, compute: Callable[[pa.Array], list], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns ``added`` (names and types) that ``compute`` makes from a few texts at a time.

    Rows stay where they are: nothing is shuffled.  ``keep`` names the columns
    of ``docs`` to return, all by default.  Columns of ``docs`` with an added
    name are replaced.
    """
    new = StructType.fromDDL(added)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    # The text travels as the first column under a name of its own, so a replaced column may be the text itself.
    sent = docs.select(docs[text].alias("__text"), *(docs[c] for c in kept))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_other_stages()
        for batch in batches:
            for piece in pieces(batch):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in compute(piece.column(0))]
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *columns], [*kept, *new.names])

    return sent.mapInArrow(step, StructType([*sent.schema.fields[1:], *new.fields]))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared work folder and read again, so later steps and lost executors don't repeat it."""
    path, conf = f"{new_work_dir(df.sparkSession, name)}/part", df.sparkSession.conf
    before = conf.get(_BATCH_BYTES_CONF, None)
    if before is None:
        conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_BATCH_BYTES_CONF)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_parts(df: DataFrame, rows: int, each: int) -> DataFrame:
    """``df`` in as many partitions as ``rows`` rows fill with ``each``, and enough for all cores; nothing is shuffled.

    Small tables that are worked on again and again don't start a task, and
    write a file, for every shuffle partition that way.
    """
    return df.coalesce(max(2 * df.sparkSession.sparkContext.defaultParallelism, -(-rows // each)))


def longs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Lists of 64-bit values for Spark's ``array<bigint>``."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(np.ascontiguousarray(values).view(np.int64)))
