"""Order-dependent scans over each satellite's history that stay parallel under skew.

A window partitioned by satellite alone would send one satellite's whole history
to one task; a satellite that sends a third of all rows would then bound the job.
Instead each history is cut into time buckets.  Windows run per
``(key, bucket)``; one small per-bucket summary, scanned per key, carries all that a
bucket needs from the buckets before or after it (the last row, the first row,
running counts), and is joined back once on ``(key, bucket)``.

The input is shuffled once, on ``(key, bucket)``; the windows, the exact-duplicate
removal and the joins all reuse that partitioning, so only the summaries (one row
per key and bucket) move again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_BUCKET_SECONDS = 3600.0


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def with_bucket(df: DataFrame, ts_col: str, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the time-bucket number of ``ts_col`` (whole buckets since the Unix epoch)."""
    width = F.lit(int(bucket_seconds * 1_000_000))
    us = F.unix_micros(F.col(ts_col))
    return df.withColumn(BUCKET, ((us - F.pmod(us, width)) / width).cast("bigint"))


def distinct_by_bucket(
    df: DataFrame, key, ts_col: str, bucket_seconds: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Drop exact duplicate rows, clustering the result by ``(key, bucket)``.

    Repartitioning on ``(key, bucket)`` first means the duplicate removal (which
    groups on every column, a superset of the partitioning) and every later
    window on ``(key, bucket)`` need no further shuffle.
    """
    keys = _keys(key)
    d = with_bucket(_with_keys(df, keys, ts_col), ts_col, bucket_seconds)
    return d.repartition(*keys, BUCKET).dropDuplicates()


def _with_keys(df: DataFrame, keys: list[str], ts_col: str) -> DataFrame:
    """Rows that have a key and a time.

    Stating this filter on the input (rather than leaving the optimizer to infer
    it for one side of the carry join) keeps every branch of a scan over the
    same shuffled rows identical, so the shuffle is computed once and reused.
    """
    cond = F.col(ts_col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def _ensure_bucket(df: DataFrame, keys: list[str], ts_col: str, bucket_seconds: float) -> DataFrame:
    d = _with_keys(df, keys, ts_col)
    return d if BUCKET in d.columns else with_bucket(d, ts_col, bucket_seconds)


def _order_key(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])


def _join_carry(d: DataFrame, summary: DataFrame, keys: list[str], cluster: list[str] | None = None) -> DataFrame:
    """Left-join a per-(key, bucket) summary back onto the rows.

    The equi-join on (key, bucket) is satisfied by the rows' existing
    partitioning, so only the summary side moves.  When the rows are clustered
    on fewer columns than the key (``cluster``, e.g. satellite but not APID),
    the summary is folded into one map per (cluster, bucket), keyed by the rest
    of the key, and joined on (cluster, bucket) so the rows still stay put.
    Keys must not be null (callers map null keys to a sentinel first).
    """
    if not cluster or list(cluster) == list(keys):
        return d.join(summary, [*keys, BUCKET], "left")
    rest = [k for k in keys if k not in cluster]
    values = [c for c in summary.columns if c not in keys and c != BUCKET]
    folded = summary.groupBy(*cluster, BUCKET).agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct(*rest).alias("k"), F.struct(*values).alias("v")))
        ).alias("_carry")
    )
    j = d.join(folded, [*cluster, BUCKET], "left")
    carried = F.try_element_at(F.col("_carry"), F.struct(*[F.col(k) for k in rest]))
    return j.withColumns({c: carried[c] for c in values}).drop("_carry")


def _window(keys, order):
    return Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in order])


def neighbours(
    df: DataFrame,
    key,
    order: Sequence[str],
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    cluster: Sequence[str] | None = None,
    counts: Mapping[str, Column] | None = None,
    counts_at: Mapping[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Add the previous and next row's values and running counts within each key's ordered history.

    Adds ``prev_<c>`` for ``c`` in ``prev``, ``next_<c>`` for ``c`` in ``nxt``,
    ``has_prev``/``has_next`` and ``seq_idx``, the 1-based position of the row
    in its key's history.  ``order[0]`` must be the timestamp the buckets are
    cut from; the rest break ties.  Rows without a key or a time are left out.
    ``cluster`` names the leading key columns the rows are already clustered
    on (with the bucket), when that is fewer than the whole key.

    ``counts`` adds the number of rows so far that meet a condition, the row
    itself included.  ``counts_at`` adds what such a count (or ``seq_idx``) was
    at the latest earlier row that meets a condition, null if there is none.
    """
    counts, counts_at = dict(counts or {}), dict(counts_at or {})
    keys = _keys(key)
    d = _ensure_bucket(df, keys, order[0], bucket_seconds)
    w = _window(keys, order)
    okey = _order_key(order)
    d = d.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_is_tail", F.lead(F.lit(1)).over(w).isNull()
    )
    for c in prev:
        d = d.withColumn(f"_wprev_{c}", F.lag(c).over(w))
    for c in nxt:
        d = d.withColumn(f"_wnext_{c}", F.lead(c).over(w))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumns({f"_in_{c}": F.count(F.when(met, 1)).over(upto) for c, met in counts.items()})
    inside = {c: f"_in_{c}" for c in counts} | {"seq_idx": "_pos"}
    d = d.withColumns({f"_at_{c}": F.when(met, F.col(inside[count])) for c, (met, count) in counts_at.items()})

    tail = F.struct(F.lit(True).alias("_m"), *[F.col(c) for c in prev])
    head = F.struct(F.lit(True).alias("_m"), *[F.col(c) for c in nxt])
    sw = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = sw.rowsBetween(Window.unboundedPreceding, -1)
    carried = {c: f"_before_{c}" for c in counts} | {"seq_idx": "_before"}
    # Counts never fall, so the greatest one in a bucket is its last.
    last = [F.max(c).alias(c) for c in [*inside.values(), *(f"_at_{c}" for c in counts_at)]]
    summary = d.groupBy(*keys, BUCKET).agg(F.max_by(tail, okey).alias("_tail"), F.min_by(head, okey).alias("_head"), *last)
    summary = summary.withColumns({carried[c]: F.coalesce(F.sum(inside[c]).over(earlier), F.lit(0)) for c in carried})
    summary = summary.select(
        *keys,
        BUCKET,
        F.lag("_tail").over(sw).alias("_ptail"),
        F.lead("_head").over(sw).alias("_nhead"),
        *carried.values(),
        *[F.max(F.col(f"_at_{c}") + F.col(carried[count])).over(earlier).alias(f"_before_{c}") for c, (_, count) in counts_at.items()],
    )
    d = d.withColumns({f"_at_{c}": F.max(f"_at_{c}").over(before) for c in counts_at})
    d = _join_carry(d, summary, keys, cluster)
    first = F.col("_pos") == 1
    cols = {}
    for c in prev:
        cols[f"prev_{c}"] = F.when(first, F.col("_ptail")[c]).otherwise(F.col(f"_wprev_{c}"))
    for c in nxt:
        cols[f"next_{c}"] = F.when(F.col("_is_tail"), F.col("_nhead")[c]).otherwise(F.col(f"_wnext_{c}"))
    cols["has_prev"] = ~first | F.col("_ptail").isNotNull()
    cols["has_next"] = ~F.col("_is_tail") | F.col("_nhead").isNotNull()
    for c in carried:
        cols[c] = F.col(carried[c]) + F.col(inside[c])
    for c, (_, count) in counts_at.items():
        cols[c] = F.coalesce(F.col(f"_at_{c}") + F.col(carried[count]), F.col(f"_before_{c}"))
    d = d.withColumns(cols)
    drop = ["_is_tail", "_ptail", "_nhead", *inside.values(), *carried.values()]
    drop += [f"_{x}_{c}" for c in counts_at for x in ("at", "before")]
    drop += [f"_wprev_{c}" for c in prev] + [f"_wnext_{c}" for c in nxt]
    return d.drop(*drop)


def running_total(df: DataFrame, key, order: Sequence[str], value: str, name: str, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to each row of its key's history, nulls counted as 0."""
    keys = _keys(key)
    d = _ensure_bucket(df, keys, order[0], bucket_seconds)
    d = d.withColumn("_in", F.sum(value).over(_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = d.groupBy(*keys, BUCKET).agg(F.sum(value).alias("_sum")).select(*keys, BUCKET, F.sum("_sum").over(earlier).alias("_before"))
    d = _join_carry(d, summary, keys)
    return d.withColumn(name, F.coalesce("_in", F.lit(0)) + F.coalesce("_before", F.lit(0))).drop("_in", "_before")


def nearest_values(df: DataFrame, key, order: Sequence[str], value: str, bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``before`` and ``after``: the last non-null ``value`` up to each row and the first one from it on.

    ``value`` is a struct that begins with ``order[0]``, the timestamp that the
    buckets are cut from.  Rows without a key or a time are left out.

    What comes after a row is found by going through the history backwards: a
    window that ends at the current row goes on from the row before, while one
    that begins there is read anew to its end for every row.
    """
    keys = _keys(key)
    d = _ensure_bucket(df, keys, order[0], bucket_seconds)
    back = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    for side, w in (("before", _window(keys, order)), ("after", back)):
        d = d.withColumn(f"_in_{side}", F.last(value, True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = d.groupBy(*keys, BUCKET).agg(F.max(value).alias("_last"), F.min(value).alias("_first"))
    others = {
        side: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
        for side, by in (("before", F.asc(BUCKET)), ("after", F.desc(BUCKET)))
    }
    summary = summary.select(
        *keys,
        BUCKET,
        F.last("_last", True).over(others["before"]).alias("_carried_before"),
        F.last("_first", True).over(others["after"]).alias("_carried_after"),
    )
    d = _join_carry(d, summary, keys)
    both = {side: F.coalesce(f"_in_{side}", f"_carried_{side}") for side in ("before", "after")}
    return d.withColumns(both).drop(BUCKET, *(f"_{x}_{side}" for side in both for x in ("in", "carried")))
