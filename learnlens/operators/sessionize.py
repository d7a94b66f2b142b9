"""Ordered sessionisation that survives hot keys.

A session rule looks at each event and the one before it for the same key.
A plain window partitioned by the key puts all of one key in one task, and a
single classroom device can hold a large share of all rows.  Here each key's
events are split into fixed event-time buckets; the window runs per
``(key, bucket)``, and a small per-bucket summary carries the last event and
the open session across bucket edges.  Only the summary (one row per key and
bucket) is ordered per key.

The result has, per event: ``_gap_ms`` to the previous event of the key, ``_new`` (starts a session), and ``session_start_ms``,
``session_start_mid`` and ``session_id`` of its session.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.runtime import deal

# Stands in for a null key value while keys are used to partition and join;
# restored to null in the output.
NULL_KEY = "\u0000"
HOUR_MS = 3_600_000


def _fill(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(NULL_KEY))


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    boundary: Callable[[Callable[[str], Column]], Column],
    carry: Sequence[str] = (),
    bucket_ms: int = HOUR_MS,
    rows: int = 0,
    whole: int = 0,
) -> DataFrame:
    """Assign sessions per key in (ets_ms, mid) order.

    ``boundary(prev)`` returns a boolean column: true when the current event
    starts a new session; ``prev(name)`` gives the previous event's value.  It
    may read ``ets_ms``, ``mid`` and the ``carry`` columns of both events.  The
    first event of a key always starts a session.  ``ets_ms`` must be non-null.
    With the number of ``rows``, many events go to more tasks instead of larger ones.

    Keys of at most ``whole`` events are not split into buckets. Their events are moved once and stay
    dealt by ``keys``, so that sums by these keys and the session need not move them again.
    """
    if whole:
        code = F.xxhash64(*keys)
        busy = [r[0] for r in events.groupBy(code.alias("_code")).count().where(F.col("count") > whole).select("_code").collect()]
        if not busy:
            return _sessionize_whole(events, keys, boundary, carry)
        return _sessionize_whole(events.where(~code.isin(busy)), keys, boundary, carry) \
            .unionByName(sessionize(events.where(code.isin(busy)), keys, boundary, carry, bucket_ms, rows))
    fk = [f"_k{i}" for i in range(len(keys))]
    cols = ["ets_ms", "mid"] + [c for c in carry if c not in ("ets_ms", "mid")]
    df = events.withColumns({f: _fill(k) for k, f in zip(keys, fk)}) \
        .withColumn("_b", F.floor(F.col("ets_ms") / F.lit(bucket_ms)))
    part = fk + ["_b"]
    if rows:
        df = deal(df, rows, *part)
    wb = Window.partitionBy(*part).orderBy("ets_ms", "mid")
    df = df.withColumn("_before", F.lag(F.struct(*cols)).over(wb))
    starts = lambda before: F.coalesce(boundary(lambda c: before[c]), F.lit(False))
    mark = F.struct("ets_ms", "mid")
    inside = F.when(F.col("_before").isNotNull() & starts(F.col("_before")), mark)

    # One row per bucket: its first event is judged against the last one of the
    # bucket before, and the session open at its end is handed on.
    ends = df.groupBy(*part).agg(F.min_by(F.struct(*cols), mark).alias("_first"), F.max_by(F.struct(*cols), mark).alias("_last"),
                                 F.max(inside).alias("_inside"))
    wk = Window.partitionBy(*fk).orderBy("_b")
    ends = ends.select(*part, "_first.*", "_inside", F.lag("_last").over(wk).alias("_edge"))
    ends = ends.withColumn("_enters", F.when(F.col("_edge").isNull() | starts(F.col("_edge")), mark))
    known = F.last(F.coalesce("_inside", "_enters"), ignorenulls=True).over(wk.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.select(*part, "_edge", F.col("_enters").isNotNull().alias("_enters_new"), F.coalesce("_enters", known).alias("_open"))

    latest = F.last(inside, ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumns({"_starts": inside.isNotNull(), "_latest": latest}).join(ends, part)
    first = F.col("_before").isNull()
    start = F.coalesce("_latest", "_open")
    df = df.withColumns({
        "_new": F.when(first, F.col("_enters_new")).otherwise(F.col("_starts")),
        "_gap_ms": F.col("ets_ms") - F.coalesce("_before", "_edge")["ets_ms"],
        "session_start_ms": start["ets_ms"], "session_start_mid": start["mid"]})
    df = df.withColumn("session_id", F.concat_ws("\u0001", *fk, F.col("session_start_ms").cast("string"), "session_start_mid"))
    return df.drop(*fk, "_b", "_before", "_starts", "_latest", "_edge", "_enters_new", "_open")


def _sessionize_whole(events: DataFrame, keys: Sequence[str], boundary: Callable[[Callable[[str], Column]], Column], carry: Sequence[str]) -> DataFrame:
    """``sessionize`` for keys whose events fit one task."""
    w = Window.partitionBy(*keys).orderBy("ets_ms", "mid")
    before = F.col("_before")
    df = events.withColumn("_before", F.lag(F.struct(*dict.fromkeys(("ets_ms", "mid", *carry)))).over(w))
    df = df.withColumn("_new", before.isNull() | F.coalesce(boundary(lambda c: before[c]), F.lit(False))) \
        .withColumn("_gap_ms", F.col("ets_ms") - before["ets_ms"])
    start = F.last(F.when(F.col("_new"), F.struct("ets_ms", "mid")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = df.withColumn("_start", start).withColumns({"session_start_ms": F.col("_start.ets_ms"), "session_start_mid": F.col("_start.mid")})
    return df.withColumn("session_id", F.concat_ws("\u0001", *map(_fill, keys), F.col("session_start_ms").cast("string"), "session_start_mid")) \
        .drop("_before", "_start")


def active_gap_ms(idle_ms: int = 600_000) -> Column:
    """Gap to the previous event inside the same session; a gap over the idle
    limit counts 0 (it is not capped)."""
    g = F.col("_gap_ms")
    return F.when(~F.col("_new") & (g <= idle_ms), g).otherwise(F.lit(0))
