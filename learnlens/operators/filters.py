"""Event filters, sorts, field extraction and de-duplication.

Filters are (field, operator, value) triples combined with AND.  Semantics:
EQ and NE fail on null; IN on an array field needs every listed value; NIN is
the negation of IN, so a null field passes; ISEMPTY means null or ''.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from learnlens.functions.time import parse_iso_ms

# Short names accepted for common fields.
FIELD_ALIASES = {
    "eventId": "eid",
    "ts": "ets",
    "eventts": "ets",
    "userId": "actor.id",
    "sessionId": "context.sid",
    "telemetryVersion": "ver",
    "gameId": "object.id",
    "itemId": "edata.item.id",
}

OPERATORS = ("EQ", "NE", "IN", "NIN", "ISNULL", "ISNOTNULL", "ISEMPTY", "ISNOTEMPTY", "RANGE")


def field_type(df: DataFrame, path: str):
    t = df.schema
    for part in path.split("."):
        if not isinstance(t, StructType) or part not in t.names:
            return None
        t = t[part].dataType
    return t


def predicate(df: DataFrame, field: str, op: str, value=None) -> Column:
    path = FIELD_ALIASES.get(field, field)
    c = F.col(path)
    is_array = isinstance(field_type(df, path), ArrayType)
    op = op.upper()
    if op == "EQ":
        return c.isNotNull() & (c == F.lit(value))
    if op == "NE":
        return c.isNotNull() & (c != F.lit(value))
    if op in ("IN", "NIN"):
        if value is None:
            return F.lit(False)
        vals = list(value)
        if is_array:
            inside = F.lit(True)
            for v in vals:
                inside = inside & F.array_contains(c, F.lit(v))
        else:
            inside = c.isin(vals)
        return F.coalesce(inside, F.lit(False)) if op == "IN" else ~F.coalesce(inside, F.lit(False))
    if op == "ISNULL":
        return c.isNull()
    if op == "ISNOTNULL":
        return c.isNotNull()
    if op in ("ISEMPTY", "ISNOTEMPTY"):
        empty = c.isNull() | (c.cast("string") == "") if not is_array else c.isNull()
        return empty if op == "ISEMPTY" else ~empty
    if op == "RANGE":
        lo, hi = value
        return F.coalesce(c.between(F.lit(lo), F.lit(hi)), F.lit(False))
    raise ValueError(f"unknown filter operator {op!r}; expected one of {OPERATORS}")


def filter_events(df: DataFrame, filters: Sequence[tuple]) -> DataFrame:
    cond = F.lit(True)
    for f in filters:
        field, op = f[0], f[1]
        cond = cond & predicate(df, field, op, f[2] if len(f) > 2 else None)
    return df.where(cond)


def sort_events(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Global sort with a dense 1-based ``position``.

    The sort is range-partitioned; each row's position is its partition's
    offset (from per-partition counts, one small row per partition) plus its
    index inside the partition, so no single task sees all rows.  The sorted
    rows are checkpointed once so counts and indexes see the same partitions.
    """
    from learnlens.runtime import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    s = (df.orderBy(*keys)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mono", F.monotonically_increasing_id())).checkpoint()
    s = s.withColumn("_idx", F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = s.groupBy("_pid").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = s.join(F.broadcast(offsets), "_pid")
    return out.withColumn("position", F.col("_off") + F.col("_idx") + 1).drop("_pid", "_mono", "_idx", "_off")


def extract_fields(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Nested paths to flat columns under the given headers."""
    return df.select(*[F.col(FIELD_ALIASES.get(p, p)).alias(h) for p, h in fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("header", True).csv(path)


def dedup_events(raw: DataFrame) -> DataFrame:
    """One row per message id: the copy with the earliest sync time (null
    last) and the number of copies."""
    sync = parse_iso_ms(F.col("sync_time"))
    pick = F.min_by(F.struct(F.col("eid"), F.col("ets"), sync.alias("sync_ms")),
                    F.struct(sync.isNull(), sync, F.col("eid"), F.col("ets")))
    g = raw.groupBy("mid").agg(pick.alias("_k"), F.count("*").alias("copies"))
    return g.select("mid", F.col("_k.eid").alias("eid"), F.col("_k.ets").alias("ets"),
                    F.timestamp_millis(F.col("_k.sync_ms")).alias("sync_ts"), "copies")
