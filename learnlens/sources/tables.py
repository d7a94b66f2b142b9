"""Table loading and the canonical event shapes every operator takes.

Tables are Parquet files named ``<name>.parquet`` under one folder.  The
canonical telemetry frame flattens the nested v3 envelope into typed columns
with a plain ``select`` so Spark prunes nested columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.time import event_ms, parse_iso_ms


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def telemetry_events(raw: DataFrame) -> DataFrame:
    """v3 telemetry rows to the canonical flat event frame.

    ``ets_ms`` is null unless the event time is positive; ``sync_ms`` is the
    parsed sync time.  Nested payloads stay available under ``edata``.
    """
    return raw.select(
        "mid",
        "eid",
        F.col("ets"),
        event_ms(F.col("ets")).alias("ets_ms"),
        parse_iso_ms(F.col("sync_time")).alias("sync_ms"),
        "sync_time",
        "ver",
        F.col("actor.id").alias("uid"),
        F.col("actor.type").alias("actor_type"),
        F.col("context.channel").alias("channel"),
        F.col("context.env").alias("env"),
        F.col("context.sid").alias("sid"),
        F.col("context.did").alias("did"),
        F.col("context.pdata.id").alias("app_id"),
        F.col("context.cdata").alias("cdata"),
        F.col("object.id").alias("object_id"),
        F.col("object.type").alias("object_type"),
        F.col("edata.type").alias("etype"),
        F.col("edata.subtype").alias("esubtype"),
        F.col("edata.pageid").alias("pageid"),
        "edata",
        "tags",
    )


def load_telemetry(spark: SparkSession, base: str) -> DataFrame:
    return telemetry_events(read_table(spark, base, "telemetry"))


def unique_events(events: DataFrame) -> DataFrame:
    """Repeated message ids count once: the copy with the earliest sync time
    (null last) is kept, ties broken by event time and event id, so the
    choice does not depend on row order."""
    w = Window.partitionBy("mid").orderBy(F.col("sync_ms").asc_nulls_last(), F.col("ets_ms").asc_nulls_last(),
                                          F.col("eid").asc_nulls_last())
    # A row-number filter keeps column pruning through the window and lets
    # Spark apply the per-mid limit before the shuffle.
    return events.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def unique_events_in_place(events: DataFrame) -> DataFrame:
    """Like ``unique_events``, but only events whose id may be repeated are moved; all others stay where they
    were read, which keeps events that arrived together in one place. The events are read four times.

    Repeated ids are marked in a bitmap that goes to every task, of 8 bits per event and 32 MB at most. An id
    that shares its bit with a repeated one is moved too, and changes nothing."""
    bits = min(max(8 * events.count(), 2 ** 15), 2 ** 28)
    code = F.xxhash64("mid")
    place = F.pmod(F.col("_code"), F.lit(bits))
    page, bit = F.shiftright(place, 15), F.pmod(place, F.lit(2 ** 15))
    marks = events.select(code.alias("_code")).groupBy("_code").agg(F.count("*").alias("n")).where("n > 1") \
        .groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright("_bit", 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    rows = events.withColumn("_code", code).withColumns({"_page": page, "_bit": bit}).join(F.broadcast(marks), "_page", "left") \
        .withColumn("_marked", F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False)))
    once, again = (rows.where(c).select(*events.columns) for c in ("not _marked", "_marked"))
    return once.unionByName(unique_events(again))


def valid_time(events: DataFrame) -> DataFrame:
    return events.where(F.col("ets_ms").isNotNull())
