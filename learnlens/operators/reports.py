"""Exploratory reports: exit precursors, feature adoption, trimmed usage
matrix, quartile bins of play time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import local_hour, r2
from learnlens.operators.cubes import exact_sum_2dp
from learnlens.operators.sessionize import HOUR_MS
from learnlens.operators.tags import ALL


def exit_precursors(events: DataFrame, n: int = 10, window_ms: int = 60_000) -> DataFrame:
    """Per app quit, the last ``n`` events of the same user and device within
    ``window_ms`` before it.  Each user and device is worked through by the hour, so
    a busy one is spread over many tasks; events at the end of an hour also go to the next."""
    hour = lambda ms: F.floor(ms / HOUR_MS)
    ms = F.col("ets_ms")
    ev = events.where(ms.isNotNull()).select(
        "mid", "ets_ms", "uid", "did", (F.col("eid") == "INTERACT").alias("_interact"), ((F.col("eid") == "END") & (F.lower("etype") == "app")).alias("_quit"),
        F.explode(F.sequence(hour(ms), hour(ms + window_ms))).alias("_b"))
    by_time = Window.partitionBy("uid", "did", "_b").orderBy("ets_ms")
    latest = F.collect_list(F.struct("ets_ms", "_interact")).over(Window.partitionBy("uid", "did", "_b").orderBy("ets_ms", "mid").rowsBetween(1 - n, 0))
    ev = ev.withColumn("_latest", latest)
    # Events at the very time of the quit do not count as before it.
    before = F.max(F.struct("ets_ms", "mid", "_latest")).over(by_time.rangeBetween(Window.unboundedPreceding, -1))["_latest"]
    ev = ev.withColumn("_before", before).where(F.col("_quit") & (F.col("_b") == hour(ms)))
    near = F.when(F.col("mid").isNotNull(), F.filter("_before", lambda e: e["ets_ms"] >= ms - window_ms))
    count = lambda rows: F.coalesce(F.size(rows), F.lit(0)).cast("int")
    return ev.select(F.col("mid").alias("quit_mid"), "uid", "did", ms.alias("quit_ms"), count(near).alias("preceding"),
                     count(F.filter(near, lambda e: e["_interact"])).alias("interactions"))


def feature_adoption_by_hour(events: DataFrame) -> DataFrame:
    u = events.where((F.col("actor_type") == "User") & (F.trim(F.col("uid")) != "") & F.col("ets_ms").isNotNull())
    feature = (F.col("eid") == "SEARCH") & (F.col("etype") == "qr")
    per_user = u.groupBy("uid").agg(F.min("ets_ms").alias("first"), F.bool_or(feature).alias("adopter"))
    return (per_user.groupBy(local_hour(F.col("first")).alias("hour"))
            .agg(F.count("*").alias("users"), F.count_if("adopter").alias("adopters"))
            .withColumn("pct", r2(100.0 * F.col("adopters") / F.col("users"))))


def trimmed_usage_matrix(sessions: DataFrame, pct: float = 0.995, accuracy: int = 100_000) -> DataFrame:
    cut = sessions.agg(F.percentile_approx("time_spent", pct, accuracy).alias("_cut"))
    s = sessions.crossJoin(cut).where(F.col("time_spent") <= F.col("_cut"))
    g = s.groupingSets([["did", "content_id"], ["did"], ["content_id"], []], "did", "content_id").agg(
        F.count("*").alias("sessions"), exact_sum_2dp(F.col("time_spent")).alias("_ts"),
        F.grouping("did").alias("_gd"), F.grouping("content_id").alias("_gc"))
    return g.select(F.when(F.col("_gd") == 1, F.lit(ALL)).otherwise(F.col("did")).alias("did"),
                    F.when(F.col("_gc") == 1, F.lit(ALL)).otherwise(F.col("content_id")).alias("content_id"),
                    "sessions", r2(F.col("_ts")).alias("total_ts"))


def quantile_bins(values: DataFrame, col: str, bins: int = 4, accuracy: int = 1_000_000) -> DataFrame:
    """Bucket 0..bins-1 by approximate quantile boundaries of ``col``."""
    qs = [i / bins for i in range(1, bins)]
    b = values.agg(F.percentile_approx(col, qs, accuracy).alias("_q"))
    v = values.crossJoin(b)
    bucket = F.aggregate(F.col("_q"), F.lit(0), lambda acc, q: acc + F.when(F.col(col) >= q, 1).otherwise(0))
    return v.withColumn("bin", bucket.cast("int")).drop("_q")
