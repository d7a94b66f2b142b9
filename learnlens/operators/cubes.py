"""Daily usage cubes over sessions and events.

Tags are multi-valued, so every grouping set keeps ``tag`` and a session is
counted once per tag.  Rolled-up dimensions read ``all``.  Grouping sets are
expanded by Spark's ``Expand`` after a finest-grain partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.functions.time import local_day, r2, ratio
from learnlens.operators.tags import ALL, by_tag
from learnlens.runtime import store


def exact_sum_2dp(c: Column) -> Column:
    """Sum of values already rounded to 2 places, without float drift."""
    return F.sum(F.round(c * 100).cast("long")) / 100.0


def rolled(name: str) -> Column:
    return F.when(F.grouping(name) == 1, F.lit(ALL)).otherwise(F.col(name)).alias(name)


def usage_ratios(df: DataFrame) -> DataFrame:
    return (df.withColumn("total_ts", r2(F.col("total_ts")))
              .withColumn("avg_ts_session", r2(ratio(F.col("total_ts"), F.col("total_sessions"))))
              .withColumn("avg_interactions_min",
                          r2(ratio(F.col("total_interactions"), F.col("total_ts") / 60.0))))


def sessions_by_tag(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Each session once per registered active tag of its events (its
    ``tags`` column), plus ``all``, with ``day`` the +05:30 date of the
    session end."""
    return by_tag(sessions, registry).withColumn("day", local_day(F.col("session_end")))


def cube(df: DataFrame, base: Sequence[str], sets: Sequence[Sequence[str]], aggs: list[Column]) -> DataFrame:
    """Aggregates per ``base`` and each of ``sets``. Dimensions outside a set read
    ``all``, and their column ``_g_<dimension>`` is 1."""
    dims = sorted({c for s in sets for c in s})
    gsets = [[*base, *s] for s in sets]
    g = df.groupingSets(gsets, *base, *dims).agg(*aggs, *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    out = g.select(*base, *[F.when(F.col(f"_g_{d}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims],
                   *[F.col(a) for a in g.columns if a not in base and a not in dims and not a.startswith("_g_")],
                   *[F.col(f"_g_{d}") for d in dims])
    return out


def cube_with_counts(cells: DataFrame, base: Sequence[str], dims: Sequence[str], sums: Sequence[str], blanks: bool = True,
                     filled: Sequence[str] = ()) -> DataFrame:
    """Like ``cube`` over every subset of ``dims``, with the sums of ``sums`` and, as ``_n_<dimension>``,
    the number of distinct values of each dimension that is rolled up. Nulls do not count, nor do empty
    strings without ``blanks``.

    ``cells`` has one row per combination of ``base`` and ``dims``. Dimensions are rolled up one at a
    time, so that each distinct value is one row and no set of values has to be kept or copied.

    Whoever drops rows with an empty string in some dimensions, and does not count those, names them in
    ``filled``. A cell with such a blank then leads only to cells on the way to rolling it up."""
    up = lambda d: F.col("_up") == d
    no_blank = lambda d: (F.col(f"_g_{d}") == 1) | ~F.col(d).eqNullSafe(F.lit(""))
    leads_on = lambda i: reduce(lambda c, d: c & no_blank(d), [d for d in dims[:i] if d in filled], F.col(f"_g_{dims[i]}") == 0)
    level = cells.select(*base, *dims, *sums, *[F.lit(0).alias(f"{p}{d}") for p in ("_g_", "_n_") for d in dims])
    levels = [level]
    for _ in dims:
        rows = level.select("*", F.explode(F.array_compact(F.array(*[F.when(leads_on(i), F.lit(d)) for i, d in enumerate(dims)]))).alias("_up"))
        # Several finer cells lead to the same one. Only those that roll up its last dimension hand on their sums.
        hands_on = reduce(lambda c, d: c.when(up(d), True).when(F.col(f"_g_{d}") == 1, False), reversed(dims), F)
        counts = lambda d: up(d) & F.col(d).isNotNull() & (F.lit(blanks) | (F.col(d) != ""))
        rows = rows.select(*base, *[F.when(up(d), F.lit(ALL)).otherwise(F.col(d)).alias(d) for d in dims], *[F.when(hands_on, F.col(c)).alias(c) for c in sums],
                           *[F.when(up(d), 1).otherwise(F.col(f"_g_{d}")).alias(f"_g_{d}") for d in dims], *[F.when(counts(d), 1).otherwise(0).alias(f"_n_{d}") for d in dims])
        level = store(rows.groupBy(*base, *dims, *[f"_g_{d}" for d in dims]).agg(*[F.sum(c).alias(c) for c in (*sums, *[f"_n_{d}" for d in dims])]), "cube-level")
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def content_usage(tagged: DataFrame) -> DataFrame:
    base = ["day", "app_id", "channel", "tag"]
    aggs = [exact_sum_2dp(F.col("time_spent")).alias("total_ts"),
            F.count("*").alias("total_sessions"),
            F.sum("interact_count").alias("total_interactions"),
            F.count_distinct("did").alias("devices")]
    c = cube(tagged, base, [["content_id"], []], aggs)
    return usage_ratios(c).select(
        "day", "app_id", "channel", "content_id", "tag", "total_ts", "total_sessions",
        "avg_ts_session", "total_interactions", "avg_interactions_min", "devices")


def usage_summary(tagged: DataFrame) -> DataFrame:
    base = ["day", "app_id", "channel", "tag"]
    dims = ["uid", "content_id", "did"]
    cells = store(tagged.groupBy(*base, *dims).agg(
        F.sum(F.round(F.col("time_spent") * 100).cast("long")).alias("cents"), F.count("*").alias("total_sessions"), F.sum("interact_count").alias("total_interactions")), "cells")
    c = cube_with_counts(cells, base, dims, ["cents", "total_sessions", "total_interactions"]).where("_g_did = 1").withColumns(
        {"total_ts": F.col("cents") / 100.0, "devices": F.col("_n_did"), "users": F.col("_n_uid"), "contents": F.col("_n_content_id")})
    return usage_ratios(c).select(
        "day", "app_id", "channel", "uid", "content_id", "tag", "total_ts", "total_sessions",
        "avg_ts_session", "total_interactions", "avg_interactions_min", "devices", "users", "contents")


def item_usage(responses: DataFrame, registry: DataFrame, day=local_day) -> DataFrame:
    r = responses.where(F.col("item_id").isNotNull()).withColumn("day", day(F.col("ets")))
    keys = ["day", "channel", "tag", "content_id", "item_id"]
    # First per answer, so that an item's map is built from one row per different answer.
    answers = by_tag(r, registry).groupBy(*keys, "pass", F.when(~F.col("pass"), F.col("response")).alias("response")).agg(
        F.sum(F.coalesce(F.col("time_spent"), F.lit(0.0))).alias("ts"), F.count("*").alias("n"))
    wrong = ~F.col("pass")
    return answers.groupBy(*keys).agg(
        r2(F.sum("ts")).alias("total_ts"), F.sum("n").alias("attempts"),
        F.coalesce(F.sum(F.when(F.col("pass"), F.col("n"))), F.lit(0)).cast("long").alias("correct"),
        F.coalesce(F.sum(F.when(wrong, F.col("n"))), F.lit(0)).cast("long").alias("wrong"),
        F.map_from_entries(F.collect_list(F.when(wrong, F.struct("response", "n")))).cast("map<string,bigint>").alias("wrong_answers"))


def _param(params: Column, key: str) -> Column:
    vals = F.filter(F.transform(F.coalesce(params, F.array()), lambda m: m[key]), lambda v: v.isNotNull())
    return F.get(vals, 0)


def share_items(events: DataFrame) -> DataFrame:
    """Inbound share items of type CONTENT with integer ``transfers``."""
    s = events.where((F.col("eid") == "SHARE") & (F.lower(F.col("edata.dir")) == "in"))
    s = s.select("mid", "ets_ms", "ets", "channel", "tags", F.explode("edata.items").alias("it"))
    s = s.where(F.upper(F.col("it.type")) == "CONTENT")
    return s.select("mid", "ets_ms", "ets", "channel", "tags",
                    F.col("it.id").alias("content_id"),
                    F.col("it.origin.id").alias("origin_id"),
                    _param(F.col("it.params"), "transfers").try_cast("int").alias("transfers"))


def content_popularity(events: DataFrame, registry: DataFrame) -> DataFrame:
    sh = share_items(events).where(F.col("transfers").isNotNull())
    shares = sh.select("tags", "ets", "channel", "content_id",
                       (F.col("transfers") == 0).cast("int").alias("download"),
                       (F.col("transfers") >= 1).cast("int").alias("sideload"),
                       F.lit(0).alias("comment"), F.lit(None).cast("double").alias("rating"))
    fb = events.where((F.col("eid") == "FEEDBACK") & (F.col("object_type") == "Content"))
    feedback = fb.select("tags", "ets", "channel", F.col("object_id").alias("content_id"),
                         F.lit(0).alias("download"), F.lit(0).alias("sideload"),
                         (F.coalesce(F.trim(F.col("edata.comments")), F.lit("")) != "").cast("int").alias("comment"),
                         F.when(F.col("edata.rating") > 0, F.col("edata.rating")).alias("rating"))
    rows = shares.unionByName(feedback).withColumn("day", local_day(F.col("ets").cast("long")))
    rows = by_tag(rows, registry)
    aggs = [F.sum("download").alias("downloads"), F.sum("sideload").alias("sideloads"),
            F.sum("comment").alias("comments"), F.count("rating").alias("ratings"),
            r2(F.avg("rating")).alias("avg_rating")]
    c = cube(rows, ["day", "channel", "tag"], [["content_id"], []], aggs)
    return c.select("day", "channel", "content_id", "tag", "downloads", "sideloads",
                    "comments", "ratings", "avg_rating")


def content_sideloading(events: DataFrame) -> DataFrame:
    """Per content: downloads, sideloads and how far it was passed on from device
    to device. An item's ``transfers`` counts the devices before this one; the
    depth is the mean over origins of the longest chain from each."""
    items = share_items(events).where(F.col("content_id").isNotNull() & F.col("transfers").isNotNull())
    origins = items.groupBy("content_id", "origin_id").agg(
        F.count_if(F.col("transfers") == 0).alias("downloads"), F.count_if(F.col("transfers") >= 1).alias("sideloads"),
        F.max("transfers").alias("depth"))
    return origins.groupBy("content_id").agg(F.sum("downloads").alias("downloads"), F.sum("sideloads").alias("sideloads"),
                                             r2(F.avg("depth")).alias("avg_depth"))


def lifecycle_audit_counts(events: DataFrame, day=local_day) -> DataFrame:
    a = events.where(F.col("eid") == "AUDIT").withColumn("day", day(F.col("ets").cast("long")))
    return (a.groupBy("day", "channel",
                      F.col("object_type"), F.col("edata.state").alias("state"),
                      F.col("edata.subtype").alias("subtype"))
            .agg(F.count("*").alias("count")))


def qr_scan() -> Column:
    return (F.col("eid") == "SEARCH") & (F.col("etype") == "qr")


def download_done() -> Column:
    return (F.col("eid") == "INTERACT") & (F.col("esubtype") == "ContentDownload-Success")


def platform_kpis(events: DataFrame) -> DataFrame:
    e = events.withColumn("day", local_day(F.col("ets").cast("long")))
    draft = ((F.col("eid") == "AUDIT") & (F.col("edata.state") == "Draft")
             & (F.coalesce(F.trim(F.col("edata.prevstate")), F.lit("")) == ""))
    return e.groupBy("day", F.trim(F.col("app_id")).alias("app_id")).agg(
        F.count_if(download_done()).alias("downloads"),
        F.count_distinct(F.when(F.col("actor_type") == "User", F.col("uid"))).alias("users"),
        F.count_distinct("did").alias("devices"),
        F.count_if(qr_scan()).alias("qr_scans"),
        F.count_if(qr_scan() & (F.col("edata.size") > 0)).alias("qr_success"),
        F.count_if(draft).alias("drafts_created"),
    )


# Daily audit counts in plain SQL (DuckDB dialect), for checking
# lifecycle_audit_counts; the day is the +05:30 date of the event time.
LIFECYCLE_AUDIT_COUNTS_SQL = """
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY coalesce(try_strptime(sync_time, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(sync_time, '%Y-%m-%dT%H:%M:%S%z'), try_strptime(left(sync_time, 19) || '+0000', '%Y-%m-%dT%H:%M:%S%z')) ASC NULLS LAST, CASE WHEN ets > 0 THEN trunc(ets) END ASC NULLS LAST, eid) AS rn FROM telemetry) WHERE rn = 1
)
SELECT CAST(epoch_ms(CAST(trunc(ets) AS BIGINT) + 19800000) AS DATE) AS day, context.channel AS channel,
       object.type AS object_type, edata.state AS state, edata.subtype AS subtype, count(*) AS count
FROM ev WHERE eid = 'AUDIT' GROUP BY ALL
"""
