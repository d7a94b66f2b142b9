"""Content play sessions and the products derived from them.

A play session is keyed by (channel, uid, sid, ver) and ordered by (ets, mid).
A new one starts at a content START, after a content END, or when a non-END
event names another content.  Durations are summed as integer milliseconds
and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import r2, ratio
from learnlens.operators.sessionize import active_gap_ms, sessionize
from learnlens.runtime import TASK_ROWS
from learnlens.state import upsert

PLAY_KEYS = ("channel", "uid", "sid", "ver")
IDLE_MS = 600_000


def play_boundary(prev) -> Column:
    start_content = (F.col("eid") == "START") & (F.lower(F.col("etype")) == "content")
    after_end = (prev("eid") == "END") & (F.lower(prev("etype")) == "content")
    other_content = (F.col("eid") != "END") & ~F.col("object_id").eqNullSafe(prev("object_id"))
    return start_content | after_end | other_content


def play_session_events(events: DataFrame) -> DataFrame:
    """Unique, timed content events with their play session assigned. Of an event's payload they
    keep the answered item only, since all their columns are sorted and moved several times."""
    content = events.where((F.col("object_type") == "Content") & F.col("ets_ms").isNotNull()) \
        .withColumn("item_id", F.col("edata.item.id")).drop("edata")
    return sessionize(content, PLAY_KEYS, play_boundary, carry=("eid", "etype", "object_id"), whole=TASK_ROWS)


def play_sessions(session_events: DataFrame, idle_ms: int = IDLE_MS,
                  min_time_spent: float = 1.0) -> DataFrame:
    """One row per play session with time spent of at least ``min_time_spent``.

    Besides the summary measures it keeps the first event's did, app id and
    cdata and the session's distinct tag lists, which the device and usage
    products need.  Attempts (most ASSESS events on one item) come from a
    two-level aggregation over the same rows, so the events are read once.
    Grouping by the play keys too leaves events where finding their sessions put them.
    """
    ev = session_events.withColumn("_active", active_gap_ms(idle_ms))
    assess = F.col("eid") == "ASSESS"
    ev = ev.withColumn("_item", F.when(assess, F.coalesce(F.col("item_id"), F.lit("\u0000"))))
    order = F.struct("ets_ms", "mid")
    first = F.struct(F.col("object_id").alias("content_id"), "did", "app_id", F.col("cdata").alias("first_cdata"))
    part = ev.groupBy(*PLAY_KEYS, "session_id", "_item").agg(
        F.min_by(first, order).alias("_first"), F.min(order).alias("_order"),
        F.min("ets_ms").alias("_start"), F.max("ets_ms").alias("_end"),
        F.sum("_active").alias("_active_ms"),
        F.count_if(F.col("eid") == "INTERACT").alias("_ic"),
        F.count_if(assess).alias("_na"),
        F.collect_set("tags").alias("_tags"))
    s = part.groupBy(*PLAY_KEYS, "session_id").agg(
        F.min_by("_first", "_order").alias("_f"),
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_active_ms").alias("_active_ms"), F.sum("_ic").alias("interact_count"),
        F.max(F.when(F.col("_item").isNotNull(), F.col("_na"))).alias("_att"),
        F.array_distinct(F.flatten(F.collect_list(F.flatten("_tags")))).alias("tags"))
    s = s.select("session_id", *PLAY_KEYS, "_f.*", "session_start", "session_end", "_active_ms", "interact_count", "_att", "tags")
    ts = r2(F.col("_active_ms") / 1000.0)
    s = (s.withColumn("time_spent", ts)
          .withColumn("time_diff", (F.col("session_end") - F.col("session_start")) / 1000.0)
          .withColumn("rate", r2(ratio(F.col("interact_count"), F.col("time_spent") / 60.0)))
          .withColumn("attempts", F.greatest(F.coalesce(F.col("_att"), F.lit(1)), F.lit(1)).cast("int"))
          .drop("_active_ms", "_att"))
    return s.where(F.col("time_spent") >= min_time_spent)


def play_session_summary(sessions: DataFrame) -> DataFrame:
    return sessions.select(
        "channel", "uid", "sid", "content_id", "session_start", "session_end",
        "time_spent", "time_diff", "interact_count", "rate", "attempts")


def kept_session_events(session_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events of the sessions that were kept."""
    return session_events.join(sessions.select("session_id"), "session_id", "left_semi")


def content_stages(session_events: DataFrame, sessions: DataFrame,
                   idle_ms: int = IDLE_MS) -> DataFrame:
    """Per session and screen: time (gaps charged to the screen open at the
    earlier event) and visits (impressions that change the open screen)."""
    ev = kept_session_events(session_events, sessions).withColumn("_active", active_gap_ms(idle_ms))
    w = Window.partitionBy("session_id").orderBy("ets_ms", "mid")
    imp = F.col("eid") == "IMPRESSION"
    page = F.coalesce(F.col("pageid"), F.lit(""))
    ev = ev.withColumn("_open", F.last(F.when(imp, page), ignorenulls=True)
                       .over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ev = ev.withColumn("_before", F.lag("_open").over(w))
    charged = (ev.where(F.col("_before").isNotNull())
               .groupBy("session_id", F.col("_before").alias("screen"))
               .agg(F.sum("_active").alias("_ms")))
    visits = (ev.where(imp & ~page.eqNullSafe(F.col("_before")))
              .groupBy("session_id", page.alias("screen")).agg(F.count("*").alias("visits")))
    out = visits.join(charged, ["session_id", "screen"], "left")
    keys = sessions.select("session_id", "channel", "uid", "sid", "session_start")
    return (out.join(keys, "session_id")
            .select("channel", "uid", "sid", "session_start", "screen",
                    r2(F.coalesce(F.col("_ms"), F.lit(0)) / 1000.0).alias("time_spent"),
                    "visits"))


def interrupt_time(session_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Paused time (each non-resume INTERRUPT to the next resume INTERRUPT)
    plus idle time (time_diff - time_spent)."""
    ev = kept_session_events(session_events, sessions).where(F.col("eid") == "INTERRUPT")
    resume = F.lower(F.col("etype")) == "resume"
    w = (Window.partitionBy("session_id").orderBy("ets_ms", "mid")
         .rowsBetween(1, Window.unboundedFollowing))
    ev = ev.withColumn("_next_resume", F.first(F.when(resume, F.col("ets_ms")), ignorenulls=True).over(w))
    paused = (ev.where(~F.coalesce(resume, F.lit(False)) & F.col("_next_resume").isNotNull())
              .groupBy("session_id")
              .agg(F.sum(F.col("_next_resume") - F.col("ets_ms")).alias("_pause_ms")))
    s = sessions.join(paused, "session_id", "left")
    total = F.coalesce(F.col("_pause_ms"), F.lit(0)) / 1000.0 + (F.col("time_diff") - F.col("time_spent"))
    return s.select("channel", "uid", "sid", "session_start", r2(total).alias("interrupt_time"))


def response_text(resvalues: Column) -> Column:
    """Response maps as 'key:value' pairs joined by commas, in order."""
    pairs = F.flatten(F.transform(
        F.coalesce(resvalues, F.array()),
        lambda m: F.transform(F.map_entries(m),
                              lambda e: F.concat(e["key"], F.lit(":"), F.coalesce(e["value"], F.lit(""))))))
    return F.array_join(pairs, ",")


def item_responses(events: DataFrame) -> DataFrame:
    """One row per answered item of a content, with session dimensions."""
    a = events.where((F.col("eid") == "ASSESS") & (F.col("object_type") == "Content"))
    empty = F.array().cast("array<string>")
    return a.select(
        "mid", "uid", "did", "channel", F.col("object_id").alias("content_id"),
        F.col("edata.item.id").alias("item_id"),
        F.col("edata.score").alias("score"),
        F.col("edata.item.maxscore").alias("max_score"),
        F.coalesce(F.lower(F.col("edata.pass")) == "yes", F.lit(False)).alias("pass"),
        F.col("edata.duration").alias("time_spent"),
        F.coalesce(F.col("edata.item.mc"), empty).alias("mc"),
        F.coalesce(F.col("edata.item.mmc"), empty).alias("mmc"),
        F.col("ets").cast("long").alias("ets"),
        response_text(F.col("edata.resvalues")).alias("response"),
        "tags",
    )


def learner_activity(sessions: DataFrame, top_k: int = 5) -> DataFrame:
    """Per learner snapshot over play sessions."""
    s = sessions.where(F.trim(F.col("uid")) != "")
    w = Window.partitionBy("uid").orderBy("session_start", "session_end", "session_id")
    until_next = F.lead("session_start").over(w) - F.col("session_end")
    s = s.withColumn("_gap", F.when(until_next.isNotNull(), F.greatest(until_next / 1000.0, F.lit(0.0))))
    base = s.groupBy("uid").agg(
        F.count("*").alias("sessions"),
        r2(F.avg("time_spent")).alias("mean_ts"),
        r2(F.sum("time_diff")).alias("total_ts"),
        r2(F.avg("_gap")).alias("mean_gap"),
    )
    hours = (s.groupBy("uid", F.pmod(F.floor(F.col("session_start") / 3_600_000), F.lit(24))
                       .cast("int").alias("hour")).count()
             .groupBy("uid").agg(F.max_by("hour", F.struct("count", -F.col("hour"))).alias("busy_hour")))
    latest = s.groupBy("uid", "content_id").agg(F.max("session_end").alias("_end"))
    wr = Window.partitionBy("uid").orderBy(F.col("_end").desc(), F.col("content_id").asc())
    latest = latest.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= top_k)
    recent = latest.groupBy("uid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", "content_id"))),
                    lambda x: x["content_id"]).alias("recent"))
    return (base.join(hours, "uid", "left").join(recent, "uid", "left")
            .select("uid", "sessions", "mean_ts", "total_ts", "mean_gap", "busy_hour", "recent"))


def learner_content_activity(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("uid", "content_id").agg(
        r2(F.sum("time_spent")).alias("total_ts"),
        F.count("*").alias("sessions"),
        r2(F.avg("rate")).alias("mean_rate"),
    )


def _mean_interval(first: Column, last: Column, total: Column, n: Column) -> Column:
    return F.when(n > 1, r2(((last - first) / 1000.0 - total) / (n - 1))).otherwise(F.lit(0.0))


def device_play_profile(sessions: DataFrame) -> DataFrame:
    p = sessions.groupBy("did").agg(
        F.min("session_start").alias("first_play"),
        F.max("session_end").alias("last_play"),
        F.max_by("content_id", F.struct("session_end", "content_id")).alias("last_content"),
        r2(F.sum("time_spent")).alias("total_ts"),
        F.count("*").alias("sessions"),
    )
    return p.withColumn("mean_interval", _mean_interval(
        F.col("first_play"), F.col("last_play"), F.col("total_ts"), F.col("sessions")))


def is_group_session(cdata: Column) -> Column:
    return F.coalesce(F.exists(cdata, lambda x: F.lower(x["type"]) == "group"), F.lit(False))


def device_content_usage(sessions: DataFrame) -> DataFrame:
    g = is_group_session(F.col("first_cdata"))
    return sessions.groupBy("did", "content_id").agg(
        F.min("session_start").alias("first_play"),
        F.max("session_end").alias("last_play"),
        r2(F.sum("time_spent")).alias("total_ts"),
        F.count("*").alias("sessions"),
        F.sum("interact_count").alias("interactions"),
        F.count_if(g).alias("group_sessions"),
        F.count_if(~g).alias("individual_sessions"),
    )


def merge_device_content_usage(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into stored device-content state: counts add, first and
    last play keep the min and max, and other columns of the state stay."""
    if state is None:
        return batch
    add = lambda a, b: a + b
    return upsert(state, batch, ["did", "content_id"], {
        "first_play": F.least, "last_play": F.greatest, "total_ts": lambda a, b: r2(a + b),
        **dict.fromkeys(("sessions", "interactions", "group_sessions", "individual_sessions"), add)})
