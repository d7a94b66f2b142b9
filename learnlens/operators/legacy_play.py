"""Play sessions from version 1 and 2 events, with levels, items and time per stage.

Sessions begin and end as those of version 3 do. Time per stage follows the navigation
events: what passes before one belongs to the stage that it leaves, and what passes after
the last one to the stage that it leads to. A pause, which ends with a RESUME, belongs to no stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import r2, ratio
from learnlens.operators.cubes import exact_sum_2dp
from learnlens.operators.sessionize import active_gap_ms, sessionize
from learnlens.sources.tables import unique_events

IDLE_MS = 600_000
#: Domain of a level by its category; other categories stand for themselves.
DOMAINS = {"READING": "literacy", "MATH": "numeracy"}


def legacy_play_events(events: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Unique, timed play events of known learners with their session, item and stage columns."""
    e = unique_events(events).where(F.col("eid").startswith("OE_") & (F.trim("uid") != "") & (F.col("ets_ms") > 0))

    def starts(prev):
        other = (F.col("eid") != "OE_END") & ~F.col("object_id").eqNullSafe(prev("object_id"))
        return (F.col("eid") == "OE_START") | (prev("eid") == "OE_END") | other

    e = sessionize(e, ["channel", "uid", "sid"], starts, carry=("eid", "object_id"))
    gap = F.when(F.col("_new"), 0).otherwise(F.col("_gap_ms"))
    resumed = (F.col("eid") == "OE_INTERRUPT") & (F.upper("eks.type") == "RESUME")
    return e.select("session_id", "channel", "uid", "sid", "did", "app_id", F.col("object_id").alias("content_id"), "eid", "ets_ms", "mid", "eks",
                    gap.alias("gap_ms"), active_gap_ms(idle_ms).alias("active_ms"), F.coalesce(resumed, F.lit(False)).alias("resumed"))


def level_progress(events: DataFrame) -> DataFrame:
    """Per session: ``levels`` with the items answered before each level was set, the latest
    level of each domain, and how often the level changed."""
    e = events.where(F.col("eid").isin("OE_ASSESS", "OE_LEVEL_SET"))
    ahead = Window.partitionBy("session_id").orderBy("ets_ms", "mid").rowsBetween(0, Window.unboundedFollowing)
    e = e.withColumn("level", F.first(F.when(F.col("eid") == "OE_LEVEL_SET", F.col("eks.current")), ignorenulls=True).over(ahead))
    items = e.where("level is not null").groupBy("session_id", "level", F.col("eks.qid").alias("item")).agg(F.count_if(F.col("eid") == "OE_ASSESS").alias("n")) \
        .groupBy("session_id", "level").agg(F.count("item").alias("items"), F.greatest(F.max("n"), F.lit(1)).alias("attempts")) \
        .groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("level", "items", "attempts"))).alias("levels"))
    domain = F.coalesce(F.create_map(*[F.lit(x) for pair in DOMAINS.items() for x in pair])[F.upper("eks.category")], F.lower("eks.category"), F.lit(""))
    domains = events.where("eid = 'OE_LEVEL_SET'").groupBy("session_id", domain.alias("domain")) \
        .agg(F.max_by("eks.current", F.struct("ets_ms", "mid")).alias("level"), F.count("*").alias("n")) \
        .groupBy("session_id").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("domain", "level")))).alias("domain_levels"),
                                   (F.sum("n") - 1).alias("level_transitions"))
    return domains.join(items, "session_id", "left")


def stage_times(events: DataFrame) -> DataFrame:
    """Per session with navigation events: ``stages`` as (stage, time_spent, visits)."""
    w = Window.partitionBy("session_id").orderBy("ets_ms", "mid")
    moves = F.col("eid") == "OE_NAVIGATE"
    left = F.first(F.when(moves, F.struct(F.col("eks.stageid").alias("s"))), ignorenulls=True).over(w.rowsBetween(0, Window.unboundedFollowing))
    reached = F.last(F.when(moves, F.struct(F.col("eks.stageto").alias("s"))), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    last_move = moves & (F.last(F.when(moves, F.struct("ets_ms", "mid")), ignorenulls=True)
                         .over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) == F.struct("ets_ms", "mid"))
    e = events.withColumns({"left": left, "reached": reached, "last_move": last_move}).where("left is not null or reached is not null")
    time = e.select("session_id", F.coalesce("left", "reached")["s"].alias("stage"), F.when(F.col("resumed"), 0).otherwise(F.col("gap_ms")).alias("ms"),
                    moves.cast("int").alias("visit"))
    ends = e.where("last_move").select("session_id", F.col("eks.stageto").alias("stage"), F.lit(0).alias("ms"), F.lit(1).alias("visit"))
    return time.union(ends).groupBy("session_id", "stage").agg(r2(F.sum("ms") / 1000.0).alias("time_spent"), F.sum("visit").alias("visits")) \
        .groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("stage", "time_spent", "visits"))).alias("stages"))


def item_results(events: DataFrame, bank: DataFrame) -> DataFrame:
    """Per session: ``items`` answered, with what the item bank says of them, and the most attempts at one."""
    known = bank.select(F.col("identifier").alias("item_id"), "item_type", F.col("max_score").alias("max_score")).dropDuplicates(["item_id"])
    answers = events.where("eid = 'OE_ASSESS' and eks.qid is not null").groupBy("session_id", F.col("eks.qid").alias("item_id")).agg(
        F.count("*").alias("attempts"), F.max(F.col("eks.score").try_cast("double")).alias("score"),
        F.coalesce(F.bool_or(F.lower("eks.pass") == "yes"), F.lit(False)).alias("passed"),
        r2(F.coalesce(F.sum(F.col("eks.length").try_cast("double")), F.lit(0.0))).alias("time_spent"))
    row = F.struct("item_id", "item_type", "attempts", "score", "max_score", "passed", "time_spent")
    return answers.join(known, "item_id", "left").groupBy("session_id").agg(
        F.sort_array(F.collect_list(row)).alias("items"), F.max("attempts").alias("attempts"))


def legacy_play_sessions(events: DataFrame, content: DataFrame, bank: DataFrame, min_time_spent: float = 1.0) -> DataFrame:
    """One row per session of ``legacy_play_events`` with time spent of at least ``min_time_spent``.

    ``interrupt_time`` adds up pauses and gaps over the idle limit. Content that the
    catalogue lacks has a null type."""
    order = F.struct("ets_ms", "mid")
    s = events.groupBy("session_id").agg(
        F.min_by(F.struct("channel", "uid", "sid", "did", "app_id", "content_id"), order).alias("f"),
        F.min("ets_ms").alias("session_start"), F.max("ets_ms").alias("session_end"), r2(F.sum("active_ms") / 1000.0).alias("time_spent"),
        r2(F.sum(F.when(F.col("resumed"), F.col("gap_ms")).otherwise(F.col("gap_ms") - F.col("active_ms"))) / 1000.0).alias("interrupt_time"),
        F.count_if(F.col("eid") == "OE_INTERACT").alias("interact_count")).where(F.col("time_spent") >= min_time_spent)
    about = content.select(F.col("identifier").alias("content_id"), "content_type", "mime_type").dropDuplicates(["content_id"])
    for part in (level_progress(events), stage_times(events), item_results(events, bank)):
        s = s.join(part, "session_id", "left")
    return s.select("f.*", *[c for c in s.columns if c not in ("f", "session_id")]).join(about, "content_id", "left").select(
        "channel", "uid", "sid", "did", "app_id", "content_id", "content_type", "mime_type", "session_start", "session_end", "time_spent",
        ((F.col("session_end") - F.col("session_start")) / 1000.0).alias("time_diff"), "interrupt_time", "interact_count",
        r2(ratio(F.col("interact_count"), F.col("time_spent") / 60.0)).alias("rate"), F.coalesce("attempts", F.lit(1)).alias("attempts"),
        "items", "levels", "domain_levels", F.coalesce("level_transitions", F.lit(0)).alias("level_transitions"), "stages")


def usage_by_group(sessions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Use of each content by groups that share a profile, and by single learners. A learner
    without a profile counts as single."""
    grouped = profiles.groupBy("uid").agg(F.bool_or("group_user").alias("group_user"))
    s = sessions.join(grouped, "uid", "left").groupBy("content_id", F.coalesce("group_user", F.lit(False)).alias("group_user")).agg(
        F.max("content_type").alias("content_type"), F.min("session_start").alias("first_play"), F.max("session_end").alias("last_play"),
        F.count("*").alias("sessions"), exact_sum_2dp(F.col("time_spent")).alias("total_ts"), F.sum("interact_count").alias("interactions"))
    return s.withColumns({"avg_ts_session": r2(ratio(F.col("total_ts"), F.col("sessions"))),
                          "avg_interactions_min": r2(ratio(F.col("interactions"), F.col("total_ts") / 60.0))})
