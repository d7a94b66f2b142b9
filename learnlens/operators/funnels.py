"""How learners find content: journeys from a list to playing something.

Within an app launch, events that share a correlation id form one journey. Its kind comes
from the id's type and its first event: onboarding, recommendation, search or explore.
A journey counts each stage that it passes, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import r2
from learnlens.operators.sessionize import sessionize
from learnlens.sources.tables import unique_events

#: Stage of an event, by screen and subtype.
STAGES = {
    ("ContentSearch", "SearchPhrase"): "list",
    ("ContentList", "SearchPhrase"): "list",
    ("ExploreContent", ""): "list",
    ("ContentList", "ContentClicked"): "select",
    ("ExploreContent", "ContentClicked"): "select",
    ("ContentDetail", "ContentDownload-Initiate"): "download_start",
    ("ContentDetail", "ContentDownload-Success"): "download_done",
    ("Home-OnBoardingScreen", ""): "onboarding_page",
    ("Home-OnBoardingScreen", "WelcomeContent-Skipped"): "welcome",
    ("Home-OnBoardingScreen", "AddChild-Skipped"): "add_child",
    ("Home-OnBoardingScreen", "FirstLesson-Skipped"): "first_lesson",
    ("Home-OnBoardingScreen", "GoToLibrary-Skipped"): "library",
    ("Home-OnBoardingScreen", "SearchLesson-Skipped"): "search_lesson",
}
FINDING = ("list", "select", "download_start", "download_done", "play")
#: Of these the app reports only that they were skipped.
SKIPPABLE = ("welcome", "add_child", "first_lesson", "library", "search_lesson")


def discovery_funnels(events: DataFrame, idle_ms: int = 30 * 60_000) -> DataFrame:
    """One row per journey that took any time, with its stages as (stage, count, reached)."""
    e = unique_events(events).where("ets_ms > 0")

    def launch(prev):
        return (F.col("eid") == "GE_APP_START") | (prev("eid") == "GE_APP_END") | (F.col("ets_ms") - prev("ets_ms") >= idle_ms)

    e = sessionize(e, ["channel", "did"], launch, carry=("eid",)).where(F.col("eid").isin("GE_INTERACT", "GE_LAUNCH_GAME"))
    stage_of = F.create_map(*[F.lit(x) for (screen, subtype), stage in STAGES.items() for x in (f"{screen}/{subtype}", stage)])
    screen, subtype = F.coalesce("eks.stageid", F.lit("")), F.coalesce("eks.subtype", F.lit(""))
    stage = F.when(F.col("eid") == "GE_LAUNCH_GAME", F.lit("play")).otherwise(stage_of[F.concat_ws("/", screen, subtype)])
    e = e.select("session_id", "channel", "did", "app_id", "uid", "ets_ms", "mid", screen.alias("screen"), subtype.alias("subtype"), stage.alias("stage"),
                 F.explode(F.array_distinct("cdata")).alias("link")).where("link.id is not null")
    w = Window.partitionBy("session_id", "link.id").orderBy("ets_ms", "mid")
    e = e.withColumn("gap", F.round((F.col("ets_ms") - F.lag("ets_ms").over(w)) / 1000, 2))
    order = F.struct("ets_ms", "mid")
    j = e.groupBy("session_id", F.col("link.id").alias("journey")).agg(
        F.min_by(F.struct("channel", "did", "app_id", "uid", "screen", "subtype", F.col("link.type").alias("type")), order).alias("f"),
        F.min("ets_ms").alias("start_ms"), F.max("ets_ms").alias("end_ms"), F.collect_list("stage").alias("passed"),
        r2(F.sum(F.when(F.col("stage").isNotNull(), F.col("gap")))).alias("time_spent"))
    kind = (F.when(F.upper("f.type") == "ONBRDNG", "onboarding").when(F.col("f.type").rlike("[.]recommendations?$"), "recommendation")
            .when((F.col("f.screen") == "ContentSearch") & (F.col("f.subtype") == "SearchPhrase"), "search")
            .when(F.col("f.screen").isin("ContentList", "ExploreContent") | (F.col("f.subtype") == "ContentClicked"), "explore"))
    count = lambda s: F.size(F.filter("passed", lambda p: p == s))
    row = lambda s, n, reached: F.struct(F.lit(s).alias("stage"), n.alias("count"), reached.alias("reached"))
    seen = [row(s, count(s), count(s) > 0) for s in FINDING]
    onboarding = [row("onboarding_page", count("onboarding_page"), count("onboarding_page") > 0),
                  *[row(s, (count(s) == 0).cast("int"), count(s) == 0) for s in SKIPPABLE]]
    return j.withColumn("funnel", kind).where("funnel is not null and time_spent > 0").select(
        "f.channel", "f.did", "f.app_id", "f.uid", "funnel", "journey", "start_ms", "end_ms", "time_spent",
        F.when(F.col("funnel") == "onboarding", F.array(*onboarding)).otherwise(F.array(*seen)).alias("stages"))


def funnel_rollup(funnels: DataFrame) -> DataFrame:
    """Per channel, device, kind of journey and stage: journeys, their time, and how many reached the stage."""
    keys = ["channel", "did", "funnel"]
    f = funnels.select(*keys, "time_spent", F.inline("stages"))
    g = f.groupBy(*keys, "stage").agg(F.count("*").alias("funnels"), r2(F.sum("time_spent")).alias("total_ts"), r2(F.avg("time_spent")).alias("avg_ts"),
                                      F.sum("count").alias("count"), F.count_if("reached").alias("reached"))
    share = r2(100.0 * F.col("reached") / F.col("funnels"))
    return g.select("*", share.alias("completion_pct"), r2(100 - share).alias("drop_off_pct"))


def recommendation_funnels(events: DataFrame) -> DataFrame:
    """One row per list of related content that the app fetched, and what the learner did with it.

    A list stays open until the next one is fetched or anything is played. The first
    click's position, counted from 1, names the item; downloads and the play count
    from that click on, the play only if it is of that item."""
    fetched = (F.col("eid") == "GE_SERVICE_API_CALL") & (F.col("method") == "getRelatedContent")
    clicked = (F.col("eid") == "GE_INTERACT") & (F.col("eks.subtype") == "ContentClicked")
    download = (F.col("eid") == "GE_INTERACT") & F.col("eks.subtype").isin("ContentDownload-Initiate", "ContentDownload-Success")
    e = unique_events(events).where("ets_ms > 0").withColumn("method", F.col("eks.method"))
    e = e.where(F.coalesce(fetched | clicked | download | F.col("eid").isin("OE_START", "GE_LAUNCH_GAME"), F.lit(False)))
    e = sessionize(e, ["channel", "did", "uid", "sid"], lambda prev: fetched | prev("eid").isin("OE_START", "GE_LAUNCH_GAME"), carry=("eid", "method"))
    order = F.struct("ets_ms", "mid")
    position = F.get_json_object(F.get(F.filter("eks.values", lambda v: v.contains("PositionClicked")), F.lit(0)), "$.PositionClicked").try_cast("int")
    done = lambda subtype: F.max(F.when(F.col("eks.subtype") == subtype, order))
    f = e.groupBy("session_id").agg(
        F.min_by(F.struct("channel", "did", "uid", "sid", "app_id", "method", F.col("eks.values").alias("shown")), order).alias("f"),
        F.min("ets_ms").alias("start_ms"), F.max("ets_ms").alias("end_ms"),
        F.min(F.when(clicked & (position > 0), F.struct("ets_ms", "mid", position.alias("position")))).alias("click"),
        done("ContentDownload-Initiate").alias("begun"), done("ContentDownload-Success").alias("finished"),
        F.max_by("object_id", F.when(F.col("eid").isin("OE_START", "GE_LAUNCH_GAME"), order)).alias("played_id")).where("f.method is not null")
    item = F.try_element_at("f.shown", F.col("click.position"))
    since = lambda c: F.coalesce(F.col(c) > F.struct("click.ets_ms", "click.mid"), F.lit(False)) & F.col("click").isNotNull()
    return f.select("f.channel", "f.did", "f.uid", "f.sid", "f.app_id", "start_ms", "end_ms", "f.shown", F.col("click.position").alias("position"),
                    item.alias("content_id"), since("begun").alias("download_started"), since("finished").alias("download_finished"),
                    F.coalesce(item == F.col("played_id"), F.lit(False)).alias("played"))
