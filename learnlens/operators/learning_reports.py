"""Reports on learners: who comes back, what they look for in vain, and how those assessed do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import DAY_MS, local_day, r2
from learnlens.operators.period_facts import with_totals
from learnlens.sources.landing import event_time_ms, good_lines, is_legacy

#: Outer white space of a search term.
BLANKS = " \t\n\r\x0b\f"


def learner_retention(sessions: DataFrame) -> DataFrame:
    """Per channel and week in which learners first played there: how many of them play in each later week, up to the latest.

    Weeks begin on Monday, UTC. A learner's weeks are gathered first, so there is one row per learner and channel."""
    monday = F.floor((F.floor(F.col("session_start") / DAY_MS) + 3) / 7).cast("int")  # the first day of 1970 was a Thursday
    weeks = sessions.where(F.trim("uid") != "").select("channel", "uid", monday.alias("week")).distinct()
    last = weeks.agg(F.max("week").alias("last"))
    learners = with_totals(weeks, "channel").groupBy("channel", "uid").agg(F.collect_set("week").alias("weeks"))
    active = learners.select("channel", F.array_min("weeks").alias("first"), F.explode("weeks").alias("week")) \
        .groupBy("channel", "first", (F.col("week") - F.col("first")).alias("later")).agg(F.count("*").alias("active"))
    cohorts = active.groupBy("channel", "first").agg(F.map_from_entries(F.collect_list(F.struct("later", "active"))).alias("active"))
    rows = cohorts.crossJoin(F.broadcast(last)).select("channel", "first", "active", F.explode(F.sequence(F.lit(0), F.col("last") - F.col("first"))).alias("later"))
    found, all_ = F.coalesce(F.try_element_at("active", F.col("later")), F.lit(0)), F.element_at("active", 0)
    return rows.select("channel", F.date_from_unix_date(F.col("first") * 7 - 3).alias("cohort"), F.col("later").alias("weeks_later"),
                       all_.alias("learners"), found.alias("active"), r2(100 * found / all_).alias("retained_pct"))


def search_gaps(events: DataFrame) -> DataFrame:
    """Search terms and scanned codes that found nothing at least once, per channel."""
    asked = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lower(F.btrim(F.try_element_at("edata.filters", F.lit(name)), F.lit(BLANKS))).alias("term"))
                      for kind, name in (("text", "query"), ("qr", "dialcodes"))])
    searches = events.where("eid = 'SEARCH' AND edata.size IS NOT NULL").select("channel", "did", "ets_ms", (F.col("edata.size") == 0).alias("none"), F.inline(asked)).where("term != ''")
    empty = F.count_if("none")
    return searches.groupBy("channel", "kind", "term").agg(
        F.count("*").alias("searches"), empty.alias("empty"), r2(100 * empty / F.count("*")).alias("empty_pct"),
        F.count_distinct(F.when(F.col("none"), F.col("did"))).alias("devices"), local_day(F.max(F.when(F.col("none"), F.col("ets_ms")))).alias("last_empty")).where("empty > 0")


def assessment_report(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Learners by the level that they attained in each category, by age and by gender, with how they answer."""
    e = good_lines(lines.dropDuplicates(["line"])).where(is_legacy(F.col("ev.ver")) & (F.trim("ev.uid") != "")) \
        .select(F.col("ev.eid").alias("eid"), F.col("ev.uid").alias("uid"), event_time_ms(F.col("ev.ets"), F.col("ev.ts")).alias("ets_ms"), "ev.edata.eks")
    levels = e.where("eid = 'OE_LEVEL_SET' AND eks.category IS NOT NULL AND eks.current IS NOT NULL") \
        .groupBy("uid", F.col("eks.category").alias("category")).agg(F.max(F.struct("ets_ms", "eks.current")).alias("latest"))
    text = lambda c: F.when((F.trim(F.col(c).cast("string")) != "") & (F.col(c).cast("string") != "-1"), F.col(c).cast("string"))
    known = levels.join(profiles.select("uid", text("age").alias("age"), text("gender").alias("gender")), "uid", "left") \
        .select("uid", "category", F.col("latest.current").alias("level"), *[F.coalesce(c, F.lit("unknown")).alias(c) for c in ("age", "gender")])
    answers = e.where("eid = 'OE_ASSESS'")
    of_learner = answers.groupBy("uid").agg(F.count("*").alias("answers"), F.count_if(F.lower("eks.pass") == "yes").alias("correct"))
    group = ["category", "level", "age", "gender"]
    learners = with_totals(known.join(of_learner, "uid", "left").fillna(0, ["answers", "correct"]), "age", "gender")
    counts = learners.groupBy(*group).agg(F.count("*").alias("learners"), F.sum("answers").alias("answers"), F.sum("correct").alias("correct"),
                                          F.percentile("answers", 0.5).alias("median_answers"))
    seconds = answers.select("uid", F.col("eks.length").try_cast("double").alias("seconds")).where("abs(seconds) < double('infinity')").groupBy("uid", "seconds").agg(F.count("*").alias("times"))
    times = with_totals(known, "age", "gender").join(seconds, "uid").groupBy(*group).agg(F.percentile("seconds", 0.5, F.col("times")).alias("median_time"))
    all_levels = F.sum("learners").over(Window.partitionBy("category", "age", "gender"))
    return counts.join(times, group, "left").select(
        *group, "learners", r2(100 * F.col("learners") / all_levels).alias("share_pct"), "answers",
        F.when(F.col("answers") > 0, r2(100 * F.col("correct") / F.col("answers"))).alias("correct_pct"), "median_answers", "median_time")
