"""Jobs that roll daily products into period facts and read them back as
metric series, views, feeds and time-series points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.time import r2
from learnlens.operators import facts, launch
from learnlens.operators.tags import ALL, valid_tag_rows, with_all_tag
from learnlens.plans import usage
from learnlens.runtime import new_folder, store
from learnlens.sources.tables import load_telemetry, read_table, unique_events_in_place

AS_OF = "2027-01-18"


def _facts(spark: SparkSession, base: str) -> DataFrame:
    daily = usage.content_usage(spark, base)
    return facts.usage_facts(facts.apply_batch(None, facts.usage_partials(daily, "batch-1")))


def content_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Merge the folder's daily usage, as one batch, into the facts stored at ``path``."""
    path = path or new_folder(spark, "content-usage")
    facts.store_usage_batch(facts.usage_partials(usage.content_usage(spark, base), batch_id), path, batch_id)
    return facts.scan_usage_facts(spark, path)


def incremental_distinct_devices(spark: SparkSession, base: str) -> DataFrame:
    _, sessions = usage._play(spark, base)
    return facts.distinct_device_estimates(facts.device_sketches(sessions, "batch-1"))


def _feedback(spark, base):
    ev = usage.events(spark, base)
    reg = read_table(spark, base, "registered_tags")
    fb = ev.where(F.col("eid") == "FEEDBACK")
    tags = with_all_tag(fb.select("mid").distinct(), "mid", valid_tag_rows(fb, "mid", reg))
    return facts.feedback_rows(ev, tags)


def popularity_fact(spark: SparkSession, base: str) -> DataFrame:
    return facts.popularity_facts(usage.content_popularity(spark, base), _feedback(spark, base))


def metric_series(spark: SparkSession, base: str) -> DataFrame:
    return facts.metric_series(_facts(spark, base), "LAST_7_DAYS", AS_OF)


def metric_summary(spark: SparkSession, base: str) -> DataFrame:
    return facts.metric_summary(facts.metric_series(_facts(spark, base), "LAST_7_DAYS", AS_OF))


def item_metrics(spark: SparkSession, base: str) -> DataFrame:
    return facts.item_metrics(usage.item_usage(spark, base), AS_OF)


def consumption_ratios(spark: SparkSession, base: str) -> DataFrame:
    se = launch.launch_session_events(unique_events_in_place(load_telemetry(spark, base)))
    return facts.consumption_ratios(usage.content_usage(spark, base), launch.launch_sessions(se))


def catalog_update_feed(spark: SparkSession, base: str, date: str = "2026-12-15") -> DataFrame:
    pop = usage.content_popularity(spark, base)
    changed = (pop.where((F.col("day") == F.to_date(F.lit(date))) & (F.col("tag") == ALL)
                         & (F.col("content_id") != ALL)).select("content_id").distinct())
    totals = (pop.where((F.col("tag") == ALL) & (F.col("content_id") != ALL)).groupBy("content_id")
              .agg(F.sum("downloads").alias("downloads"), F.sum("sideloads").alias("sideloads")))
    fb = _feedback(spark, base).where((F.col("tag") == ALL) & (F.col("content_id") != ALL))
    ratings = (fb.where(F.col("rating").isNotNull()).select("channel", "content_id", "rating", "ets").distinct()
               .groupBy("content_id").agg(F.count("*").alias("rating_count"), r2(F.avg("rating")).alias("avg_rating")))
    comments = (fb.where(F.col("comment").isNotNull()).select("channel", "content_id", "comment", "ets").distinct()
                .groupBy("content_id").agg(F.count("*").alias("comment_count")))
    j = changed.join(totals, "content_id", "left").join(ratings, "content_id", "left").join(comments, "content_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return j.select("content_id", z("downloads"), z("sideloads"), z("rating_count"), z("comment_count"), "avg_rating")


def changed_fact_events(spark: SparkSession, base: str) -> DataFrame:
    return facts.changed_fact_events(_facts(spark, base), 20261201, 20261207)


def timeseries_points(spark: SparkSession, base: str) -> DataFrame:
    return facts.timeseries_points(_facts(spark, base))


def precomputed_views(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the views to ``out``, a folder per window and content, and return their rows."""
    views = store(facts.precomputed_views(_facts(spark, base), AS_OF), "views")
    facts.write_views(views, out or new_folder(spark, "precomputed-views"))
    return views


def used_contents(spark: SparkSession, base: str) -> DataFrame:
    """The contents played in each trailing window, with their names and kinds."""
    return facts.used_contents(facts.precomputed_views(_facts(spark, base), AS_OF), read_table(spark, base, "content"))


def backfill(spark: SparkSession, base: str, path: str | None = None, again: bool = False) -> DataFrame:
    rows = facts.backfill_days(usage.content_usage(spark, base), "2026-12-01", "2026-12-10", path or new_folder(spark, "backfill"), again)
    return rows.select("day", "app_id", "channel", "content_id", "tag", "total_ts", "total_sessions")
