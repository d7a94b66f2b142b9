"""Jobs that add a folder's events, as one batch, to a usage fact stored by period.

Each takes the fact's folder and the batch's name; without a folder it starts a new fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.time import local_day, local_periods
from learnlens.operators import cubes, editor, launch, play, workflow
from learnlens.operators.period_facts import Fact, apply_batch, long_fact, with_most_frequent, with_totals
from learnlens.operators.tags import by_tag
from learnlens.plans.usage import events, play_events, workflow_events
from learnlens.runtime import new_folder, store
from learnlens.sources.tables import load_telemetry, read_table, unique_events_in_place
from learnlens.state import finished

USAGE_RATIOS = {"avg_ts_session": ("total_ts", "sessions", 1.0), "avg_interactions_min": ("interactions", "total_ts", 60.0)}
USAGE = Fact(("app_id", "channel", "uid", "content_id", "tag"), ("sessions", "interactions"), ("total_ts",),
             {"devices": "did", "users": "user", "contents": "content"}, USAGE_RATIOS)
LAUNCHES = Fact(("app_id", "channel", "tag"), ("sessions",), ("total_ts",), {"devices": "did", "contents": "content"},
                {"avg_ts_session": ("total_ts", "sessions", 1.0)})
ITEMS = Fact(("channel", "tag", "content_id", "item_id"), ("attempts", "correct", "wrong"), ("total_ts",), {"users": "uid"},
             {"avg_ts": ("total_ts", "attempts", 1.0), "correct_pct": ("correct", "attempts", 100.0)})
WRONG_ANSWERS = Fact((*ITEMS.keys, "response"), ("wrong",))
WORKFLOWS = Fact(("app_id", "channel", "type", "mode", "tag", "content_id", "did", "uid"), ("sessions", "interactions", "page_views"), ("total_ts",),
                 {"contents": "content", "devices": "device", "users": "user"}, USAGE_RATIOS | {"avg_page_views": ("page_views", "sessions", 1.0)})
PORTAL = Fact(("channel", "author"), ("sessions", "anonymous_sessions", "editor_sessions", "page_views"), ("total_ts", "anonymous_ts"), {"users": "uid"},
              {"avg_ts_session": ("total_ts", "sessions", 1.0), "editor_session_pct": ("editor_sessions", "sessions", 100.0)})
AUTHORS = Fact(("channel", "author"), ("sessions", "editor_visits"), ("total_ts", "editor_ts"), {},
               {"avg_ts_session": ("total_ts", "sessions", 1.0), "editor_ts_pct": ("editor_ts", "total_ts", 100.0)})
EDITOR = Fact(("channel", "content_id"), ("sessions",), ("total_ts",), {"users": "uid"}, {"avg_ts_session": ("total_ts", "sessions", 1.0)})
TEXTBOOKS = Fact(("channel",), ("sessions", *editor.TEXTBOOK_MEASURES), ("total_ts",), {"users": "uid", "textbooks": "textbook"},
                 {"avg_ts_session": ("total_ts", "sessions", 1.0)})
AUDITS = Fact(("channel", "object_type", "state", "subtype"), ("count",))


def _add(spark: SparkSession, rows: DataFrame, fact: Fact, path: str | None, batch_id: str) -> DataFrame:
    return apply_batch(spark, path or new_folder(spark, "fact"), batch_id, rows, fact)


def _first_only(rows: DataFrame, items: str, name: str, *measures: str) -> DataFrame:
    """A row per item of a list, with the measures on the first one only, so that sums stay right."""
    rows = rows.select("*", F.posexplode_outer(items).alias("place", name))
    return rows.withColumns({m: F.when(F.coalesce("place", F.lit(0)) == 0, F.col(m)).otherwise(0) for m in measures})


def usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Play usage per learner, content and tag."""
    sessions = store(play.play_sessions(play_events(spark, base)), "plays")
    rows = cubes.sessions_by_tag(sessions, read_table(spark, base, "registered_tags")).select(
        "day", "app_id", "channel", "uid", "content_id", "tag", "did", F.col("uid").alias("user"), F.col("content_id").alias("content"),
        F.lit(1).alias("sessions"), F.col("interact_count").alias("interactions"), F.col("time_spent").alias("total_ts"))
    return _add(spark, with_totals(rows, "uid", "content_id"), USAGE, path, batch_id)


def launch_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """App launches per tag."""
    sessions = launch.launch_sessions(launch.launch_session_events(events(spark, base)))
    rows = by_tag(sessions, read_table(spark, base, "registered_tags")).select(
        local_day(F.col("end_ms")).alias("day"), "app_id", "channel", "tag", "did", "contents", F.lit(1).alias("sessions"),
        F.round("time_spent", 2).alias("total_ts"))
    return _add(spark, _first_only(rows, "contents", "content", "sessions", "total_ts"), LAUNCHES, path, batch_id)


def item_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Answers per tag, content and item, with the most frequent wrong ones."""
    path = path or new_folder(spark, "fact")
    responses = play.item_responses(events(spark, base)).where("item_id is not null")
    rows = by_tag(responses, read_table(spark, base, "registered_tags")).select(
        local_day(F.col("ets")).alias("day"), "channel", "tag", "content_id", "item_id", "uid", F.lit(1).alias("attempts"),
        F.col("pass").cast("int").alias("correct"), (~F.col("pass")).cast("int").alias("wrong"), F.coalesce("time_spent", F.lit(0.0)).alias("total_ts"), "response")
    rows = store(rows, "answers-by-tag")
    items = apply_batch(spark, path, batch_id, rows, ITEMS)
    wrong = apply_batch(spark, f"{path}/wrong_answers", batch_id, rows.where("wrong = 1"), WRONG_ANSWERS)
    return with_most_frequent(items, wrong, ["grain", "period", *ITEMS.keys], "response", "wrong", "top_wrong")


def workflow_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Workflow sessions per type, mode, tag, content, device and user."""
    filled = lambda c: F.coalesce(F.trim(c), F.lit(""))
    rows = by_tag(workflow.workflow_sessions(workflow_events(spark, base)), read_table(spark, base, "registered_tags")).select(
        local_day(F.col("end_ms")).alias("day"), "app_id", "channel", "type", "mode", "tag", *[filled(c).alias(c) for c in ("content_id", "did", "uid")],
        *[F.when(filled(c) != "", F.col(c)).alias(n) for c, n in (("content_id", "content"), ("did", "device"), ("uid", "user"))],
        F.lit(1).alias("sessions"), "interactions", "page_views", F.col("time_spent").alias("total_ts"))
    return _add(spark, with_totals(rows, "content_id", "did", "uid").where("content_id != '' and did != ''"), WORKFLOWS, path, batch_id)


def portal_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Portal sessions per author and overall, anonymous ones included."""
    anonymous = F.col("anonymous").cast("int")
    rows = editor.portal_sessions(events(spark, base)).select(
        local_day(F.col("end_ms")).alias("day"), "channel", F.when(~F.col("anonymous"), F.col("uid")).alias("author"), F.when(~F.col("anonymous"), F.col("uid")).alias("uid"),
        F.lit(1).alias("sessions"), anonymous.alias("anonymous_sessions"), (F.col("editor_visits") > 0).cast("int").alias("editor_sessions"), "page_views",
        F.col("time_spent").alias("total_ts"), (F.col("time_spent") * anonymous).alias("anonymous_ts"))
    return _add(spark, with_totals(rows, "author").where("author is not null"), PORTAL, path, batch_id)


def author_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Authors' time in the portal and in the content editor."""
    return _add(spark, editor.author_usage(editor.portal_sessions(events(spark, base))), AUTHORS, path, batch_id)


def editor_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Content editor sessions per content and overall."""
    sessions = editor.editor_session_summary(editor.editor_events(read_table(spark, base, "editor_events")))
    rows = sessions.select(local_day(F.col("start_ms")).alias("day"), "channel", "content_id", F.when(F.trim("uid") != "", F.col("uid")).alias("uid"),
                           F.lit(1).alias("sessions"), F.col("time_spent").alias("total_ts"))
    return _add(spark, with_totals(rows, "content_id"), EDITOR, path, batch_id)


def textbook_usage_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Textbook editing: sessions, time, and units and lessons changed."""
    runs = editor.textbook_session_summary(editor.editor_events(read_table(spark, base, "editor_events")))
    rows = runs.select(local_day(F.col("start_ms")).alias("day"), "channel", "uid", "textbooks", F.lit(1).alias("sessions"),
                       F.col("time_spent").alias("total_ts"), *editor.TEXTBOOK_MEASURES)
    return _add(spark, _first_only(rows, "textbooks", "textbook", "sessions", "total_ts", *editor.TEXTBOOK_MEASURES), TEXTBOOKS, path, batch_id)


def lifecycle_audit_fact(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Content lifecycle events by object type, state and subtype."""
    return _add(spark, cubes.lifecycle_audit_counts(events(spark, base)), AUDITS, path, batch_id)


def usage_period_facts(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Every number of the daily cubes by day, week, month and all time, as if the period were one day.

    The folder's events are stored at ``path`` under the batch's name, and the cubes run over
    the events of all batches. So a session may be split over batches, late events reach their
    own periods, and distinct counts are exact; a batch that comes again replaces itself.
    """
    path = path or new_folder(spark, "period-facts")

    def all_batches(name: str, batch: DataFrame) -> DataFrame:
        batch.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        return spark.read.schema(batch.schema).parquet(*finished(spark, f"{path}/{name}/batch_id=*"))

    seen = store(unique_events_in_place(all_batches("telemetry", load_telemetry(spark, base))), "unique-events")
    edits = editor.editor_events(all_batches("editor_events", read_table(spark, base, "editor_events")))
    tags = read_table(spark, base, "registered_tags")
    portal = store(editor.portal_sessions(seen), "portal-sessions")
    launches = store(launch.launch_sessions(launch.launch_session_events(seen)), "launches")
    workflows = store(workflow.workflow_sessions(seen).drop("pages", "envs"), "workflows")
    runs = store(editor.textbook_session_summary(edits), "textbook-runs")
    facts = [
        long_fact(launch.launch_usage(launches, tags, local_periods), "launch_usage", ["app_id", "channel", "tag"]),
        long_fact(workflow.workflow_usage(workflows, tags, local_periods), "workflow_usage",
                  ["app_id", "channel", "type", "mode", "tag", "content_id", "did", "uid"]),
        long_fact(cubes.item_usage(play.item_responses(seen), tags, local_periods), "item_usage", ["channel", "tag", "content_id", "item_id"]),
        long_fact(editor.portal_usage(portal, local_periods), "portal_usage", ["channel", "author"]),
        long_fact(editor.author_usage(portal, local_periods), "author_usage", ["channel", "author"]),
        long_fact(editor.editor_usage(editor.editor_session_summary(edits), local_periods), "editor_usage", ["channel", "content_id"]),
        long_fact(editor.textbook_usage(runs, local_periods), "textbook_usage", ["channel"]),
        long_fact(cubes.lifecycle_audit_counts(seen, local_periods), "lifecycle_audit_counts", ["channel", "object_type", "state", "subtype"]),
    ]
    return reduce(DataFrame.unionByName, facts)
