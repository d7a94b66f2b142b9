"""Jobs over logs, devices, learner state and raw event handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import calibration, concept_recommend, devices, filters, learner, logs, object_states as states, play
from learnlens.plans.usage import events
from learnlens.runtime import new_folder, store
from learnlens.sources.tables import load_telemetry, read_table, unique_events_in_place
from learnlens.state import apply_once


def api_usage(spark: SparkSession, base: str) -> DataFrame:
    return logs.api_usage(read_table(spark, base, "api_access_log"))


def job_run_summary(spark: SparkSession, base: str) -> DataFrame:
    return logs.job_run_summary(read_table(spark, base, "job_logs"))


def job_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return logs.job_count_reconciliation(read_table(spark, base, "job_logs"), logs.dependency_table(spark))


def device_summary(spark: SparkSession, base: str) -> DataFrame:
    return devices.device_summary(events(spark, base)).select(
        "did", "channel", "total_ts", "app_launches", "plays", "contents", "downloads", "qr_scans", "qr_success")


def device_profile(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Merge the folder's telemetry, as one batch, into the profiles stored at ``path``."""
    summary = devices.device_summary(events(spark, base))
    return apply_once(spark, path or new_folder(spark, "device-profile"), batch_id, lambda state: devices.device_profile(state, summary))


def device_specification(spark: SparkSession, base: str) -> DataFrame:
    return devices.device_specification(events(spark, base))


def learner_proficiency(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Merge the folder's answers, as one batch, into the proficiency stored at ``path``."""
    ev = learner.proficiency_evidence(play.item_responses(unique_events_in_place(load_telemetry(spark, base))),
                                      read_table(spark, base, "assessment_items"))
    return apply_once(spark, path or new_folder(spark, "proficiency"), batch_id, lambda state: learner.learner_proficiency(ev, state))


def item_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Difficulty of every item on one scale, corrected for the ability of who answered it."""
    return calibration.item_calibration(play.item_responses(events(spark, base)))


def object_states(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Merge the folder's lifecycle events, as one batch, into the object states stored at ``path``."""
    changes = states.object_changes(events(spark, base))
    return apply_once(spark, path or new_folder(spark, "object-states"), batch_id, lambda known: states.merge_changes(known, changes))


def status_durations(spark: SparkSession, base: str) -> DataFrame:
    return learner.status_durations(events(spark, base))


# Filter applied by the filter job: an AND of (field, operator, value).
EXAMPLE_FILTERS = [
    ("eid", "IN", ["START", "END", "INTERACT"]),
    ("context.channel", "NE", "ch.alderwood"),
    ("tags", "IN", ["tg_000003"]),
    ("edata.type", "ISNOTEMPTY"),
    ("ets", "RANGE", (1.7950e12, 1.7970e12)),
]


def filter_events(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "telemetry")
    return filters.filter_events(raw, EXAMPLE_FILTERS).select(
        "mid", "eid", "ets", F.col("context.channel").alias("channel"))


def sort_events(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "telemetry")
    s = filters.sort_events(raw, [F.col("ets").asc_nulls_first(), F.col("mid").asc_nulls_first(),
                                  F.col("sync_time").asc_nulls_first()])
    return s.select("position", "mid", "ets")


EXPORT_FIELDS = [("mid", "id"), ("eid", "event"), ("ets", "time"), ("context.did", "device"),
                 ("context.channel", "channel"), ("object.id", "content"), ("edata.pageid", "page")]


def extract_fields(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the fields to ``out`` as CSV with a header row, and return them."""
    fields = filters.extract_fields(read_table(spark, base, "telemetry"), EXPORT_FIELDS)
    filters.write_csv(fields, out or new_folder(spark, "fields"))
    return fields


def dedup_events(spark: SparkSession, base: str) -> DataFrame:
    return filters.dedup_events(read_table(spark, base, "telemetry"))


def learner_edges(spark: SparkSession, base: str) -> DataFrame:
    from learnlens.operators import affinity
    from learnlens.plans import usage
    return affinity.learner_edges(usage.learner_content_activity(spark, base), learner_proficiency(spark, base))


def learner_grade_coverage(spark: SparkSession, base: str) -> DataFrame:
    from learnlens.operators import affinity
    from learnlens.plans import usage
    return affinity.learner_grade_coverage(usage.learner_content_activity(spark, base), read_table(spark, base, "content"))


def level_recommendations(spark: SparkSession, base: str) -> DataFrame:
    from learnlens.operators import affinity
    from learnlens.plans import pipelines, usage
    return affinity.level_recommendations(read_table(spark, base, "content"), usage._play(spark, base)[1], pipelines.learner_profile(spark, base))


def concept_relevance(spark: SparkSession, base: str) -> DataFrame:
    """How relevant each concept is for each learner next."""
    from learnlens.plans import catalog, usage
    return concept_recommend.concept_relevance(read_table(spark, base, "graph_nodes"), read_table(spark, base, "graph_relations"),
                                               catalog.concept_path_similarity(spark, base), learner_proficiency(spark, base), usage.learner_content_activity(spark, base))


def graph_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Contents on concepts near those that a learner was assessed in."""
    from learnlens.plans import usage
    return concept_recommend.graph_recommendations(read_table(spark, base, "graph_nodes"), read_table(spark, base, "graph_relations"), learner_proficiency(spark, base),
                                                   store(usage.learner_content_activity(spark, base), "learner-content"))
