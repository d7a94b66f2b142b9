"""Jobs over telemetry: play, launch and login sessions and their cubes.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import cubes, launch, learning_reports, play, workflow
from learnlens.operators.tags import registered_tag_filter
from learnlens.runtime import materialize, new_folder, store
from learnlens.sources.tables import load_telemetry, read_table, unique_events, unique_events_in_place
from learnlens.state import apply_once


def events(spark: SparkSession, base: str) -> DataFrame:
    return unique_events(load_telemetry(spark, base))


def play_events(spark: SparkSession, base: str) -> DataFrame:
    """Content events with their play sessions. The unique events are stored first, with what
    play jobs read of them, since finding the sessions reads them twice."""
    item = F.struct(F.struct(F.col("edata.item.id").alias("id")).alias("item"))
    seen = unique_events_in_place(load_telemetry(spark, base)).where("object_type = 'Content' and ets_ms is not null").select(
        "mid", "eid", "etype", "ets_ms", *play.PLAY_KEYS, "did", "app_id", "cdata", "object_id", "object_type", "pageid", "tags", item.alias("edata"))
    return play.play_session_events(store(seen, "content-events"))


def workflow_events(spark: SparkSession, base: str) -> DataFrame:
    """The unique events, stored with what workflow sessions read of them."""
    mode = F.struct(F.col("edata.mode").alias("mode")).alias("edata")
    seen = unique_events_in_place(load_telemetry(spark, base)).where(F.col("ets_ms").isNotNull() & ~F.col("eid").isin(*workflow.NOT_PART))
    return store(seen.select("mid", "eid", "etype", "ets_ms", "pageid", "env", "did", "channel", "app_id", "uid", "object_id", "tags", mode), "workflow-events")


def _play(spark: SparkSession, base: str):
    se = play_events(spark, base)
    return se, materialize(play.play_sessions(se))


def _play_with_events(spark: SparkSession, base: str):
    """Like ``_play``, for jobs that read the events again: these are stored with their sessions."""
    se = store(play_events(spark, base), "play-events")
    return se, materialize(play.play_sessions(se))


def play_session_summary(spark: SparkSession, base: str) -> DataFrame:
    return play.play_session_summary(_play(spark, base)[1])


def content_usage(spark: SparkSession, base: str) -> DataFrame:
    _, s = _play(spark, base)
    return cubes.content_usage(cubes.sessions_by_tag(s, read_table(spark, base, "registered_tags")))


def usage_summary(spark: SparkSession, base: str) -> DataFrame:
    _, s = _play(spark, base)
    return cubes.usage_summary(cubes.sessions_by_tag(s, read_table(spark, base, "registered_tags")))


def learner_activity(spark: SparkSession, base: str) -> DataFrame:
    return play.learner_activity(_play(spark, base)[1])


def learner_content_activity(spark: SparkSession, base: str) -> DataFrame:
    return play.learner_content_activity(_play(spark, base)[1])


def device_play_profile(spark: SparkSession, base: str) -> DataFrame:
    return play.device_play_profile(_play(spark, base)[1])


def device_content_usage(spark: SparkSession, base: str, path: str | None = None, batch_id: str = "first") -> DataFrame:
    """Merge the folder's play sessions, as one batch, into the state stored at ``path``."""
    batch = play.device_content_usage(_play(spark, base)[1])
    return apply_once(spark, path or new_folder(spark, "device-content"), batch_id,
                      lambda state: play.merge_device_content_usage(state, batch))


def content_stages(spark: SparkSession, base: str) -> DataFrame:
    se, s = _play_with_events(spark, base)
    return play.content_stages(se, s)


def interrupt_time(spark: SparkSession, base: str) -> DataFrame:
    se, s = _play(spark, base)
    return play.interrupt_time(se, s)


def item_responses(spark: SparkSession, base: str) -> DataFrame:
    return play.item_responses(events(spark, base)).drop("response", "tags")


def item_usage(spark: SparkSession, base: str) -> DataFrame:
    r = play.item_responses(events(spark, base))
    return cubes.item_usage(r, read_table(spark, base, "registered_tags"))


def content_popularity(spark: SparkSession, base: str) -> DataFrame:
    return cubes.content_popularity(events(spark, base), read_table(spark, base, "registered_tags"))


def workflow_summary(spark: SparkSession, base: str) -> DataFrame:
    return workflow.workflow_sessions(workflow_events(spark, base)).drop("tags")


def workflow_usage(spark: SparkSession, base: str) -> DataFrame:
    sessions = store(workflow.workflow_sessions(workflow_events(spark, base)).drop("pages", "envs"), "workflows")
    return workflow.workflow_usage(sessions, read_table(spark, base, "registered_tags"))


def content_sideloading(spark: SparkSession, base: str) -> DataFrame:
    return cubes.content_sideloading(events(spark, base))


def lifecycle_audit_counts(spark: SparkSession, base: str) -> DataFrame:
    return cubes.lifecycle_audit_counts(events(spark, base))


def platform_kpis(spark: SparkSession, base: str) -> DataFrame:
    return cubes.platform_kpis(events(spark, base))


def registered_tag_filter_job(spark: SparkSession, base: str) -> DataFrame:
    return registered_tag_filter(load_telemetry(spark, base), read_table(spark, base, "registered_tags"))


def _launch(spark: SparkSession, base: str):
    se = launch.launch_session_events(events(spark, base))
    return se, materialize(launch.launch_sessions(se))


def launch_summary(spark: SparkSession, base: str) -> DataFrame:
    return launch.launch_summary(_launch(spark, base)[1])


def launch_usage(spark: SparkSession, base: str) -> DataFrame:
    _, s = _launch(spark, base)
    return launch.launch_usage(s, read_table(spark, base, "registered_tags"))


def app_screen_visits(spark: SparkSession, base: str) -> DataFrame:
    return launch.app_screen_visits(launch.launch_session_events(events(spark, base)))


def device_usage(spark: SparkSession, base: str) -> DataFrame:
    return launch.device_usage(_launch(spark, base)[1])


def login_session_summary(spark: SparkSession, base: str) -> DataFrame:
    return launch.login_session_summary(events(spark, base))


def learner_retention(spark: SparkSession, base: str) -> DataFrame:
    """Weekly cohorts of new learners, and the share of each that plays again in every later week."""
    return learning_reports.learner_retention(_play(spark, base)[1])


def search_gaps(spark: SparkSession, base: str) -> DataFrame:
    """What learners search or scan for and the catalogue lacks."""
    return learning_reports.search_gaps(events(spark, base))
