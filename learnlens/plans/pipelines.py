"""Ingest, export and report jobs, and the shared-scan product runner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import cubes, devices, exports, funnels, ingest, learning_reports, legacy_play, reports
from learnlens.plans import usage
from learnlens.runtime import new_folder, store
from learnlens.sources import landing
from learnlens.sources.tables import load_telemetry, read_table, unique_events_in_place

EXAMPLE_REQUEST = exports.ExportRequest(
    start_date="2026-12-01", end_date="2026-12-07", channel="ch.alderwood", app_id="app.learner.mobile",
    tags=["tg_000003"], events=["START", "END", "ASSESS"])


def _lines(spark, base):
    return read_table(spark, base, "landing_lines")


def normalize_legacy_events(spark: SparkSession, base: str) -> DataFrame:
    return landing.normalize_legacy_events(_lines(spark, base))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    return landing.quarantine_bad_lines(_lines(spark, base))


def ingest_telemetry(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add the folder's events to those stored under ``out`` by sync day, and return what is stored."""
    lines = _lines(spark, base)
    events, timeless = ingest.canonical_events(read_table(spark, base, "telemetry"), lines)
    return ingest.write_ingest(events, timeless, lines, out or new_folder(spark, "ingest")).drop("sync_day")


def learner_profile(spark: SparkSession, base: str) -> DataFrame:
    return ingest.learner_profile(_lines(spark, base))


def assessment_report(spark: SparkSession, base: str) -> DataFrame:
    """Assessed learners by attained level, age and gender."""
    return learning_reports.assessment_report(_lines(spark, base), learner_profile(spark, base))


def discovery_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnels.discovery_funnels(landing.landing_events(_lines(spark, base)))


def funnel_rollup(spark: SparkSession, base: str) -> DataFrame:
    return funnels.funnel_rollup(discovery_funnel(spark, base))


def recommendation_funnel(spark: SparkSession, base: str) -> DataFrame:
    return funnels.recommendation_funnels(landing.landing_events(_lines(spark, base)))


def play_session_summary_legacy(spark: SparkSession, base: str) -> DataFrame:
    events = store(legacy_play.legacy_play_events(landing.landing_events(_lines(spark, base))), "legacy-play")
    return legacy_play.legacy_play_sessions(events, read_table(spark, base, "content"), read_table(spark, base, "assessment_items"))


def content_usage_by_group(spark: SparkSession, base: str) -> DataFrame:
    """How groups that share a profile use each content, beside single learners."""
    return legacy_play.usage_by_group(play_session_summary_legacy(spark, base), learner_profile(spark, base))


def device_location(spark: SparkSession, base: str) -> DataFrame:
    return ingest.device_location(_lines(spark, base))


def data_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the requested events to ``out`` as JSON lines and CSV by event type, with a manifest, and return them."""
    raw = read_table(spark, base, "telemetry")
    exported = store(exports.data_export(raw, EXAMPLE_REQUEST), "exported")
    exports.write_export(exported, exports.export_manifest(raw, exported, EXAMPLE_REQUEST), out or new_folder(spark, "export"))
    return exported


def export_manifest(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "telemetry")
    return exports.export_manifest(raw, exports.data_export(raw, EXAMPLE_REQUEST), EXAMPLE_REQUEST)


def rebucket_by_sync_date(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write whole events to ``out`` as gzipped JSON lines by sync day, and list them."""
    exports.write_rebucketed(read_table(spark, base, "telemetry"), out or new_folder(spark, "by-sync-day"))
    return exports.rebucket_by_sync_date(read_table(spark, base, "telemetry"))


def flatten_to_csv(spark: SparkSession, base: str) -> DataFrame:
    return exports.flatten_to_csv(read_table(spark, base, "editor_events"))


LEARNER_APP = "app.learner.mobile"


def products_from_scan(events: DataFrame) -> dict[str, DataFrame]:
    """The products computed from one filtered scan of unique events."""
    return {
        "lifecycle_audit_counts": cubes.lifecycle_audit_counts(events),
        "platform_kpis": cubes.platform_kpis(events),
        "device_summary": devices.device_summary(events).select(
            "did", "channel", "total_ts", "app_launches", "plays", "contents", "downloads", "qr_scans", "qr_success"),
    }


def run_products(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Read the learner app's events once, write each product under ``out``, and
    return how many rows each has, counted while they were written."""
    out = out or new_folder(spark, "products")
    events = store(unique_events_in_place(load_telemetry(spark, base)).where(F.trim(F.col("app_id")) == LEARNER_APP), "learner-events")
    rows = []
    for name, df in products_from_scan(events).items():
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{out}/{name}")
        rows.append((name, written.get["rows"]))
    counts = spark.createDataFrame(rows, "product string, rows bigint")
    counts.coalesce(1).write.mode("overwrite").json(f"{out}/_counts")
    return counts


def exit_precursors(spark: SparkSession, base: str) -> DataFrame:
    return reports.exit_precursors(usage.events(spark, base))


def feature_adoption_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.feature_adoption_by_hour(load_telemetry(spark, base))


def trimmed_usage_matrix(spark: SparkSession, base: str) -> DataFrame:
    return reports.trimmed_usage_matrix(usage._play(spark, base)[1])


def quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    _, s = usage._play(spark, base)
    totals = s.groupBy("content_id").agg(F.sum("time_spent").alias("_ts"))
    content = read_table(spark, base, "content").select(F.col("identifier").alias("content_id"))
    v = content.join(totals, "content_id", "left").select(
        "content_id", F.round(F.coalesce("_ts", F.lit(0.0)), 2).alias("total_ts"))
    return reports.quantile_bins(v, "total_ts")
