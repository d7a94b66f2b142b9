"""Service access log and job run log summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions.time import r2

# Which job's output feeds which job's input, for count reconciliation.
DEFAULT_JOB_DEPENDENCIES = [
    ("UsageSummarizer", "PlaySessionSummarizer"),
    ("ContentUsageSummarizer", "PlaySessionSummarizer"),
    ("ItemUsageSummarizer", "ItemSummarizer"),
    ("WorkflowUsageSummarizer", "WorkflowSummarizer"),
    ("EditorUsageSummarizer", "EditorSessionSummarizer"),
    ("LaunchUsageSummarizer", "LaunchSummarizer"),
    ("PortalUsageSummarizer", "PortalSessionSummarizer"),
    ("UsageUpdater", "UsageSummarizer"),
    ("ContentUsageUpdater", "ContentUsageSummarizer"),
    ("WorkflowUsageUpdater", "WorkflowUsageSummarizer"),
    ("PopularityUpdater", "PopularitySummarizer"),
    ("DeviceProfileUpdater", "DeviceSummarizer"),
    ("ProficiencyUpdater", "ItemSummarizer"),
    ("RecoScorer", "RecoTrainer"),
]


def api_usage(log: DataFrame) -> DataFrame:
    """Per route id (``UNKNOWN`` when missing): the most frequent path and
    method, request count and duration statistics."""
    route = F.coalesce(F.when(F.trim(F.col("rid")) != "", F.col("rid")), F.lit("UNKNOWN"))
    pm = log.groupBy(route.alias("rid"), "path", "method").agg(
        F.count("*").alias("n"),
        F.min("duration_ms").alias("mn"), F.max("duration_ms").alias("mx"),
        F.sum("duration_ms").alias("sm"), F.count("duration_ms").alias("nd"))
    top = F.min_by(F.struct("path", "method"), F.struct(-F.col("n"), F.col("path"), F.col("method")))
    r = pm.groupBy("rid").agg(
        top.alias("_top"), F.sum("n").alias("count"), F.min("mn").alias("min_ms"),
        F.max("mx").alias("max_ms"), F.sum("sm").alias("_sum"), F.sum("nd").alias("_nd"))
    return r.select("rid", F.col("_top.path").alias("path"), F.col("_top.method").alias("method"),
                    "count", "min_ms", "max_ms",
                    F.when(F.col("_nd") > 0, r2(F.col("_sum") / F.col("_nd"))).alias("mean_ms"))


def _num(c, kind: str):
    return F.coalesce(c.try_cast(kind), F.lit(0).cast(kind))


def job_runs(log: DataFrame) -> DataFrame:
    return log.select(
        F.col("context.pdata.pid").alias("job"), "eid", "ets",
        F.col("edata.status").alias("status"),
        F.col("edata.data")["tag"].alias("run_tag"),
        F.col("edata.data")["inputEvents"].alias("input_events"),
        F.col("edata.data")["outputEvents"].alias("output_events"),
        F.col("edata.data")["timeTaken"].alias("time_taken"))


def job_run_summary(log: DataFrame) -> DataFrame:
    r = job_runs(log)
    end = F.col("eid") == "JOB_END"
    ok = end & (F.col("status") == "SUCCESS")
    g = r.rollup("job").agg(
        F.count_if(F.col("eid") == "JOB_START").alias("started"),
        F.count_if(ok).alias("completed"),
        F.count_if(end & ~F.coalesce(F.col("status") == "SUCCESS", F.lit(False))).alias("failed"),
        F.sum(F.when(ok, _num(F.col("output_events"), "long")).otherwise(F.lit(0))).alias("output_events"),
        F.sum(F.when(end, _num(F.col("time_taken"), "double")).otherwise(F.lit(0.0))).alias("_tt"),
        F.grouping("job").alias("_g"))
    return g.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("job")).alias("job"),
                    "started", "completed", "failed",
                    F.coalesce("output_events", F.lit(0)).alias("output_events"),
                    r2(F.coalesce("_tt", F.lit(0.0))).alias("time_taken"))


def job_count_reconciliation(log: DataFrame, deps: DataFrame) -> DataFrame:
    """Completed job runs whose input count differs from the output count of
    their upstream job in the same run (same run tag)."""
    r = job_runs(log).where((F.col("eid") == "JOB_END") & (F.col("status") == "SUCCESS"))
    r = r.select("job", "run_tag", _num(F.col("input_events"), "long").alias("input_events"),
                 _num(F.col("output_events"), "long").alias("output_events"))
    down = r.join(deps, "job")
    up = r.select(F.col("job").alias("upstream"), "run_tag",
                  F.col("output_events").alias("upstream_output"))
    j = down.join(up, ["upstream", "run_tag"])
    return j.select("run_tag", "job", "upstream", "input_events", "upstream_output",
                    (F.col("input_events") != F.col("upstream_output")).alias("mismatch"))


def dependency_table(spark: SparkSession, pairs=DEFAULT_JOB_DEPENDENCIES) -> DataFrame:
    return spark.createDataFrame(pairs, "job string, upstream string")


# The same summary in plain SQL (DuckDB dialect), for checking api_usage.
API_USAGE_SQL = """
WITH r AS (
  SELECT CASE WHEN rid IS NULL OR trim(rid) = '' THEN 'UNKNOWN' ELSE rid END AS rid, path, method, duration_ms
  FROM api_access_log
), pm AS (SELECT rid, path, method, count(*) AS n FROM r GROUP BY ALL),
top AS (
  SELECT rid, path, method FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY n DESC, path ASC NULLS FIRST, method ASC NULLS FIRST) AS k
    FROM pm) WHERE k = 1
), agg AS (
  SELECT rid, count(*) AS count, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms,
         round(avg(duration_ms), 2) AS mean_ms
  FROM r GROUP BY rid
)
SELECT agg.rid, top.path, top.method, count, min_ms, max_ms, mean_ms FROM agg JOIN top USING (rid)
"""
