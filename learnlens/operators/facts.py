"""Period facts: daily rows rolled to day, week, month and all time.

Facts are kept as per-batch partials keyed by ``batch_id``: applying a batch
replaces that batch's partials, so a replay changes nothing, and the fact is
the sum over the partials of every applied batch.  Ratios are recomputed
from summed numerators and denominators, never summed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlens.functions.time import (day_code, local_day, month_code, period_last_day, period_rows, r2,
                                      ratio, week_code)
from learnlens.operators.cubes import exact_sum_2dp
from learnlens.operators.tags import ALL
from learnlens.runtime import store
from learnlens.state import finished

#: Size of the sketches that count devices: 2 ** 14 registers, a standard error of 0.8 %.
SKETCH_BITS = 14
USAGE_KEYS = ["app_id", "channel", "content_id", "tag"]


def explode_periods(daily: DataFrame, day_col: str = "day") -> DataFrame:
    return daily.withColumn("_p", F.explode(period_rows(F.col(day_col)))).select(
        F.col("_p.grain").alias("grain"), F.col("_p.period").alias("period"), "*").drop("_p")


def usage_partials(daily: DataFrame, batch_id: str, keys: Sequence[str] = USAGE_KEYS) -> DataFrame:
    """One batch's daily usage rows rolled into period partials."""
    p = explode_periods(daily)
    return p.groupBy("grain", "period", *keys).agg(
        exact_sum_2dp(F.col("total_ts")).alias("total_ts"),
        F.sum("total_sessions").alias("total_sessions"),
        F.sum("total_interactions").alias("total_interactions"),
    ).withColumn("batch_id", F.lit(batch_id))


def apply_batch(state: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Stored partials with this batch's partials replacing any earlier copy."""
    if state is None:
        return partials
    ids = partials.select("batch_id").distinct()
    return state.join(ids, "batch_id", "left_anti").unionByName(partials)


def usage_facts(partials: DataFrame, keys: Sequence[str] = USAGE_KEYS) -> DataFrame:
    f = partials.groupBy("grain", "period", *keys).agg(
        exact_sum_2dp(F.col("total_ts")).alias("total_ts"),
        F.sum("total_sessions").alias("total_sessions"),
        F.sum("total_interactions").alias("total_interactions"))
    return with_usage_ratios(f).select("grain", "period", *keys, "total_ts", "total_sessions",
                                       "avg_ts_session", "total_interactions", "avg_interactions_min")


def store_usage_batch(partials: DataFrame, path: str, batch_id: str) -> None:
    """Store a batch's partials by grain and period. A batch that is stored again replaces itself."""
    partials.drop("batch_id").repartition("grain", "period").write.mode("overwrite").partitionBy("grain", "period") \
        .parquet(f"{path}/batch_id={batch_id}")


def scan_usage_facts(spark: SparkSession, path: str) -> DataFrame:
    """The facts over all batches stored at ``path``. Filters on grain and period reach the
    scan, which then reads the folders of those periods only."""
    keys = "".join(f"{k} string, " for k in USAGE_KEYS)
    stored = spark.read.schema(f"{keys}total_ts double, total_sessions long, total_interactions long, batch_id string, grain string, period int")
    return usage_facts(stored.option("basePath", path).parquet(*finished(spark, f"{path}/batch_id=*")))


def with_usage_ratios(f: DataFrame) -> DataFrame:
    return (f.withColumn("total_ts", r2(F.col("total_ts")))
             .withColumn("avg_ts_session", r2(ratio(F.col("total_ts"), F.col("total_sessions"))))
             .withColumn("avg_interactions_min", r2(ratio(F.col("total_interactions"), F.col("total_ts") / 60.0))))


def write_partials(partials: DataFrame, path: str) -> None:
    """Store a batch's partials; only that batch's folder is replaced."""
    (partials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def device_sketches(sessions: DataFrame, batch_id: str) -> DataFrame:
    """Per (grain, period, content) an HLL sketch of devices for one batch."""
    s = sessions.withColumn("day", local_day(F.col("session_end")))
    p = explode_periods(s.select("day", "content_id", "did"))
    return (p.where(F.col("did").isNotNull()).groupBy("grain", "period", "content_id")
            .agg(F.hll_sketch_agg("did", SKETCH_BITS).alias("sketch")).withColumn("batch_id", F.lit(batch_id)))


def distinct_device_estimates(sketches: DataFrame) -> DataFrame:
    """Merge sketches of all batches; merging a batch twice changes nothing
    because sketch union is idempotent."""
    return sketches.groupBy("grain", "period", "content_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"))


def feedback_rows(events: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Feedback on content with its tags and both the content and 'all' ids."""
    fb = events.where((F.col("eid") == "FEEDBACK") & (F.col("object_type") == "Content"))
    fb = fb.select("mid", "channel", F.col("object_id").alias("content"), F.col("ets").cast("long").alias("ets"),
                   F.when(F.col("edata.rating") > 0, F.col("edata.rating")).alias("rating"),
                   F.when(F.trim(F.col("edata.comments")) != "", F.col("edata.comments")).alias("comment"))
    fb = fb.join(tag_rows, "mid")
    fb = fb.withColumn("content_id", F.explode(F.array(F.col("content"), F.lit(ALL))))
    return fb.withColumn("day", local_day(F.col("ets")))


def popularity_facts(daily: DataFrame, feedback: DataFrame) -> DataFrame:
    keys = ["grain", "period", "channel", "content_id", "tag"]
    sums = explode_periods(daily).groupBy(*keys).agg(F.sum("downloads").alias("downloads"),
                                                       F.sum("sideloads").alias("sideloads"))
    fb = explode_periods(feedback)
    ratings = (fb.where(F.col("rating").isNotNull()).select(*keys, "rating", "ets").distinct()
               .groupBy(*keys).agg(F.count("*").alias("ratings"), r2(F.avg("rating")).alias("avg_rating")))
    comments = (fb.where(F.col("comment").isNotNull()).select(*keys, "comment", "ets").distinct()
                .groupBy(*keys).agg(F.count("*").alias("comments")))

    parts = [
        sums.select(*keys, "downloads", "sideloads", *[F.lit(None).cast(t).alias(c) for c, t in
                    [("ratings", "bigint"), ("avg_rating", "double"), ("comments", "bigint")]]),
        ratings.select(*keys, *[F.lit(None).cast("bigint").alias(c) for c in ("downloads", "sideloads")],
                       "ratings", "avg_rating", F.lit(None).cast("bigint").alias("comments")),
        comments.select(*keys, *[F.lit(None).cast("bigint").alias(c) for c in ("downloads", "sideloads", "ratings")],
                        F.lit(None).cast("double").alias("avg_rating"), "comments"),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    g = u.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in
                               ("downloads", "sideloads", "ratings", "comments")],
                             F.max("avg_rating").alias("avg_rating"))
    return g


# Trailing windows: (grain, number of periods, whether the current period is included).
WINDOWS = {
    "LAST_7_DAYS": ("day", 7, False),
    "LAST_14_DAYS": ("day", 14, False),
    "LAST_30_DAYS": ("day", 30, False),
    "LAST_5_WEEKS": ("week", 5, True),
    "LAST_12_MONTHS": ("month", 12, True),
    "CUMULATIVE": ("all", 1, True),
}


def period_spine(spark, window: str, as_of: str) -> DataFrame:
    """(rank, grain, period) of a trailing window; rank 1 is the newest."""
    grain, n, current = WINDOWS[window]
    end = F.to_date(F.lit(as_of))
    idx = F.explode(F.sequence(F.lit(1), F.lit(n))).alias("rank")
    base = spark.range(1).select(idx)
    if grain == "day":
        code = day_code(F.date_sub(end, F.col("rank")))
    elif grain == "week":
        code = week_code(F.date_sub(end, (F.col("rank") - 1) * 7))
    elif grain == "month":
        code = month_code(F.add_months(end, -(F.col("rank") - 1)))
    else:
        code = F.lit(0)
    return base.select(F.col("rank").cast("int").alias("rank"), F.lit(grain).alias("grain"), code.alias("period"))


def metric_series(facts: DataFrame, window: str, as_of: str, tag: str = ALL, content: str = ALL) -> DataFrame:
    spark = facts.sparkSession
    spine = period_spine(spark, window, as_of)
    f = (facts.where((F.col("tag") == tag) & (F.col("content_id") == content))
         .groupBy("grain", "period").agg(exact_sum_2dp(F.col("total_ts")).alias("total_ts"),
                                         F.sum("total_sessions").alias("total_sessions"),
                                         F.sum("total_interactions").alias("total_interactions")))
    s = spine.join(f, ["grain", "period"], "left").select(
        "rank", "period", F.coalesce("total_ts", F.lit(0.0)).alias("total_ts"),
        F.coalesce("total_sessions", F.lit(0)).cast("long").alias("total_sessions"),
        F.coalesce("total_interactions", F.lit(0)).cast("long").alias("total_interactions"))
    return with_usage_ratios(s).select("rank", "period", "total_ts", "total_sessions", "total_interactions",
                                       "avg_ts_session", "avg_interactions_min")


def metric_summary(series: DataFrame) -> DataFrame:
    t = series.agg(exact_sum_2dp(F.col("total_ts")).alias("total_ts"),
                   F.sum("total_sessions").alias("total_sessions"),
                   F.sum("total_interactions").alias("total_interactions"))
    return with_usage_ratios(t).select("total_ts", "total_sessions", "total_interactions",
                                       "avg_ts_session", "avg_interactions_min")


def item_metrics(item_daily: DataFrame, as_of: str, days: int = 30, top_k: int = 5) -> DataFrame:
    end = F.to_date(F.lit(as_of))
    r = item_daily.where((F.col("tag") == ALL) & F.col("day").between(F.date_sub(end, days), F.date_sub(end, 1)))
    keys = ["content_id", "item_id"]
    m = r.groupBy(*keys).agg(F.sum("attempts").alias("attempts"), F.sum("correct").alias("correct"),
                             F.sum("wrong").alias("wrong"), r2(F.sum("total_ts")).alias("total_ts"))
    wa = (r.select(*keys, F.explode("wrong_answers").alias("response", "n"))
          .groupBy(*keys, "response").agg(F.sum("n").alias("n")))
    w = Window.partitionBy(*keys).orderBy(F.col("n").desc(), F.col("response").asc())
    top = (wa.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_k)
           .groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", "response"))),
                                           lambda x: x["response"]).alias("top_wrong")))
    return m.join(top, keys, "left").select(
        *keys, "attempts", "correct", "wrong", "total_ts",
        F.coalesce("top_wrong", F.array().cast("array<string>")).alias("top_wrong"))


def consumption_ratios(content_daily: DataFrame, launch_sessions: DataFrame) -> DataFrame:
    c = (content_daily.where((F.col("tag") == ALL) & (F.col("content_id") == ALL))
         .groupBy(month_code(F.col("day")).alias("period"))
         .agg(exact_sum_2dp(F.col("total_ts")).alias("cts"), F.sum("total_sessions").alias("cs")))
    ls = launch_sessions.withColumn("period", month_code(local_day(F.col("end_ms"))))
    l = ls.groupBy("period").agg(F.count("*").alias("ls"), F.count_distinct("did").alias("ld"))
    j = c.join(l, "period", "full")
    z = lambda c_: F.coalesce(F.col(c_), F.lit(0))
    return j.select("period", r2(ratio(z("cts"), z("cs"))).alias("ts_per_visit"),
                    r2(ratio(z("cs"), z("ls"))).alias("visits_per_launch"),
                    r2(ratio(z("ls"), z("ld"))).alias("launches_per_device"),
                    r2(ratio(z("cts"), z("ld"))).alias("ts_per_device"))


def changed_fact_events(facts: DataFrame, start: int, end: int,
                        event: str = "ME_CONTENT_USAGE_METRICS") -> DataFrame:
    f = facts.where((F.col("grain") == "day") & F.col("period").between(start, end))
    parts = [F.lit(event), F.col("period").cast("string")] + [F.coalesce(F.col(k), F.lit("")) for k in USAGE_KEYS]
    mid = F.upper(F.md5(F.concat_ws("|", *parts)))
    return f.select(mid.alias("mid"), "period", *USAGE_KEYS, "total_ts", "total_sessions")


USAGE_MEASURES = ["total_ts", "total_sessions", "avg_ts_session", "total_interactions", "avg_interactions_min"]


def timeseries_points(facts: DataFrame, measurement: str = "content_usage") -> DataFrame:
    f = facts.where(F.col("grain").isin("day", "week", "month"))
    t = F.to_timestamp(period_last_day(F.col("grain"), F.col("period")))
    tags = F.create_map(F.lit("app_id"), F.col("app_id"), F.lit("channel"), F.col("channel"),
                        F.lit("content_id"), F.col("content_id"), F.lit("tag"), F.col("tag"),
                        F.lit("period"), F.col("grain"))
    pts = F.array(*[F.struct(F.lit(m).alias("field"), F.col(m).cast("double").alias("value")) for m in USAGE_MEASURES])
    return f.select(F.lit(measurement).alias("measurement"), t.alias("point_time"), tags.alias("tags"),
                    F.inline(pts))


def precomputed_views(facts: DataFrame, as_of: str, windows: Sequence[str] = tuple(WINDOWS)) -> DataFrame:
    spark = facts.sparkSession
    spines = None
    for w in windows:
        s = period_spine(spark, w, as_of).select(F.lit(w).alias("window"), "grain", "period")
        spines = s if spines is None else spines.unionByName(s)
    j = facts.join(spines, ["grain", "period"])
    return j.groupBy("window", "content_id", "tag", "period").agg(
        r2(exact_sum_2dp(F.col("total_ts"))).alias("total_ts"), F.sum("total_sessions").alias("total_sessions"))


def used_contents(views: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per window the contents played in it, with what the catalogue says about them. Contents
    that it lacks are left out."""
    about = catalogue.select(F.col("identifier").alias("content_id"), "name", "content_type", "mime_type", "subject", "language").dropDuplicates(["content_id"])
    used = views.where((F.col("tag") == ALL) & (F.col("content_id") != ALL)).groupBy("window", "content_id").agg(
        exact_sum_2dp(F.col("total_ts")).alias("total_ts"), F.sum("total_sessions").alias("total_sessions"))
    return used.join(about, "content_id").select("window", "content_id", "name", "content_type", "mime_type", "subject", "language", "total_ts", "total_sessions")


def write_views(views: DataFrame, path: str) -> None:
    """One folder, with one file, per window and content."""
    views.repartition("window", "content_id").write.mode("overwrite").partitionBy("window", "content_id").parquet(path)


def backfill_days(product: DataFrame, start: str, end: str, path: str, again: bool = False) -> DataFrame:
    """Write a day-keyed product day by day, from ``start`` to ``end``, to ``path/day=<day>``,
    and return what is stored for those days.

    A day is finished once its folder has ``_SUCCESS``; a restart goes on with the first
    unfinished one. Days without rows are finished too. ``again`` redoes finished days, after
    their input was corrected; days outside the range stay as they are."""
    spark = product.sparkSession
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    folders = {first + dt.timedelta(days=i): f"{path}/day={first + dt.timedelta(days=i)}" for i in range((last - first).days + 1)}
    done = {folder.rsplit("=", 1)[1] for folder in finished(spark, f"{path}/day=*")}
    todo = {day: folder for day, folder in folders.items() if again or str(day) not in done}
    if todo:
        rows = store(product.where(F.col("day").between(min(todo), max(todo))), "backfill")
        for day, folder in todo.items():
            rows.where(F.col("day") == F.lit(day)).drop("day").write.mode("overwrite").parquet(folder)
    return spark.read.schema(product.schema).option("basePath", path).parquet(*folders.values()).select(*product.columns)
