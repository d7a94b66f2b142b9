"""Counts of what the catalogue holds and uses, as they were over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import utc_day
from learnlens.operators.catalog import countable
from learnlens.operators.facts import explode_periods
from learnlens.operators.tags import ALL


def snapshot_periods(history: DataFrame, keys: Sequence[str], gauges: Sequence[str]) -> DataFrame:
    """Per key and day, week and month: each gauge's latest value, and as
    ``<gauge>_start`` the first one seen in the period."""
    periods = explode_periods(history).where("grain != 'all'")
    return periods.groupBy(*keys, "grain", "period").agg(
        *[F.max_by(g, "day").alias(g) for g in gauges], *[F.min_by(g, "day").alias(f"{g}_start") for g in gauges])


def concept_history(content: DataFrame, nodes: DataFrame) -> DataFrame:
    """Countable and published content of each known concept on the days on which either changed."""
    c = countable(content).select("identifier", F.explode(F.array_distinct("concepts")).alias("concept_id"), "created_on", "last_published_on") \
        .join(nodes.where("node_type = 'Concept'").select(F.col("node_id").alias("concept_id")), "concept_id", "left_semi")
    day = lambda time: utc_day(F.unix_millis(time))
    changes = c.select("concept_id", day("created_on").alias("day"), F.lit(1).alias("total"), F.lit(0).alias("published")).union(
        c.where("last_published_on is not null").select("concept_id", day("last_published_on"), F.lit(0), F.lit(1)))
    daily = changes.groupBy("concept_id", "day").agg(F.sum("total").alias("total"), F.sum("published").alias("published"))
    so_far = Window.partitionBy("concept_id").orderBy("day")
    return daily.withColumns({g: F.sum(g).over(so_far) for g in ("total", "published")})


def asset_snapshot(nodes: DataFrame, assets: DataFrame, elements: DataFrame, content: DataFrame, items: DataFrame) -> DataFrame:
    """Per app, channel and overall: how many images, sounds, videos, plugins and templates
    the content uses, and how many of them there are.

    ``assets`` has the asset ids of each content body, ``elements`` its plugin elements."""
    kinds = nodes.where(F.col("node_type").isin("Asset", "Plugin", "Template")).select(
        F.col("node_id").alias("id"), F.when(F.col("node_type") == "Asset", F.coalesce(F.col("props")["mediaType"], F.lit("other")))
        .otherwise(F.lower("node_type")).alias("kind"))
    place = content.select(F.col("identifier").alias("content_id"), F.coalesce(F.trim("app_id"), F.lit("")).alias("app_id"),
                           F.coalesce(F.trim("channel"), F.lit("")).alias("channel"), "template_id")
    used = assets.select("content_id", F.col("asset_id").alias("id")) \
        .union(elements.select("content_id", F.explode(F.map_keys("plugins")))).join(place, "content_id").select("id", "app_id", "channel") \
        .union(place.select("template_id", "app_id", "channel")).union(items.select("template_id", F.lit(None), F.lit(None)))
    used = used.join(kinds, "id")
    by_place = used.where("app_id is not null").groupingSets([["app_id", "channel", "kind"], ["app_id", "kind"]], "app_id", "channel", "kind") \
        .agg(F.count_distinct("id").alias("used")).select("app_id", F.coalesce("channel", F.lit(ALL)).alias("channel"), "kind", "used")
    overall = used.groupBy("kind").agg(F.count_distinct("id").alias("used")).select(F.lit(ALL).alias("app_id"), F.lit(ALL).alias("channel"), "kind", "used")
    totals = kinds.groupBy("kind").agg(F.count_distinct("id").alias("total"))
    return totals.join(by_place.union(overall), "kind", "left").select(
        F.coalesce("app_id", F.lit(ALL)).alias("app_id"), F.coalesce("channel", F.lit(ALL)).alias("channel"), "kind", F.coalesce("used", F.lit(0)).alias("used"), "total")


def node_use(nodes: DataFrame, kind: str, users: DataFrame) -> DataFrame:
    """For each node of a kind, how many of ``users`` (user, id, what) use it, by what they are."""
    known = nodes.where(F.col("node_type") == kind).select(F.col("node_id").alias("id"), "name", "status")
    counts = users.groupBy("id").agg(F.count_distinct(F.when(F.col("what") == "content", F.col("user"))).alias("contents"),
                                     F.count_distinct(F.when(F.col("what") == "item", F.col("user"))).alias("items"))
    return known.join(counts, "id", "left").fillna(0, ["contents", "items"])
