"""Content body products: assets, element counts, media usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.functions.ecml import parse_body


def parsed_bodies(bodies: DataFrame) -> DataFrame:
    return (bodies.select("content_id", F.length("body").cast("int").alias("body_length"),
                          parse_body(F.col("body")).alias("doc"))
            .where(F.col("doc").isNotNull()))


def media_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("content_id", F.explode("doc.media").alias("m")).select(
        "content_id", F.col("m.id").alias("media_id"), F.col("m.type").alias("type"),
        F.col("m.src").alias("src"), F.col("m.asset_id").alias("asset_id"))


def content_assets(parsed: DataFrame) -> DataFrame:
    m = media_rows(parsed).where(F.col("asset_id").isNotNull() & (F.col("asset_id") != ""))
    return m.select("content_id", "asset_id").distinct()


def content_element_counts(parsed: DataFrame) -> DataFrame:
    types = F.transform(F.coalesce("doc.media", F.array()), lambda m: F.lower(m["type"]))

    def n(pred):
        return F.size(F.filter(types, pred)).cast("long")

    return parsed.select(
        "content_id", "body_length",
        n(lambda t: t == "image").alias("images"),
        n(lambda t: t.isin("sound", "audiosprite")).alias("audio"),
        n(lambda t: t == "video").alias("video"),
        F.col("doc.stages").alias("stages"),
        F.coalesce("doc.plugins", F.create_map().cast("map<string,bigint>")).alias("plugins"))


def media_usage(parsed: DataFrame) -> DataFrame:
    m = media_rows(parsed).where(F.col("src").isNotNull())
    file = F.element_at(F.split(F.col("src"), "/"), -1)
    m = m.select("content_id", file.alias("file")).where(F.col("file") != "")
    ext = F.when(F.instr("file", ".") > 0, F.lower(F.substring_index("file", ".", -1))).otherwise(F.lit(""))
    return m.groupBy("file").agg(F.first(ext).alias("extension"), F.count_distinct("content_id").alias("contents"))


def content_asset_usage(assets: DataFrame, nodes: DataFrame) -> DataFrame:
    a = nodes.where(F.col("node_type") == "Asset").select(F.col("node_id").alias("asset_id"))
    counts = assets.groupBy("asset_id").agg(F.count_distinct("content_id").alias("contents"))
    return a.join(counts, "asset_id", "left").select("asset_id", F.coalesce("contents", F.lit(0)).alias("contents"))
