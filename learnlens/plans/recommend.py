"""Jobs that learn what devices play and recommend content to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import play, recommend
from learnlens.operators.catalog import blacklist
from learnlens.plans import catalog, usage
from learnlens.runtime import store
from learnlens.sources.tables import read_table

TOPICS = 15


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """What each device played, and the content's text vectors, filled up to ``TOPICS`` numbers."""
    played = store(play.device_content_usage(usage._play(spark, base)[1]), "played")
    filled = F.transform(F.sequence(F.lit(0), F.lit(TOPICS - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0.0)))
    return played, store(catalog.lsa_vectors(spark, base).select("content_id", filled.alias("vector")), "vectors")


def device_content_features(spark: SparkSession, base: str) -> DataFrame:
    return recommend.device_content_features(*_inputs(spark, base), TOPICS)


def forest_baseline(spark: SparkSession, base: str) -> DataFrame:
    return recommend.held_out_error(store(device_content_features(spark, base), "features"), "forest")


def linear_baseline(spark: SparkSession, base: str) -> DataFrame:
    return recommend.held_out_error(store(device_content_features(spark, base), "features"), "linear")


def factorisation_error(spark: SparkSession, base: str) -> DataFrame:
    return recommend.held_out_error(store(device_content_features(spark, base), "features"), "factorisation")


def device_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Train on all that was played, then rank published content for each device, without what it has played and banned content."""
    played, vectors = _inputs(spark, base)
    pairs = recommend.device_content_features(played, vectors, TOPICS, test_percent=0)
    model, mean = recommend.fit(store(pairs.select("label", "features"), "features"), "factorisation")
    live = read_table(spark, base, "content").where("status = 'Live'").select(F.col("identifier").alias("content_id"))
    allowed = live.join(blacklist(read_table(spark, base, "reco_config")), "content_id", "left_anti")
    contents = recommend.content_features(played, vectors).join(allowed, "content_id", "left_semi")
    return recommend.recommend(recommend.device_features(played.where("did is not null"), vectors, TOPICS), contents, played, model, mean)
