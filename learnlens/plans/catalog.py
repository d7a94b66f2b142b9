"""Jobs over the content catalogue, content bodies, item bank and concept graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import bodies, catalog, centrality, cubes, graph, leaves, nearest, snapshots, text
from learnlens.plans import usage
from learnlens.runtime import store
from learnlens.sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


def content_language_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.content_language_counts(_t(spark, base, "content"))


def concept_language_counts(spark: SparkSession, base: str) -> DataFrame:
    return catalog.concept_language_counts(_t(spark, base, "content"), _t(spark, base, "graph_nodes"))


def concept_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return catalog.concept_snapshot(_t(spark, base, "content"), _t(spark, base, "graph_nodes"))


def author_affinity(spark: SparkSession, base: str) -> DataFrame:
    return catalog.author_affinity(_t(spark, base, "content"))


def catalog_profile(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_profile(_t(spark, base, "content"))


def catalog_coverage(spark: SparkSession, base: str) -> DataFrame:
    return catalog.catalog_coverage(_t(spark, base, "content"), _t(spark, base, "assessment_items"))


def candidate_pairs(spark: SparkSession, base: str) -> DataFrame:
    return catalog.candidate_pairs(_t(spark, base, "content"))


def exclude_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return catalog.exclude_blacklist(candidate_pairs(spark, base), catalog.blacklist(_t(spark, base, "reco_config")))


def serendipity_limit(spark: SparkSession, base: str) -> DataFrame:
    return catalog.serendipity_limit(exclude_blacklist(spark, base), "content_a", "content_b", [F.col("content_b")])


def filter_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return catalog.filter_recommendations(exclude_blacklist(spark, base), _t(spark, base, "content"),
                                          [F.col("content_b")])


def textbook_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return catalog.textbook_snapshot(_t(spark, base, "content"), _t(spark, base, "graph_relations"))


def content_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return catalog.content_snapshot(_t(spark, base, "content"), _t(spark, base, "editor_events"))


def graph_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_quality_report(_t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations"))


def graph_node_features(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_node_features(_t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations"))


def graph_centrality(spark: SparkSession, base: str) -> DataFrame:
    return graph.graph_centrality(_t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations"))


def concept_path_centrality(spark: SparkSession, base: str) -> DataFrame:
    """Which concepts hold the concept map together."""
    return centrality.concept_path_centrality(_t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations"))


def concept_metric_distributions(spark: SparkSession, base: str) -> DataFrame:
    """How seven measures of concepts are spread within each dimension of the concept map."""
    nodes, relations = _t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations")
    metrics = graph_node_features(spark, base).select("node_id", "in_degree", "out_degree", "clustering") \
        .join(graph_centrality(spark, base), "node_id").withColumnRenamed("node_id", "concept_id").join(concept_path_centrality(spark, base), "concept_id")
    return centrality.scaled_distributions(store(metrics, "concept-metrics"), centrality.concepts_by_dimension(nodes, relations), "concept_id", "dimension")


def item_body_leaves(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct value in the question bank, with its path, to search and audit the questions."""
    return leaves.json_leaves(_t(spark, base, "assessment_items").withColumnRenamed("identifier", "item_id"), "item_id", "body")


def concept_path_similarity(spark: SparkSession, base: str) -> DataFrame:
    return graph.concept_path_similarity(_t(spark, base, "graph_nodes"), _t(spark, base, "graph_relations"))


def concept_grade_distance(spark: SparkSession, base: str) -> DataFrame:
    return graph.concept_grade_distance(_t(spark, base, "content"), _t(spark, base, "graph_nodes"),
                                        _t(spark, base, "graph_relations"))


def _parsed(spark, base):
    return bodies.parsed_bodies(_t(spark, base, "content_bodies"))


def content_assets(spark: SparkSession, base: str) -> DataFrame:
    return bodies.content_assets(_parsed(spark, base))


def content_element_counts(spark: SparkSession, base: str) -> DataFrame:
    return bodies.content_element_counts(_parsed(spark, base))


def media_usage(spark: SparkSession, base: str) -> DataFrame:
    return bodies.media_usage(_parsed(spark, base))


def content_asset_usage(spark: SparkSession, base: str) -> DataFrame:
    return bodies.content_asset_usage(bodies.content_assets(_parsed(spark, base)), _t(spark, base, "graph_nodes"))


def concept_mentions(spark: SparkSession, base: str) -> DataFrame:
    return text.concept_mentions(_t(spark, base, "assessment_items"), _t(spark, base, "graph_nodes"))


def tokenize_corpus(spark: SparkSession, base: str) -> DataFrame:
    return text.tokenize_corpus(_t(spark, base, "content"))


def tfidf(spark: SparkSession, base: str) -> DataFrame:
    return text.tfidf(tokenize_corpus(spark, base))


def lsa_vectors(spark: SparkSession, base: str) -> DataFrame:
    return text.lsa_vectors(tfidf(spark, base))


def lda_vectors(spark: SparkSession, base: str) -> DataFrame:
    return text.lda_vectors(tokenize_corpus(spark, base))


def doc_vectors(spark: SparkSession, base: str) -> DataFrame:
    return text.doc_vectors(tokenize_corpus(spark, base))


def content_similarity(spark: SparkSession, base: str) -> DataFrame:
    from learnlens.operators import affinity
    return affinity.content_similarity(candidate_pairs(spark, base), lsa_vectors(spark, base), tokenize_corpus(spark, base))


def related_content(spark: SparkSession, base: str) -> DataFrame:
    """Candidates that are not banned, ranked by use and similarity."""
    from learnlens.operators import affinity
    events = usage.events(spark, base)
    rated = events.where((F.col("eid") == "FEEDBACK") & (F.col("object_type") == "Content") & (F.col("edata.rating") > 0))
    features = catalog.published_catalog(_t(spark, base, "content")).select(F.col("identifier").alias("content_id")).distinct() \
        .join(cubes.content_sideloading(events).select("content_id", "downloads"), "content_id", "left") \
        .join(rated.groupBy(F.col("object_id").alias("content_id")).agg(F.avg("edata.rating").alias("rating")), "content_id", "left") \
        .join(usage.play_session_summary(spark, base).groupBy("content_id").agg(F.sum("interact_count").alias("interactions")), "content_id", "left")
    similar = catalog.exclude_blacklist(content_similarity(spark, base), catalog.blacklist(_t(spark, base, "reco_config")))
    return affinity.related_content(similar, store(features, "content-use"))


def nearest_content(spark: SparkSession, base: str) -> DataFrame:
    """Per content, the ten others whose name, description and tags are most alike."""
    about = F.concat_ws(" ", "name", "description", F.array_join("tags", " "))
    return nearest.nearest_texts(_t(spark, base, "content").select(F.col("identifier").alias("content_id"), about.alias("about")), "content_id", "about")


def creation_recommendations(spark: SparkSession, base: str) -> DataFrame:
    from learnlens.operators import affinity
    return affinity.creation_recommendations(author_affinity(spark, base), _t(spark, base, "content"))


def snapshot_periods(spark: SparkSession, base: str) -> DataFrame:
    history = snapshots.concept_history(_t(spark, base, "content"), _t(spark, base, "graph_nodes"))
    return snapshots.snapshot_periods(history, ["concept_id"], ["total", "published"])


def asset_snapshot(spark: SparkSession, base: str) -> DataFrame:
    parsed = _parsed(spark, base)
    return snapshots.asset_snapshot(_t(spark, base, "graph_nodes"), bodies.content_assets(parsed), bodies.content_element_counts(parsed),
                                    _t(spark, base, "content"), _t(spark, base, "assessment_items"))


def plugin_snapshot(spark: SparkSession, base: str) -> DataFrame:
    used = bodies.content_element_counts(_parsed(spark, base)).select(
        F.col("content_id").alias("user"), F.explode(F.map_keys("plugins")).alias("id"), F.lit("content").alias("what"))
    return snapshots.node_use(_t(spark, base, "graph_nodes"), "Plugin", used).drop("items")


def template_snapshot(spark: SparkSession, base: str) -> DataFrame:
    used = lambda table, what: _t(spark, base, table).select(F.col("identifier").alias("user"), F.col("template_id").alias("id"), F.lit(what).alias("what"))
    return snapshots.node_use(_t(spark, base, "graph_nodes"), "Template", used("content", "content").union(used("assessment_items", "item")))
