"""Shortest-path centrality of a directed graph, from every node at once.

Forward, each level holds the nodes at one more step from their source, with the number of
shortest paths to them. Backward, each node hands its predecessors the share of its paths
that came through them. All sources go along in the same joins, so the number of jobs is
that of the longest shortest path, and the rows are the pairs of nodes that a path links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.runtime import store


def shortest_paths(nodes: DataFrame, edges: DataFrame) -> list[DataFrame]:
    """By distance, from 0: (source, node, paths). ``nodes`` has node_id; ``edges`` has src and dst, once each."""
    levels = [store(nodes.select(F.col("node_id").alias("source"), F.col("node_id").alias("node"), F.lit(1.0).alias("paths")), "paths")]
    seen = levels[0].select("source", "node")
    while True:
        ahead = levels[-1].join(edges.withColumnRenamed("src", "node"), "node").groupBy("source", F.col("dst").alias("node")).agg(F.sum("paths").alias("paths"))
        level = store(ahead.join(seen, ["source", "node"], "left_anti").select("source", "node", "paths"), "paths")
        if level.isEmpty():
            return levels
        levels.append(level)
        seen = seen.union(level.select("source", "node"))


def path_centrality(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: how many others it reaches, its closeness, and its betweenness, which isn't normalised.

    Closeness is the sum of 1 / distance to the nodes reached over the number of other nodes."""
    edges = store(edges, "edges")
    levels = shortest_paths(nodes, edges)
    others = nodes.count() - 1
    empty = nodes.sparkSession.createDataFrame([], "source string, node string, share double")
    through, reached, share = empty, empty.select("source", F.lit(1).alias("distance")), empty
    for distance in range(len(levels) - 1, 0, -1):
        level = levels[distance].join(share, ["source", "node"], "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
        through = through.union(level.select("source", "node", "share"))
        reached = reached.union(level.select("source", F.lit(distance)))
        back = level.join(edges.withColumnRenamed("dst", "node"), "node").select("source", F.col("src").alias("node"), ((1 + F.col("share")) / F.col("paths")).alias("part"))
        share = store(levels[distance - 1].join(back, ["source", "node"]).groupBy("source", "node").agg(F.sum(F.col("paths") * F.col("part")).alias("share")), "shares")
    near = reached.groupBy(F.col("source").alias("node_id")).agg(F.count("*").alias("reachable"), F.sum(1 / F.col("distance")).alias("near"))
    between = through.groupBy(F.col("node").alias("node_id")).agg(F.sum("share").alias("betweenness"))
    return nodes.select("node_id").join(near, "node_id", "left").join(between, "node_id", "left").select(
        "node_id", F.coalesce("reachable", F.lit(0)).alias("reachable"),
        F.coalesce(F.col("near") / F.lit(max(others, 1)), F.lit(0.0)).alias("closeness"), F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"))


def concept_map(nodes: DataFrame, relations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The concepts (node_id) and the parent relations between them (src, dst), without repeats and self-loops."""
    concepts = nodes.where("node_type = 'Concept'").select("node_id").distinct()
    edges = relations.where("relation = 'isParentOf' AND start_id != end_id").select(F.col("start_id").alias("src"), F.col("end_id").alias("dst")).distinct()
    for end in ("src", "dst"):
        edges = edges.join(concepts.withColumnRenamed("node_id", end), end, "left_semi").select("src", "dst")
    return concepts, edges


def concept_path_centrality(nodes: DataFrame, relations: DataFrame) -> DataFrame:
    """``path_centrality`` of every concept over the parent relations between concepts."""
    return path_centrality(*concept_map(nodes, relations)).withColumnRenamed("node_id", "concept_id")


def concepts_by_dimension(nodes: DataFrame, relations: DataFrame) -> DataFrame:
    """Each dimension with every concept that parent relations lead to, directly or through other concepts."""
    concepts, edges = concept_map(nodes, relations)
    dimensions = nodes.where("node_type = 'Dimension'").select(F.col("node_id").alias("start_id"))
    first = relations.where("relation = 'isParentOf'").join(dimensions, "start_id", "left_semi").join(concepts.withColumnRenamed("node_id", "end_id"), "end_id", "left_semi")
    latest = found = store(first.select(F.col("start_id").alias("dimension"), F.col("end_id").alias("concept_id")).distinct(), "dimensions")
    while not latest.isEmpty():
        below = latest.join(edges.withColumnRenamed("src", "concept_id"), "concept_id").select("dimension", F.col("dst").alias("concept_id")).distinct()
        latest = store(below.join(found, ["dimension", "concept_id"], "left_anti").select("dimension", "concept_id"), "dimensions")
        found = found.union(latest)
    return found


def scaled_distributions(metrics: DataFrame, groups: DataFrame, key: str, group: str) -> DataFrame:
    """Box-plot values of each metric column, divided by its maximum over all rows, for each ``group`` of ``groups`` (group, key).
    Groups have a ``position`` by ascending median."""
    names = [c for c in metrics.columns if c != key]
    long = metrics.select(key, F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])))
    largest = long.groupBy("metric").agg(F.max("value").alias("largest"))
    scaled = long.join(F.broadcast(largest), "metric").withColumn("value", F.when(F.col("largest") != 0, F.col("value") / F.col("largest")).otherwise(0.0))
    five = F.percentile("value", F.array(*map(F.lit, (0.0, 0.25, 0.5, 0.75, 1.0))))
    boxes = groups.join(scaled, key).groupBy("metric", group).agg(F.count("*").alias("concepts"), five.alias("at"))
    values = [F.col("at")[i].alias(c) for i, c in enumerate(("lowest", "q1", "median", "q3", "highest"))]
    return boxes.select("metric", group, "concepts", *values, F.row_number().over(Window.partitionBy("metric").orderBy(F.col("at")[2], group)).alias("position"))
