"""What learners should turn to next on the concept map: relevant concepts, and contents near assessed ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.runtime import store

#: Weights of similar concepts, of gaps in proficiency, of time spent and of having been assessed.
WEIGHTS = (0.33, 0.33, 0.33, 1.0)
#: What two concepts without a given similarity count as, a concept that is no weaker than another, and one not yet assessed.
LEAST_SIMILARITY, LEAST_GAP, NOT_ASSESSED = 0.001, 0.0001, 0.01


def covered_concepts(nodes: DataFrame, relations: DataFrame) -> DataFrame:
    """Each content with the concepts that it is associated to."""
    concepts = nodes.where("node_type = 'Concept'").select(F.col("node_id").alias("concept_id"))
    return relations.where("relation = 'associatedTo' AND start_type = 'Content'") \
        .select(F.col("start_id").alias("content_id"), F.col("end_id").alias("concept_id")).distinct().join(concepts, "concept_id", "left_semi")


def _weaker(proficiency: np.ndarray):
    """A function that takes one step along the gaps in proficiency for all learners at once.

    From a concept, a learner moves to each weaker one in proportion to the gap. With concepts sorted by
    proficiency, running sums give all steps of a learner without a matrix for each."""
    order = np.argsort(-proficiency, axis=1, kind="stable")
    p = np.take_along_axis(proficiency, order, axis=1)
    place = np.arange(p.shape[1])
    changes = np.column_stack([np.ones(len(p), bool), p[:, 1:] != p[:, :-1]])
    stronger = np.maximum.accumulate(np.where(changes, place, 0), axis=1)  # how many concepts are stronger than each
    before = lambda x: np.take_along_axis(np.column_stack([np.zeros(len(x)), np.cumsum(x, axis=1)]), stronger, axis=1)
    after = np.minimum.accumulate(np.where(np.column_stack([changes[:, 1:], np.ones(len(p), bool)]), place + 1, p.shape[1])[:, ::-1], axis=1)[:, ::-1]
    weaker = p.shape[1] - after  # and how many are weaker
    sums = np.column_stack([np.zeros(len(p)), np.cumsum(p, axis=1)])
    total = weaker * p - (sums[:, -1:] - np.take_along_axis(sums, after, axis=1)) + LEAST_GAP * after
    back = np.argsort(order, axis=1)

    def step(relevance: np.ndarray) -> np.ndarray:
        from_each = np.take_along_axis(relevance, order, axis=1) / total
        reached = before(from_each * p) - before(from_each) * (p + LEAST_GAP) + LEAST_GAP * from_each.sum(axis=1, keepdims=True)
        return np.take_along_axis(reached, back, axis=1)

    return step


def relevance_scores(similarity: np.ndarray, proficiency: np.ndarray, time: np.ndarray, steps: int = 5) -> np.ndarray:
    """Relevance of each concept (column) for each learner (row); each row sums to 1. ``similarity`` has rows that sum to 1."""
    share = lambda x: x / x.sum(axis=1, keepdims=True)
    similar, gap, spent, assessed = np.array(WEIGHTS) / sum(WEIGHTS)
    drawn = spent * share(np.where(time.sum(axis=1, keepdims=True) > 0, time, 1.0)) + assessed * share(np.where(proficiency > 0, 1.0, NOT_ASSESSED))
    weaker = _weaker(proficiency)
    relevance = np.full(proficiency.shape, 1 / proficiency.shape[1])
    for _ in range(steps):
        relevance = similar * relevance @ similarity + gap * weaker(relevance) + drawn
    return relevance


def concept_relevance(nodes: DataFrame, relations: DataFrame, similarity: DataFrame, proficiency: DataFrame, activity: DataFrame,
                      most_concepts: int = 4096) -> DataFrame:
    """Per learner, the relevance of every concept, from walks that lead to similar concepts, to weaker ones, and to
    those that the learner spends time on or was assessed in. The similarities of all concepts go to every task, so
    there may be ``most_concepts`` at most."""
    concepts = [r[0] for r in nodes.where("node_type = 'Concept'").select("node_id").distinct().orderBy("node_id").limit(most_concepts + 1).collect()]
    found = "uid string, concept_id string, relevance double"
    if not concepts:
        return nodes.sparkSession.createDataFrame([], found)
    if len(concepts) > most_concepts:
        raise ValueError(f"the graph has more than {most_concepts} concepts")
    number = {c: i for i, c in enumerate(concepts)}
    matrix = np.full((len(concepts), len(concepts)), LEAST_SIMILARITY)
    for c1, c2, sim in similarity.select("concept1", "concept2", "sim").toArrow().to_pandas().itertuples(index=False):
        matrix[number[c1], number[c2]] = sim
    covers = covered_concepts(nodes, relations)
    uncovered = np.ones(len(concepts))
    uncovered[[number[r[0]] for r in covers.select("concept_id").distinct().collect()]] = 0
    shared = nodes.sparkSession.sparkContext.broadcast((matrix / matrix.sum(axis=1, keepdims=True), uncovered / len(concepts), number))

    spent = activity.join(covers, "content_id").groupBy("uid", "concept_id").agg(F.sum("total_ts").alias("time"))
    facts = proficiency.select("uid", "concept_id", "proficiency", F.lit(0.0).alias("time")).unionByName(spent.withColumn("proficiency", F.lit(0.0)))
    learners = facts.where("uid IS NOT NULL").groupBy("uid").agg(F.collect_list("concept_id").alias("concepts"), F.collect_list("proficiency").alias("proficiency"), F.collect_list("time").alias("time"))

    def score(batches):
        matrix, spare, number = shared.value
        names = pa.array(number, pa.string())
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            proficiency, time = np.zeros((batch.num_rows, len(number))), np.tile(spare, (batch.num_rows, 1))
            for i, (names_, levels, seconds) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 2, 3)))):
                for name, level, second in zip(names_, levels, seconds):
                    if name in number:
                        proficiency[i, number[name]] += level
                        time[i, number[name]] += second
            scores = relevance_scores(matrix, proficiency, time)
            uid = batch.column("uid").take(pa.array(np.repeat(np.arange(batch.num_rows), len(number))))
            yield pa.RecordBatch.from_arrays([uid, names.take(pa.array(np.tile(np.arange(len(number)), batch.num_rows))), pa.array(scores.ravel())], ["uid", "concept_id", "relevance"])

    return learners.mapInArrow(score, found)


def graph_recommendations(nodes: DataFrame, relations: DataFrame, proficiency: DataFrame, activity: DataFrame, most: int = 10) -> DataFrame:
    """Per learner, the best contents on concepts near those the learner was assessed in.

    Two concepts are near if one node is parent or child of both. Content scores by the learner's mean proficiency in the
    assessed concepts near its own, plus how much learners interact with it per minute on average."""
    parents = relations.where("relation = 'isParentOf' AND start_id != end_id").select(F.col("start_id").alias("concept_id"), F.col("end_id").alias("between"))
    links = store(parents.union(parents.select("between", "concept_id")).distinct(), "concept-links")
    played = activity.groupBy("content_id").agg(F.avg("mean_rate").alias("rate"))
    # How many of a content's concepts are next to a node is enough to tell whether one of them is not the assessed concept itself.
    around = covered_concepts(nodes, relations).join(links, "concept_id").groupBy("content_id", "between").agg(F.count("*").alias("concepts"), F.min("concept_id").alias("only"))
    near = around.join(links, "between").where((F.col("concepts") > 1) | (F.col("only") != F.col("concept_id"))).select("content_id", "concept_id").distinct()
    known = nodes.where("node_type = 'Concept'").select(F.col("node_id").alias("concept_id"))
    assessed = proficiency.select("uid", "concept_id", "proficiency").join(known, "concept_id", "left_semi")
    scored = assessed.join(near, "concept_id").groupBy("uid", "content_id").agg(F.avg("proficiency").alias("score")).join(played, "content_id")
    rounded = scored.withColumn("net", F.round(F.col("score") + F.col("rate"), 6)).withColumns({c: F.round(c, 6) for c in ("score", "rate")})
    best = Window.partitionBy("uid").orderBy(F.desc_nulls_last("net"), "content_id")
    return rounded.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select("uid", "rank", "content_id", "score", "rate", "net")
