"""Recommendations built on catalogue affinities, text vectors and learner
activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.operators.reports import quantile_bins

#: What related content is ranked by, most important first.
RELATED_ORDER = ("downloads", "rating", "interactions", "similarity")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def content_similarity(pairs: DataFrame, text_vectors: DataFrame, tokens: DataFrame,
                       weight: float = 0.1) -> DataFrame:
    """``weight * text cosine + (1 - weight) * tag cosine`` per candidate pair.
    Text vectors are unit length; tag cosine is over the tag-token sets; a
    missing or zero vector scores 0."""
    tv = text_vectors.select(F.col("content_id"), F.col("vector"))
    tags = tokens.select("content_id", "tag_tokens")
    a = pairs.join(tv.select(F.col("content_id").alias("content_a"), F.col("vector").alias("va")), "content_a", "left") \
             .join(tags.select(F.col("content_id").alias("content_a"), F.col("tag_tokens").alias("ta")), "content_a", "left")
    b = a.join(tv.select(F.col("content_id").alias("content_b"), F.col("vector").alias("vb")), "content_b", "left") \
         .join(tags.select(F.col("content_id").alias("content_b"), F.col("tag_tokens").alias("tb")), "content_b", "left")
    text = F.coalesce(_dot(F.col("va"), F.col("vb")), F.lit(0.0))
    na, nb = F.size(F.coalesce("ta", F.array())), F.size(F.coalesce("tb", F.array()))
    tag = F.when((na > 0) & (nb > 0), F.size(F.array_intersect("ta", "tb")) / F.sqrt(na * nb)).otherwise(F.lit(0.0))
    return b.select("content_a", "content_b", text.alias("text_sim"), tag.alias("tag_sim"),
                    (weight * text + (1 - weight) * tag).alias("similarity"))


def related_content(similar: DataFrame, features: DataFrame, order: tuple[str, ...] = RELATED_ORDER, bins: int = 10) -> DataFrame:
    """Per content_a its candidates, the best first.

    ``similar`` has a row per candidate pair. ``features`` has one per catalogue content
    (content_id) with its downloads, rating and interactions, which count by their quantile
    bin, null as 0, so that small differences leave the choice to the next measure. Of
    equal candidates the smaller id comes first."""
    measures = [c for c in RELATED_ORDER if c != "similarity"]
    binned = features.select("content_id", *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in measures])
    for c in measures:
        binned = quantile_bins(binned, c, bins).withColumn(c, F.col("bin")).drop("bin")
    ranked = similar.select("content_a", "content_b", "similarity").join(binned.withColumnRenamed("content_id", "content_b"), "content_b")
    best = Window.partitionBy("content_a").orderBy(*[F.desc(c) for c in order], "content_b")
    return ranked.select("content_a", F.row_number().over(best).alias("rank"), "content_b", *RELATED_ORDER)


def creation_recommendations(affinity: DataFrame, content: DataFrame, k: int = 5) -> DataFrame:
    """Per author, the top ``k`` concepts, languages and types with lift above
    one (by lift, confidence, then fewest live contents), and every
    combination of the three ranked by summed lift."""
    live = (content.where(F.col("status") == "Live")
            .select("identifier", F.explode_outer(F.array_distinct("concepts")).alias("concept"),
                    F.explode_outer(F.array_distinct(F.transform("language", F.lower))).alias("lang"), "content_type"))
    live_counts = (live.select(F.lit("concept").alias("kind"), F.col("concept").alias("value"), "identifier")
                   .unionByName(live.select(F.lit("language").alias("kind"), F.col("lang").alias("value"), "identifier"))
                   .unionByName(live.select(F.lit("type").alias("kind"), F.col("content_type").alias("value"), "identifier"))
                   .where(F.col("value").isNotNull())
                   .groupBy("kind", "value").agg(F.count_distinct("identifier").alias("live_n")))
    a = affinity.where(F.col("lift") > 1).join(live_counts, ["kind", "value"], "left") \
        .withColumn("live_n", F.coalesce("live_n", F.lit(0)))
    w = Window.partitionBy("author", "kind").orderBy(F.col("lift").desc(), F.col("confidence").desc(),
                                                    F.col("live_n").asc(), F.col("value").asc())
    top = a.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    def pick(kind):
        return top.where(F.col("kind") == kind).select("author", F.col("value").alias(kind), F.col("lift").alias(f"_{kind}"))

    combos = pick("concept").join(pick("language"), "author").join(pick("type"), "author")
    combos = combos.withColumn("lift_sum", F.col("_concept") + F.col("_language") + F.col("_type"))
    wr = Window.partitionBy("author").orderBy(F.col("lift_sum").desc(), "concept", "language", "type")
    return combos.select("author", F.row_number().over(wr).alias("rank"), "concept", "language", "type", "lift_sum")


def learner_edges(activity: DataFrame, proficiency: DataFrame, n: int = 10) -> DataFrame:
    """Learner graph edges: interacted-with content (time and rate),
    assessed-in concepts (proficiency) and each learner's ``n`` most relevant
    concepts by proficiency, ties included."""
    activity = activity.where(F.trim(F.col("uid")) != "")
    proficiency = proficiency.where(F.trim(F.col("uid")) != "")
    inter = activity.select("uid", F.lit("interactedWith").alias("relation"), F.col("content_id").alias("target"),
                            F.col("total_ts").alias("weight"), F.col("mean_rate").alias("rate"))
    assessed = proficiency.select("uid", F.lit("assessedIn").alias("relation"), F.col("concept_id").alias("target"),
                                  F.col("proficiency").alias("weight"), F.lit(None).cast("double").alias("rate"))
    w = Window.partitionBy("uid").orderBy(F.col("proficiency").desc())
    rel = (proficiency.withColumn("_r", F.rank().over(w)).where(F.col("_r") <= n)
           .select("uid", F.lit("relevantConcept").alias("relation"), F.col("concept_id").alias("target"),
                   F.col("proficiency").alias("weight"), F.lit(None).cast("double").alias("rate")))
    return inter.unionByName(assessed).unionByName(rel)


def learner_grade_coverage(activity: DataFrame, content: DataFrame) -> DataFrame:
    """Per learner and grade: summed over the distinct concepts of the content
    the learner played, the number of catalogue contents for that concept
    and grade."""
    cc = content.select("identifier", F.explode(F.array_distinct("concepts")).alias("concept"),
                        F.explode(F.array_distinct(F.transform("grade_level", F.trim))).alias("grade"))
    concept_grades = (cc.where(F.col("grade").isNotNull()).groupBy("concept", "grade")
                      .agg(F.count_distinct("identifier").alias("n")))
    played = (activity.where(F.trim(F.col("uid")) != "").select("uid", F.col("content_id").alias("identifier")).distinct()
              .join(content.select("identifier", F.explode(F.array_distinct("concepts")).alias("concept")), "identifier")
              .select("uid", "concept").distinct())
    return (played.join(concept_grades, "concept").groupBy("uid", "grade").agg(F.sum("n").alias("count")))


def level_recommendations(content: DataFrame, sessions: DataFrame, profiles: DataFrame, most: int = 20) -> DataFrame:
    """Per subject and school level of the learners, the ``most`` most played live contents,
    those made for the level first.

    A learner's ``standard`` is the level; 0 is kindergarten. Of equally popular contents
    the smaller id comes first."""
    levels = profiles.where(F.col("standard") >= 0).agg(F.collect_set("standard").alias("levels"))
    plays = sessions.groupBy("content_id").agg(F.count("*").alias("plays"))
    live = content.where((F.col("status") == "Live") & F.col("subject").isNotNull()).select(
        "subject", F.col("identifier").alias("content_id"), "grade_level").dropDuplicates(["content_id"])
    grade = F.when(F.col("level") == 0, F.lit("KG")).otherwise(F.concat(F.lit("Grade "), F.col("level").cast("string")))
    rows = live.join(plays, "content_id", "left").crossJoin(levels).withColumn("level", F.explode("levels")).select(
        "subject", "level", "content_id", F.coalesce("plays", F.lit(0)).alias("plays"),
        F.coalesce(F.array_contains("grade_level", grade), F.lit(False)).alias("at_level"))
    order = Window.partitionBy("subject", "level").orderBy(F.desc("at_level"), F.desc("plays"), "content_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
