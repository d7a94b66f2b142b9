"""Registered-tag filtering.

Only tags that are registered and active count; every row also belongs to the
pseudo tag ``all``.  The registry is a small dimension table, so the join is
left to Spark's size-checked broadcast (AQE) rather than forced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "all"


def active_tags(registry: DataFrame) -> DataFrame:
    return registry.where(F.col("active")).select(F.col("tag_id").alias("tag")).distinct()


def valid_tag_rows(rows: DataFrame, id_col: str, registry: DataFrame) -> DataFrame:
    """Distinct (id, tag) for registered active tags of each row's ``tags``."""
    t = (rows.select(id_col, F.explode("tags").alias("tag")).distinct())
    return t.join(active_tags(registry), "tag", "left_semi").select(id_col, "tag")


def with_all_tag(ids: DataFrame, id_col: str, tag_rows: DataFrame) -> DataFrame:
    """Tag rows plus one ``all`` row per id."""
    return tag_rows.unionByName(ids.select(id_col, F.lit(ALL).alias("tag")))


def by_tag(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Each row once per registered active tag in its ``tags``, and once as ``all``."""
    known = active_tags(registry).union(registry.sparkSession.range(1).select(F.lit(ALL))).distinct()
    own = F.array_union(F.coalesce("tags", F.array()), F.array(F.lit(ALL)))
    return rows.withColumn("tag", F.explode(own)).join(known, "tag", "left_semi")


def registered_tag_filter(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Per message id, the sorted distinct registered active tags of all its
    copies; an empty array when none."""
    ids = events.where(F.col("mid").isNotNull()).select("mid").distinct()
    valid = valid_tag_rows(events.where(F.col("mid").isNotNull()), "mid", registry)
    agg = valid.groupBy("mid").agg(F.array_sort(F.collect_set("tag")).alias("valid_tags"))
    return (ids.join(agg, "mid", "left")
            .select("mid", F.coalesce("valid_tags", F.array().cast("array<string>")).alias("valid_tags")))
