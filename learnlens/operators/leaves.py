"""Opening nested JSON texts down to their last values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.runtime import store


def json_leaves(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Each distinct leaf of the JSON in column ``text``: ``key``, its ``path`` of object keys joined by dots, and
    its ``value`` as text. All rows are opened one level at a time, until no object and no array is left.
    Texts that are not JSON have no leaves; neither have empty objects and arrays."""
    level = texts.select(F.col(key), F.array().cast("array<string>").alias("keys"), F.try_parse_json(text).alias("json")).where("json IS NOT NULL")
    found = []
    while True:
        level = store(level.withColumn("nested", F.schema_of_variant("json").rlike("^(OBJECT|ARRAY)<")), "json-level")
        found.append(level.where(~F.col("nested")).select(key, F.array_join("keys", ".").alias("path"), F.col("json").cast("string").alias("value")))
        nested = level.where("nested")
        if nested.isEmpty():
            break
        parts = nested.lateralJoin(texts.sparkSession.tvf.variant_explode(F.col("json").outer()).toDF("pos", "name", "part"))
        level = parts.select(key, F.when(F.col("name").isNull(), F.col("keys")).otherwise(F.concat("keys", F.array("name"))).alias("keys"), F.col("part").alias("json"))
    leaves = found[0]
    for more in found[1:]:
        leaves = leaves.union(more)
    return leaves.distinct()
