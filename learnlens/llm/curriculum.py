"""Mixing sources to target weights that change in the course of training.

A source's weight at training time t in [0, 1] is a straight line around its
average: ``average * (1 + tilt * (2t - 1))``. Its integral says how many words
the source has given by time t; inverting it turns each document's place in its
source into a training position. Documents stand in hash order within a source,
so the mix is the same in every run and a source's topics are spread evenly.

A source gives at most ``passes`` times its words; what it cannot give is shared
out among the others by weight. Documents are taken whole: the one where the
target ends is taken if that brings the source nearer to its target, and left out
otherwise. Documents without words, and sources without any, have nothing to
take. Null sources form one source, the last in order. Repeated rows each count.
An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.common import boxed, row_key, text_of, word_count
from learnlens.runtime import store

#: Weight and tilt of the sources in order of their names, repeating: light sources
#: come early, heavy ones late.
WEIGHTS = (1, 2, 3)
TILTS = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights=WEIGHTS, tilts=TILTS, passes: int = 3) -> DataFrame:
    """Per source: its words, its target and its tilt.

    Sources are filled in proportion to their weights until full. Ordered by
    how soon they fill, the full ones come first, and the level at which the
    rest share what remains follows from running sums. The windows see one row
    per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    pick = lambda values: F.get(F.array(*[F.lit(float(v)) for v in values]), F.col("place"))
    ranked = sources.withColumn("place", place).withColumn("weight", pick(weights)).withColumn("tilt", pick(tilts)) \
        .withColumn("most", F.col("source_size") * float(passes)).withColumn("full_at", F.col("most") / F.col("weight"))
    everything = Window.partitionBy()
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return ranked.withColumn("level", level) \
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)) \
        .select("source", "source_size", "tilt", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def position_of(share: Column, tilt: Column) -> Column:
    """The training time by which a source has given ``share`` of its words."""
    flat = 1 - tilt
    return F.when(F.abs(tilt) < 1e-9, share).otherwise(F.abs((F.sqrt(flat * flat + 4 * tilt * share) - flat) / (2 * tilt)))


def mix_sources(docs: DataFrame, weights=WEIGHTS, tilts=TILTS, passes: int = 3, block_rows: int = 4096) -> DataFrame:
    """One row per document in order of its first training position: ``taken``
    words, and in ``copies`` the position and words of each pass that takes it.

    Running sums over a source go through blocks of about ``block_rows`` rows,
    so that no task holds a whole source.
    """
    sizes = store(docs.select("doc_id", "source", word_count(text_of()).alias("size"), row_key().alias("row_key")), "sizes")
    bits = max(0, math.ceil(math.log2(max(1, sizes.count() / block_rows))))
    block = F.shiftrightunsigned("row_key", 64 - bits) if bits else F.lit(0).cast("long")
    sizes = sizes.withColumn("block", block)
    targets = source_targets(sizes, weights, tilts, passes)
    of_source = Window.partitionBy("source").orderBy("block")
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words")) \
        .withColumn("start", F.sum("words").over(of_source) - F.col("words"))
    starts = blocks.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("block").alias("_block"), "start", "source_size", "target", "tilt")
    placed = sizes.join(starts, sizes["source"].eqNullSafe(starts["_source"]) & (sizes["block"] == starts["_block"]))
    in_block = Window.partitionBy("source", "block").orderBy("row_key", "doc_id")
    first = F.col("start") + F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")

    def copy(p):
        begin = F.col("first") + p * F.col("source_size")
        words = F.when(begin + F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(0).cast("long")
        share = F.least(F.lit(1.0), begin / F.col("target"))
        return F.struct(position_of(share, F.col("tilt")).alias("position"), words.alias("words"))

    copies = F.filter(F.array(*[copy(p) for p in range(passes)]), lambda c: c["words"] > 0)
    return placed.withColumn("first", first).withColumn("copies", copies).select(
        "doc_id", "row_key", "size", "source", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda a, c: a + c["words"]).alias("taken"),
        F.get("copies", F.lit(0))["position"].alias("position"), "copies").orderBy(F.col("position").asc_nulls_last(), "row_key")


def training_stream(docs: DataFrame, **settings) -> DataFrame:
    """The documents as training reads them: one row for each copy taken, in order of position."""
    taken = mix_sources(docs, **settings).where(F.col("taken") > 0).select(
        "row_key", "copies").dropDuplicates(["row_key"])
    copies = boxed(docs).withColumn("row_key", row_key("doc.")).join(taken, "row_key").withColumn("copy", F.explode("copies"))
    return copies.orderBy("copy.position", "row_key").select("doc.*")
