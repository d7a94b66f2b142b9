"""Dropping lines that several documents share, with two Bloom filters.

Most lines occur in one document only and need no comparison. One filter holds the
line hashes seen at least once, the other those seen at least twice. Only lines
whose hash the second filter may hold are shuffled: they are compared exactly, and
the document with the smallest id keeps the line.

The filters have a greatest size. With more lines than they can tell apart, more
lines are compared, and the result stays the same.

A line's key is the line without outer white space, with A to Z lower-cased. Keys
under ``least_chars`` code points never count. Null and empty texts are one empty
line. Rows with the same id are one document. Rows without an id are one document,
which comes after all others. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from learnlens.llm.bloom import build_filter, holds
from learnlens.llm.common import SPACE, WORD, boxed, join_hot, let, text_of, unboxed
from learnlens.runtime import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = 2**63 - 1


def line_key(line: Column, least_chars: int) -> Column:
    """The line's comparison key; null if it is too short to count."""
    bare = F.btrim(line, F.lit(SPACE))
    # lower() is fast but also changes other letters, so it serves ASCII lines only.
    low = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))
    return F.when(F.length(bare) >= least_chars, low)


@F.pandas_udf(ArrayType(IntegerType()))
def _places_left(hashes: pd.Series, repeated: pd.Series) -> pd.Series:
    """The places of the lines whose hash is not among ``repeated``; null where none is given."""
    return pd.Series([None if r is None else np.flatnonzero(~np.isin(h, r)).astype(np.int32) for h, r in zip(hashes, repeated)], dtype=object)


def repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Per document id (``id``), the hashes of the lines that an earlier document has too."""
    keys = F.array_distinct(F.transform(F.split(text_of(), "\n"), lambda x: line_key(x, least_chars)))
    lines = store(docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.explode(keys).alias("key")).where(F.col("key").isNotNull())
                  .select("id", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b")), "line-hashes")
    repeated = docs.sparkSession.sparkContext.broadcast(build_filter(lines.select("a"), twice=True))

    def suspects(batches):
        for batch in batches:
            yield batch.filter(pa.array(holds(repeated.value, batch.column("a").to_numpy())))

    suspected = store(lines.mapInArrow(suspects, lines.schema), "suspected-lines")
    first = suspected.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    return join_hot(suspected, first, ["a", "b"]).where("id > first").groupBy("id").agg(F.collect_set("a").alias("repeated"))


def compare_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """Each document as ``doc``, with ``n_lines``, ``n_dropped`` and the ``text`` that is left.
    A text that loses no line is unchanged; null becomes empty."""
    repeated = repeated_lines(docs, least_chars)
    text = text_of("doc.text")
    lines = F.split(text, "\n")
    hashes = F.transform(lines, lambda x: F.when(line_key(x, least_chars).isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(line_key(x, least_chars))))
    joined = boxed(docs).join(repeated, F.coalesce("doc.doc_id", F.lit(LAST_ID)) == repeated["id"], "left")
    left = joined.withColumn("left", _places_left(F.when(F.col("repeated").isNotNull(), hashes), "repeated"))
    return left.select(
        "doc", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("left"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("left").isNull(), text).otherwise(let(lines, lambda all_: F.array_join(F.transform("left", lambda i: F.get(all_, i)), "\n"))).alias("text"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier document has, and without the documents of which nothing is left."""
    left = compare_lines(docs, least_chars).where((F.col("n_dropped") == 0) | F.col("text").rlike(WORD))
    return unboxed(left, F.col("text"))
