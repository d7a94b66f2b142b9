"""Quality rules: text statistics, and lines that a host repeats across its documents.

Templates, notices and link lists recur from page to page of one host. A line is
frequent where at least ``least`` of the host's different texts hold it, however
large the host is. Frequent lines go, and so does a document that keeps too
little text without them. Exact copies count as one text, and the first document
with a line keeps it, so no passage leaves the corpus altogether.

A null text is an empty one and fails the base rules. Documents with a null host
form a host of their own. Repeated rows get the same verdict. Other columns of
the input are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import SPACE, WORD, boxed, join_hot, let, row_key, text_of, unboxed
from learnlens.runtime import store

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def line_key(line: Column) -> Column:
    """A line's hash without outer white space and letter case; null for a blank line."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(bare != "", F.xxhash64(F.lower(bare)))


def _repeat_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that the text holds twice or more."""
    def covered(places):
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows):
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: let(F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.when(i > 0, F.get(s, i - 1)["h"]) == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"])), covered))

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    found = let(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
                lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found).otherwise(0).cast("long")


def text_statistics(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its base statistics and, per different line, hash and characters."""
    text = text_of()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return docs.select("doc_id", F.col(host).alias("host"), row_key().alias("row_key"), F.xxhash64(text).alias("text_key"),
                       F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"),
                       F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
                       (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols")).select(
        "doc_id", "host", "row_key", "text_key", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("line"), F.length(x).alias("chars"))).alias("lines"))


def frequent_lines(stats: DataFrame, least: int = 20) -> DataFrame:
    """Lines that ``least`` texts or more hold, by host, with the smallest doc_id that holds each."""
    held = stats.select("host", "text_key", "doc_id", F.explode("lines.line").alias("line"))
    counts = held.groupBy("host", "line", "text_key").agg(F.min("doc_id").alias("first")) \
        .groupBy("host", "line").agg(F.count("*").alias("n_texts"), F.min("first").alias("first"))
    return counts.where(F.col("n_texts") >= least).select("host", "line", "first")


def judge_documents(docs: DataFrame, host: str = "source", least: int = 20, remain: float = 0.25,
                    min_words: int = 20, repeat_percent: int = 30) -> DataFrame:
    """One row per document with its statistics, ``base_failed``, ``frequent``
    (hashes of the lines to remove) and ``kept``. A document is depleted, and
    not kept, where less than ``remain`` of its lines' characters is left."""
    # Numbered before they are stored: a second reading may divide the rows otherwise, as when an executor is lost.
    stats = store(text_statistics(docs, host).withColumn("row", F.monotonically_increasing_id()), "line-statistics")
    held = stats.select("row", "host", "doc_id", F.explode("lines").alias("l")).select("row", "host", "doc_id", "l.line", "l.chars")
    lost = join_hot(held, frequent_lines(stats, least), ["host", "line"]) \
        .where(~F.col("doc_id").eqNullSafe(F.col("first"))) \
        .groupBy("row").agg(F.sum("chars").alias("lost"), F.collect_set("line").alias("frequent"))
    chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda a, b: a + b)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return stats.withColumn("chars", chars).drop("lines").join(lost, "row", "left").select(
        "doc_id", "row_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        "frequent", (~failed & (F.col("chars") - F.coalesce("lost", F.lit(0)) >= remain * F.col("chars"))).alias("kept"))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that the rules keep, without their host's frequent lines."""
    verdicts = judge_documents(docs, **limits)
    changes = verdicts.where(~F.col("kept") | F.col("frequent").isNotNull()).select(
        "row_key", "kept", "frequent").dropDuplicates(["row_key"])
    left = F.filter(F.split("doc.text", "\n"), lambda x: ~F.coalesce(F.array_contains("frequent", line_key(x)), F.lit(False)))
    text = F.when(F.col("frequent").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    judged = boxed(docs).withColumn("row_key", row_key("doc.")).join(changes, "row_key", "left")
    return unboxed(judged.where(F.coalesce("kept", F.lit(True))), text)
