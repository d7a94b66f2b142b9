"""The corpus operators over the tables of a folder, one result row per document, page or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm import archive, curriculum, extraction, line_dedup, line_frequency, near_dup, packing, secrets, sequences, sharding, vectors
from learnlens.llm.common import text_of
from learnlens.runtime import new_folder
from learnlens.sources.tables import read_table


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with equal payloads stored once, read the archive back and resolve it."""
    path = new_folder(spark, "warc")
    mark = archive.write_archive(read_table(spark, folder, "pages"), path)
    return archive.resolve_revisits(archive.read_archive(spark, path, mark))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with rising and falling source weights takes, and when."""
    mix = curriculum.mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "position", "copies")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the host-wide line rules for each document."""
    verdicts = line_frequency.judge_documents(read_table(spark, folder, "documents"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                           F.coalesce(F.size("frequent"), F.lit(0)).alias("n_frequent_lines"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to eight shards of near-equal bytes and list where each one went."""
    written = sharding.write_shards(read_table(spark, folder, "documents"), new_folder(spark, "shards"))
    return written.select("doc_id", "size", F.crc32(text_of().cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that an earlier document has too; counts and a digest of what is left."""
    left = line_dedup.compare_lines(read_table(spark, folder, "documents"))
    return left.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links, group and the one that stays of each group."""
    groups = vectors.near_vectors(read_table(spark, folder, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: the class of each, and the one that stays of each class."""
    groups = near_dup.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of known forms and random-looking tokens in each document."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KNOWN],
                        F.sha2(secrets.span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        secrets.span_list(F.sort_array(F.concat("known", "random"))).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extraction.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences: where each piece stands."""
    return packing.pack_documents(read_table(spark, folder, "documents")).drop("text")


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents packed into sequences of 2048: where each piece stands, and a digest of its tokens."""
    pieces = sequences.pack_sequences(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
