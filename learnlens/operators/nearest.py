"""The most similar texts of each row, through an index of cells.

Texts are weighted word lists, and similarity is the cosine of their weights. Equal texts are
compared once. A sketch of fixed length, into which each word adds its weight at a hashed place
and sign, puts every text in a cell of a k-means; the cells are fitted on a bounded sample. A text
looks through the ``visits`` cells nearest to it, where similarities are exact: each word's list of
texts adds to the scores. So a text meets a bounded number of others, however many there are.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.runtime import store

SKETCH = 512


def word_weights(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, words, weights) of unit length: occurrences times ln((1 + N) / (1 + df)) + 1. Texts without words are left out."""
    n = texts.count()
    words = texts.select(key, F.explode(F.split(F.lower(text), r"[ \t\r\n]+")).alias("word")).where("word != ''").groupBy(key, "word").agg(F.count("*").alias("times"))
    rarity = words.groupBy("word").agg((F.log((1 + n) / (1 + F.count("*"))) + 1).alias("rarity"))
    weighted = words.join(rarity, "word").groupBy(key).agg(F.array_sort(F.collect_list(F.struct("word", (F.col("times") * F.col("rarity")).alias("weight")))).alias("all"))
    length = F.sqrt(F.aggregate("all", F.lit(0.0), lambda total, w: total + w["weight"] * w["weight"]))
    return weighted.withColumn("length", length).select(key, F.col("all.word").alias("words"), F.transform("all", lambda w: w["weight"] / F.col("length")).alias("weights"))


def _sketches(words: list[list[str]], weights: list[list[float]]) -> np.ndarray:
    out = np.zeros((len(words), SKETCH))
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    place = np.array([zlib.crc32(w.encode()) for ws in words for w in ws], np.int64)
    np.add.at(out, (row, place % SKETCH), np.concatenate([*map(np.array, weights), []]) * np.where(place // SKETCH % 2, 1, -1))
    return out


def _nearest(sketches: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` cells nearest to each sketch, the nearest first."""
    apart = lambda part: (centres ** 2).sum(axis=1) / 2 - part @ centres.T
    return np.vstack([np.argsort(apart(sketches[i:i + 1000]), axis=1, kind="stable")[:, :n] for i in range(0, max(1, len(sketches)), 1000)])


def _fit(sketches: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    centres = sketches[np.random.default_rng(0).permutation(len(sketches))[:cells]]
    for _ in range(rounds):
        cell = _nearest(sketches, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sketches)
        rows = np.bincount(cell, minlength=len(centres))[:, None]
        centres = np.where(rows, sums / np.maximum(rows, 1), centres)
    return centres


def _scores(table: pa.Table, most: int) -> pa.Table:
    """The ``most`` best of the texts at home in a cell for each text that looks there."""
    ids, home = table.column("text_id").to_pylist(), table.column("home").to_numpy()
    words, weights = table.column("words").to_pylist(), table.column("weights").to_pylist()
    at_home = np.flatnonzero(home)
    lists: dict[str, tuple[list[int], list[float]]] = {}
    for place, i in enumerate(at_home):
        for word, weight in zip(words[i], weights[i]):
            places, held = lists.setdefault(word, ([], []))
            places.append(place)
            held.append(weight)
    lists = {word: (np.array(places), np.array(held)) for word, (places, held) in lists.items()}
    out = []
    for i, own in enumerate(ids):
        score = np.zeros(len(at_home))
        for word, weight in zip(words[i], weights[i]):
            if word in lists:
                places, held = lists[word]
                score[places] += weight * held
        best = np.argpartition(-score, min(most, len(score) - 1))[:most + 1] if len(score) else []
        out += [(own, ids[at_home[j]], score[j]) for j in best if score[j] > 0 and ids[at_home[j]] != own]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))] if out else
                    [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], ["text_id", "other", "similarity"])


def nearest_texts(texts: DataFrame, key: str, text: str, most: int = 10, cell_rows: int = 1000, visits: int = 14, sample_rows: int = 20000) -> DataFrame:
    """For each row of ``texts``, up to ``most`` others by similarity above 0: ``key``, rank, similar_id and similarity.
    Rows without words have none. ``key`` tells rows apart."""
    rows = store(word_weights(texts, key, text).withColumn("text_id", F.xxhash64("words", "weights")), "word-weights")
    first = Window.partitionBy("text_id").orderBy(key)
    members = rows.select("text_id", key).withColumn("place", F.row_number().over(first)).where(F.col("place") <= most + 1) \
        .groupBy("text_id").agg(F.array_sort(F.collect_list(key)).alias("members"))
    different = store(rows.groupBy("text_id").agg(F.first("words").alias("words"), F.first("weights").alias("weights")), "different-texts")
    n = different.count()
    sample = different.orderBy("text_id").limit(sample_rows).select("words", "weights").toArrow()
    cells = max(1, min(sample_rows // 4, math.ceil(n / cell_rows)))
    centres = _fit(_sketches(*(sample.column(c).to_pylist() for c in (0, 1))), cells) if n else np.zeros((1, SKETCH))

    def place(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            near = _nearest(_sketches(batch.column("words").to_pylist(), batch.column("weights").to_pylist()), centres, visits)
            row = np.repeat(np.arange(batch.num_rows), near.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(near.ravel()), pa.array(near.ravel() == near[row, 0])],
                                             [*batch.schema.names, "cell", "home"])

    seen = different.mapInArrow(place, "text_id long, words array<string>, weights array<double>, cell long, home boolean")
    # Those who look through a crowded cell are dealt out; each part has all texts at home there in blocks of its own.
    blocks = seen.groupBy("cell").agg(F.ceil(F.count_if("home") / (4 * cell_rows)).cast("int").alias("blocks"), F.ceil(F.count("*") / (20 * cell_rows)).cast("int").alias("parts")).where("blocks > 0")
    part = lambda c: F.pmod(F.xxhash64("text_id"), F.col(c)).cast("int")
    every = lambda c: F.sequence(F.lit(0), F.col(c) - 1)
    dealt = seen.join(blocks, "cell")
    asking = dealt.select("text_id", "words", "weights", "cell", part("parts").alias("part"), F.explode(every("blocks")).alias("block"), F.lit(False).alias("home"))
    asked = dealt.where("home").select("text_id", "words", "weights", "cell", F.explode(every("parts")).alias("part"), part("blocks").alias("block"), F.lit(True).alias("home"))
    found = asking.union(asked).groupBy("cell", "part", "block").applyInArrow(lambda t: _scores(t, most), "text_id long, other long, similarity double").distinct()
    best = Window.partitionBy("text_id").orderBy(F.desc("similarity"), "other")
    near = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    others = near.join(members.withColumnRenamed("text_id", "other"), "other").groupBy("text_id") \
        .agg(F.sort_array(F.collect_list(F.struct("similarity", "members")), asc=False).alias("others"))
    listed = rows.select(key, "text_id").join(members, "text_id").join(others, "text_id", "left")
    pairs = lambda ids, similarity: F.transform(ids, lambda i: F.struct(i.alias("similar_id"), similarity.alias("similarity")))
    beside = F.flatten(F.transform(F.coalesce("others", F.array().cast(others.schema["others"].dataType)), lambda o: pairs(o["members"], o["similarity"])))
    ranked = F.slice(F.filter(F.concat(pairs(F.col("members"), F.lit(1.0)), beside), lambda p: p["similar_id"] != F.col(key)), 1, most)
    return listed.select(key, F.posexplode(ranked).alias("place", "near")).select(key, (F.col("place") + 1).alias("rank"), "near.similar_id", "near.similarity")
