"""Hard negatives for contrastive training, found by one-bit codes and scored exactly.

An anchor's positives are the rows of its label that score highest with it. A positive's
hard negatives are the highest rows of other labels that score no more than the positive,
and at least ``closeness`` percent of it. Scores are inner products of whole numbers.

Each vector is rotated at random and keeps one bit per dimension, the sign. Stored with the
code are how far the vector goes along its code and how far across. An anchor, rounded to
eight bits per dimension, meets a code by counting common bits. That gives its product with
the code, and so the score up to what the two vectors' parts across the code can add, which
Cauchy and Schwarz bound by the product of their lengths. Rows whose interval cannot reach
the result are left out; the others are scored in whole numbers. So nothing is missed.

Anchors and rows are dealt out in blocks, and each block of anchors meets each block of
rows in one task, which returns only the best few. Labels of any size are shared out so.

Rows take no part if their id, label or vector is null, if a component is null or not
finite, if their length is not the most common one, or if a component is so large that a
score might not fit a long. Rows that share an id count as one, that with the smallest label
and then vector. Ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.common import join_hot
from learnlens.runtime import store

PLANES = 8


def rotate(vectors: np.ndarray) -> np.ndarray:
    """The same random rotation of every row: signs and Hadamard transforms, three times.
    Rows are first filled up with zeros to a power of two, 64 at least."""
    rows, size = len(vectors), max(64, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((rows, size))
    out[:, :vectors.shape[1]] = vectors
    for signs in np.random.default_rng(0).choice([-1.0, 1.0], (3, size)):
        out *= signs
        half = 1
        while half < size:
            pairs = out.reshape(rows, -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            half *= 2
        out = out.reshape(rows, size) / math.sqrt(size)
    return out


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of each row in 64-bit words, and its lengths along and across its code."""
    turned = rotate(vectors)
    along = np.abs(turned).sum(axis=1) / math.sqrt(turned.shape[1])
    across = np.sqrt(np.maximum(0, (turned ** 2).sum(axis=1) - along ** 2))
    return np.packbits(turned > 0, axis=1).view(np.uint64), along, across


def score_bounds(anchors: np.ndarray, bits: np.ndarray, along: np.ndarray, across: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each of ``anchors`` with each coded vector."""
    turned = rotate(anchors)
    size = turned.shape[1]
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2 ** PLANES - 1), 1e-12)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    common = np.zeros((len(anchors), len(bits)), np.int64)
    for plane in range(PLANES):
        words = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
        for word in range(size // 64):
            common += np.bitwise_count(words[:, word, None] & bits[:, word]).astype(np.int64) << plane
    ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    with_code = (low * (2 * ones - size) + step * (2 * common - levels.sum(axis=1, dtype=np.int64)[:, None])) / math.sqrt(size)
    rounding = np.linalg.norm(turned - low - step * levels, axis=1)[:, None]
    length = np.linalg.norm(turned, axis=1)[:, None]
    beside = np.sqrt(np.maximum(0, length ** 2 - np.maximum(0, np.abs(with_code) - rounding) ** 2))
    margin = along * rounding + across * beside + 1e-9 * length * (along + across) + 1e-6
    return along * with_code - margin, along * with_code + margin


def _highest(values: np.ndarray, n: int) -> np.ndarray:
    """The n-th highest value of each row, or minus infinity where there are fewer."""
    if values.shape[1] < n:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, values.shape[1] - n, axis=1)[:, [values.shape[1] - n]]


def _coded(rows: DataFrame, size: int) -> DataFrame:
    """Vectors as packed 32-bit numbers, with their codes."""
    def code(batches):
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            bits, along, across = codes(vectors)
            pack = lambda a: pa.array([row.tobytes() for row in a], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pack(vectors.astype(np.int32)), pack(bits), pa.array(along), pa.array(across)],
                                             ["vec_id", "label", "asks", "vector", "code", "along", "across"])
    return rows.mapInArrow(code, "vec_id long, label long, asks boolean, vector binary, code binary, along double, across double")


def _meet(rows: DataFrame, anchors: DataFrame, key: str, row_block: int, anchor_block: int) -> DataFrame:
    """Every anchor beside every row with the same ``key``: a group (key, first, second) holds one block of each."""
    blocks = rows.groupBy(key).agg(F.ceil(F.count("*") / row_block).cast("int").alias("row_blocks")) \
        .join(anchors.groupBy(key).agg(F.ceil(F.count("*") / anchor_block).cast("int").alias("anchor_blocks")), key)
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = join_hot(anchors, blocks, [key]).withColumn("first", own("anchor_blocks")).withColumn("second", every("row_blocks"))
    asked = join_hot(rows, blocks, [key]).withColumn("second", own("row_blocks")).withColumn("first", every("anchor_blocks"))
    return asking.withColumn("asks", F.lit(True)).unionByName(asked.withColumn("asks", F.lit(False)), allowMissingColumns=True) \
        .drop("row_blocks", "anchor_blocks").groupBy(key, "first", "second")


def _scored(table: pa.Table, candidates):
    """Each anchor of ``table`` with the ids and exact scores of the rows that ``candidates`` leaves it, highest first."""
    number = lambda t, name: t.column(name).to_numpy()
    packed = lambda t, name, kind: np.frombuffer(b"".join(t.column(name).to_pylist()), kind).reshape(t.num_rows, -1)
    asking = table.filter(table.column("asks"))
    rows = table.filter(pa.compute.invert(table.column("asks")))
    if not (asking.num_rows and rows.num_rows):
        return
    anchors, vectors = packed(asking, "vector", np.int32).astype(np.int64), packed(rows, "vector", np.int32).astype(np.int64)
    if int(np.abs(anchors).max()) * int(np.abs(vectors).max()) * vectors.shape[1] < 2 ** 53:
        anchors, vectors = anchors.astype(np.float64), vectors.astype(np.float64)  # as exact, and faster
    ids, labels, own, own_label = number(rows, "vec_id"), number(rows, "label"), number(asking, "vec_id"), number(asking, "label")
    code = packed(rows, "code", np.uint64), number(rows, "along"), number(rows, "across")
    positives = asking.column("positives").to_pylist() if "positives" in table.column_names else [None] * len(own)
    for i in range(0, len(own), 32):
        part = slice(i, i + 32)
        low, high = score_bounds(anchors[part], *code)
        chosen = candidates(low, high, own[part, None] == ids, own_label[part, None] == labels, positives[part])
        for a, keep in enumerate(chosen, i):
            found = np.flatnonzero(keep)
            score = (vectors[found] @ anchors[a]).astype(np.int64)
            order = np.lexsort((ids[found], -score))
            yield own[a], positives[a], ids[found][order], score[order]


def mine_hard_negatives(vectors: DataFrame, anchor: Column, n_positives: int = 5, n_negatives: int = 5, closeness: int = 80, scale: int = 256,
                        row_block: int = 8192, anchor_block: int = 2048) -> DataFrame:
    """For each row that meets ``anchor`` and each of its positives, the hard negatives by rank. ``vectors`` has
    vec_id, a whole number as label, and embedding, whose components count as floor(``scale`` * x)."""
    numbers = F.transform("embedding", lambda x: F.when(~F.isnan(x), F.floor(x.cast("double") * scale).cast("double")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(anchor, F.lit(False)).alias("asks"), numbers.alias("vector")) \
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < 2 ** 31)))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if common is None:
        return vectors.sparkSession.createDataFrame([], found)
    largest = math.isqrt(2 ** 62 // common["size"])
    fits = F.forall("vector", lambda x: F.abs(x) <= float(largest))
    single = rows.where((F.size("vector") == common["size"]) & fits).groupBy("vec_id").agg(F.min(F.struct("label", "asks", "vector")).alias("row"))
    coded = store(_coded(single.select("vec_id", "row.*"), common["size"]), "vector-codes")
    anchors = coded.where("asks")

    def positives(table: pa.Table) -> pa.Table:
        def candidates(low, high, same, alike, _):
            low[same], high[same] = -np.inf, -np.inf
            return (high >= _highest(low, n_positives)) & ~same

        out = [(anchor_id, *pair) for anchor_id, _, ids, scores in _scored(table, candidates) for pair in zip(ids[:n_positives], scores[:n_positives])]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 3, ["anchor_id", "positive_id", "score"])

    def negatives(table: pa.Table) -> pa.Table:
        def candidates(low, high, same, alike, given):
            low[alike], high[alike] = -np.inf, -np.inf
            keep = np.zeros(low.shape, bool)
            for n in range(n_positives):
                score = np.array([[p[n]["score"] if n < len(p) else -1] for p in given], np.float64)  # no score below 0 has negatives
                surely = _highest(np.where(high <= score, low, -np.inf), n_negatives)
                keep |= (high >= np.maximum(surely, closeness / 100 * score - 1e-6 * np.abs(score))) & (low <= score) & (score >= 0)
            return keep & ~alike

        out = []
        for anchor_id, given, ids, scores in _scored(table, candidates):
            for p in given:
                first = np.searchsorted(-scores, -p["score"])
                for negative, score in zip(ids[first:first + n_negatives].tolist(), scores[first:first + n_negatives].tolist()):
                    if 100 * score >= closeness * p["score"]:
                        out.append((anchor_id, p["positive_id"], negative, p["score"], score))
        names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out)] or [pa.array([], pa.int64())] * 5, names)

    def best(df: DataFrame, group: list[str], score: str, other: str, n: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = _meet(coded, anchors, "label", row_block, anchor_block).applyInArrow(positives, "anchor_id long, positive_id long, score long")
    chosen = best(near, ["anchor_id"], "score", "positive_id", n_positives).groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_set(F.struct("positive_id", "score")).alias("positives"))
    every = lambda df: df.withColumn("everyone", F.lit(0))
    hard = _meet(every(coded), every(store(anchors.join(chosen, "vec_id"), "anchors")), "everyone", row_block, anchor_block) \
        .applyInArrow(negatives, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return best(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
