"""Near-duplicate documents by DartMinHash over five-word shingles.

A document is a weighted set: its shingles, each weighing as often as it occurs.
Two documents are near-duplicates where the weighted Jaccard similarity, shared
weight over joint weight, is 0.8 or more.

Darts fall on the plane of weight and rank. The darts on a unit of an element's
weight come from its hash alone, with ranks that grow by random steps, so documents
that share the unit share its darts. A document needs only the darts up to a rank
at which each of its coordinates has probably been hit; it goes on where one was
not. The earliest dart of each coordinate is the signature. Two signatures agree in
a coordinate with a probability equal to the similarity. Work grows with the text
plus a constant, not with their product.

Documents that agree on a band of ``ROWS`` coordinates are candidates. Each is first
compared with the smallest id in its band, exactly, by its shingles. So a group of
copies costs one comparison for each member. Bands whose members are then still in
different groups are compared in blocks, all their members with one another.

Letter case and the kind of white space do not matter. Texts of fewer than five words
are one shingle. Texts without words, null ones included, are copies of each other.
Repeated rows get the same class. Rows with a null id get a null class and join no
group. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.blocks import block_pairs, local_roots
from learnlens.llm.bloom import build_filter, holds
from learnlens.llm.common import WORD, join_hot, text_of
from learnlens.llm.components import connected_components
from learnlens.runtime import store

BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
#: Words that one step of the signature code holds at once; a longer text is a step of its own.
STEP_WORDS = 1 << 18
MASK = 2**64 - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_units(words: np.ndarray, lengths: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The weight units of texts given as word hashes laid end to end: the text of each
    unit, and its hash. The n-th time that a shingle occurs is a unit of its own."""
    begin = np.cumsum(lengths) - lengths
    count = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    text = np.repeat(np.arange(len(lengths)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count) + begin[text]
    last = (begin + lengths - 1)[text]
    value = np.zeros(len(text), np.uint64)
    for i in range(width):
        inside = place + i <= last
        value = _mix(value * np.uint64(3) + np.where(inside, words.view(np.uint64)[np.minimum(place + i, last)], np.uint64(i)))
    of_text = _mix(value + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(of_text, kind="stable")
    new = np.r_[True, of_text[order][1:] != of_text[order][:-1]]
    times = np.empty(len(order), np.int64)
    times[order] = np.arange(len(order)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return text, _mix(value + times.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


def dart_signatures(text: np.ndarray, units: np.ndarray, n_texts: int, coordinates: int = COORDINATES) -> np.ndarray:
    """One row per text: for each coordinate the hash of its earliest dart. Texts without units keep zeros."""
    signature = np.zeros((n_texts, coordinates), np.uint64)
    weight = np.bincount(text, minlength=n_texts)
    darts = np.full(n_texts, coordinates * (np.log(coordinates) + 4))
    todo = weight > 0
    while todo.any():
        limit = (darts / np.maximum(weight, 1))[text]
        alive = np.flatnonzero(todo[text])
        rank, found, throw = np.zeros(len(alive)), [], 0
        while len(alive):
            throw += 1
            dart = _mix(units[alive] + np.uint64(throw * 0x9E3779B97F4A7C15 & MASK))
            rank = rank - np.log1p(-(dart >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            near = rank <= limit[alive]
            alive, rank, dart = alive[near], rank[near], _mix(dart[near])
            found.append((rank, text[alive] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64), dart))
        rank, at, dart = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(-rank, kind="stable")
        earliest = np.zeros(n_texts * coordinates, np.uint64)
        earliest[at[order]] = dart[order] | np.uint64(1)  # of equal places, the last one written stays
        earliest = earliest.reshape(n_texts, coordinates)
        full = todo & (earliest != 0).all(axis=1)
        signature[full] = earliest[full]
        todo &= ~full
        darts *= 2
    return signature


def _steps(batches):
    """Slices of the batches with about ``STEP_WORDS`` words, as (slice, word hashes, lengths)."""
    for batch in batches:
        lengths = np.diff(batch.column("words").offsets.to_numpy())
        step = np.cumsum(lengths) // STEP_WORDS
        for i in np.flatnonzero(np.r_[True, step[1:] != step[:-1]]) if len(step) else []:
            part = batch.slice(i, int((step == step[i]).sum()))
            yield part, part.column("words").flatten().to_numpy(), lengths[i:i + part.num_rows]


def _sign(batches):
    for part, words, lengths in _steps(batches):
        text, units = shingle_units(words, lengths)
        signature = dart_signatures(text, units, part.num_rows)
        band = np.zeros((part.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            band = _mix(band + signature[:, i::ROWS] * np.uint64(2 * i + 3))
        ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS)
        bands = pa.ListArray.from_arrays(ends, pa.array(band.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("copy"), bands], ["doc_id", "copy", "bands"])


def _alike(pairs: DataFrame, units: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose weighted Jaccard similarity is at least ``least``."""
    both = pairs.join(units.toDF("a", "of_a"), "a").join(units.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= least * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _similarities(units: pa.ListArray) -> np.ndarray:
    """The weighted Jaccard similarity of any two of the texts, given by their weight units."""
    weight = np.diff(units.offsets.to_numpy())
    text = np.repeat(np.arange(len(units)), weight)
    _, unit, times = np.unique(units.flatten().to_numpy(), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    text, column = text[times[unit] > 1], column[unit[times[unit] > 1]]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    shared = np.zeros((len(units), len(units)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        own = slice(*np.searchsorted(column, [low, low + 2048]))
        held = np.zeros((len(units), 2048), np.float32)
        held[text[own], column[own] - low] = 1
        shared += held @ held.T
    return shared / np.maximum(weight[:, None] + weight[None] - shared, 1)


def near_duplicates(docs: DataFrame, least: float = 0.8, block_rows: int = 500) -> DataFrame:
    """One row per document: doc_id and ``class_id``, the smallest doc_id that it reaches over near-duplicates."""
    words = F.transform(F.regexp_extract_all(F.lower(text_of()), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    hashed = docs.where("doc_id is not null").select("doc_id", words.alias("words"))
    signed = store(hashed.select("doc_id", F.xxhash64("words", F.size("words")).alias("copy"), "words")
                   .mapInArrow(_sign, "doc_id long, copy long, bands array<long>"), "signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    member = store(join_hot(signed, firsts, ["copy"]), "copies")
    in_band = member.where("doc_id = first").dropDuplicates(["doc_id"]).select("doc_id", F.explode("bands").alias("band"))
    leaders = in_band.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    banded = store(join_hot(in_band, leaders, ["band"]), "bands")
    pairs = store(banded.where("doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct(), "pairs")
    # Only documents that share a band need their shingles; the few others that the filter lets through do no harm.
    wanted = docs.sparkSession.sparkContext.broadcast(build_filter(banded.select(F.xxhash64("doc_id").alias("id")).distinct()))

    def shingles(batches):
        needed = (b.filter(pa.array(holds(wanted.value, b.column("id").to_numpy()))) for b in batches)
        for part, words, lengths in _steps(needed):
            text, units = shingle_units(words, lengths)
            ends = pa.array(np.r_[0, np.cumsum(np.bincount(text, minlength=part.num_rows))].astype(np.int32))
            values = pa.array((units >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, values)], ["doc_id", "units"])

    units = store(hashed.withColumn("id", F.xxhash64("doc_id")).mapInArrow(shingles, "doc_id long, units array<int>"), "shingles")
    # Rows that share an id may differ in text; the class is that of the first.
    units = units.dropDuplicates(["doc_id"]) if signed.groupBy("doc_id").count().where("count > 1").head(1) else units
    groups = connected_components(_alike(pairs, units, least))
    placed = banded.join(groups, F.col("doc_id") == F.col("node"), "left").select("band", "doc_id", F.coalesce("root", "doc_id").alias("root"))
    apart = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")) \
        .where("low < high and n > 2").select("band")
    rest = block_pairs(join_hot(placed, apart, ["band"]).drop("root"), "band", block_rows).join(units, "doc_id")

    def compare(table):
        ids = table.column("doc_id").to_numpy()
        root, _ = local_roots(ids, ids, _similarities(table.column("units").combine_chunks()) >= least)
        return pa.table({"a": ids[root != ids], "b": root[root != ids]})

    more = store(rest.groupBy("band", "first", "second").applyInArrow(compare, "a long, b long").distinct(), "links")
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more))
    return join_hot(member.select("doc_id", "first"), groups.withColumnRenamed("node", "first"), ["first"], "left") \
        .select("doc_id", F.coalesce("root", "first").alias("class_id")) \
        .union(docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents with the smallest doc_id of their class, once each, and those without an id."""
    groups = store(near_duplicates(docs, least), "classes")
    others = groups.where("doc_id != class_id").select("doc_id")
    repeated = groups.where("doc_id = class_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    single = docs.join(others.union(repeated).distinct(), "doc_id", "left_anti").select(*docs.columns)
    return single.union(docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))
