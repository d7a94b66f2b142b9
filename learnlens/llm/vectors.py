"""Near-duplicate vectors by cosine, found inside the cells of a spherical k-means.

Cells come from a bounded sample (``sample_rows``); every vector is then compared. A vector is
at home in the nearest cell and also visits the next ones, ``visits`` in all, so a linked pair
meets where one of the two visits the other. A pair counts once, at both of its ends, even if
it meets twice. Some links across the borders of many cells can be missed: 1 to 4 in 100 of
those just above the limit, and fewer of closer ones. With as many visits as cells there are
none. The work for each vector does not grow with the table, because cells do in number:
beyond ``most_cells``, each is divided by a second k-means, over distances from the centres.

Inside a cell, blocks of vectors at home are multiplied with blocks of all that are there, so a
crowded cell is shared out over many tasks. Equal vectors are compared once, as one vector with
a weight.

Vectors that are null, zero, of another length than most, or hold null or non-finite
components link with nothing. Repeated rows link with each other. Rows with a null id
are left out of comparisons and form no group. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.blocks import local_roots
from learnlens.llm.common import join_hot
from learnlens.llm.components import connected_components
from learnlens.runtime import store


def _unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def nearest_cells(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` centres nearest to each point, the nearest first."""
    score = points @ centres.T - (centres ** 2).sum(axis=1) / 2
    n = min(n, len(centres))
    some = np.argpartition(-score, n - 1, axis=1)[:, :n]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(score, some, axis=1), axis=1, kind="stable"), axis=1)


def fit_cells(points: np.ndarray, cells: int, spherical: bool = True, rounds: int = 10) -> np.ndarray:
    """Centres of a k-means over the rows of ``points``, of unit length if ``spherical``."""
    centres = points[np.random.default_rng(0).permutation(len(points))[:cells]]
    for _ in range(rounds):
        cell = nearest_cells(points, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, points)
        size = np.linalg.norm(sums, axis=1) if spherical else np.bincount(cell, minlength=len(centres))
        centres = np.where(size[:, None] > 1e-9, sums / np.maximum(size, 1e-9)[:, None], centres)
    return centres


def block_pairs(placed: DataFrame, block_rows: int) -> DataFrame:
    """Deal the rows of each cell out so that every vector at home meets every vector that
    is there: one group per (cell, first, second), where ``asks`` marks those at home."""
    counts = placed.groupBy("cell").agg(F.ceil(F.sum(F.col("home").cast("long")) / block_rows).cast("int").alias("homes"),
                                        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    pair = lambda first, second, asks: F.struct(first.alias("first"), second.alias("second"), F.lit(asks).alias("asks"))
    numbers = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asking = F.when(F.col("home"), F.transform(numbers("blocks"), lambda n: pair(own("homes"), n, True))).otherwise(F.array())
    present = F.transform(numbers("homes"), lambda n: pair(n, own("blocks"), False))
    return join_hot(placed, counts.where("homes > 0"), ["cell"]).withColumn("pair", F.explode(F.concat(asking, present))) \
        .select("cell", "pair.*", "id", "weight", "vector", "cells")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, cell_rows: int = 2000, most_cells: int = 4096,
                 visits: int = 6, sample_rows: int = 20000, block_rows: int = 2000) -> DataFrame:
    """One row per vector: ``n_links`` to other vectors at ``least_cosine`` or more,
    and ``component_id``, the smallest vec_id that it reaches over links."""
    usable = F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) \
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = store(vectors.select("vec_id", F.col("embedding").alias("vector")).withColumn("usable", F.coalesce(usable, F.lit(False)))
                 .withColumn("vector", F.when(F.col("usable"), F.col("vector"))).withColumn("key", F.xxhash64("vector")), "vectors")
    common = rows.where("usable").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    alone = lambda df: df.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if common is None:
        return alone(rows)
    size = common["size"]
    compared = F.col("usable") & (F.size("vector") == size)
    different = rows.where(compared).groupBy("key").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("vector").alias("vector"))
    sample = rows.where(compared).orderBy(F.xxhash64("vec_id", "key")).limit(sample_rows).select("vector").toArrow()
    unit = _unit_rows(sample.column(0).combine_chunks(), size)
    cells = math.ceil(common["count"] / cell_rows)
    centres = fit_cells(unit, min(most_cells, cells))
    apart = unit - centres[nearest_cells(unit, centres, 1)[:, 0]]
    parts = fit_cells(apart, min(most_cells, math.ceil(cells / most_cells)), spherical=False) if cells > most_cells else np.zeros((1, size))

    def place(batches):
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            unit = _unit_rows(batch.column("vector"), size)
            near = nearest_cells(unit, centres, visits)
            seen = np.hstack([near[:, [i]] * len(parts) + nearest_cells(unit - centres[near[:, i]], parts, visits) for i in range(near.shape[1])])
            row, place = np.repeat(np.arange(len(seen)), seen.shape[1]), seen.ravel()
            lists = pa.FixedSizeListArray.from_arrays(pa.array(seen[row].ravel()), seen.shape[1]).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row)).columns, pa.array(place), pa.array(seen[row, 0] == place), lists],
                                             [*batch.schema.names, "cell", "home", "cells"])

    def compare(table):
        asks = table.column("asks").to_numpy()
        unit = _unit_rows(table.column("vector").combine_chunks(), size)
        ids, weight, cell = table.column("id").to_numpy(), table.column("weight").to_numpy().astype(np.float64), table.column("cell")[0].as_py()
        seen = table.column("cells").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        linked = (unit[asks] @ unit[~asks].T >= least_cosine) & (ids[asks][:, None] != ids[~asks])
        # A visitor whose own cell is visited in return meets the vector there too: the lower cell has the pair.
        visitors = np.flatnonzero(seen[~asks, 0] != cell)
        i, j = np.nonzero(linked[:, visitors])
        home = seen[~asks, 0][visitors[j]]
        twice = (home < cell) & (seen[asks][i] == home[:, None]).any(axis=1)
        linked[i[twice], visitors[j[twice]]] = False
        back = np.zeros((~asks).sum())
        back[visitors] = weight[asks] @ linked[:, visitors]
        links = np.r_[linked @ weight[~asks], back].astype(np.int64)
        root, all_ids = np.concatenate(local_roots(ids[asks], ids[~asks], linked)), np.r_[ids[asks], ids[~asks]]
        some = (links > 0) | (root != all_ids)
        return pa.table({"id": all_ids[some], "root": root[some], "links": links[some]})

    kind = rows.schema["vector"].dataType.simpleString()
    placed = different.select("id", "weight", "vector").mapInArrow(place, f"id long, weight long, vector {kind}, cell long, home boolean, cells array<long>")
    found = store(block_pairs(placed, block_rows).groupBy("cell", "first", "second").applyInArrow(compare, "id long, root long, links long"), "vector-links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = different.select("key", "id", "weight").join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left") \
        .select("key", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return join_hot(rows.where(compared).select("vec_id", "key"), result, ["key"]).select("vec_id", "n_links", "component_id") \
        .union(alone(rows.where(~F.coalesce(compared, F.lit(False)))))
