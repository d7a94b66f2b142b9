"""Comparing the members of large groups block by block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import join_hot


def block_pairs(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Deal each group out to pairs of blocks of about ``most`` rows, so that any two
    rows of a group meet under one (``group``, ``first``, ``second``). ``in_first``
    tells a row's block; where both blocks are the same it is true."""
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / most).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(*rows.columns), F.col("_blocks")).cast("int")
    return join_hot(rows, blocks, [group]).withColumn("_own", own) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumns({"first": F.least("_own", "_other"), "second": F.greatest("_own", "_other")}) \
        .withColumn("in_first", F.col("_own") == F.col("first")).drop("_own", "_other", "_blocks")


def local_roots(ids: np.ndarray, others: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each of ``ids`` and of ``others`` reaches over ``linked``,
    which says for each of ``ids`` with which of ``others`` it is linked."""
    far = np.iinfo(np.int64).max
    root, other = ids, others
    while True:
        new = np.minimum(root, np.where(linked, other, far).min(axis=1, initial=far))
        new_other = np.minimum(other, np.where(linked.T, new, far).min(axis=1, initial=far))
        if (new == root).all() and (new_other == other).all():
            return root, other
        root, other = new, new_other
