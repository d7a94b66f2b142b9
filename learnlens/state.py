"""Stored state that batches update exactly once.

A state is a folder of versions, ``version=<n>/batch_id=<id>``. Applying a batch reads
the newest finished version, merges the batch into it and writes the next one; a batch
that some version already names is skipped. A run that fails leaves an unfinished
version without ``_SUCCESS``, which is ignored and then overwritten. Older versions stay
for whoever still reads them.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose paths match ``pattern``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose writing ended well."""
    return [marker.rsplit("/", 1)[0] for marker in matching(spark, f"{pattern}/_SUCCESS")]


def apply_once(spark: SparkSession, path: str, batch_id: str, merge: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """The state at ``path`` with the batch in it. ``merge`` gets the state so far, None at first."""
    versions = {}
    for folder in finished(spark, f"{path}/version=*/batch_id=*"):
        number, batch = re.search(r"version=(\d+)/batch_id=([^/]*)$", folder).groups()
        versions[int(number)] = (batch, folder)
    newest = max(versions, default=0)
    if batch_id not in {batch for batch, _ in versions.values()}:
        state = spark.read.parquet(versions[newest][1]) if newest else None
        versions[newest + 1] = (batch_id, f"{path}/version={newest + 1}/batch_id={batch_id}")
        merge(state).write.mode("overwrite").parquet(versions[newest + 1][1])
    return spark.read.parquet(versions[max(versions)][1])


def upsert(state: DataFrame, batch: DataFrame, keys: list[str], merged: dict[str, Callable]) -> DataFrame:
    """``state`` with the rows of ``batch`` merged in by key. ``merged`` combines the stored
    and the new value of a column where both exist; other columns of the state stay as they are."""
    s, b = state.alias("s"), batch.alias("b")
    on = [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    old = lambda c: F.col(f"s.{c}")
    new = lambda c: F.col(f"b.{c}")

    def value(c: str):
        if c not in merged:
            return F.coalesce(old(c), new(c)) if c in keys else old(c)
        return F.when(old(c).isNull(), new(c)).when(new(c).isNull(), old(c)).otherwise(merged[c](old(c), new(c)))

    return s.join(b, on, "full").select(*[value(c).alias(c) for c in state.columns])
