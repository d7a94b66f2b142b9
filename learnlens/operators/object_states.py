"""The latest known state of every object (content, textbook, user, ...), kept up to date by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["object_type", "object_id", "app_id", "channel"]
LATEST = ["state", "prevstate", "changed_by", "changed_at", "mid"]


def object_changes(events: DataFrame) -> DataFrame:
    """Each object's latest lifecycle event with a state; ties go to the greater message id. Objects
    without a type or id, and events without a time, are left out."""
    named = events.where((F.col("eid") == "AUDIT") & (F.trim("object_id") != "") & (F.trim("object_type") != "")
                         & (F.trim("edata.state") != "") & F.col("ets_ms").isNotNull())
    return _latest(named.select(*KEYS, F.col("edata.state").alias("state"), F.col("edata.prevstate").alias("prevstate"),
                                F.col("uid").alias("changed_by"), F.col("ets_ms").alias("changed_at"), "mid"))


def _latest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*LATEST), F.struct("changed_at", "mid")).alias("latest")).select(*KEYS, "latest.*")


def merge_changes(states: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Stored states with a batch of changes; a late event does not undo a newer state."""
    return changes if states is None else _latest(states.unionByName(changes))
