"""States of made-up objects."""

from pyspark.sql import functions as F

from learnlens.operators.object_states import merge_changes, object_changes
from learnlens.state import apply_once

SCHEMA = "eid string, object_type string, object_id string, state string, ets_ms long, mid string"


def changes(spark, *rows):
    events = spark.createDataFrame([("AUDIT", *r) if len(r) == 5 else r for r in rows], SCHEMA)
    return object_changes(events.withColumn("edata", F.struct("state", F.lit("before").alias("prevstate"))).withColumns(
        {"uid": F.lit("u"), "app_id": F.lit("app"), "channel": F.lit(None).cast("string")}))


def test_latest_state_whatever_the_order_of_batches(spark, tmp_path):
    one = changes(spark, ("Content", "a", "Draft", 10, "m1"), ("Content", "a", "Live", 30, "m2"), ("User", "a", "Created", 5, "m3"),
                  ("LOG", "Content", "a", "Retired", 99, "m4"), ("Content", " ", "Live", 1, "m5"), ("Content", "b", None, 1, "m6"), ("Content", "c", "Live", None, "m7"))
    two = changes(spark, ("Content", "a", "Review", 20, "m8"), ("Content", "b", "Draft", 7, "m9"), ("Content", "b", "Review", 7, "n1"))
    want = {("Content", "a", "Live"), ("User", "a", "Created"), ("Content", "b", "Review")}
    for name, batches in (("forth", [("1", one), ("2", two), ("1", one)]), ("back", [("2", two), ("1", one)])):
        for batch_id, batch in batches:
            states = apply_once(spark, str(tmp_path / name), batch_id, lambda known: merge_changes(known, batch))
        assert sorted((r.object_type, r.object_id, r.state) for r in states.collect()) == sorted(want)
