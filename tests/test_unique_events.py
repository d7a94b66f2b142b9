from pyspark.sql import functions as F

from learnlens.sources.tables import unique_events, unique_events_in_place


def test_only_repeated_events_are_moved(spark, tmp_path):
    event = lambda i, sync, eid="START": (i, eid, sync, 1)
    rows = [event(f"m{i}", i) for i in range(500)] + [event("m7", 1), event("m7", None), event("m9", 9, "END"), event(None, 5), event(None, 4)]
    spark.createDataFrame(rows, "mid string, eid string, sync_ms long, ets_ms long").coalesce(1).write.parquet(str(tmp_path / "events"))
    events = spark.read.parquet(str(tmp_path / "events"))
    got = unique_events_in_place(events)
    assert sorted(map(str, got.collect())) == sorted(map(str, unique_events(events).collect()))
    assert {r.mid: (r.eid, r.sync_ms) for r in got.where("mid in ('m7', 'm9') or mid is null").collect()} == {"m7": ("START", 1), "m9": ("END", 9), None: ("START", 4)}
    first = [r.mid for r in got.where(F.spark_partition_id() == 0).collect()]
    assert len(first) > 450 and first == sorted(first, key=lambda m: int(m[1:]))
