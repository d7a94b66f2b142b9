from pyspark.sql import functions as F

from learnlens.operators.play import play_boundary, play_session_events, play_sessions
from learnlens.operators.sessionize import sessionize
from learnlens.plans.usage import events


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bucket_size_does_not_change_sessions(spark, sf001):
    ev = events(spark, sf001).where((F.col("object_type") == "Content") & F.col("ets_ms").isNotNull())
    keys = ["channel", "uid", "sid", "ver"]
    carry = ("eid", "etype", "object_id")
    small = sessionize(ev, keys, play_boundary, carry, bucket_ms=60_000).select("mid", "session_id", "_gap_ms")
    large = sessionize(ev, keys, play_boundary, carry, bucket_ms=86_400_000 * 30).select("mid", "session_id", "_gap_ms")
    assert _rows(small) == _rows(large)


def test_gap_rule_across_buckets_and_null_keys(spark):
    # Made-up events for this test: a null channel key, tied times and a long quiet gap.
    rows = [
        ("m1", None, "d1", 1_000), ("m2", None, "d1", 1_000), ("m3", None, "d1", 7_200_000),
        ("m4", None, "d1", 7_200_500), ("m5", "c", "d1", 5_000),
    ]
    df = spark.createDataFrame(rows, "mid string, channel string, did string, ets_ms long")
    s = sessionize(df, ["channel", "did"], lambda prev: (F.col("ets_ms") - prev("ets_ms")) >= 1_800_000)
    got = {r.mid: (r.session_start_mid, r._gap_ms) for r in s.collect()}
    assert got["m1"] == ("m1", None)
    assert got["m2"] == ("m1", 0)
    assert got["m3"] == ("m3", 7_199_000)
    assert got["m4"] == ("m3", 500)
    assert got["m5"] == ("m5", None)


def test_play_rules_on_small_rows(spark):
    # Made-up player events: content change, START, END and idle gap handling.
    schema = ("mid string, eid string, ets_ms long, channel string, uid string, sid string, ver string, "
              "object_id string, object_type string, etype string, did string, app_id string, "
              "cdata array<struct<id:string,type:string>>, tags array<string>, "
              "edata struct<item: struct<id: string>>")
    base = ("ch", "u", "s", "3.0")
    rows = [
        ("a", "START", 0, *base, "c1", "Content", "content", "d", "app", None, [], (None,)),
        ("b", "INTERACT", 10_000, *base, "c1", "Content", "touch", "d", "app", None, [], (None,)),
        ("c", "ASSESS", 20_000, *base, "c1", "Content", None, "d", "app", None, [], (("q1",),)),
        ("d", "ASSESS", 700_001, *base, "c1", "Content", None, "d", "app", None, [], (("q1",),)),
        ("e", "INTERACT", 710_001, *base, "c2", "Content", "touch", "d", "app", None, [], (None,)),
        ("f", "END", 712_001, *base, "c2", "Content", "content", "d", "app", None, [], (None,)),
        ("g", "INTERACT", 713_001, *base, "c2", "Content", "touch", "d", "app", None, [], (None,)),
    ]
    df = spark.createDataFrame(rows, schema)
    s = {r.content_id + str(r.session_start): r for r in play_sessions(play_session_events(df), min_time_spent=0).collect()}
    first = s["c10"]
    assert first.time_spent == 20.0  # the 680 s gap is idle and counts 0
    assert first.attempts == 2 and first.interact_count == 1
    second = s["c2710001"]
    assert second.time_spent == 2.0 and second.session_end == 712_001
    assert s["c2713001"].time_spent == 0.0


def test_play_events_leave_their_payload_behind(spark):
    events = spark.createDataFrame([("m", "ASSESS", None, 1, "c", "u", "s", "1", "o", "Content", "i")],
                                   "mid string, eid string, etype string, ets_ms long, channel string, uid string, sid string, ver string, object_id string, object_type string, item string")
    found = play_session_events(events.withColumn("edata", F.struct(F.struct(F.col("item").alias("id")).alias("item"))))
    assert "edata" not in found.columns and found.first().item_id == "i"


def test_whole_and_split_keys_have_the_same_sessions(spark, sf001):
    ev = events(spark, sf001).where((F.col("object_type") == "Content") & F.col("ets_ms").isNotNull())
    found = lambda whole: _rows(sessionize(ev, ["channel", "uid", "sid", "ver"], play_boundary, ("eid", "etype", "object_id"), whole=whole)
                                .select("mid", "session_id", F.col("_gap_ms").cast("string"), "_new", "session_start_ms", "session_start_mid"))
    split = found(0)
    assert split and found(10) == split and found(10 ** 6) == split


def test_play_events_are_moved_once(spark):
    # Made-up events for this test: two sessions of one learner.
    rows = [(f"m{i}", "START" if i % 3 == 0 else "INTERACT", "content", i * 1000, "c", "u", "s", "1", "o", "Content", "d", "a", ["t"]) for i in range(6)]
    ev = spark.createDataFrame(rows, "mid string, eid string, etype string, ets_ms long, channel string, uid string, sid string, ver string, object_id string, "
                                     "object_type string, did string, app_id string, tags array<string>") \
        .withColumns({"cdata": F.lit(None).cast("array<struct<id:string,type:string>>"), "edata": F.struct(F.struct(F.lit("i").alias("id")).alias("item"))})
    sessions = play_sessions(play_session_events(ev))
    assert sorted((r.session_start, r.time_spent) for r in sessions.collect()) == [(0, 2.0), (3000, 2.0)]
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
