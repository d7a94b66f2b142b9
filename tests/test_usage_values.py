"""Small hand-built rows with the values that they must give."""

import datetime as dt

from pyspark.sql import functions as F

from learnlens.operators import cubes, filters, play

SESSION = "uid string, content_id string, session_id string, session_start long, session_end long, time_spent double, time_diff double"


def test_mean_gap_needs_a_next_session(spark):
    rows = [("one", "c", "a", 0, 5_000, 5.0, 5.0), ("two", "c", "b", 0, 1_000, 1.0, 1.0), ("two", "d", "c", 11_000, 12_000, 1.0, 1.0),
            ("two", "e", "d", 11_500, 20_000, 8.5, 8.5), (" ", "e", "e", 0, 1, 1.0, 1.0)]
    got = {r.uid: r for r in play.learner_activity(spark.createDataFrame(rows, SESSION)).collect()}
    assert set(got) == {"one", "two"}
    assert got["one"].mean_gap is None
    assert got["two"].mean_gap == 5.0  # gaps of 10 s and, for the overlap, 0 s
    assert got["two"].recent == ["e", "d", "c"] and got["two"].busy_hour == 0


LAUNCHES = "session_id string, did string, channel string, app_id string, start_ms long, end_ms long, contents array<string>, tags array<string>"


def test_wrong_answers_of_rows_without_a_channel(spark):
    answer = lambda mid, passed, response, tags=None: (mid, None, "c", "q", passed, 2.0, 1_796_000_000_000, response, tags)
    rows = [answer("a", False, "1:x"), answer("b", False, "1:x"), answer("c", False, ""), answer("d", True, "1:y", ["t1", "t1"])]
    responses = spark.createDataFrame(rows, "mid string, channel string, content_id string, item_id string, pass boolean, time_spent double, "
                                            "ets long, response string, tags array<string>")
    registry = spark.createDataFrame([("t1", True)], "tag_id string, active boolean")
    got = {r.tag: r for r in cubes.item_usage(responses, registry).collect()}
    assert got["all"].wrong_answers == {"1:x": 2, "": 1}
    assert (got["all"].attempts, got["all"].correct, got["all"].wrong, got["all"].total_ts) == (4, 1, 3, 8.0)
    assert (got["t1"].attempts, got["t1"].correct, got["t1"].wrong, got["t1"].wrong_answers) == (1, 1, 0, {})


def test_not_in_fails_without_a_list(spark):
    rows = spark.createDataFrame([("a",), (None,)], "eid string")
    assert filters.filter_events(rows, [("eid", "NIN", None)]).count() == 0
    assert filters.filter_events(rows, [("eid", "IN", None)]).count() == 0
    assert filters.filter_events(rows, [("eid", "NIN", ["b"])]).count() == 2


def test_sideloading_depth_is_the_mean_over_origins(spark):
    item = lambda content, origin, transfers, kind="CONTENT": (content, kind, origin, transfers)
    shares = [("a", "in", [item("c1", "o1", "0"), item("c1", "o1", "3"), item("c1", "o2", "1"), item("c1", None, "2.5"), item("c2", "o1", "x")]),
              ("b", "IN", [item("c1", None, "4", "content"), item("c3", "o1", "0"), item(None, "o1", "1"), item("c3", "o1", "0", "USER")]),
              ("c", "out", [item("c1", "o9", "9")])]
    rows = [(mid, "SHARE", direction, *zip(*items)) for mid, direction, items in shares]
    raw = spark.createDataFrame(rows, "mid string, eid string, dir string, ids array<string>, types array<string>, origins array<string>, hops array<string>")
    items = F.transform(F.arrays_zip("ids", "types", "origins", "hops"), lambda x: F.struct(
        x["ids"].alias("id"), x["types"].alias("type"), F.array(F.create_map(F.lit("transfers"), x["hops"])).alias("params"),
        F.struct(x["origins"].alias("id")).alias("origin")))
    events = raw.select("mid", "eid", F.lit(1).alias("ets_ms"), F.lit(1.0).alias("ets"), F.lit("ch").alias("channel"),
                        F.array().cast("array<string>").alias("tags"), F.struct("dir", items.alias("items")).alias("edata"))
    got = sorted(map(tuple, cubes.content_sideloading(events).collect()))
    # c1: the longest chains are 3 from o1, 1 from o2 and 4 from no origin; 2.5 is no count.
    assert got == [("c1", 1, 3, 2.67), ("c3", 1, 0, 0.0)]


def test_days_are_local(spark):
    # 18:30 UTC is midnight at +05:30.
    rows = [("AUDIT", float(dt.datetime(2026, 12, 1, 18, m, tzinfo=dt.timezone.utc).timestamp() * 1000)) for m in (29, 30, 31)]
    events = spark.createDataFrame(rows, "eid string, ets double").select(
        "eid", "ets", F.lit("c").alias("channel"), F.lit("Content").alias("object_type"), F.struct(F.lit("Live").alias("state"), F.lit("").alias("subtype")).alias("edata"))
    got = sorted((r.day, r["count"]) for r in cubes.lifecycle_audit_counts(events).collect())
    assert got == [(dt.date(2026, 12, 1), 1), (dt.date(2026, 12, 2), 2)]
