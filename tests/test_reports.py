import random

from learnlens.operators.facts import used_contents
from learnlens.operators.reports import exit_precursors


def test_exit_precursors_match_brute_force(spark):
    # Made-up events for two users on one device, dense around quits so the
    # 60 s look-back crosses minute buckets.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        uid = rng.choice(["u1", "u2", None])
        eid = rng.choice(["INTERACT", "IMPRESSION", "END", "INTERACT"])
        etype = "app" if eid == "END" and rng.random() < 0.5 else "other"
        rows.append((f"m{i:04d}", eid, etype, rng.randrange(0, 600_000), uid, "d1"))
    df = spark.createDataFrame(rows, "mid string, eid string, etype string, ets_ms long, uid string, did string")
    got = {r.quit_mid: (r.preceding, r.interactions) for r in exit_precursors(df).collect()}
    want = {}
    for q in rows:
        if q[1] == "END" and q[2] == "app":
            prior = sorted((e for e in rows if e[4] == q[4] and e[5] == q[5] and q[3] - 60_000 <= e[3] < q[3]),
                           key=lambda e: (e[3], e[0]))[-10:]
            want[q[0]] = (len(prior), sum(1 for e in prior if e[1] == "INTERACT"))
    assert got == want
    # Pairs of quits and events are never joined, and no table is sent to all tasks.
    assert "Join" not in exit_precursors(df)._jdf.queryExecution().executedPlan().toString()


def test_contents_used_in_each_window(spark):
    views = spark.createDataFrame([("W", "a", "all", 1, 1.1, 1), ("W", "a", "all", 2, 2.2, 2), ("W", "a", "t", 2, 2.2, 2), ("W", "all", "all", 2, 9.0, 9),
                                   ("W", "unknown", "all", 2, 1.0, 1), ("V", "a", "all", 1, 1.1, 1)],
                                  "window string, content_id string, tag string, period int, total_ts double, total_sessions long")
    catalogue = spark.createDataFrame([("a", "Maps", "Game", None, None, ["Hindi"])],
                                      "identifier string, name string, content_type string, mime_type string, subject string, language array<string>")
    got = sorted((r.window, r.content_id, r["name"], r.total_ts, r.total_sessions) for r in used_contents(views, catalogue).collect())
    assert got == [("V", "a", "Maps", 1.1, 1), ("W", "a", "Maps", 3.3, 3)]
