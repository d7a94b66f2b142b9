import datetime as dt
import json

from learnlens.operators.learning_reports import assessment_report, learner_retention, search_gaps


def ms(day, hour=12):
    return int(dt.datetime(*day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_retention_by_week(spark):
    sessions = [("a", "u1", ms((2026, 12, 6), 23)), ("a", "u1", ms((2026, 12, 7), 0)), ("a", "u1", ms((2026, 12, 8))), ("b", "u1", ms((2026, 12, 21))),
                ("a", "u2", ms((2026, 12, 1))), (None, "u3", ms((2026, 12, 14))), ("a", " ", ms((2026, 12, 28))), ("a", None, ms((2026, 12, 28)))]
    got = {(r.channel, str(r.cohort), r.weeks_later): (r.learners, r.active, r.retained_pct) for r in
           learner_retention(spark.createDataFrame(sessions, "channel string, uid string, session_start long")).collect()}
    cohort = lambda channel, day: [v for k, v in sorted(got.items(), key=str) if k[:2] == (channel, day)]
    assert cohort("a", "2026-11-30") == [(2, 2, 100.0), (2, 1, 50.0), (2, 0, 0.0), (2, 0, 0.0)]
    assert cohort("all", "2026-11-30") == [(2, 2, 100.0), (2, 1, 50.0), (2, 0, 0.0), (2, 1, 50.0)]
    assert cohort("b", "2026-12-21") == [(1, 1, 100.0)] and cohort(None, "2026-12-14") == [(1, 1, 100.0), (1, 0, 0.0)]
    assert cohort("all", "2026-12-14") == [(1, 1, 100.0), (1, 0, 0.0)] and len(got) == 13


def test_search_gaps(spark):
    rows = [("a", "d1", ms((2026, 12, 1), 20), "SEARCH", (0, {"query": " Maps\t"})), ("a", "d1", None, "SEARCH", (0, {"query": "maps", "dialcodes": "X1"})),
            ("a", None, ms((2026, 12, 1), 1), "SEARCH", (0, {"query": "MAPS"})), ("a", "d2", ms((2026, 12, 9)), "SEARCH", (3, {"query": "maps"})),
            ("a", "d3", ms((2026, 12, 9)), "SEARCH", (None, {"query": "maps"})), ("a", "d3", ms((2026, 12, 9)), "START", (0, {"query": "maps"})),
            (None, "d3", ms((2026, 12, 9)), "SEARCH", (0, {"query": " ", "dialcodes": None})), (None, "d3", ms((2026, 12, 9)), "SEARCH", (4, {"dialcodes": "found"})), ("a", "d", 1, "SEARCH", (0, None))]
    got = search_gaps(spark.createDataFrame(rows, "channel string, did string, ets_ms long, eid string, edata struct<size: int, filters: map<string, string>>")).collect()
    assert sorted(map(tuple, got)) == [("a", "qr", "x1", 1, 1, 100.0, 1, None), ("a", "text", "maps", 4, 3, 75.0, 1, dt.date(2026, 12, 2))]


def test_assessed_learners(spark):
    """Made-up learners: u1 and u2 have levels, u2 without a profile; u3 only answers."""
    def line(eid, uid, minute, **eks):
        return json.dumps({"eid": eid, "ver": "2.0", "uid": uid, "ets": 1796000000000 + 60000 * minute, "edata": {"eks": eks}})
    lines = [line("OE_LEVEL_SET", "u1", 1, category="MATH", current="L1"), line("OE_LEVEL_SET", "u1", 5, category="MATH", current="L2"), line("OE_LEVEL_SET", "u1", 5, category="MATH", current="L3"),
             line("OE_LEVEL_SET", "u2", 1, category="MATH", current="L1"), line("OE_LEVEL_SET", "u2", 9, category="MATH"), line("OE_LEVEL_SET", " ", 1, category="MATH", current="L1"),
             line("OE_ASSESS", "u1", 2, **{"pass": "YES", "length": "4"}), line("OE_ASSESS", "u1", 3, **{"pass": "No", "length": "7"}), line("OE_ASSESS", "u1", 4, **{"pass": "yes", "length": "long"}),
             line("OE_ASSESS", "u3", 2, **{"pass": "yes", "length": "4"}), "{broken", ""]
    table = spark.createDataFrame([("f", i, t) for i, t in enumerate(lines + lines[6:7])], "file_path string, line_no long, line string")
    profiles = spark.createDataFrame([("u1", 7, "female"), ("u3", 9, "male")], "uid string, age int, gender string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in assessment_report(table, profiles).collect()}
    first, second = (1, 100.0, 3, 66.67, 3.0, 5.5), (1, 100.0, 0, None, 0.0, None)
    half = lambda row: (row[0], 50.0, *row[2:])
    assert got == {("MATH", "L3", "7", "female"): first, ("MATH", "L3", "7", "all"): first, ("MATH", "L3", "all", "female"): first, ("MATH", "L3", "all", "all"): half(first),
                   ("MATH", "L1", "unknown", "unknown"): second, ("MATH", "L1", "unknown", "all"): second, ("MATH", "L1", "all", "unknown"): second, ("MATH", "L1", "all", "all"): half(second)}
