import datetime as dt
from learnlens.operators.snapshots import concept_history, snapshot_periods


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_snapshot_periods(spark):
    day = lambda *d: dt.datetime(*d, 12, tzinfo=dt.timezone.utc)
    rows_ = [("1", "Story", "Live", ["k", "k", "unknown"], day(2026, 12, 1), day(2026, 12, 3)), ("2", "Game", "Draft", ["k"], day(2026, 12, 3), None),
             ("3", "Game", "Draft", ["k"], day(2027, 1, 1), None), ("4", "Plugin", "Live", ["k"], day(2026, 12, 1), None)]
    content = spark.createDataFrame(rows_, "identifier string, content_type string, status string, concepts array<string>, created_on timestamp, last_published_on timestamp")
    nodes = spark.createDataFrame([("k", "Concept"), ("unknown", "Asset")], "node_id string, node_type string")
    history = concept_history(content, nodes)
    assert [r[1:] for r in rows(history.orderBy("day"))] == [(dt.date(2026, 12, 1), 1, 0), (dt.date(2026, 12, 3), 2, 1), (dt.date(2027, 1, 1), 3, 1)]
    got = {(r.grain, r.period): (r.total, r.total_start, r.published, r.published_start) for r in snapshot_periods(history, ["concept_id"], ["total", "published"]).collect()}
    assert got["month", 202612] == (2, 1, 1, 0) and got["day", 20261203] == (2, 2, 1, 1) and got["week", 2026753] == (3, 3, 1, 1)
    assert len(got) == 3 + 2 + 2
