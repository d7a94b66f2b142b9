import pytest
from pyspark.sql import functions as F

from learnlens.functions.ecml import parse_body_text
from learnlens.functions.time import period_rows, week_code
from learnlens.operators import facts
from learnlens.operators.catalog import serendipity_limit
from learnlens.operators.filters import filter_events, sort_events


def test_filter_semantics(spark):
    # Made-up rows covering nulls, arrays and empty strings.
    rows = [("1", "a", ["x", "y"], 5.0), ("2", None, ["x"], 7.0), ("3", "", None, None), ("4", "b", [], 9.0)]
    df = spark.createDataFrame(rows, "id string, s string, tags array<string>, v double")

    def ids(filters):
        return sorted(r.id for r in filter_events(df, filters).collect())

    assert ids([("s", "EQ", "a")]) == ["1"]
    assert ids([("s", "NE", "a")]) == ["3", "4"]
    assert ids([("s", "NIN", ["a"])]) == ["2", "3", "4"]
    assert ids([("tags", "IN", ["x", "y"])]) == ["1"]
    assert ids([("tags", "NIN", ["x"])]) == ["3", "4"]
    assert ids([("s", "ISEMPTY")]) == ["2", "3"]
    assert ids([("v", "RANGE", (5.0, 7.0))]) == ["1", "2"]
    assert ids([]) == ["1", "2", "3", "4"]
    with pytest.raises(ValueError):
        filter_events(df, [("s", "LIKE", "a")])


def test_sort_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").cast("string").alias("mid"))
    out = sort_events(df.repartition(7), [F.col("k"), F.col("mid")]).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 5001))
    keys = [(r.k, r.mid) for r in out]
    assert keys == sorted(keys)


def test_period_codes(spark):
    row = spark.sql("SELECT DATE'2026-12-31' AS d").select(week_code(F.col("d")).alias("w"),
                                                          period_rows(F.col("d")).alias("p")).first()
    assert row.w == 2026753
    assert [(p.grain, p.period) for p in row.p] == [("day", 20261231), ("week", 2026753), ("month", 202612), ("all", 0)]


def _daily(spark, rows):
    return spark.createDataFrame(rows, "day date, app_id string, channel string, content_id string, tag string, "
                                       "total_ts double, total_sessions long, total_interactions long")


def test_fact_replay_is_idempotent_and_batches_add(spark):
    import datetime as dt
    d = dt.date(2026, 12, 1)
    b1 = facts.usage_partials(_daily(spark, [(d, "a", "c", "x", "all", 10.5, 2, 3)]), "b1")
    b2 = facts.usage_partials(_daily(spark, [(d, "a", "c", "x", "all", 4.25, 1, 1)]), "b2")
    once = facts.apply_batch(facts.apply_batch(None, b1), b2)
    twice = facts.apply_batch(once, b2)
    f1 = sorted(tuple(r) for r in facts.usage_facts(once).collect())
    f2 = sorted(tuple(r) for r in facts.usage_facts(twice).collect())
    assert f1 == f2
    day = [r for r in facts.usage_facts(once).collect() if r.grain == "day"][0]
    assert day.total_ts == 14.75 and day.total_sessions == 3 and day.avg_ts_session == 4.92


def test_metric_summary_recomputes_ratios(spark):
    s = spark.createDataFrame([(1, 20270101, 100.0, 3, 40), (2, 20270102, 43.89, 1, 13)],
                              "rank int, period int, total_ts double, total_sessions long, total_interactions long")
    r = facts.metric_summary(s).first()
    assert (r.total_ts, r.total_sessions, r.total_interactions) == (143.89, 4, 53)
    assert (r.avg_ts_session, r.avg_interactions_min) == (35.97, 22.1)


def test_serendipity_limit(spark):
    rows = [("a", f"b{i:02d}") for i in range(30)] + [("s", f"b{i:02d}") for i in range(12)]
    df = spark.createDataFrame(rows, "content_a string, content_b string")
    out = serendipity_limit(df, "content_a", "content_b", [F.col("content_b")]).collect()
    long = [r.content_b for r in sorted((r for r in out if r.content_a == "a"), key=lambda r: r.rank)]
    assert long == [f"b{i:02d}" for i in range(8)] + ["b22", "b23"]
    short = [r.content_b for r in sorted((r for r in out if r.content_a == "s"), key=lambda r: r.rank)]
    assert short == [f"b{i:02d}" for i in range(10)]


def test_body_parser():
    xml = ('<theme><manifest><media id="m0" type="image" src="/a/x.PNG" asset_id="as1"/>'
           '<media id="m1" type="sound" src="/a/y.mp3" assetId="as2"/></manifest>'
           '<stage id="s0"><plg.text id="t"/><audio asset="m0"/></stage><stage id="s1"/></theme>')
    doc = __import__("json").loads(parse_body_text(xml))
    assert [m["asset_id"] for m in doc["media"]] == ["as1", "as2"]
    assert doc["stages"] == 2 and doc["plugins"] == {"plg.text": 1, "audio": 1}
    js = '{"theme":{"manifest":{"media":[{"id":"m0","type":"video","src":"v.mp4"}]},"stage":[{"id":"s","plg.x":[{"id":1},{"id":2}]}]}}'
    doc = __import__("json").loads(parse_body_text(js))
    assert doc["media"][0]["asset_id"] == "m0" and doc["plugins"] == {"plg.x": 2}
    assert parse_body_text('<theme><manifest>') is None
    assert parse_body_text('{"theme": ') is None
    assert parse_body_text('') is None
