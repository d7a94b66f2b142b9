from learnlens.operators.funnels import discovery_funnels, funnel_rollup

SCHEMA = ("mid string, eid string, ets_ms long, sync_ms long, channel string, did string, app_id string, uid string, "
          "cdata array<struct<id: string, type: string>>, eks struct<stageid: string, subtype: string>")


def frame(spark, rows):
    """Made-up events from (eid, second, links, screen, subtype) on one device."""
    return spark.createDataFrame([(f"m{i}", eid, 1000 + int(s * 1000), None, "c", "d", "a", "u", links, (screen, subtype))
                                  for i, (eid, s, links, screen, subtype) in enumerate(rows)], SCHEMA)


def test_journeys(spark):
    search, both, onboarding = [("s", "API")], [("s", "API"), ("r", "org.lesson.recommendation")], [("o", "onbrdng")]
    events = frame(spark, [
        ("GE_APP_START", 0, None, None, None), ("GE_INTERACT", 1, search, "ContentSearch", "SearchPhrase"), ("GE_INTERACT", 4, both, "ContentList", "ContentClicked"),
        ("GE_INTERACT", 5, both, "ContentDetail", "Other"), ("GE_LAUNCH_GAME", 9, both, None, None),
        ("GE_INTERACT", 10, onboarding, "Home-OnBoardingScreen", None), ("GE_INTERACT", 12, onboarding, "Home-OnBoardingScreen", "AddChild-Skipped"),
        ("GE_INTERACT", 13, [(None, "API")], "ContentSearch", "SearchPhrase"), ("GE_APP_START", 20, None, None, None),
        ("GE_LAUNCH_GAME", 21, search, None, None)])
    got = {r.journey: r for r in discovery_funnels(events).collect()}
    assert {j: (r.funnel, r.time_spent) for j, r in got.items()} == {"s": ("search", 7.0), "r": ("recommendation", 4.0), "o": ("onboarding", 2.0)}
    assert {s.stage: s["count"] for s in got["s"].stages} == {"list": 1, "select": 1, "download_start": 0, "download_done": 0, "play": 1}
    assert [s.stage for s in got["o"].stages if not s.reached] == ["add_child"]


def test_rollup(spark):
    stage = lambda *counts: [(s, n, n > 0) for s, n in zip(("list", "play"), counts)]
    rows = [("c", "d", "search", 2.0, stage(2, 1)), ("c", "d", "search", 3.5, stage(1, 0)), ("c", "d", "search", 1.0, stage(1, 0)), (None, "d", "explore", 1.0, stage(0, 1))]
    funnels = spark.createDataFrame(rows, "channel string, did string, funnel string, time_spent double, stages array<struct<stage: string, count: int, reached: boolean>>")
    got = {(r.funnel, r.stage): r for r in funnel_rollup(funnels).collect()}
    play = got["search", "play"]
    assert (play.funnels, play.total_ts, play.avg_ts, play["count"], play.reached, play.completion_pct, play.drop_off_pct) == (3, 6.5, 2.17, 1, 1, 33.33, 66.67)
    assert got["explore", "list"].drop_off_pct == 100.0
