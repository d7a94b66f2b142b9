import json

from learnlens.operators.affinity import level_recommendations
from learnlens.operators.funnels import recommendation_funnels
from learnlens.operators.legacy_play import legacy_play_events, legacy_play_sessions, usage_by_group


def test_level_comes_before_popularity(spark):
    content = spark.createDataFrame([("a", "maths", "Live", ["Grade 1"]), ("b", "maths", "Live", ["Grade 2"]), ("c", "maths", "Live", None),
                                     ("d", "maths", "Draft", ["Grade 1"])], "identifier string, subject string, status string, grade_level array<string>")
    sessions = spark.createDataFrame([("b",), ("b",), ("c",)], "content_id string")
    profiles = spark.createDataFrame([("u", 1), ("v", None), ("w", -1)], "uid string, standard int")
    rows = level_recommendations(content, sessions, profiles, most=2).orderBy("rank").collect()
    assert [(r.level, r.content_id, r.plays, r.at_level) for r in rows] == [(1, "a", 0, True), (1, "b", 2, False)]


def test_use_by_groups_and_single_learners(spark):
    rows = [("g", "c", 0, 60_000, 60.0, 6), ("u", "c", 0, 30_000, 30.0, 1), (None, "c", 9, 40_000, 10.5, 0), ("g", None, 0, 5_000, 5.0, 0)]
    sessions = spark.createDataFrame([(*r, "Game") for r in rows], "uid string, content_id string, session_start long, session_end long, "
                                     "time_spent double, interact_count long, content_type string")
    profiles = spark.createDataFrame([("g", True), ("u", None), ("g", True)], "uid string, group_user boolean")
    got = {(r.content_id, r.group_user): (r.sessions, r.total_ts, r.avg_ts_session, r.interactions, r.avg_interactions_min, r.last_play)
           for r in usage_by_group(sessions, profiles).collect()}
    assert got == {("c", True): (1, 60.0, 60.0, 6, 6.0, 60_000), ("c", False): (2, 40.5, 20.25, 1, 1.48, 40_000), (None, True): (1, 5.0, 5.0, 0, 0.0, 5_000)}
