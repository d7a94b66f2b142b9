import os

from compare import assert_same_rows, duck

from learnlens.plans import usage

SQL = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                   "learnlens", "operators", "play_sessions.sql")


def test_play_sessions_match_plain_window_sql(spark, sf001):
    got = [tuple(r) for r in usage.play_session_summary(spark, sf001).collect()]
    want = duck(sf001).sql(open(SQL).read()).fetchall()
    assert_same_rows(got, want)
