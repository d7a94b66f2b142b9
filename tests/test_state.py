import pytest
from learnlens.operators.play import merge_device_content_usage
from learnlens.state import apply_once

USAGE = "did string, content_id string, first_play long, last_play long, total_ts double, sessions long, interactions long, group_sessions long, individual_sessions long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batches_count_once_and_other_columns_stay(spark, tmp_path):
    path = str(tmp_path / "state")
    first = spark.createDataFrame([("d", "c", 5, 9, 1.5, 1, 2, 0, 1), (None, "c", 1, 1, 1.0, 1, 0, 0, 1)], USAGE)
    more = spark.createDataFrame([("d", "c", 2, 7, 2.25, 2, 3, 1, 1), ("e", "c", 1, 2, 3.0, 1, 0, 0, 1)], USAGE)
    with_note = lambda df: df.selectExpr("*", "'kept' as note")
    apply_once(spark, path, "one", lambda state: with_note(merge_device_content_usage(state, first)))
    for _ in range(2):  # the second time is a replay after a restart
        got = apply_once(spark, path, "two", lambda state: merge_device_content_usage(state, more))
    want = [(None, "c", 1, 1, 1.0, 1, 0, 0, 1, "kept"), ("d", "c", 2, 9, 3.75, 3, 5, 1, 2, "kept"), ("e", "c", 1, 2, 3.0, 1, 0, 0, 1, None)]
    assert rows(got) == sorted(want, key=str)
    assert rows(apply_once(spark, path, "one", lambda state: state)) == sorted(want, key=str)


def test_failed_batch_is_applied_again(spark, tmp_path):
    path = str(tmp_path / "state")
    apply_once(spark, path, "one", lambda state: spark.range(2))

    def broken(state):
        return state.selectExpr("if(id = 1, raise_error('broken on purpose'), id) as id")

    with pytest.raises(Exception, match="broken on purpose"):
        apply_once(spark, path, "two", broken)
    assert apply_once(spark, path, "two", lambda state: state.union(spark.range(5))).count() == 7
