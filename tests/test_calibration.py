import numpy as np
from pyspark.sql import functions as F

from learnlens.operators.calibration import abilities, item_calibration

SCHEMA = "mid string, uid string, item_id string, pass boolean, ets long"


def best_fit(right, answered):
    """Newton's method on all abilities and difficulties at once."""
    n, m = right.shape
    x = np.zeros(n + m)
    for _ in range(100):
        p = answered / (1 + np.exp(x[None, n:] - x[:n, None]))
        w = p * (1 - p) * answered
        gap = (right - p) * answered
        slope = np.concatenate([gap.sum(1), -gap.sum(0)]) - x
        curve = np.eye(n + m) + np.block([[np.diag(w.sum(1)), -w], [-w.T, np.diag(w.sum(0))]])
        x += np.linalg.solve(curve, slope)
    return x[n:]


def made_up_answers(seed=3, n=60, m=12):
    rng = np.random.default_rng(seed)
    answered = rng.random((n, m)) < 0.5
    answered[0] = True
    chance = 1 / (1 + np.exp(rng.normal(0, 2, m)[None, :] - rng.normal(0, 1, n)[:, None]))
    return (rng.random((n, m)) < chance) & answered, answered


def test_difficulties_are_those_of_the_best_fit_and_flip_with_the_answers(spark):
    right, answered = made_up_answers()
    rows = [(f"m{u}-{i}", f"u{u}", f"i{i:02}", bool(right[u, i]), 1000) for u, i in zip(*np.nonzero(answered))]
    responses = spark.createDataFrame(rows, SCHEMA)
    got = {r.item_id: r for r in item_calibration(responses).collect()}
    want = best_fit(right.astype(float), answered.astype(float))
    assert len(got) == 12
    for i, b in enumerate(want):
        r = got[f"i{i:02}"]
        assert abs(r.difficulty - b) < 1e-5
        assert r.learners == answered[:, i].sum()
        assert abs(r.correct_pct - 100 * right[:, i].sum() / answered[:, i].sum()) <= 0.00501
    flipped = item_calibration(responses.withColumn("pass", ~F.col("pass"))).collect()
    assert all(abs(r.difficulty + got[r.item_id].difficulty) < 1e-5 for r in flipped)


def test_only_first_answers_count(spark):
    rows = [("b", "u", "x", False, 20), ("a", "u", "x", True, 10), ("c", "u", "x", False, None), ("d", "u", "x", False, 0),
            ("e", "v", "x", False, None), ("f", "v", "x", True, 5), ("h", "w", "x", False, 7), ("g", "w", "x", True, 7),
            ("i", " ", "x", False, 1), ("j", None, "x", False, 1), ("k", "u", None, False, 1)]
    (row,) = item_calibration(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.item_id, row.learners, row.correct_pct) == ("x", 3, 100.0)
    assert row.difficulty < 0


def test_no_answers_give_no_items(spark):
    assert item_calibration(spark.createDataFrame([], SCHEMA)).collect() == []


def test_ability_of_a_learner_with_very_many_answers():
    correct = np.ones(100_000)
    (a,) = abilities(np.zeros(100_000), correct, np.array([0]))
    assert abs(a - (correct - 1 / (1 + np.exp(-a))).sum()) < 1e-5
