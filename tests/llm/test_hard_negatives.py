import numpy as np
from pyspark.sql import functions as F

from learnlens.llm.hard_negatives import codes, mine_hard_negatives, rotate, score_bounds

SCHEMA = "vec_id long, label int, embedding array<double>, first string, score int"


def expected(rows, n=5, closeness=80):
    """Scores every anchor, each tenth id, with every row."""
    usable = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows
              if i is not None and label is not None and v and len(v) == 8 and all(x is not None and np.isfinite(x) for x in v)]
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-int(v @ vector), i, own) for i, own, v in usable if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:n]:
            fits = [(s, i) for s, i, own in scored if own != label and -closeness * score <= -100 * s <= -100 * score][:n]
            yield from ((anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1))


def test_matches_all_scores(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8)) + 0.5
    vectors[100:160] = vectors[5]  # ties
    rows = [(i, int(rng.integers(0, 4)) if i % 3 else 0, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(700, None, rows[0][2]), (710, 1, None), (720, 1, [1.0, None] * 4), (730, 1, [float("nan")] * 8), (740, 1, [float("inf")] * 8), (750, 1, [1.0, 2.0]),
             (760, 1, []), (None, 1, rows[0][2]), (770, 9, rows[0][2]), (780, 2, [0.0] * 8)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[20], rows[21]]], SCHEMA)
    got = mine_hard_negatives(docs, F.col("vec_id") % 10 == 0, row_block=100, anchor_block=20).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))


def test_nothing_to_mine(spark):
    anchor = F.col("vec_id") % 10 == 0
    for rows in ([], [(10, 1, None, "x", 1)], [(10, 1, [1.0, 2.0], "x", 1)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor).count() == 0


def test_bounds_hold_the_score():
    rng = np.random.default_rng(2)
    for size in (3, 64, 100):
        vectors, anchors = np.floor(rng.normal(size=(500, size)) * 256), np.floor(rng.normal(size=(40, size)) * 256)
        vectors[:40], vectors[40] = anchors, 0
        assert np.allclose(rotate(vectors) @ rotate(anchors).T, vectors @ anchors.T)
        low, high = score_bounds(anchors, *codes(vectors))
        score = anchors @ vectors.T
        assert (low <= score).all() and (score <= high).all() and (high - low).mean() < 1.5 * np.linalg.norm(anchors[0]) * np.linalg.norm(vectors[0])
