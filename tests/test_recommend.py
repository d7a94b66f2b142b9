import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from learnlens.operators import recommend


def played(spark):
    """Made-up plays: a device likes one of two kinds of content, which the text vector tells apart."""
    rng = random.Random(1)
    rows = []
    for d in range(60):
        for c in rng.sample(range(40), 12):
            liked = d % 2 == c % 2
            rows.append((f"d{d}", f"c{c:02}", rng.randint(0, 100), math.exp((5 if liked else 1) + rng.random() / 5), 1))
    usage = spark.createDataFrame(rows, "did string, content_id string, last_play long, total_ts double, sessions long")
    vectors = spark.createDataFrame([(f"c{c:02}", [1.0, 0.0] if c % 2 else [0.0, 1.0]) for c in range(40)], "content_id string, vector array<double>")
    return usage, vectors


def test_models_beat_the_mean_on_held_out_pairs(spark):
    features = recommend.device_content_features(*played(spark), 2).cache()
    assert features.where("held_out").count() > 50
    for model in ("forest", "factorisation"):
        r = recommend.held_out_error(features, model).first()
        assert r.rmse < r.mean_rmse, model


def test_split_score_is_the_models_own(spark):
    usage, vectors = played(spark)
    features = recommend.device_content_features(usage, vectors, 2, test_percent=0)
    model, mean = recommend.fit(features, "factorisation")
    devices, contents = recommend.device_features(usage, vectors, 2), recommend.content_features(usage, vectors)
    got = recommend.recommend(devices, contents, usage.where("did != 'd0'"), model, mean, limit=50)
    want = got.join(devices, "did").join(contents, "content_id").select("did", "content_id", "score", array_to_vector(F.concat("of_device", "of_content")).alias("features"))
    for r in model.transform(want).sample(0.05, seed=1).collect():
        assert r.score == pytest.approx(r.prediction + mean)
    counts = {r.did: r["count"] for r in got.groupBy("did").count().collect()}
    assert counts["d0"] == 40 and counts["d1"] == 28  # what d1 has played is left out
    ranks = [r.score for r in got.where("did = 'd1'").orderBy("rank").collect()]
    assert ranks == sorted(ranks, reverse=True) and np.isfinite(ranks).all()
    assert recommend.recommend(devices, contents.limit(0), usage, model, mean).count() == 0


def test_blocks_give_the_same_as_the_whole_catalogue(spark):
    usage, vectors = played(spark)
    model, mean = recommend.fit(recommend.device_content_features(usage, vectors, 2, test_percent=0), "factorisation")
    devices, contents = recommend.device_features(usage, vectors, 2), recommend.content_features(usage, vectors)
    best = lambda **size: sorted((r.did, r["rank"], r.content_id, round(r.score, 9)) for r in recommend.recommend(devices, contents, usage, model, mean, **size).collect())
    whole = best()
    assert len(whole) == 600 and best(block_rows=7) == whole


def test_catalogue_stays_out_of_the_driver(spark, monkeypatch):
    usage, vectors = played(spark)
    model, mean = recommend.fit(recommend.device_content_features(usage, vectors, 2, test_percent=0), "factorisation")
    devices, contents = recommend.device_features(usage, vectors, 2), recommend.content_features(usage, vectors)
    for name in ("toArrow", "toPandas", "collect"):
        monkeypatch.setattr(contents, name, lambda *_: pytest.fail("collected to the driver"))
    recommend.recommend(devices, contents, usage, model, mean)
