"""Which content a device is likely to spend time on.

The label of a device and a content that it played is the logarithm of the time spent.
Features describe the device by the content it played, and the content by its text and
its number of plays. A factorisation machine learns how the two go together. Its score
splits into a part for the device, a part for the content and a product of two short
vectors, so devices are compared with the catalogue by small matrix products, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import FMRegressionModel, FMRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import r2


def _mean(vector: str, size: int) -> Column:
    return F.array(*[F.avg(F.get(vector, F.lit(i))) for i in range(size)])


def content_features(usage: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per content: its text vector and the logarithm of its plays."""
    plays = usage.groupBy("content_id").agg(F.sum("sessions").alias("plays"))
    return vectors.join(plays, "content_id", "left").select(
        "content_id", F.concat("vector", F.array(F.log1p(F.coalesce("plays", F.lit(0))))).alias("of_content"))


def device_features(usage: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """Per device: the mean vector of the content it played, that of the last one, and how much it played."""
    played = usage.join(vectors, "content_id")
    return played.groupBy("did").agg(
        _mean("vector", size).alias("mean"), F.max_by("vector", F.struct("last_play", "content_id")).alias("last"),
        F.log1p(F.sum("sessions")).alias("plays")).select("did", F.concat("mean", "last", F.array("plays")).alias("of_device"))


def device_content_features(usage: DataFrame, vectors: DataFrame, size: int, test_percent: int = 20) -> DataFrame:
    """Per device and content played: features, label and whether the pair is held out.
    Held-out pairs take no part in the features of devices and contents."""
    pairs = usage.where("did is not null and total_ts > 0") \
        .withColumn("held_out", F.pmod(F.xxhash64("did", "content_id"), F.lit(100)) < test_percent)
    seen = pairs.where("not held_out")
    return pairs.join(device_features(seen, vectors, size), "did").join(content_features(seen, vectors), "content_id").select(
        "did", "content_id", "held_out", r2(F.log("total_ts")).alias("label"), F.concat("of_device", "of_content").alias("features"))


REGRESSORS = {
    "forest": lambda: RandomForestRegressor(numTrees=50, maxDepth=6, seed=7),
    "linear": lambda: LinearRegression(regParam=0.1, elasticNetParam=0.5),
    "factorisation": lambda: FMRegressor(factorSize=4, maxIter=100, stepSize=0.05, regParam=0.3, initStd=0.001, seed=7),
}


def fit(features: DataFrame, regressor: str):
    """The model of labels less their mean, and that mean: what a model knows little of is drawn to the mean, not to 0."""
    mean = features.agg(F.avg("label")).first()[0] or 0.0
    rows = features.select(array_to_vector("features").alias("features"), (F.col("label") - mean).alias("label"))
    return REGRESSORS[regressor]().fit(rows), float(mean)


def held_out_error(features: DataFrame, regressor: str) -> DataFrame:
    """One row: the error of a model on held-out pairs, beside that of always giving the mean."""
    train, test = features.where("not held_out"), features.where("held_out")
    model, mean = fit(train, regressor)
    apart = test.select(array_to_vector("features").alias("features"), (F.col("label") - mean).alias("label"))
    error = lambda df: RegressionEvaluator(metricName="rmse").evaluate(df)
    row = (regressor, train.count(), test.count(), error(model.transform(apart)), error(apart.withColumn("prediction", F.lit(0.0))))
    return features.sparkSession.createDataFrame([row], "model string, trained_on long, tested_on long, rmse double, mean_rmse double")


def split_score(model: FMRegressionModel, of_device: int) -> tuple:
    """The model as functions of device and content rows: constant parts, and vectors to multiply."""
    linear, factors = model.linear.toArray(), model.factors.toArray()

    def side(rows: np.ndarray, own: slice):
        sums = rows @ factors[own]
        return rows @ linear[own] + (sums**2 - rows**2 @ factors[own]**2).sum(axis=1) / 2, sums

    return lambda rows: side(rows, slice(0, of_device)), lambda rows: side(rows, slice(of_device, None)), model.intercept


def _block(key: str, blocks: int) -> Column:
    """The number of the block that a row belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _in_blocks(rows: DataFrame, key: str, own: str, other: str, blocks: dict) -> DataFrame:
    """``rows`` with the number of their block, once for each block of the other side."""
    return rows.withColumn(own, _block(key, blocks[own])).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))))


def recommend(devices: DataFrame, contents: DataFrame, played: DataFrame, model: FMRegressionModel, mean: float, limit: int = 10,
              block_rows: int = 8192) -> DataFrame:
    """The best ``limit`` contents for each device (did, of_device) that it has not played.

    ``contents`` (content_id, of_content) is the catalogue. Blocks of about ``block_rows`` devices
    meet blocks of as many contents, and the best of each block are merged, so no task holds the
    whole catalogue. Equal scores go in order of content_id.
    """
    schema = "did string, content_id string, score double"
    n_contents, width = contents.agg(F.count("*"), F.max(F.size("of_content"))).first()
    if not n_contents:
        return devices.sparkSession.createDataFrame([], "did string, rank long, content_id string, score double")
    blocks = {"device_block": -(-devices.count() // block_rows) or 1, "content_block": -(-n_contents // block_rows)}
    device_side, content_side, base = split_score(model, model.numFeatures - width)

    def score(some_devices: pa.Table, some_contents: pa.Table) -> pa.Table:
        parts = [pa.table({"did": pa.array([], pa.string()), "content_id": pa.array([], pa.string()), "score": pa.array([], pa.float64())})]
        if some_devices.num_rows and some_contents.num_rows:
            some_contents = some_contents.sort_by("content_id")
            names = some_contents.column("content_id").combine_chunks()
            constant, vectors = content_side(np.array(some_contents.column("of_content").to_pylist()))
            place = {name: i for i, name in enumerate(names.to_pylist())}
            for batch in some_devices.to_batches(max_chunksize=500):
                own, sums = device_side(np.array(batch.column("of_device").to_pylist()))
                scores = mean + base + own[:, None] + constant + sums @ vectors.T
                for i, seen in enumerate(batch.column("seen").to_pylist()):
                    scores[i, [place[c] for c in seen or [] if c in place]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :limit]
                row, rank = np.nonzero(np.take_along_axis(scores, best, axis=1) > -np.inf)
                chosen = best[row, rank]
                parts.append(pa.table({"did": batch.column("did").take(pa.array(row)), "content_id": names.take(pa.array(chosen)),
                                       "score": pa.array(scores[row, chosen])}))
        return pa.concat_tables(parts)

    keys = list(blocks)
    seen = played.groupBy("did", _block("content_id", blocks["content_block"]).alias("content_block")) \
        .agg(F.collect_set("content_id").alias("seen"))
    left = _in_blocks(devices.select("did", "of_device"), "did", *keys, blocks).join(seen, ["did", "content_block"], "left")
    right = _in_blocks(contents.select("content_id", "of_content"), "content_id", *keys[::-1], blocks)
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, schema)
    rank = F.row_number().over(Window.partitionBy("did").orderBy(F.desc("score"), "content_id"))
    return best.withColumn("rank", rank.cast("long")).where(F.col("rank") <= limit).select("did", "rank", "content_id", "score")
