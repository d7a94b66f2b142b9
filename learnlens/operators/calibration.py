"""Difficulty of every item on one scale, whoever happened to answer it.

A learner of ability ``a`` answers an item of difficulty ``b`` correctly with probability
``1 / (1 + exp(b - a))``. Abilities and difficulties are those that fit all first answers best,
where half the sum of their squares counts against them; that fit is unique.

Given the difficulties, each learner's best ability depends on that learner's answers alone. So
every pass over the answers works out all abilities inside the tasks and sends back one slope
per item, and only the difficulties are searched for, by L-BFGS. The fit curves by at least 1 in
every direction, so no difficulty is further from the best one than the slopes' norm.

The driver and every task hold one number per item, which is why the number of items is limited.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.time import r2
from learnlens.runtime import store

#: Most items that one run takes: 80 MB for each vector of difficulties.
MOST_ITEMS = 10_000_000
MEMORY = 10  # steps that L-BFGS remembers


def first_answers(responses: DataFrame) -> DataFrame:
    """Whether each learner's first answer to each item was right. Answers without a time come
    last, ties go by message id. Answers without a learner or an item are left out."""
    time = F.when(F.col("ets") > 0, F.col("ets"))
    return responses.where((F.trim("uid") != "") & F.col("item_id").isNotNull()).groupBy("uid", "item_id").agg(
        F.min_by("pass", F.struct(time.isNull(), time, "mid")).alias("correct"))


def abilities(difficulty: np.ndarray, correct: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The best ability of each learner, whose answers begin at ``starts``: the number of right
    answers less the number expected. Newton steps, halving the bracket where one leaves it."""
    counts = np.diff(np.append(starts, len(correct)))
    low, high, ability = -counts.astype(float), counts.astype(float), np.zeros(len(starts))
    for _ in range(200):
        p = 1 / (1 + np.exp(difficulty - np.repeat(ability, counts)))
        slope = np.add.reduceat(correct - p, starts) - ability
        low, high = np.where(slope >= 0, ability, low), np.where(slope <= 0, ability, high)
        step = ability + slope / (1 + np.add.reduceat(p * (1 - p), starts))
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        moved = np.abs(step - ability).max()
        ability = step
        if moved < 1e-11:
            break
    return ability


def _slopes(learners: DataFrame, difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The misfit of the difficulties, its slope and a bound of its curvature for each item."""
    sent = learners.sparkSession.sparkContext.broadcast(difficulty)

    def fit(batches):
        for batch in batches:
            answers = batch.column(0)
            if not len(answers):
                continue
            flat = answers.flatten()
            place, correct = flat.field("place").to_numpy(), flat.field("correct").to_numpy(zero_copy_only=False).astype(float)
            starts = answers.offsets.to_numpy()[:-1] - answers.offsets[0].as_py()
            b = sent.value[place]
            ability = abilities(b, correct, starts)
            margin = np.repeat(ability, np.diff(np.append(starts, len(place)))) - b
            p = 1 / (1 + np.exp(-margin))
            misfit = (np.logaddexp(0, margin) - correct * margin).sum() + (ability ** 2).sum() / 2
            items, at = np.unique(place, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(items, -1), pa.int32()), pa.array(np.append(np.bincount(at, correct - p), misfit)),
                pa.array(np.append(np.bincount(at, p * (1 - p)), 0.0))], ["place", "slope", "curve"])

    rows = learners.select("answers").mapInArrow(fit, "place int, slope double, curve double") \
        .groupBy("place").agg(F.sum("slope").alias("slope"), F.sum("curve").alias("curve")).toPandas().sort_values("place")
    sent.destroy()
    misfit = rows["slope"].iloc[0] + (difficulty ** 2).sum() / 2
    return misfit, difficulty + rows["slope"].to_numpy()[1:], 1 + rows["curve"].to_numpy()[1:]


def _direction(slope: np.ndarray, curve: np.ndarray, steps: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The L-BFGS direction downhill from the latest steps and the changes of slope over them."""
    q, weights = slope.copy(), []
    for s, y in reversed(steps):
        weights.append(s @ q / (s @ y))
        q -= weights[-1] * y
    q /= curve
    if steps:
        s, y = steps[-1]
        q *= (s @ y) / (y @ (y / curve))
    for (s, y), w in zip(steps, reversed(weights)):
        q += s * (w - y @ q / (s @ y))
    return -q


def fit_difficulties(learners: DataFrame, items: int, tolerance: float = 2e-6, most_passes: int = 500) -> np.ndarray:
    """Difficulties of items 0 to ``items`` - 1, each within ``tolerance`` of the best fit."""
    at = np.zeros(items)
    misfit, slope, curve = _slopes(learners, at)
    steps, share = [], 1.0
    for _ in range(most_passes):
        norm = np.linalg.norm(slope)
        if norm <= tolerance:
            return at
        move = share * _direction(slope, curve, steps)
        new_misfit, new_slope, new_curve = _slopes(learners, at + move)
        # Close to the best fit, misfits differ by less than rounding; the slopes still tell.
        if new_misfit > misfit + 1e-4 * (move @ slope) and np.linalg.norm(new_slope) >= norm:
            share /= 2
            continue
        steps = [*steps, (move, new_slope - slope)][-MEMORY:]
        at, misfit, slope, curve, share = at + move, new_misfit, new_slope, new_curve, 1.0
    raise RuntimeError(f"no fit within {tolerance} after {most_passes} passes; the slopes' norm is {np.linalg.norm(slope)}")


def item_calibration(responses: DataFrame) -> DataFrame:
    """Per item the learners who answered it, the share that was right at first, and its difficulty."""
    spark = responses.sparkSession
    answers = store(first_answers(responses), "first-answers")
    items = answers.groupBy("item_id").agg(F.count("*").alias("learners"), F.count_if("correct").alias("right"))
    items = store(items.withColumn("place", F.row_number().over(Window.orderBy("item_id")) - 1), "items")
    count = items.count()
    if count > MOST_ITEMS:
        raise ValueError(f"{count} items; at most {MOST_ITEMS} can be put on one scale")
    # A learner has one answer per item, so the list is no longer than the item bank.
    learners = answers.join(items.select("item_id", "place"), "item_id").groupBy("uid").agg(
        F.collect_list(F.struct("place", "correct")).alias("answers"))
    difficulty = fit_difficulties(store(learners.select("answers"), "learner-answers"), count) if count else np.zeros(0)
    found = spark.createDataFrame(pa.table({"place": pa.array(np.arange(count), pa.int32()), "difficulty": pa.array(difficulty, pa.float64())}))
    return items.join(found, "place").select("item_id", "learners", r2(100 * F.col("right") / F.col("learners")).alias("correct_pct"), "difficulty")
