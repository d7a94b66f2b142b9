"""Usage by day, ISO week, month and all time, kept up to date batch by batch.

A ``Fact`` names the keys, the summed measures and the ids to count apart. A batch's rows
are summed per day first, then rolled up to periods and stored under the batch's name.
The fact is the sum over all stored batches, so applying a batch again replaces its own
part and changes nothing else. Ids are counted with mergeable sketches, to within about
1 % (one standard error). Ratios are computed last, from summed measures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from learnlens.functions.time import r2, ratio
from learnlens.operators.facts import SKETCH_BITS, explode_periods
from learnlens.operators.tags import ALL
from learnlens.runtime import deal, store
from learnlens.state import finished


@dataclass(frozen=True)
class Fact:
    """``times`` are seconds with two decimals, summed exactly. A ratio is (measure, divisor, factor)."""

    keys: Sequence[str]
    counts: Sequence[str] = ()
    times: Sequence[str] = ()
    distinct: Mapping[str, str] = field(default_factory=dict)
    ratios: Mapping[str, tuple[str, str, float]] = field(default_factory=dict)


def long_cube(cube: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """A daily cube as one row per number: fact, day, dims, measure and value.
    ``dims`` lists the keys as ``name=value``, and a null one by its name alone. Null numbers give no row."""
    dims = F.concat_ws("|", *[F.concat_ws("=", F.lit(k), F.col(k).cast("string")) for k in keys])
    numbers = [f.name for f in cube.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers])
    return cube.select(F.lit(name).alias("fact"), "day", dims.alias("dims"), F.inline(measures)).where("value is not null")


def long_fact(cube: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """``long_cube`` of a cube over ``local_periods``, with grain and period in place of the day."""
    return long_cube(cube, name, keys).select("fact", "day.grain", "day.period", "dims", "measure", "value")


def with_totals(rows: DataFrame, *dimensions: str) -> DataFrame:
    """Each row once per combination of its own value and ``all`` in the dimensions."""
    for d in dimensions:
        rows = rows.withColumn(d, F.explode(F.array(F.col(d), F.lit(ALL))))
    return rows


def _cents(c: str) -> Column:
    return F.sum(F.round(F.col(c) * 100).cast("long")).alias(c)


def batch_part(rows: DataFrame, fact: Fact) -> DataFrame:
    """One batch's rows (with ``day``) rolled up to periods, times in hundredths of a second."""
    daily = rows.groupBy("day", *fact.keys).agg(
        *[F.sum(c).alias(c) for c in fact.counts], *[_cents(c) for c in fact.times],
        *[F.hll_sketch_agg(F.col(i).cast("string"), SKETCH_BITS).alias(c) for c, i in fact.distinct.items()])
    daily = store(daily, "daily")
    # All days of a key meet in one task before they are repeated for their four periods, so that only daily rows move.
    return _merged(explode_periods(deal(daily, 4 * daily.count(), *fact.keys)), fact)


def _merged(parts: DataFrame, fact: Fact) -> DataFrame:
    return parts.groupBy("grain", "period", *fact.keys).agg(
        *[F.sum(c).alias(c) for c in (*fact.counts, *fact.times)], *[F.hll_union_agg(c).alias(c) for c in fact.distinct])


def apply_batch(spark: SparkSession, path: str, batch_id: str, rows: DataFrame, fact: Fact) -> DataFrame:
    """Store the batch and return the fact over all batches stored at ``path``."""
    batch_part(rows, fact).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    batches = finished(spark, f"{path}/batch_id=*")
    total = spark.read.parquet(*batches)
    if len(batches) > 1:  # within a batch, each key has one row per period
        total = _merged(total, fact)
    total = total.withColumns({c: F.col(c) / 100 for c in fact.times})
    total = total.withColumns({c: F.hll_sketch_estimate(c) for c in fact.distinct})
    return total.withColumns({name: r2(ratio(F.col(top), F.col(bottom)) * factor) for name, (top, bottom, factor) in fact.ratios.items()})


def with_most_frequent(fact: DataFrame, counted: DataFrame, keys: Sequence[str], value: str, count: str, name: str, most: int = 5) -> DataFrame:
    """``fact`` with a list of the values that ``counted`` has most often for its keys, the smaller
    first where they are equally frequent, and an empty one where it has none."""
    order = Window.partitionBy(*keys).orderBy(F.col(count).desc(), F.col(value))
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col(value).alias("value"))))["value"].alias(name))
    f, t = fact.alias("f"), top.alias("t")
    return f.join(t, [F.col(f"f.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "left").select(
        "f.*", F.coalesce(f"t.{name}", F.array().cast("array<string>")).alias(name))
