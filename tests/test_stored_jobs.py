"""Jobs that write: run again or restarted, they give the same rows."""

import datetime as dt

from pyspark.sql import functions as F

from learnlens.operators.facts import backfill_days
from learnlens.plans import facts, operations, pipelines


def rows(df):
    return sorted(map(str, df.collect()))


def test_backfill_goes_on_with_the_first_unfinished_day(spark, tmp_path):
    path = str(tmp_path / "days")
    daily = spark.createDataFrame([(dt.date(2026, 12, d), d) for d in (1, 1, 3, 4, 9)], "day date, n int")
    got = backfill_days(daily, "2026-12-01", "2026-12-02", path)
    assert sorted(map(tuple, got.collect())) == [(dt.date(2026, 12, 1), 1)] * 2
    # Finished days, the empty second one included, are not computed again.
    changed = daily.withColumn("n", F.when(F.col("day") <= "2026-12-02", F.raise_error(F.lit("day is done")).cast("int")).otherwise(F.col("n")))
    for _ in range(2):
        got = backfill_days(changed, "2026-12-01", "2026-12-04", path)
        assert sorted(r.n for r in got.collect()) == [1, 1, 3, 4]


def test_backfill_redoes_days_whose_input_was_corrected(spark, tmp_path):
    path = str(tmp_path / "days")
    daily = spark.createDataFrame([(dt.date(2026, 12, d), d) for d in (1, 2, 3)], "day date, n int")
    backfill_days(daily, "2026-12-01", "2026-12-03", path)
    backfill_days(daily.withColumn("n", F.col("n") * 10), "2026-12-02", "2026-12-02", path, again=True)
    assert sorted(r.n for r in backfill_days(daily, "2026-12-01", "2026-12-03", path).collect()) == [1, 3, 20]


def test_content_usage_is_merged_by_batch_and_read_by_period(spark, sf0001, tmp_path):
    path = str(tmp_path / "usage")
    one = rows(facts.content_usage_fact(spark, sf0001, path, "one"))
    assert one and rows(facts.content_usage_fact(spark, sf0001, path, "one")) == one
    two = facts.content_usage_fact(spark, sf0001, path, "two")
    total = lambda df: df.where("grain = 'all'").agg(F.sum("total_sessions")).first()[0]
    assert two.count() == len(one) and total(two) == 2 * total(facts.content_usage_fact(spark, sf0001))
    day = two.where("grain = 'day' and period between 20261201 and 20261203")
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "period#" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_export_is_written_whole(spark, sf001, tmp_path):
    out = str(tmp_path / "export")
    exported = pipelines.data_export(spark, sf001, out)
    n = exported.count()
    assert n > 0 and spark.read.json(f"{out}/json").count() == spark.read.csv(f"{out}/csv", header=True).count() == n
    manifest = {r.eid: r.output_count for r in spark.read.json(f"{out}/manifest").collect()}
    assert manifest["ALL"] == n and manifest["START"] == exported.where("eid = 'START'").count()


def test_fields_views_and_sync_days_are_written(spark, sf0001, tmp_path):
    fields = operations.extract_fields(spark, sf0001, str(tmp_path / "csv"))
    written = spark.read.csv(str(tmp_path / "csv"), header=True)
    assert written.columns == fields.columns and written.count() == fields.count()
    views = facts.precomputed_views(spark, sf0001, str(tmp_path / "views"))
    folders = views.select("window", "content_id").distinct().count()
    assert len(list((tmp_path / "views").glob("window=*/content_id=*"))) == folders > 0
    assert spark.read.parquet(str(tmp_path / "views")).count() == views.count()
    listed = pipelines.rebucket_by_sync_date(spark, sf0001, str(tmp_path / "days"))
    days = {str(r.sync_day): r["count"] for r in listed.groupBy("sync_day").count().collect()}
    for folder in (tmp_path / "days").glob("sync_day=*"):
        assert all(f.suffix == ".gz" for f in folder.glob("part-*"))
        assert spark.read.json(str(folder)).count() == days.pop(folder.name.split("=")[1])
    assert not days


def test_products_are_written_with_their_counts(spark, sf0001, tmp_path):
    counts = pipelines.run_products(spark, sf0001, str(tmp_path / "out")).collect()
    assert len(counts) == 3
    for r in counts:
        assert spark.read.parquet(str(tmp_path / "out" / r["product"])).count() == r["rows"] > 0
