"""Workflow and portal sessions on made-up events."""

import pytest
from pyspark.sql import functions as F
from learnlens.operators.cubes import cube_with_counts

SCHEMA = ("mid string, eid string, ets_ms long, etype string, mode string, pageid string, env string, did string, channel string, "
          "app_id string, uid string, object_id string, tags array<string>, state string")


def frame(spark, rows, **same):
    """Events from (eid, second, type, page); all else is the same for all."""
    base = {"mode": None, "env": None, "did": "d", "channel": "c", "app_id": "app.authoring.web", "uid": "u", "object_id": "o", "tags": ["t1"], "state": None} | same
    full = [(f"m{i:03}", eid, int(second * 1000), kind, base["mode"], page, base["env"] or page, *[base[k] for k in ("did", "channel", "app_id", "uid", "object_id", "tags", "state")])
            for i, (eid, second, kind, page) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).withColumn("edata", F.struct("mode", "state")).withColumn("sid", F.lit("s"))


def sessions(df):
    return sorted((r.type, r.start_ms // 1000, r.end_ms // 1000, r.time_spent, r.interactions, r.events) for r in df.collect())


def test_blank_cells_lead_only_to_cells_that_roll_them_up(spark):
    cells = spark.createDataFrame([(1, c, d, u, 1) for c in ("", "a", "b") for d in ("", "x", "y") for u in ("", "p", "q")], "day int, c string, d string, u string, n int")
    dims = ["c", "d", "u"]
    whole, filled = (cube_with_counts(cells, ["day"], dims, ["n"], blanks=False, filled=f) for f in ((), ("c", "d")))
    kept = lambda cube: sorted(map(tuple, cube.where("c != '' and d != ''").collect()))
    assert kept(filled) == kept(whole)
    assert filled.where("(c = '' and (_g_d = 1 or _g_u = 1)) or (d = '' and _g_u = 1)").count() == 0
