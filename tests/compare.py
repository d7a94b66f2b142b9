"""Comparing the rows of a job with those of its SQL statement."""

import glob
import math
import os


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    for p in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(p)[:-len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, tol):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v / tol) * tol if tol else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, tol) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, tol)) for k, x in v.items()))
    return v


def assert_same_rows(got, want, tol=0.0, float_cols_tol=0.011):
    """Compare two lists of tuples as multisets; floats within a tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    key = lambda r: tuple(str(x) if not isinstance(x, float) else "" for x in r)
    g = sorted(got, key=key)
    w = sorted(want, key=key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert abs(float(x) - float(y)) <= float_cols_tol, (a, b)
            else:
                assert _norm(x, tol) == _norm(y, tol), (a, b)
