import itertools
import random

from learnlens.operators.cubes import cube_with_counts


def test_every_set_of_dimensions_has_its_sums_and_distinct_counts(spark):
    rng = random.Random(5)
    cells = {(rng.choice("xy"), rng.choice(["a", "b", "all", None]), rng.choice(["c", "d", ""]), rng.choice("efg")): rng.randrange(100) for _ in range(60)}
    df = spark.createDataFrame([(*k, n) for k, n in cells.items()], "day string, p string, q string, r string, n long")
    for blanks in (True, False):
        cube = cube_with_counts(df, ["day"], ["p", "q", "r"], ["n"], blanks)
        got = {tuple(row[c] for c in ("day", "p", "q", "r", "_g_p", "_g_q", "_g_r")): (row.n, row._n_p, row._n_q, row._n_r) for row in cube.collect()}
        want = {}
        for up in itertools.product((0, 1), repeat=3):
            groups = {}
            for (day, *values), n in cells.items():
                groups.setdefault((day, *["all" if u else v for u, v in zip(up, values)], *up), []).append((values, n))
            for key, members in groups.items():
                distinct = [len({v[i] for v, _ in members if v[i] is not None and (blanks or v[i])}) if u else 0 for i, u in enumerate(up)]
                want[key] = (sum(n for _, n in members), *distinct)
        assert got == want
        # Copies of a row for each set and distinct count would make the cube many times as large as its cells.
        assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
