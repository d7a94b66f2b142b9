import math
import random
from collections import Counter

import numpy as np
import pytest

from learnlens.operators.nearest import nearest_texts


def all_similarities(texts):
    counts = {i: Counter((t or "").lower().replace("\t", " ").replace("\n", " ").split(" ")) for i, t in texts}
    for c in counts.values():
        del c[""]
    df = Counter(w for c in counts.values() for w in c)
    place = {w: n for n, w in enumerate(df)}
    matrix = np.zeros((len(texts), len(place)))
    for row, (i, _) in enumerate(texts):
        for w, n in counts[i].items():
            matrix[row, place[w]] = n * (math.log((1 + len(texts)) / (1 + df[w])) + 1)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix /= np.where(length > 0, length, 1)
    return matrix @ matrix.T


@pytest.mark.parametrize("cell_rows", [1000, 40])
def test_most_of_the_ten_nearest_are_found(spark, cell_rows):
    """Made-up texts on several subjects, with copies, rows of one word, and rows without words."""
    rng = random.Random(1)
    subjects = [[f"s{s}w{w}" for w in range(30)] for s in range(20)]
    texts = [" ".join(rng.choices(rng.choice(subjects), k=rng.randint(2, 9)) + rng.choices(["Common", "words", "."], k=2)) for _ in range(1500)]
    texts += ["the SAME text"] * 40 + ["The same\ttext"] * 2 + ["alone", "", None, " \n "]
    rows = [(f"t{i:04}", t) for i, t in enumerate(texts)]
    true = all_similarities(rows)
    np.fill_diagonal(true, -1)
    got = nearest_texts(spark.createDataFrame(rows, "id string, about string"), "id", "about", cell_rows=cell_rows).collect()
    lists = {}
    for r in got:
        lists.setdefault(int(r.id[1:]), {})[r.rank] = (int(r.similar_id[1:]), r.similarity)
    hits = wanted = 0
    for i in range(len(rows)):
        best = [s for s in np.sort(true[i])[::-1][:10] if s > 1e-12]
        own = [lists.get(i, {})[k] for k in sorted(lists.get(i, {}))]
        assert len({j for j, _ in own}) == len(own) <= 10 and i not in {j for j, _ in own}
        assert all(s == pytest.approx(true[i, j]) for j, s in own) and [s for _, s in own] == sorted((s for _, s in own), reverse=True)
        wanted += len(best)
        hits += sum(s >= best[-1] - 1e-6 for _, s in own)
    assert hits >= 0.95 * wanted
    assert nearest_texts(spark.createDataFrame([], "id string, about string"), "id", "about").count() == 0
