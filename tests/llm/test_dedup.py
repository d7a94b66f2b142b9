import random
from collections import Counter

import numpy as np
import pytest

from learnlens.llm import bloom, line_dedup
from learnlens.llm.components import connected_components
from learnlens.llm.near_dup import COORDINATES, dart_signatures, drop_near_duplicates, near_duplicates, shingle_units
from learnlens.llm.vectors import near_vectors


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(2000, 2001), (2001, 2002), (2002, 2000)]
    links += [(3000 + rng.randint(0, 80), 3000 + rng.randint(0, 80)) for _ in range(60)] + [(5, 5), (0, 1)]
    rng.shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in roots({x for link in links for x in link}, links).items() if n in got}
    assert {n for a, b in links if a != b for n in (a, b)} == set(got)


# Lines that are repeated, too short, or differ by case and outer white space.
LINE_ROWS = [
    (1, "Shared line one\nown line of one\nshort", "a"), (2, "  shared LINE one\t\nshort\n\nsecond own line", "a"), (3, None, "b"), (4, "", None),
    (5, "twice in here!\ntwice in here!", "b"), (None, "shared line one\nonly without id", "b"), (6, "ÉCOLE ÉCOLE\nx", "a"), (7, "école école\nx", "a"),
    (8, "École ÉcolE", "a"), (9, "école école\nÉcole École\n", "a"), (2, "another row of two\nown line of one", "a"),
    (None, "only without id", "b"), (5, "twice in here!", "b"), (10, "a\r\nshared line one\r\n", None),
]


def expected_lines(rows, least=10):
    low = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    key = lambda line: line.strip(line_dedup.SPACE).translate(low)
    number = lambda i: 2**63 - 1 if i is None else i
    holders = {}
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(number(i))
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least or min(holders[key(x)]) == number(i)]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("most_bits", [1 << 28, 1 << 13])
def test_line_dedup(spark, make_docs, monkeypatch, most_bits):
    monkeypatch.setattr(bloom, "MOST_BITS", most_bits)
    many = [(100 + i, f"unique text number {i}\nsame text in all of them\n{'n' * (i % 20)}", "a") for i in range(3000)]
    got = line_dedup.compare_lines(make_docs(LINE_ROWS + many)).select("doc.doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected_lines(LINE_ROWS + many), key=str)


def test_line_dedup_of_long_texts(spark, make_docs):
    """Two texts of many thousand lines, half of which they share."""
    rows = [(i, "\n".join(f"line {k} of {'both' if k % 2 else i} texts" for k in range(60000)), "a") for i in (1, 2)]
    got = {r.doc_id: r for r in line_dedup.compare_lines(make_docs(rows)).select("doc.doc_id", "n_dropped", "text").collect()}
    assert got[1].n_dropped == 0 and got[1].text == rows[0][1]
    assert got[2].n_dropped == 30000 and got[2].text == "\n".join(rows[1][1].split("\n")[::2])


def test_documents_without_own_lines_go(spark, make_docs):
    docs = make_docs([(1, "a line that is shared", "a"), (2, "a line that is shared\n ", "a"), (3, "", "a")])
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 3}
    assert line_dedup.drop_repeated_lines(make_docs([])).count() == 0


def jaccard(a, b, width=5):
    def shingles(text):
        words = (text or "").lower().split()
        return Counter(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)) if words)
    a, b = shingles(a), shingles(b)
    union = (a | b).total()
    return (a & b).total() / union if union else 1.0


def test_signatures_agree_as_often_as_sets():
    rng = np.random.default_rng(3)
    for share in (0.5, 0.8):
        agree = []
        for _ in range(60):
            same, own = rng.integers(0, 2**63, int(300 * share)), rng.integers(0, 2**63, (2, int(300 * (1 - share) / 2)))
            units = [np.r_[same, x].view(np.uint64) for x in own]
            signature = dart_signatures(np.repeat([0, 1], [len(u) for u in units]), np.concatenate(units), 2)
            agree.append((signature[0] == signature[1]).mean())
        assert np.mean(agree) == pytest.approx(share, abs=4 * np.sqrt(share * (1 - share) / 60 / COORDINATES))


def test_repeated_shingles_weigh_more():
    words = np.array([1, 2, 1, 2, 1, 2, 1, 1, 2, 1], np.int64)
    text, units = shingle_units(words, np.array([7, 3]), width=2)
    assert list(text) == [0] * 6 + [1] * 2 and len(set(units[:6])) == 6 and set(units[6:]) <= set(units[:6])


def near_rows():
    """Made-up documents: exact and near copies, chains, one shared passage, and odd rows."""
    rng = random.Random(5)
    new = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage = new(60)
    rows = []
    for i in range(300):
        base = new(rng.randint(5, 80)) + (passage if i % 3 == 0 else [])
        rows.append(" ".join(base))
        if i % 10 == 0:
            for _ in range(rng.randint(1, 12)):
                copy = list(base)
                for _ in range(rng.randint(0, 3)):
                    copy[rng.randrange(len(copy))] = "changed"
                rows.append(" ".join(copy))
    rows += ["one two", "One  TWO", "one two three", "", None, " \n", "long " * 9000, "long " * 9001]
    return [(i, t, "a") for i, t in enumerate(rows)]


def test_near_duplicates_match_all_pairs(spark, make_docs):
    rows = near_rows()
    links = [(a, b) for a, x, _ in rows for b, y, _ in rows if a < b and jaccard(x, y) >= 0.8]
    want = roots([i for i, _, _ in rows], links)
    docs = make_docs([*rows, rows[0], (None, rows[0][1], "a")])
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: r.class_id for r in got if r.doc_id is not None} == want
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id for r in left.collect()), key=str) == sorted([*set(want.values()), None], key=str)
    assert near_duplicates(make_docs([])).count() == 0


def test_band_members_that_the_first_does_not_resemble(spark, make_docs):
    """Documents 2 and 3 resemble each other but only share a passage with document 1."""
    rng = random.Random(8)
    passage = [f"p{i}" for i in range(200)]
    rest = [f"r{rng.random()}" for _ in range(100)]
    docs = make_docs([(1, " ".join(passage + [f"x{i}" for i in range(90)]), "a"), (2, " ".join(passage + rest), "a"),
                      (3, " ".join([*passage, *rest[:95], "a", "b"]), "a")])
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 2}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(1500, 16))
    near = unit[:300] + rng.normal(size=(300, 16)) * 0.06 * np.linalg.norm(unit[:300], axis=1, keepdims=True)
    crowd = unit[:1] + rng.normal(size=(400, 16)) * 0.03
    vectors = [list(map(float, v)) for v in np.vstack([unit, near, crowd, unit[5:6], unit[5:6] * 3])]
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string"),
                                             cell_rows=200, block_rows=150, visits=100).collect()}
    exact = np.array(vectors)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    np.fill_diagonal(linked, False)
    want = roots(range(len(rows)), zip(*np.nonzero(linked)))
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(len(rows))] == [*linked.sum(axis=1), *[0] * len(odd)]
    assert {i: r.component_id for i, r in got.items()} == want


@pytest.mark.parametrize("most_cells", [4096, 8])
def test_few_links_are_missed_where_vectors_visit_few_cells(spark, most_cells):
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(rng.normal(size=(8000, 64)) / np.sqrt(1 + np.arange(64) / 4))
    beside = rng.normal(size=first.shape)
    beside = unit(beside - (beside * first).sum(axis=1, keepdims=True) * first)
    cosine = rng.uniform(0.951, 0.999, (len(first), 1))
    vectors = np.vstack([first, cosine * first + np.sqrt(1 - cosine ** 2) * beside])
    linked = vectors @ vectors.T >= 0.95
    np.fill_diagonal(linked, False)
    want = linked.sum(axis=1)
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_rows=250, most_cells=most_cells).collect()}
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    pairs = [(i, int(j)) for i in range(len(first)) for j in np.flatnonzero(linked[i]) if want[i] == found[i] and want[j] == found[j]]
    assert all(got[i].component_id == got[j].component_id for i, j in pairs)


def test_vectors_without_any_to_compare(spark):
    rows = [(1, None), (2, [0.0, 0.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1), (2, 0, 2)]
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
