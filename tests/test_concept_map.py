"""The concept map's measures and recommendations, against plain versions over small made-up graphs."""

import json
import random
from collections import defaultdict

import numpy as np
import pytest

from learnlens.operators import centrality
from learnlens.operators.concept_recommend import LEAST_GAP, NOT_ASSESSED, WEIGHTS, concept_relevance, graph_recommendations, relevance_scores
from learnlens.operators.leaves import json_leaves

RELATION = "start_id string, end_id string, relation string, start_type string, end_type string"


def a_graph(spark, seed=1, n=30, links=60):
    """Concepts with cycles, repeated relations, self-loops and ends that are no concepts."""
    rng = random.Random(seed)
    nodes = [(f"c{i:02}", "Concept") for i in range(n)] + [("d1", "Dimension"), ("d2", "Dimension"), ("m", "Misconception")]
    pairs = [(f"c{rng.randrange(n - 4):02}", f"c{rng.randrange(n - 4):02}") for _ in range(links)]
    pairs += [pairs[0], ("c01", "c01"), ("d1", "c00"), ("d1", "c05"), ("d2", f"c{n - 1:02}"), ("c02", "m"), ("c03", "gone")]
    relations = [(a, b, "isParentOf", None, None) for a, b in pairs] + [("c00", "c09", "associatedTo", "Concept", "Concept")]
    return nodes, relations, spark.createDataFrame(nodes, "node_id string, node_type string"), spark.createDataFrame(relations, RELATION)


def ahead_of(nodes, relations):
    known = {i for i, t in nodes if t == "Concept"}
    out = {i: set() for i in known}
    for a, b, kind, _, _ in relations:
        if kind == "isParentOf" and a != b and a in known and b in known:
            out[a].add(b)
    return out


def all_shortest_paths(out, source):
    """Every shortest path from ``source``, by its end."""
    paths, latest = {source: [[source]]}, {source: [[source]]}
    while latest:
        more = defaultdict(list)
        for end, some in latest.items():
            for nxt in out[end]:
                if nxt not in paths:
                    more[nxt] += [[*p, nxt] for p in some]
        paths |= more
        latest = more
    del paths[source]
    return paths


@pytest.mark.parametrize("seed", [1, 2])
def test_path_centrality_counts_all_shortest_paths(spark, seed):
    nodes, relations, n, r = a_graph(spark, seed)
    out = ahead_of(nodes, relations)
    between, reach, near = defaultdict(float), {}, {}
    for source in out:
        ends = all_shortest_paths(out, source)
        reach[source], near[source] = len(ends), sum(1 / (len(p[0]) - 1) for p in ends.values()) / (len(out) - 1)
        for paths in ends.values():
            for path in paths:
                for inner in path[1:-1]:
                    between[inner] += 1 / len(paths)
    got = {x.concept_id: x for x in centrality.concept_path_centrality(n, r).collect()}
    assert set(got) == set(out) and sum(between.values()) > 0
    for c, x in got.items():
        assert x.reachable == reach[c] and x.closeness == pytest.approx(near[c]) and x.betweenness == pytest.approx(between[c])


def test_path_centrality_of_one_concept_and_of_none(spark):
    nodes = spark.createDataFrame([("a", "Concept"), ("p", "Plugin")], "node_id string, node_type string")
    relations = spark.createDataFrame([("a", "a", "isParentOf", None, None)], RELATION)
    assert [tuple(r) for r in centrality.concept_path_centrality(nodes, relations).collect()] == [("a", 0, 0.0, 0.0)]
    assert centrality.concept_path_centrality(nodes.where("node_id = 'p'"), relations).count() == 0


def test_distributions_are_scaled_and_interpolated(spark):
    nodes, relations, n, r = a_graph(spark)
    out = ahead_of(nodes, relations)
    rng = random.Random(3)
    values = {c: (rng.randint(0, 9), 0) for c in out}
    metrics = spark.createDataFrame([(c, *v) for c, v in values.items()], "concept_id string, some int, none int")
    groups = centrality.concepts_by_dimension(n, r)
    below = {d: {x for first in tops for x in [first, *all_shortest_paths(out, first)]} for d, tops in {"d1": ["c00", "c05"], "d2": ["c29"]}.items()}
    members = defaultdict(set)
    for x in groups.collect():
        members[x.dimension].add(x.concept_id)
    assert members == below
    for x in centrality.scaled_distributions(metrics, groups, "concept_id", "dimension").collect():
        scaled = [values[c][0] / 9 if x.metric == "some" else 0.0 for c in below[x.dimension]]
        assert x.concepts == len(scaled)
        assert [x.lowest, x.q1, x.median, x.q3, x.highest] == pytest.approx(list(np.percentile(scaled, [0, 25, 50, 75, 100])))
        assert x.position in (1, 2)


def plain_relevance(similarity, p, t):
    """One learner's scores over whole matrices."""
    n = len(p)
    rows = lambda m: m / m.sum(axis=1, keepdims=True)
    gaps = p[:, None] - p[None, :]
    parts = [similarity, rows(np.where(gaps > 0, gaps, LEAST_GAP)), rows(np.tile(t if t.sum() else np.ones(n), (n, 1))), rows(np.tile(np.where(p > 0, 1.0, NOT_ASSESSED), (n, 1)))]
    walk = sum(w / sum(WEIGHTS) * m for w, m in zip(WEIGHTS, parts))
    relevance = np.full(n, 1 / n)
    for _ in range(5):
        relevance = relevance @ walk
    return relevance


def test_relevance_matches_whole_matrices():
    rng = np.random.default_rng(1)
    similarity = rng.random((12, 12))
    similarity /= similarity.sum(axis=1, keepdims=True)
    p, t = rng.integers(0, 4, (9, 12)) / 4, rng.integers(0, 3, (9, 12)) * 10.0
    p[0], t[1] = 0, 0
    got = relevance_scores(similarity, p, t)
    assert np.allclose(got.sum(axis=1), 1)
    for i in range(len(p)):
        assert np.allclose(got[i], plain_relevance(similarity, p[i], t[i]))


def test_recommendations_near_assessed_concepts(spark):
    nodes, relations, n, _ = a_graph(spark, links=40)
    rng = random.Random(4)
    covers = [(f"t{rng.randrange(25):02}", f"c{rng.randrange(30):02}", "associatedTo", "Content", "Concept") for _ in range(50)]
    r = spark.createDataFrame(relations + covers + covers[:3], RELATION)
    proficiency = {(f"u{i % 5}", f"c{rng.randrange(30):02}"): rng.randint(1, 99) / 100 for i in range(20)} | {("u9", "m"): 0.5}
    rates = [(f"u{rng.randrange(9)}", f"t{rng.randrange(20):02}", 1.0, rng.randint(0, 3) / 2) for _ in range(60)]
    beside = defaultdict(set)
    for a, b, kind, _, _ in relations:
        if kind == "isParentOf" and a != b:
            beside[a].add(b)
            beside[b].add(a)
    concepts = {i for i, t in nodes if t == "Concept"}
    near = lambda a, b: a != b and {a, b} <= concepts and beside[a] & beside[b]
    want = []
    for u in {u for u, _ in proficiency}:
        found = []
        for t in {t for _, t, _, _ in rates}:
            own = [p for (v, c), p in proficiency.items() if v == u and any(near(c, b) for x, b, *_ in covers if x == t)]
            rate = np.mean([x[3] for x in rates if x[1] == t])
            if own:
                found.append((-round(float(np.mean(own) + rate), 6), t))
        want += [(u, i, t, -net) for i, (net, t) in enumerate(sorted(found)[:10], 1)]
    got = graph_recommendations(n, r, spark.createDataFrame([(*k, p) for k, p in proficiency.items()], "uid string, concept_id string, proficiency double"),
                                spark.createDataFrame(rates, "uid string, content_id string, total_ts double, mean_rate double")).collect()
    assert sorted((x.uid, x.rank, x.content_id, x.net) for x in got) == sorted(want) and want


def test_leaves_of_nested_texts(spark):
    texts = ['{"a": {"b": [1, {"c": "x\\ty"}, null, true, 1]}, "A": " "}', "[[], {}, [[2.5]]]", '"alone"', "null", "", None, "{broken", json.dumps({"k": "v"} | {"deep": [[[[{"e": False}]]]]})]
    got = json_leaves(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "id", "text").collect()
    want = {(0, "a.b", "1"), (0, "a.b.c", "x\ty"), (0, "a.b", None), (0, "a.b", "true"), (0, "A", " "), (1, "", "2.5"), (2, "", "alone"), (3, "", None), (7, "k", "v"), (7, "deep.e", "false")}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
