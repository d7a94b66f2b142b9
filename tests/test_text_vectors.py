import numpy as np

from learnlens.operators.catalog import textbook_snapshot
from learnlens.operators.text import lda_vectors, lsa_vectors


def test_lsa_keeps_the_angles_of_low_rank_documents(spark):
    # Documents over two groups of words that never mix: rank 2.
    weights = {"a": {"x": 1.0, "y": 2.0}, "b": {"x": 2.0, "y": 4.0}, "c": {"z": 3.0}, "d": {"x": 0.5, "y": 1.0, "z": 1.0}}
    rows = [(d, t, w) for d, ws in weights.items() for t, w in ws.items()]
    got = {r.content_id: np.array(r.vector) for r in lsa_vectors(spark.createDataFrame(rows, "content_id string, token string, weight double"), topics=2).collect()}
    full = {d: np.array([ws.get(t, 0.0) for t in "xyz"]) for d, ws in weights.items()}
    for a in full:
        assert np.isclose(np.linalg.norm(got[a]), 1)
        for b in full:
            assert np.isclose(got[a] @ got[b], full[a] @ full[b] / np.linalg.norm(full[a]) / np.linalg.norm(full[b]))
    assert lsa_vectors(spark.createDataFrame([], "content_id string, token string, weight double")).count() == 0


def test_topics_tell_subjects_apart(spark):
    rows = [(f"{s}{i}", [f"{s}{(i + k) % 9}" for k in range(6)], []) for s in "ab" for i in range(30)]
    got = {r.content_id: np.argmax(r.vector) for r in lda_vectors(spark.createDataFrame(rows, "content_id string, text_tokens array<string>, tag_tokens array<string>"), topics=2).collect()}
    assert len({t for d, t in got.items() if d[0] == "a"}) == 1 and got["a0"] != got["b0"]


def test_textbook_counts_each_path(spark):
    kinds = {"book": "TextBook", "u1": "TextBookUnit", "u2": "TextBookUnit", "s": "Story", "g": "Game", "empty": "TextBook"}
    content = spark.createDataFrame([(i, k, "Live", "me", "b", "m") for i, k in kinds.items()],
                                    "identifier string, content_type string, status string, created_by string, board string, medium string")
    links = [("book", "u1"), ("book", "u2"), ("u1", "s"), ("u2", "s"), ("u2", "g"), ("u2", "g")]
    relations = spark.createDataFrame([(*x, "hasSequenceMember") for x in links], "start_id string, end_id string, relation string")
    got = {r.textbook_id: r for r in textbook_snapshot(content, relations).collect()}
    assert (got["book"].units, got["book"].contents, got["book"].content_types, got["book"].per_unit) == (2, 3, ["Game", "Story"], 1.5)
    assert (got["empty"].units, got["empty"].contents) == (0, 0)
