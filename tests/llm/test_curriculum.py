import re

import pytest

from learnlens.llm.curriculum import mix_sources, source_targets, training_stream


def targets_by_refilling(sizes, weights=(1, 2, 3), passes=3):
    """Share out, cap what is above, share the excess again, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        total, share = sum(weight[s] for s in open_), left
        for s in list(open_):
            target[s] += share * weight[s] / total
        left = 0.0
        for s in list(open_):
            if target[s] >= passes * sizes[s]:
                left += target[s] - passes * sizes[s]
                target[s] = float(passes * sizes[s])
                open_.remove(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 1000, "b": 10, "c": 20, None: 5}, {"a": 7}, {"a": 0, "b": 9}, {"a": 0}, {"Z": 100, "a": 1, "é": 1, "b": 1, "c": 1000, "d": 3},
])
def test_targets(spark, sizes):
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in source_targets(frame).collect()}
    assert got == pytest.approx(targets_by_refilling(sizes))


def rows():
    out = [(i, "word " * (i % 13), "abc"[min(i % 5, 2)]) for i in range(400)]
    return out + [(900, None, None), (901, "x y\x0bz w", None), (None, "q " * 9, "b"), (3, "word " * 3, "c"), (3, "word " * 3, "c")]


def test_each_source_gives_its_target(spark, make_docs):
    mix = mix_sources(make_docs(rows()), block_rows=50).collect()
    assert len(mix) == len(rows())
    by_source = {}
    for r in mix:
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(c.words for c in r.copies)
        assert all(c.words == r.size for c in r.copies)
        assert [c.position for c in r.copies] == sorted(c.position for c in r.copies)
        assert all(-1e-9 <= c.position <= 1 for c in r.copies)
        by_source.setdefault(r.source, []).append(r)
    for rs in by_source.values():
        assert sum(r.size for r in rs) == rs[0].source_size
        last = max(((c.position, c.words) for r in rs for c in r.copies), default=(0, 0))[1]
        over = sum(r.taken for r in rs) - rs[0].target
        assert over <= last / 2 and -over <= max(r.size for r in rs) / 2  # no nearer with the last one left out, or one more
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows()}
    assert {r.doc_id: r.size for r in mix} == size and size[901] == 3
    assert sorted(mix_sources(make_docs(rows()[::-1]), block_rows=50).select("doc_id", "taken").collect(), key=str) \
        == sorted(((r.doc_id, r.taken) for r in mix), key=str)


def test_heavy_sources_come_late(spark, make_docs):
    docs = make_docs([(i, "word " * 5, "abc"[i % 3]) for i in range(3000)])
    words = {"a": [0, 0], "c": [0, 0]}
    for r in mix_sources(docs).where("source != 'b'").collect():
        for c in r.copies:
            words[r.source][c.position >= 0.5] += c.words
    # A tilt of 0.5 gives 37.5 % of the words in the lighter half.
    assert words["a"][1] / sum(words["a"]) == pytest.approx(0.375, abs=0.02)
    assert words["c"][0] / sum(words["c"]) == pytest.approx(0.375, abs=0.02)


def test_stream_repeats_whole_documents(spark, make_docs):
    docs = make_docs([(1, "a b c d", "a"), (2, "e\nf  g h", "b")])
    texts = sorted((r.doc_id, r.text) for r in training_stream(docs).collect())
    # 8 words at 1 : 2 are 2.67 and 5.33: one document of 4 words each comes nearest.
    assert texts == [(1, "a b c d"), (2, "e\nf  g h")]
    docs = make_docs([(1, "a b c d", "a"), (2, "e\nf", "b")])
    # The targets are 2 and 4: half a document is as near as none, and "b" comes twice.
    assert sorted((r.doc_id, r.text) for r in training_stream(docs).collect()) == [(1, "a b c d"), (2, "e\nf"), (2, "e\nf")]
    assert training_stream(docs).columns == docs.columns
    assert training_stream(make_docs([])).count() == 0
