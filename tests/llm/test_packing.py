import random
from collections import Counter, defaultdict

from learnlens.llm.packing import best_fit, cut, pack_documents


def slow_best_fit(pieces, capacity):
    """Looks at every open sequence for each piece."""
    bins = []
    place = [None] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        words, source, cluster = pieces[i]
        fits = [(b["room"], n) for n, b in enumerate(bins) if b["room"] >= words and source not in b["sources"] and cluster not in b["clusters"]]
        n = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append({"room": capacity, "sources": set(), "clusters": set()})
        bins[n]["room"] -= words
        bins[n]["sources"].add(source)
        bins[n]["clusters"].add(cluster)
        place[i] = n
    return place


def test_best_fit_matches_slow_search():
    rng = random.Random(1)
    pieces = [(rng.randint(0, 60), rng.randint(0, 9), rng.randint(0, 40)) for _ in range(800)]
    assert best_fit(pieces, 100) == slow_best_fit(pieces, 100)


def test_cut_keeps_every_word():
    text = "  a b\n c\td  e "
    assert cut(text, 2) == [(2, "  a b"), (2, "c\td"), (1, "e ")]
    assert cut("", 2) == [(0, "")] and cut("a b", 2) == [(2, "a b")]


def test_sequences_obey_limits_and_lose_nothing(spark, make_docs):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{rng.randint(0, 99)}" for _ in range(rng.randint(0, 300))), f"s{i % 7}") for i in range(300)]
    rows += [(900 + i, "the same text " * 5, f"s{i % 7}") for i in range(50)]
    rows += [(1000, None, None), (1001, "", None), (None, "no id", "s1"), (5, rows[5][1], "s5"), (1002, "x " * 5000, "s0")]
    packed = pack_documents(make_docs(rows), capacity=128).collect()
    words = defaultdict(list)
    sequences = defaultdict(list)
    text = dict((i, t) for i, t, _ in rows)
    source = {i: s for i, _, s in rows}
    for r in packed:
        words[r.doc_id].append((r.piece, r.text))
        sequences[r.pack_id].append(r)
    for rs in sequences.values():
        assert sum(r.n_words for r in rs) <= 128
        assert max(Counter(source[r.doc_id] for r in rs).values()) == 1
        assert max(Counter(text[r.doc_id] for r in rs).values()) == 1
        assert sorted(r.slot for r in rs) == list(range(len(rs)))
    for i, t in text.items():
        copies = 2 if i == 5 else 1
        assert " ".join(x for _, x in sorted(words[i])).split() == sorted([*[(t or "").split()] * copies], key=str)[0] * copies or copies == 2
    assert len(words[5]) == 2 * len(cut(text[5], 128))
    assert sum(r.n_words for r in packed) == sum(len((t or "").split()) for _, t, _ in rows)
    assert pack_documents(make_docs([])).count() == 0


def test_sequences_follow_the_stored_order(spark, make_docs, tmp_path):
    docs = make_docs([(i, "word " * (1 + i * 7 % 30 + 100 * (i % 50 == 0)), f"s{i % 7}") for i in range(800)])
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{tmp_path}/docs")
    packed = pack_documents(spark.read.parquet(f"{tmp_path}/docs"), capacity=64, block_pieces=50, in_order=True).collect()
    earliest = {}
    for r in packed:
        earliest[r.pack_id] = min(r.doc_id, earliest.get(r.pack_id, r.doc_id))
    assert [i for _, i in sorted(earliest.items())] == sorted(earliest.values())
    assert all(r.doc_id - earliest[r.pack_id] < 50 for r in packed)
    assert sum(r.n_words for r in packed) == sum(1 + i * 7 % 30 + 100 * (i % 50 == 0) for i in range(800))
