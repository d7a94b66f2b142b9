import random
import re
from collections import Counter

from learnlens.llm.spelling import count_words, group_spellings, near_words


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts):
    near = {a: [b for b in counts if abs(len(a) - len(b)) < 2 and one_edit_apart(a, b)] for a in counts}
    best = {a: min(bs, key=lambda b: (-counts[b], b), default=None) for a, bs in near.items()}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None


def made_up_words():
    """Random words of few letters, long ones, and chains in which each form is more frequent than the last."""
    rng = random.Random(1)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 8))): rng.randint(3, 400) for _ in range(900)}
    words |= {"z" * n: 3 * 2 ** (n - 5) for n in range(5, 25)} | {"long" * 3000: 3, "long" * 3000 + "s": 6, "alone" * 4: 5}
    return words


def test_groups_match_all_pairs(spark):
    counts = made_up_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, group_spellings(words).collect())) == sorted(expected(counts))
    assert group_spellings(words.where("n < 0")).count() == 0


def test_blocks_find_each_pair_once(spark):
    counts = made_up_words()
    found = near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), block_words=20, task_words=300)
    near = {r.word: r.n for r in found.groupBy("word").agg({"n_near": "sum"}).toDF("word", "n").collect()}
    assert near == {word: n for word, _, _, _, n, _ in expected(counts) if n}


def test_words_are_counted_over_all_texts(spark, make_docs):
    texts = ["Éclair éclair ECLAIR eclairs", None, "", "four five5 fives-FIVES's", "élan " * 9 + "naïves " * 40, "x" * 100000, "naïves"]
    rows = [(i % 3, t, "a") for i, t in enumerate(texts)]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    for most in (2, 1000):
        got = count_words(make_docs(rows), least_count=2, most=most).collect()
        assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if n >= 2}
