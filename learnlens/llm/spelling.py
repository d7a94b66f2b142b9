"""Spelling variants: words one edit apart, grouped under their most frequent form.

The vocabulary is compared with itself as a sorted list. A row of the edit matrix belongs to
a prefix, so neighbours in the list share the rows of their common prefix: each is worked
out once per prefix and word asked for. Only the three cells next to the diagonal can hold
one edit. Where all three exceed it, the whole range of words with that prefix is skipped.

To share out the list, words are cut in two. One edit leaves the first half or the second
half as it is, so any two words that are one edit apart meet in a group of words with an
equal half; second halves are compared from the end. A pair is taken in the group of the
first half if it meets in both. Groups of any size are dealt out in blocks.

A word's form is its near word with the most occurrences, if it has ``times`` as many as the
word. Occurrences grow along a chain of forms, so each chain ends at a root.

Null and empty texts have no words. Ties go to the first word in code-point order. Repeated
rows count. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.blocks import block_pairs
from learnlens.llm.common import join_hot, text_of
from learnlens.runtime import store

#: A letter, as the Latin-1 range has them.
LETTER = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, letter: str = LETTER, most: int = 300_000) -> DataFrame:
    """The words of ``docs``, longest runs of letters with A-Z in lower case, with their number of occurrences ``n``."""
    find = re.compile(f"{letter}{{{least_length},}}")

    def count(batches):
        counts: Counter = Counter()
        take = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(find.findall(text))
                if len(counts) >= most:
                    yield take()
                    counts.clear()
        yield take()

    counts = docs.select(text_of()).mapInArrow(count, "word string, n long")
    return counts.groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_count)


def one_edit(letters: np.ndarray, group: np.ndarray, asks: np.ndarray, chunk: int = 4000):
    """Pairs (i, j) of rows of one group that are one edit apart, for each i in ``asks``.

    ``letters`` has a word per row, filled up with zeros, sorted within groups. Groups
    stand one after the other. Pairs come in chunks, as two arrays."""
    rows, width = letters.shape
    new = np.ones((rows + 1, width + 1), bool)  # whether a row's prefix of each length differs from the row's before
    new[1:-1] = np.logical_or.accumulate(np.column_stack([group[1:] != group[:-1], letters[1:] != letters[:-1]]), axis=1)
    heads = [np.flatnonzero(new[:, depth]) for depth in range(width + 1)]
    before = [np.searchsorted(h, np.arange(rows + 1)) for h in heads]
    padded = np.pad(letters, ((0, 0), (1, 2)))
    length = (letters != 0).sum(axis=1)
    for at in range(0, len(asks), chunk):
        word = asks[at:at + chunk]
        start = heads[0][before[0][word + 1] - 1]  # the first row of the word's group
        cells = np.tile(np.array([2, 0, 1], np.int8), (len(word), 1))
        for depth in range(width + 1):
            # Words that end here come first in their range.
            ends = length[start] == depth
            apart = length[word[ends]] - depth
            reached = np.abs(apart) <= 1
            i, j = word[ends][reached], start[ends][reached]
            hit = cells[ends][reached, apart[reached] + 1] == 1
            yield i[hit], j[hit]
            if depth == width or not len(word):
                break
            # Each longer prefix in the range gets the next row of the matrix.
            stop = heads[depth][before[depth][start + 1]]
            first, last = before[depth + 1][start], before[depth + 1][stop]
            times = last - first
            source = np.repeat(np.arange(len(word)), times)
            child = heads[depth + 1][np.arange(len(source)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
            letter = letters[child, depth]
            some = letter != 0
            source, child, letter = source[some], child[some], letter[some]
            word, old = word[source], cells[source]
            differs = padded[word[:, None], np.arange(depth, depth + 3)] != letter[:, None]
            low = np.minimum(old[:, 0] + differs[:, 0], old[:, 1] + 1)
            middle = np.minimum(old[:, 1] + differs[:, 1], np.minimum(low, old[:, 2]) + 1)
            high = np.minimum(old[:, 2] + differs[:, 2], middle + 1)
            cells = np.minimum(np.column_stack([low, middle, high]), 2).astype(np.int8)
            alive = (cells < 2).any(axis=1)
            word, start, cells = word[alive], child[alive], cells[alive]


def _halves(words: DataFrame) -> DataFrame:
    """Each word in the groups where it can meet others: those of its own length, and those of the next shorter one.
    ``rest`` is what follows the shared half, read away from it."""
    own = F.length("word")

    def half(length: Column, side: int) -> Column:
        first = F.floor(length / 2).cast("int")
        kept, rest = (F.left("word", first), F.substr("word", first + 1)) if side == 0 else \
            (F.right("word", length - first), F.reverse(F.left("word", own - length + first)))
        return F.struct(length.alias("length"), F.lit(side).alias("side"), F.xxhash64(kept, length, F.lit(side)).alias("half"), rest.alias("rest"))

    places = F.array(*[half(length, side) for length in (own, own - 1) for side in (0, 1)])
    return words.select("word", "n", F.explode(places).alias("place")).select("word", "n", "place.*")


def near_words(words: DataFrame, block_words: int = 50_000, task_words: int = 100_000) -> DataFrame:
    """For each word with near ones, their number ``n_near`` and the one with the most occurrences as
    ``best`` (less, word), where ``less`` is minus its occurrences. A word may have several rows."""
    placed = _halves(words)
    shared = placed.groupBy("half").agg(F.count("*").alias("rows")).where("rows > 1").select("half")
    dealt = block_pairs(placed.join(shared, "half", "left_semi"), "half", block_words)
    tasks = dealt.groupBy("length").agg(F.ceil(F.count("*") / task_words).alias("tasks"))
    dealt = join_hot(dealt, tasks, ["length"]).withColumn("task", F.pmod(F.xxhash64("half", "first", "second"), F.col("tasks")))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("half", "first", "second", "rest", "word")])
        number = lambda c: table.column(c).to_numpy()
        rest = np.array(table.column("rest").to_pylist(), str)
        letters = rest.view(np.uint32).reshape(len(rest), -1) if rest.itemsize else np.zeros((len(rest), 1), np.uint32)
        length, side, half, in_first = number("length")[0], number("side"), number("half"), number("in_first")
        first, second = number("first"), number("second")
        group = np.cumsum(np.r_[0, (half[1:] != half[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])])
        long = np.array(table.column("long").to_pylist(), bool)
        pairs = []
        for i, j in one_edit(letters, group, np.flatnonzero(~long)):
            # Blocks that are compared with themselves have their pairs elsewhere.
            meet = (first[i] == second[i]) | (in_first[i] != in_first[j])
            # A letter added in the middle leaves both halves: such a pair is taken by its first half.
            added = long[j] & (side[j] == 1)
            same = np.zeros(len(i), bool)
            if added.any():
                same[added] = (letters[i[added], :length // 2] == letters[j[added], 1:length // 2 + 1]).all(axis=1)
            i, j = i[meet & ~same], j[meet & ~same]
            pairs += [(i, j), (j[long[j]], i[long[j]])]
        i, j = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
        rank = np.argsort(pa.compute.sort_indices(table.column("word")).to_numpy())
        order = np.lexsort((rank[j], -number("n")[j], i))
        i, j = i[order], j[order]
        at, counts = np.unique(i, return_index=True, return_counts=True)[1:]
        best = table.take(pa.array(j[at]))
        return pa.table({"word": table.column("word").take(pa.array(i[at])), "n_near": pa.array(counts, pa.int64()),
                         "less": pa.compute.negate(best.column("n")), "near": best.column("word")})

    return dealt.select("word", "n", "length", "side", "half", "rest", "first", "second", "in_first", "task", (F.length("word") > F.col("length")).alias("long")) \
        .groupBy("length", "task").applyInArrow(compare, "word string, n_near long, less long, near string") \
        .select("word", "n_near", F.struct("less", F.col("near").alias("word")).alias("best"))


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """One row per word of ``words`` (word, n): its ``form`` and the form's ``form_n``, the ``root`` at the end of its forms, and ``n_near``."""
    words = store(words, "words")
    found = near_words(words).withColumn("n", F.lit(None).cast("long"))
    none = words.select("word", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<less: long, word: string>").alias("best"), "n")
    judged = none.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    judged = store(judged.select("word", form["word"].alias("form"), "n", "n_near", (-form["less"]).alias("form_n")), "forms")
    steps = store(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while not (last := steps.select(F.col("word").alias("root"), F.col("root").alias("next"))).join(steps, "root", "left_semi").isEmpty():
        steps = store(join_hot(steps, last, ["root"], "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return judged.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
