"""Finding secrets in documents: known forms, and tokens that look random.

Known forms are assignments to names such as password, access key ids and long hex
strings. Beyond these, every long token of letters and digits is a candidate. Its
characters give its encoding (hex, base32, base36 or base64), and so the number that
each character stands for. Three tests ask whether uniform random numbers would look
like that: chi-squared on the counts in four equal parts of the alphabet, runs above
and below its middle, and the correlation of neighbours. The Cauchy combination joins
their p-values; it holds for tests that depend on each other.

A token counts as random unless the tests reject it. Rejections are controlled for false
discoveries over the whole corpus: of the tokens rejected in a class of lengths, at
most ``rate`` are expected to be random after all. Long tokens give stronger evidence
than short ones, so each class has its own threshold. P-values are counted in steps of
their logarithm, so the counts stay small however many candidates there are, and a few
clear rejections stand out among many random tokens.

Null and empty texts hold nothing. Repeated rows each get the same spans. Offsets are
code points. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.common import let, text_of
from learnlens.runtime import store

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
#: The known forms in the order in which spans with the same start are listed.
KNOWN = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
#: At least 20 characters, a letter and a digit among them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
             r"[A-Za-z0-9+/_-]+")
#: Encodings in the order in which they are tried: pattern and alphabet.
ENCODINGS = [
    ("^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
]
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: P-values below the least count as that; each power of ten above it has so many steps.
LEAST_P, STEPS = 1e-9, 100
#: A test that fits perfectly must not outweigh another's rejection in the sum.
MOST_P = 0.99
#: Lengths at which a new class begins.
LENGTHS = (24, 32, 40, 64, 128)
SPANS = "array<struct<start:int,end:int,value:string>>"


def running(values: Column, combine, ahead: bool = False) -> Column:
    """Each value combined with all before it, or all after it if ``ahead``. Every pass doubles how far a
    value has looked, so long arrays take few passes. ``combine`` gets null beyond the array's end."""
    def double(state, _):
        other = lambda i: F.get(state["x"], i + state["far"] if ahead else i - state["far"])
        return F.struct(F.transform(state["x"], lambda v, i: combine(v, other(i))).alias("x"), (state["far"] * 2).alias("far"))

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, F.struct(values.alias("x"), F.lit(1).alias("far")), double, lambda state: state["x"])


def matches(text: Column, pattern: str) -> Column:
    """All matches with their places, which follow from the text between them."""
    def places(found, gaps):
        steps = F.transform(found, lambda _, i: F.length(F.get(gaps, i)) + F.coalesce(F.length(F.get(found, i - 1)), F.lit(0)))
        starts = let(steps, lambda x: running(x, lambda v, other: v + F.coalesce(other, F.lit(0))))
        return F.zip_with(starts, found, lambda start, value: F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(
        let(F.split(text, pattern), lambda gaps: places(found, gaps))))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``. In the order of their starts, a span
    lies apart if the ends before it and the starts after it leave it room."""
    mark = lambda order: lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), (s["value"] if order else F.lit(None).cast("string")).alias("value"))
    of_other = lambda marks, field: F.transform(marks, lambda m: F.when(m["order"] == 0, m[field]))
    free = lambda marks, ends, starts: F.filter(marks, lambda m, i: (m["order"] == 1) & (F.coalesce(F.get(ends, i), F.lit(0)) <= m["start"])
                                                & (F.coalesce(F.get(starts, i), m["end"]) >= m["end"]))
    left = let(F.sort_array(F.concat(F.transform(others, mark(0)), F.transform(spans, mark(1)))), lambda marks: let(
        let(of_other(marks, "end"), lambda x: running(x, F.greatest)), lambda ends: let(
            let(of_other(marks, "start"), lambda x: running(x, F.least, ahead=True)), lambda starts: free(marks, ends, starts))))
    found = F.transform(left, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(found)


def _two_sided(z: Column) -> Column:
    """The chance that a standard normal value is farther from 0 than ``z`` (to within 1e-6)."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return 2 * F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series


def with_randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (value) with ``p``, the joint p-value of uniform and independent characters."""
    letters = F.lit(BASE64)
    for pattern, alphabet in reversed(ENCODINGS):
        letters = F.when(F.col("value").rlike(pattern), F.lit(alphabet)).otherwise(letters)
    value = F.when(F.length("letters") < 64, F.lower("value")).otherwise(F.translate("value", "-_", "+/"))
    number = lambda c: (F.instr(F.col("letters"), c) - 0.5) / F.length("letters")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    x, n, mean = F.col("x"), F.col("n"), F.col("mean")
    count = lambda test: F.size(F.filter(x, test)).cast("double")
    out = tokens.withColumn("letters", letters).withColumn("x", F.transform(F.split(value, ""), number)) \
        .withColumn("n", F.size("x").cast("double")).withColumn("mean", total(x) / n)
    below = [count(lambda v: v < 0.25), count(lambda v: v < 0.5), count(lambda v: v < 0.75), n]
    parts = [below[0], *(b - a for a, b in zip(below, below[1:]))]
    chi = sum((c - n / 4) * (c - n / 4) for c in parts) * 4 / n
    of_chi = _two_sided(F.sqrt("chi")) + F.sqrt(2 * F.col("chi") / math.pi) * F.exp(-F.col("chi") / 2)
    high, runs = F.col("high"), 1 + F.size(F.filter(x, lambda v, i: (i > 0) & ((v > 0.5) != (F.get(x, i - 1) > 0.5))))
    expected = 2 * high * (n - high) / n
    spread = F.sqrt(expected * (expected - 1) / (n - 1))
    lagged = F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: F.coalesce((a - mean) * (b - mean), F.lit(0.0)))
    square = total(F.transform(x, lambda v: (v - mean) * (v - mean)))
    tests = [of_chi, F.when(spread > 0, _two_sided((runs - 1 - expected) / spread)), F.when(square > 0, _two_sided(total(lagged) / square * F.sqrt(n)))]
    bounded = [F.greatest(F.lit(LEAST_P), F.least(F.lit(MOST_P), F.coalesce(t, F.lit(0.0)))) for t in tests]
    joint = 0.5 - F.atan(sum(F.tan((0.5 - p) * math.pi) for p in bounded) / len(bounded)) / math.pi
    return out.withColumn("chi", chi).withColumn("high", count(lambda v: v > 0.5)).withColumn("p", joint) \
        .drop("letters", "x", "n", "mean", "chi", "high")


def p_step(p: Column) -> Column:
    """The step of a p-value: 0 for the least, and the next one from each step's upper end."""
    return F.ceil(F.log10(F.greatest(p, F.lit(LEAST_P)) / LEAST_P) * STEPS).cast("int")


def rejection_thresholds(tokens: DataFrame, rate: float) -> dict[int, int]:
    """By class of length, the step up to which p-values are rejected (Benjamini and Hochberg's rule); -1 if none is."""
    counts = tokens.groupBy("length_class", "step").count().orderBy("length_class", "step").collect()
    totals: dict[int, int] = {}
    for c, _, n in counts:
        totals[c] = totals.get(c, 0) + n
    thresholds, below = dict.fromkeys(totals, -1), dict.fromkeys(totals, 0)
    for c, step, n in counts:
        below[c] += n
        if totals[c] * LEAST_P * 10 ** (step / STEPS) <= rate * below[c]:
            thresholds[c] = step
    return thresholds


def _span(order: int, kind: str):
    return lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """One row per document: ``known`` and ``random``, arrays of (start, order, end, kind) by start."""
    text = text_of()
    found = {k: matches(text, p) for k, p in KNOWN.items()}
    found["assign"] = F.filter(found["assign"], lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= LEAST_VALUE)
    known = F.concat(*[F.transform(f, _span(i, k)) for i, (k, f) in enumerate(found.items())])
    # Numbered before they are stored: a second reading may divide the rows otherwise, as when an executor is lost.
    scanned = store(docs.select("doc_id", F.sort_array(known).alias("known"), matches(text, CANDIDATE).alias("candidates"),
                                F.monotonically_increasing_id().alias("row")), "secret-spans")
    tokens = scanned.select("row", F.explode(apart(F.col("candidates"), F.col("known"))).alias("c")).select("row", "c.*")
    length_class = sum((F.length("value") >= n).cast("int") for n in LENGTHS)
    tokens = store(with_randomness(tokens).withColumn("length_class", length_class)
                   .withColumn("step", p_step(F.col("p"))).drop("value"), "random-tokens")
    limits = rejection_thresholds(tokens, rate)
    limit = F.lit(-1)
    for c, step in limits.items():
        limit = F.when(F.col("length_class") == c, step).otherwise(limit)
    random = tokens.where(F.col("step") > limit).groupBy("row") \
        .agg(F.sort_array(F.collect_list(_span(len(KNOWN), "random")(tokens))).alias("random"))
    return scanned.join(random, "row", "left").select("doc_id", "known", F.coalesce("random", F.filter("known", lambda k: F.lit(False))).alias("random"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
