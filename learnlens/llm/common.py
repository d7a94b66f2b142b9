"""Column expressions and joins that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long")


def row_key(prefix: str = "") -> Column:
    """Tells documents apart that share an id but not a text."""
    return F.xxhash64(prefix + "doc_id", text_of(prefix + "text"), F.lit(1))


def boxed(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, so that no column of theirs meets one of the operator's."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"))


def unboxed(rows: DataFrame, text: Column) -> DataFrame:
    """The columns of ``doc`` with a new ``text``, and ``n_chars`` to go with it."""
    fields = {f.name: F.col("doc")[f.name] for f in rows.schema["doc"].dataType}
    fields["text"] = text
    if "n_chars" in fields:
        fields["n_chars"] = F.length(F.coalesce(text, F.lit(""))).cast(rows.schema["doc"].dataType["n_chars"].dataType)
    return rows.select(*[c.alias(name) for name, c in fields.items()])


def join_hot(many: DataFrame, single: DataFrame, on: list[str], how: str = "inner", salts: int = 8) -> DataFrame:
    """Join ``many`` to ``single``, which has one row for each key, where a few
    keys may hold most rows of ``many``: each key is spread over ``salts``
    partitions, which Spark can split further. Null keys match null keys."""
    names = [f"_key{i}" for i in range(len(on))]
    left = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)).cast("int"))
    right = single.withColumn("_salt2", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    for n, c in zip(names, on):
        right = right.withColumnRenamed(c, n)
    same = left["_salt"] == right["_salt2"]
    for n, c in zip(names, on):
        same = same & left[c].eqNullSafe(right[n])
    return left.join(right, same, how).drop("_salt", "_salt2", *names)
