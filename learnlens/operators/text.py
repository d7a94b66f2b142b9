"""Content text documents, TF-IDF and document embeddings.

Documents come from the content catalogue: a text document (name and
description) and a tag document (tags, concepts and metadata).  Weights and
vectors are computed by Spark jobs; embeddings use MLlib.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer, StopWordsRemover, Word2Vec
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.operators.filters import sort_events
from learnlens.runtime import store


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def _norm_values(c: Column) -> Column:
    return F.transform(F.coalesce(c, F.array().cast("array<string>")),
                       lambda x: F.lower(F.regexp_replace(x, r"\s", "")))


def tokenize_corpus(content: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    stops = F.array(*[F.lit(w) for w in (stop_words if stop_words is not None else english_stop_words())])
    text = F.concat_ws(" ", F.col("name"), F.col("description"))
    ascii_only = text.rlike(r"^[\x00-\x7F]*$")
    letters = F.split(F.lower(F.regexp_replace(text, "[^A-Za-z]", " ")), " ")
    ascii_tokens = F.filter(letters, lambda t: (F.length(t) > 1) & ~F.array_contains(stops, t))
    other_tokens = F.filter(F.split(text, " "), lambda t: t != "")
    tokens = F.when(ascii_only, ascii_tokens).otherwise(other_tokens)
    tag_vals = F.concat(_norm_values(F.col("tags")), _norm_values(F.col("concepts")),
                        _norm_values(F.array(F.col("subject"))), _norm_values(F.array(F.col("content_type"))),
                        _norm_values(F.col("grade_level")))
    tag_tokens = F.array_sort(F.array_distinct(F.filter(tag_vals, lambda t: t.isNotNull() & (t != ""))))
    lang = F.coalesce(F.lower(F.get(F.col("language"), 0)), F.lit("en"))
    return content.select(F.col("identifier").alias("content_id"), lang.alias("language"),
                          tokens.alias("text_tokens"), tag_tokens.alias("tag_tokens"))


def tfidf(tokens: DataFrame, col: str = "text_tokens") -> DataFrame:
    """tf = count / document length; idf = ln((1 + N) / (1 + df)) + 1."""
    n_docs = tokens.select(F.count("*").alias("N"))
    t = tokens.select("content_id", F.size(col).alias("_len"), F.explode(col).alias("token"))
    tf = t.groupBy("content_id", "token", "_len").agg(F.count("*").alias("_n"))
    df = tf.groupBy("token").agg(F.count("*").alias("_df"))
    j = tf.join(df, "token").crossJoin(n_docs)
    idf = F.log((1 + F.col("N")) / (1 + F.col("_df"))) + 1
    return j.select("content_id", "token", (F.col("_n") / F.col("_len") * idf).alias("weight"))


def _unit(c: Column) -> Column:
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(c, lambda x: x / norm)).otherwise(c)


def lsa_vectors(weights: DataFrame, topics: int = 15) -> DataFrame:
    """Truncated SVD of the document-term TF-IDF matrix (distributed
    ``IndexedRowMatrix.computeSVD``), with documents scaled to unit length."""
    from pyspark.mllib.linalg import Vectors as OldVectors
    from pyspark.mllib.linalg.distributed import IndexedRow, IndexedRowMatrix

    weights = store(weights, "weights")
    number = lambda column: store(sort_events(weights.select(column).distinct(), [F.col(column)]).select(column, (F.col("position") - 1).alias(f"{column}_at")), column)
    tokens, documents = number("token"), number("content_id")
    size = tokens.count()
    if not size:
        return weights.select("content_id", F.array().cast("array<double>").alias("vector"))
    rows = weights.join(tokens, "token").join(documents, "content_id").groupBy("content_id_at") \
        .agg(F.array_sort(F.collect_list(F.struct("token_at", "weight"))).alias("e"))
    matrix = IndexedRowMatrix(rows.rdd.map(lambda r: IndexedRow(r[0], OldVectors.sparse(size, [x[0] for x in r["e"]], [x[1] for x in r["e"]]))), numCols=size)
    svd = matrix.computeSVD(min(topics, size), computeU=True)
    # A document's place among the topics is its row of U, scaled by the singular values.
    scale = svd.s.toArray()
    placed = svd.U.rows.map(lambda r: (r.index, [float(x) for x in r.vector.toArray() * scale])).toDF("content_id_at long, v array<double>")
    return placed.join(documents, "content_id_at").select("content_id", _unit(F.col("v")).alias("vector"))


def lda_vectors(tokens: DataFrame, topics: int = 20, passes: int = 20, seed: int = 7) -> DataFrame:
    docs = tokens.select("content_id", F.concat("text_tokens", "tag_tokens").alias("words"))
    different = docs.select(F.explode("words").alias("word")).distinct().count()
    cv = CountVectorizer(inputCol="words", outputCol="tf", minDF=1.0, vocabSize=max(1, different)).fit(docs)
    counted = cv.transform(docs)
    lda = LDA(k=topics, maxIter=passes, seed=seed, featuresCol="tf", optimizer="online", subsamplingRate=1.0)
    model = lda.fit(counted)
    return model.transform(counted).select("content_id", vector_to_array("topicDistribution").alias("vector"))


def doc_vectors(tokens: DataFrame, size: int = 50, window: int = 8, seed: int = 7) -> DataFrame:
    """Mean Word2Vec vector of each document's tokens (a stand-in for
    paragraph vectors, which MLlib lacks)."""
    docs = tokens.select("content_id", F.concat("text_tokens", "tag_tokens").alias("words"))
    longest = docs.agg(F.max(F.size("words"))).first()[0] or 1
    # Each partition trains on its own texts; their vectors are then averaged.
    w2v = Word2Vec(vectorSize=size, windowSize=window, minCount=1, seed=seed, inputCol="words", outputCol="v",
                   maxSentenceLength=max(1, longest), numPartitions=max(1, docs.rdd.getNumPartitions()))
    model = w2v.fit(docs)
    return model.transform(docs).select("content_id", vector_to_array("v").alias("vector"))


# A JSON string literal with the colon that follows it when it is a key.
# Matching every literal left to right keeps quotes paired.
JSON_STRING_TOKEN = r'"(?:[^"\\]|\\.)*"\s*:?'


def concept_mentions(items: DataFrame, nodes: DataFrame) -> DataFrame:
    """Known concept ids among the string values of item bodies that parse."""
    valid = F.json_object_keys(F.col("body")).isNotNull()
    tokens = items.where(valid).select(
        F.col("identifier").alias("item_id"),
        F.explode(F.regexp_extract_all(F.col("body"), F.lit(JSON_STRING_TOKEN), F.lit(0))).alias("tok"))
    vals = (tokens.where(~F.col("tok").endswith(":"))
            .select("item_id", F.regexp_extract(F.trim(F.col("tok")), r'^"(.*)"$', 1).alias("concept_id")))
    concepts = nodes.where(F.col("node_type") == "Concept").select(F.col("node_id").alias("concept_id"))
    return vals.join(concepts, "concept_id", "left_semi").select("item_id", "concept_id").distinct()
