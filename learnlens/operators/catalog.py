"""Catalogue counts, author affinities and related-content candidates.

*Countable* content is a story, game, collection or worksheet in Draft,
Review or Live; *live* counts use Live only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from learnlens.functions.time import local_day, r2
from learnlens.operators.tags import ALL
from learnlens.runtime import store

COUNTABLE_TYPES = ["Story", "Game", "Collection", "Worksheet"]
COUNTABLE_STATUS = ["Draft", "Review", "Live"]
#: Content that was published once stays in the published catalogue in these states.
PUBLISHED_STATUS = ["Draft", "Review", "Redraft", "Flagged", "Live", "Retired", "Mock", "Processing", "FlagDraft", "FlagReview"]


def countable(content: DataFrame) -> DataFrame:
    return content.where(F.col("content_type").isin(COUNTABLE_TYPES) & F.col("status").isin(COUNTABLE_STATUS))


def languages(c: Column) -> Column:
    """Distinct trimmed lower-cased non-empty languages."""
    ls = F.transform(F.coalesce(c, F.array().cast("array<string>")), lambda x: F.lower(F.trim(x)))
    return F.array_distinct(F.filter(ls, lambda x: x.isNotNull() & (x != "")))


def content_language_counts(content: DataFrame) -> DataFrame:
    c = countable(content).select("identifier", "status", F.explode(languages(F.col("language"))).alias("language"))
    return c.groupBy("language").agg(
        F.count_distinct("identifier").alias("countable"),
        F.count_distinct(F.when(F.col("status") == "Live", F.col("identifier"))).alias("live"))


def concept_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("node_type") == "Concept").select(F.col("node_id").alias("concept_id"))


def concept_language_counts(content: DataFrame, nodes: DataFrame) -> DataFrame:
    cc = countable(content).select("identifier", "status", F.explode(F.array_distinct("concepts")).alias("concept_id"),
                                   F.array_union(languages(F.col("language")), F.array(F.lit(ALL))).alias("langs"))
    rows = cc.select("identifier", "status", "concept_id", F.explode("langs").alias("language"))
    counts = rows.groupBy("concept_id", "language").agg(
        F.count_distinct("identifier").alias("countable"),
        F.count_distinct(F.when(F.col("status") == "Live", F.col("identifier"))).alias("live"))
    # Every concept with every language seen (plus 'all'): a one-row language
    # list joined to the concept dimension.
    langs = (countable(content).select(F.explode(languages(F.col("language"))).alias("l"))
             .agg(F.array_union(F.collect_set("l"), F.array(F.lit(ALL))).alias("langs")))
    grid = concept_nodes(nodes).join(langs, how="cross").select("concept_id", F.explode("langs").alias("language"))
    return (grid.join(counts, ["concept_id", "language"], "left")
            .select("concept_id", "language", F.coalesce("countable", F.lit(0)).alias("countable"),
                    F.coalesce("live", F.lit(0)).alias("live")))


def concept_snapshot(content: DataFrame, nodes: DataFrame) -> DataFrame:
    cc = countable(content).select("identifier", "status", F.explode(F.array_distinct("concepts")).alias("concept_id"))
    counts = cc.groupBy("concept_id").agg(
        F.count_distinct("identifier").alias("total"),
        F.count_distinct(F.when(F.col("status") == "Live", F.col("identifier"))).alias("live"),
        F.count_distinct(F.when(F.col("status") == "Review", F.col("identifier"))).alias("review"))
    return (concept_nodes(nodes).join(counts, "concept_id", "left")
            .select("concept_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "live", "review")]))


def author_affinity(content: DataFrame) -> DataFrame:
    c = content.where(F.col("status").isin("Live", "Draft") & (F.trim(F.col("created_by")) != ""))
    c = c.select("identifier", F.col("created_by").alias("author"), "concepts", "language", "content_type")
    kinds = F.array_union(F.array_union(
        F.transform(F.array_distinct(F.coalesce("concepts", F.array().cast("array<string>"))),
                    lambda x: F.struct(F.lit("concept").alias("kind"), x.alias("value"))),
        F.transform(F.array_distinct(F.transform(F.coalesce("language", F.array().cast("array<string>")), F.lower)),
                    lambda x: F.struct(F.lit("language").alias("kind"), x.alias("value")))),
        F.array(F.struct(F.lit("type").alias("kind"), F.col("content_type").alias("value"))))
    items = (c.select("identifier", "author", F.inline(kinds)).where(F.col("value").isNotNull()))
    n_total = c.select(F.count_distinct("identifier").alias("N"))
    n_a = c.groupBy("author").agg(F.count_distinct("identifier").alias("n_a"))
    n_x = items.groupBy("kind", "value").agg(F.count_distinct("identifier").alias("n_x"))
    n_ax = items.groupBy("author", "kind", "value").agg(F.count_distinct("identifier").alias("count"))
    j = n_ax.join(n_a, "author").join(n_x, ["kind", "value"]).join(n_total, how="cross")
    return j.select("author", "kind", "value", "count",
                    (F.col("count") / F.col("n_a")).alias("confidence"),
                    (F.col("count") * F.col("N") / (F.col("n_a") * F.col("n_x"))).alias("lift"))


def catalog_profile(df: DataFrame) -> DataFrame:
    """Per column: percent of rows filled and number of distinct values
    (array elements counted individually)."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType):
            filled = c.isNotNull() & (F.size(c) > 0)
            vals = F.transform(F.filter(c, lambda x: x.isNotNull()), lambda x: x.cast("string"))
        else:
            filled = c.isNotNull() & (c.cast("string") != "") if f.dataType.simpleString() == "string" else c.isNotNull()
            vals = F.when(c.isNotNull(), F.array(c.cast("string"))).otherwise(F.array().cast("array<string>"))
        parts.append(F.struct(F.lit(f.name).alias("field"), filled.alias("filled"), vals.alias("vals")))
    long = df.select(F.inline(F.array(*parts)))
    filled = long.groupBy("field").agg(r2(100.0 * F.count_if("filled") / F.count("*")).alias("filled_pct"))
    distinct = (long.select("field", F.explode("vals").alias("v")).groupBy("field")
                .agg(F.count_distinct("v").alias("distinct")))
    return (filled.join(distinct, "field", "left")
            .select("field", "filled_pct", F.coalesce("distinct", F.lit(0)).alias("distinct")))


def catalog_coverage(content: DataFrame, items: DataFrame) -> DataFrame:
    c_con = content.select(F.lit("concept").alias("kind"), F.explode("concepts").alias("id"),
                           F.col("identifier").alias("content_id"), F.lit(None).cast("string").alias("item_id"))
    c_tpl = content.where(F.col("template_id").isNotNull()).select(
        F.lit("template").alias("kind"), F.col("template_id").alias("id"),
        F.col("identifier").alias("content_id"), F.lit(None).cast("string").alias("item_id"))
    i_con = items.select(F.lit("concept").alias("kind"), F.explode("concepts").alias("id"),
                         F.lit(None).cast("string").alias("content_id"), F.col("identifier").alias("item_id"))
    i_tpl = items.where(F.col("template_id").isNotNull()).select(
        F.lit("template").alias("kind"), F.col("template_id").alias("id"),
        F.lit(None).cast("string").alias("content_id"), F.col("identifier").alias("item_id"))
    u = c_con.unionByName(c_tpl).unionByName(i_con).unionByName(i_tpl).where(F.col("id").isNotNull())
    return u.groupBy("kind", "id").agg(F.count_distinct("content_id").alias("contents"),
                                       F.count_distinct("item_id").alias("items"))


def published_catalog(content: DataFrame) -> DataFrame:
    """Content that has been published, also while it is revised."""
    return content.where(F.col("status").isin(PUBLISHED_STATUS) & F.col("content_type").isin(COUNTABLE_TYPES)
                         & F.col("last_published_on").isNotNull() & F.col("download_url").isNotNull())


def candidate_pairs(content: DataFrame) -> DataFrame:
    """Ordered pairs of distinct published content with the same subject and
    at least one common grade (an equi-join on (subject, grade) blocks)."""
    p = published_catalog(content).select(
        "identifier", F.coalesce(F.lower(F.trim("subject")), F.lit("literacy")).alias("subject"),
        F.explode(F.array_distinct(F.transform("grade_level", F.trim))).alias("grade"))
    p = p.where(F.col("grade").isNotNull())
    a = p.select(F.col("identifier").alias("content_a"), "subject", "grade")
    b = p.select(F.col("identifier").alias("content_b"), "subject", "grade")
    return (a.join(b, ["subject", "grade"]).where(F.col("content_a") != F.col("content_b"))
            .select("content_a", "content_b").distinct())


BLACKLIST_KEYS = ("content_reco_blacklist", "device_reco_blacklist")


def blacklist(config: DataFrame, keys=BLACKLIST_KEYS) -> DataFrame:
    return (config.where(F.col("config_key").isin(list(keys)))
            .select(F.explode("config_value").alias("content_id")).distinct())


def exclude_blacklist(pairs: DataFrame, banned: DataFrame, col: str = "content_b") -> DataFrame:
    return pairs.join(banned.withColumnRenamed("content_id", col), col, "left_anti").select(pairs.columns)


def serendipity_limit(ranked: DataFrame, key: str, item: str, order: list[Column],
                      limit: int = 10, index: int = 15, pct: int = 20) -> DataFrame:
    """Top ``limit - s`` items plus ``s`` items from deeper in the list, with
    ``s = ceil(limit * pct / 100)`` taken from 0-based position
    ``index + limit - s - 1``; a short list gives plain top ``limit``."""
    s = -(-limit * pct // 100)
    p = index + limit - s - 1
    w = Window.partitionBy(key).orderBy(*order)
    r = (ranked.withColumn("_pos", F.row_number().over(w) - 1)
         .withColumn("_n", F.count("*").over(Window.partitionBy(key))))
    deep = F.col("_n") > p + s + 1
    keep = F.when(deep, (F.col("_pos") < limit - s) | ((F.col("_pos") >= p) & (F.col("_pos") < p + s))) \
        .otherwise(F.col("_pos") < limit)
    r = r.where(keep)
    w2 = Window.partitionBy(key).orderBy("_pos")
    return r.select(key, F.row_number().over(w2).cast("int").alias("rank"), item)


def filter_recommendations(ranked: DataFrame, content: DataFrame, order: list[Column],
                           limit: int = 10) -> DataFrame:
    """Keep known content_b whose languages meet content_a's, in rank order."""
    lang = content.select("identifier", languages(F.col("language")).alias("langs"))
    a = lang.select(F.col("identifier").alias("content_a"), F.col("langs").alias("_want"))
    b = lang.select(F.col("identifier").alias("content_b"), F.col("langs").alias("_have"))
    r = ranked.join(a, "content_a").join(b, "content_b")
    r = r.where(F.arrays_overlap("_want", "_have"))
    w = Window.partitionBy("content_a").orderBy(*order)
    r = r.withColumn("rank", F.row_number().over(w).cast("int")) \
         .withColumn("matched", F.count("*").over(Window.partitionBy("content_a")))
    return r.where(F.col("rank") <= limit).select("content_a", "rank", "content_b", "matched")


def textbook_snapshot(content: DataFrame, relations: DataFrame, max_depth: int = 10) -> DataFrame:
    """Per unretired textbook: descendants over sequence links, counted once
    per path, by depth-bounded joins of (textbook, node, paths) frontiers."""
    books = content.where((F.col("content_type") == "TextBook") & (F.col("status") != "Retired"))
    edges = (relations.where(F.col("relation") == "hasSequenceMember")
             .select(F.col("start_id").alias("node"), F.col("end_id").alias("child")).distinct())
    frontier = books.select(F.col("identifier").alias("textbook_id"), F.col("identifier").alias("node"),
                            F.lit(1).cast("long").alias("paths"))
    found = frontier.limit(0)
    for _ in range(max_depth):
        # Stored, so that a level is computed once and not again for each level below it.
        frontier = store(frontier.join(edges, "node").groupBy("textbook_id", F.col("child").alias("node"))
                         .agg(F.sum("paths").alias("paths")), "textbook-level")
        if frontier.isEmpty():
            break
        found = found.unionByName(frontier)
    desc = found.groupBy("textbook_id", "node").agg(F.sum("paths").alias("paths"))
    types = content.select(F.col("identifier").alias("node"), F.col("content_type").alias("ctype"))
    d = desc.join(types, "node", "left")
    unit = F.col("ctype") == "TextBookUnit"
    agg = d.groupBy("textbook_id").agg(
        F.sum(F.when(unit, F.col("paths")).otherwise(F.lit(0))).alias("units"),
        F.sum(F.when(~F.coalesce(unit, F.lit(False)), F.col("paths")).otherwise(F.lit(0))).alias("contents"),
        F.array_sort(F.collect_set(F.when(~F.coalesce(unit, F.lit(False)), F.col("ctype")))).alias("content_types"))
    out = books.select(F.col("identifier").alias("textbook_id"), "status", F.col("created_by").alias("author"),
                       "board", "medium").join(agg, "textbook_id", "left")
    units = F.coalesce("units", F.lit(0))
    contents = F.coalesce("contents", F.lit(0))
    return out.select("textbook_id", units.alias("units"), contents.alias("contents"),
                      F.coalesce("content_types", F.array().cast("array<string>")).alias("content_types"),
                      F.when(units > 0, r2(contents / units)).otherwise(F.lit(0.0)).alias("per_unit"),
                      "status", "author", "board", "medium")


def content_snapshot(content: DataFrame, editor_events: DataFrame, as_of: str = "2027-01-17",
                     active_days: int = 30) -> DataFrame:
    """Author by partner cube of countable content with active authors."""
    c = countable(content).select(
        "identifier", "status",
        F.when(F.trim(F.col("created_by")) != "", F.col("created_by")).alias("author"),
        F.explode_outer(F.array_distinct("created_for")).alias("partner"))
    day = local_day(F.col("ets").cast("long"))
    end = F.to_date(F.lit(as_of))
    active = (editor_events.where((F.trim(F.col("uid")) != "")
                                  & day.between(F.date_sub(end, active_days - 1), end))
              .select(F.col("uid").alias("author")).distinct().withColumn("_active", F.lit(True)))
    c = c.join(active, "author", "left")
    g = c.groupingSets([["author", "partner"], ["author"], ["partner"], []], "author", "partner").agg(
        F.count_distinct("identifier").alias("total"),
        F.count_distinct(F.when(F.col("status") == "Live", F.col("identifier"))).alias("live"),
        F.count_distinct(F.when(F.col("status") == "Review", F.col("identifier"))).alias("review"),
        F.count_distinct("author").alias("authors"),
        F.count_distinct(F.when(F.col("_active"), F.col("author"))).alias("active_authors"),
        F.grouping("author").alias("_ga"), F.grouping("partner").alias("_gp"))
    g = g.where(((F.col("_ga") == 1) | F.col("author").isNotNull()) & ((F.col("_gp") == 1) | F.col("partner").isNotNull()))
    return g.select(F.when(F.col("_ga") == 1, F.lit(ALL)).otherwise(F.col("author")).alias("author"),
                    F.when(F.col("_gp") == 1, F.lit(ALL)).otherwise(F.col("partner")).alias("partner"),
                    "total", "live", "review", "authors", "active_authors")


# Language counts of countable content in plain SQL (DuckDB dialect), for
# checking content_language_counts.
CONTENT_LANGUAGE_COUNTS_SQL = """
WITH c AS (
  SELECT identifier, status,
         unnest(list_distinct(list_filter(list_transform(coalesce(language, []), lambda x: lower(trim(x))),
                                          lambda x: x IS NOT NULL AND x <> ''))) AS language
  FROM content
  WHERE content_type IN ('Story', 'Game', 'Collection', 'Worksheet') AND status IN ('Draft', 'Review', 'Live')
)
SELECT language, count(DISTINCT identifier) AS countable,
       count(DISTINCT identifier) FILTER (WHERE status = 'Live') AS live
FROM c GROUP BY language
"""
