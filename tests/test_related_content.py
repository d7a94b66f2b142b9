from pyspark.sql import functions as F

from learnlens.operators.affinity import related_content
from learnlens.operators.catalog import blacklist, candidate_pairs, exclude_blacklist

CONTENT = """identifier string, content_type string, status string, last_published_on string, download_url string,
    subject string, grade_level array<string>"""


def pairs_of(df):
    return sorted((r.content_a, r.content_b) for r in df.collect())


def test_published_content_with_subject_and_grade_in_common(spark):
    story = lambda i, status="Live", at="2026-01-01", url="u", subject="maths", grades=("Grade 1",), kind="Story": (
        i, kind, status, at, url, subject, None if grades is None else list(grades))
    content = spark.createDataFrame([
        story("a", grades=("Grade 1", "Grade 2", "Grade 1")), story("b", "Draft", subject=" Maths ", grades=(" Grade 1", "Grade 2")),
        story("c", "Retired", kind="Game", grades=("Grade 2", None)),
        story("unlisted", "Unlisted"), story("unpublished", at=None), story("no file", url=None), story("book", kind="TextBook"),
        story("other grade", grades=("Grade 3",)), story("no grade", grades=None), story("other subject", subject="art"),
        story("d", subject=None), story("e", subject="Literacy")], CONTENT)
    pairs = candidate_pairs(content)
    assert pairs_of(pairs) == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "e"), ("e", "d")]
    config = spark.createDataFrame([("content_reco_blacklist", ["b"]), ("device_reco_blacklist", ["e", "b"]), ("old", ["a"])],
                                   "config_key string, config_value array<string>")
    left = exclude_blacklist(pairs, blacklist(config))
    assert left.columns == ["content_a", "content_b"]
    assert pairs_of(left) == [("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("e", "d")]


def test_related_content_goes_by_bins_then_similarity(spark):
    features = spark.createDataFrame(
        [("a", 0, None, 0), ("b", 100, 4.0, 5), ("c", 101, 4.0, 5), ("d", None, 5.0, None), ("e", None, 5.0, None)],
        "content_id string, downloads long, rating double, interactions long")
    similar = spark.createDataFrame([("a", x, s) for x, s in (("b", 0.9), ("c", 0.1), ("d", 0.5), ("e", 0.5), ("gone", 1.0))],
                                    "content_a string, content_b string, similarity double")
    ranks = lambda **how: [r.content_b for r in related_content(similar, features, **how).orderBy("content_a", "rank").collect()]
    assert ranks(bins=5) == ["b", "c", "d", "e"]  # b and c share the top bin of downloads
    assert ranks(bins=5, order=("rating", "similarity")) == ["d", "e", "b", "c"]
    assert ranks(bins=5, order=("similarity",)) == ["b", "d", "e", "c"]
    assert related_content(similar.where(F.lit(False)), features).count() == 0
