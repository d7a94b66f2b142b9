import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, _key int"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text, source); two extra columns have names that the operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, s, None if t is None else len(t), "x", 1) for i, t, s in rows], SCHEMA)
    return make
