import os

import pytest
from compare import assert_same_rows, duck

from learnlens.operators.catalog import CONTENT_LANGUAGE_COUNTS_SQL
from learnlens.operators.cubes import LIFECYCLE_AUDIT_COUNTS_SQL
from learnlens.operators.logs import API_USAGE_SQL
from learnlens.plans import catalog, operations, usage

CASES = [
    (operations.api_usage, API_USAGE_SQL),
    (usage.lifecycle_audit_counts, LIFECYCLE_AUDIT_COUNTS_SQL),
    (catalog.content_language_counts, CONTENT_LANGUAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no folder {folder}")
    got = [tuple(r) for r in job(spark, base).collect()]
    want = duck(base).sql(sql).fetchall()
    assert_same_rows(got, want)
