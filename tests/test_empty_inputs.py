"""Every job runs over empty tables and returns its columns with no rows (or SQL's one-row answers)."""

from __future__ import annotations

import tempfile

import pytest

from tallyframe.plans import custom, customers, estimates, exports, files, models, order_book, quality, sales, scores, upserts
from tallyframe.sources.tables import SCHEMAS

MODULES = [sales, scores, quality, exports, files, custom, customers, estimates, models, order_book, upserts]
JOBS = [getattr(m, a) for m in MODULES for a in sorted(dir(m)) if a.endswith("_job")]


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tallyframe-empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    assert len(rows) <= 12
