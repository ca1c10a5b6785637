"""Every job with an expected-result statement returns the same rows as DuckDB.

Jobs are found by convention: a ``<name>_job(spark, data_dir)`` function and
a ``<NAME>_SQL`` constant in the same module.  They run on the small data set
and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import custom, customers, estimates, exports, files, models, order_book, quality, sales, scores, upserts
from tests.compare import compare

MODULES = [sales, scores, quality, exports, files, custom, customers, estimates, models, order_book, upserts]


def _pairs():
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job"):
                name = attr[: -len("_job")]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                if isinstance(sql, str):
                    yield pytest.param(getattr(module, attr), sql, id=name)


PAIRS = list(_pairs())


def test_enough_jobs_have_expected_sql():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("job,sql", PAIRS)
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, data_root, data, job, sql):
    data_dir = os.path.join(data_root, data)
    problems = compare(job(spark, data_dir), sql, data_dir)
    assert not problems, "\n".join(problems)
