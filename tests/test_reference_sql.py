"""Each job with reference SQL returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import os

import pytest

from activetext.plans import ingest_jobs, relational_jobs, text_jobs
from activetext.plans.oracle import reference_sql

from .compare import assert_same_bag
from .conftest import duckdb_over

JOBS = {}
for module in (ingest_jobs, relational_jobs, text_jobs):
    for name in dir(module):
        if not name.startswith("_") and callable(getattr(module, name)):
            JOBS.setdefault(name, getattr(module, name))
JOBS["validate_labelled_posts"] = ingest_jobs.validated_posts

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    """Same rows as DuckDB on the regular tables and on the ones with odd rows."""
    path = os.path.join(data_root, folder)
    job = JOBS[name]
    want = duckdb_over(path).execute(SQL[name]).fetchall()
    assert_same_bag(job(spark, path), want)
