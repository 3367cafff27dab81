"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Run on the sf0.01 tables and on the small tables with NULLs, repeated rows and repeated
keys.
"""

from __future__ import annotations

import pytest

from compare import compare, duckdb_over
from conftest import data_dir
from effortlens import jobs
from effortlens.oracle import reference_sql

JOB_OF = {"fill_missing_keys": jobs.fill_missing_keys_job}
REFERENCE = reference_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    job = JOB_OF.get(name) or getattr(jobs, name)
    equal, message = compare(job(spark, folder), duckdb_over(folder), REFERENCE[name])
    assert equal, message
