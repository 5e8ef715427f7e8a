"""Every job with reference SQL returns exactly what the SQL computes.

Run on the smallest data set and on the odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from tunestack.plans import (dashboard_jobs, ingest_jobs, newsletter_jobs, report_jobs,
                             stream_jobs, warehouse_jobs)
from tunestack.plans.reference_sql import available, reference_sql

MODULES = [report_jobs, dashboard_jobs, ingest_jobs, warehouse_jobs, stream_jobs,
           newsletter_jobs]


def job(name):
    for m in MODULES:
        fn = getattr(m, f"{name}_job", None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_same(job(name)(spark, data_dir), reference_sql(name), data_dir)
