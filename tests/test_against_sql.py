"""Every job with a stated SQL result gives exactly that result (as a bag)."""

from __future__ import annotations

import pytest

from tests.helpers import duck, same_bag
from tillhub.plans import metadata as meta_jobs
from tillhub.plans import sales as sales_jobs

MODULES = (sales_jobs, meta_jobs)


def _pairs():
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                sql = name[4:].upper() + "_SQL"
                if hasattr(module, sql):
                    yield pytest.param(getattr(module, name), getattr(module, sql), id=name[4:])


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_sql(spark, tables_small, job, sql):
    got = job(spark, tables_small).toPandas()
    expected = duck(tables_small).execute(sql).df()
    assert same_bag(got, expected)


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_sql_on_odd_rows(spark, tables_odd, job, sql):
    got = job(spark, tables_odd).toPandas()
    expected = duck(tables_odd).execute(sql).df()
    assert same_bag(got, expected)
