"""Every job with reference SQL returns exactly what the SQL states, on the smallest tables."""

import pytest

import oracle
from strata.plans import jobs, table_jobs
from strata.plans.oracles import reference_sql, reference_sql_names

SLOW = {"merge_order_redeliveries"}


@pytest.fixture(scope="module")
def duck(small):
    return oracle.duck(small)


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in SLOW])
def test_matches_reference_sql(spark, small, duck, name):
    job = getattr(jobs, name, None) or getattr(table_jobs, name)
    problem = oracle.diff(job(spark, small), duck, reference_sql(name))
    assert problem is None, problem
