"""Physical plans: no Python evaluation anywhere, no shuffle where none is needed."""

import inspect

import pytest
from strata.operators.conform import conform_table
from strata.operators.customers import tag_iso_code
from strata.plans import jobs, table_jobs

READ_ONLY_JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, small, name):
    plan = plan_text(getattr(jobs, name)(spark, small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("target,feed,transform", [
    ("orders", "book_orders", lambda df: df),
    ("customers", "customer_records", lambda df: df),
])
def test_conform_and_fills_do_not_shuffle(spark, small, target, feed, transform):
    rules = table_jobs._column_rules(spark, small)
    if target == "customers":
        raw = tag_iso_code(spark.read.parquet(f"{small}/{feed}.parquet"))
        df = conform_table(raw, table_jobs._target(spark, small, target, rules).rules, stamp_column=None)
    else:
        df = table_jobs._unstamped(spark, small, target, feed, rules)
    plan = plan_text(transform(df))
    assert "Exchange" not in plan and "EvalPython" not in plan
