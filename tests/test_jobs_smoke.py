"""Every named job builds and runs on the smallest sample."""

import inspect

import pytest

from medalla import jobs

NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if not n.startswith("_") and f.__module__ == jobs.__name__)


@pytest.mark.parametrize("name", NAMES)
def test_job_runs(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    rows = df.collect()
    assert isinstance(rows, list) and df.columns
