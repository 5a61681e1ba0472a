"""Every runnable job in tiercraft.plans.jobs runs over the smallest landings."""

import inspect

import pytest
from pyspark.sql import DataFrame

from tiercraft.plans import jobs

JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "landing_dir"]
    and all(p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:])
)


def test_jobs_are_found():
    assert len(JOBS) > 45


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    assert isinstance(df, DataFrame)
    df.collect()
