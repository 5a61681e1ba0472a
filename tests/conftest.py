import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LATEST = dt.date(2026, 3, 3)
PREVIOUS = dt.date(2026, 2, 3)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tiercraft-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tiercraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def landing(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tiercraft-test-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def as_rows(df, cols=None):
    """Spark rows as a sorted list of normalised tuples."""
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def as_expected(dicts, cols):
    return sorted((tuple(_norm(d[c]) for c in cols) for d in dicts), key=repr)
