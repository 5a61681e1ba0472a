"""Physical plans stay in the JVM, push filters down and shuffle once where they should."""

import pytest

from tests.conftest import LATEST, PREVIOUS
from tiercraft.operators import aggregates as A
from tiercraft.operators import compare
from tiercraft.plans import silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "MapInArrow")


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("dataset", ["complaints", "stations", "vehicles"])
def test_silver_plan(spark, data_root, capsys, dataset):
    text = plan_text(silver.silver_frame(spark, f"{data_root}/sf0.01", dataset, LATEST), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    assert "Window" not in text
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2026-03-03)]" in text
    # keep-first: a partial aggregate before the only exchange.
    assert text.count("hashpartitioning(") == 1
    assert "partial_min_by" in text


def test_gold_and_diff_plans(spark, data_root, capsys):
    landing = f"{data_root}/sf0.01"
    complaints = silver.silver_frame(spark, landing, "complaints", LATEST)
    vehicles = silver.silver_frame(spark, landing, "vehicles", LATEST)
    trends = A.vehicle_trends(A.complaint_counts_by_model(complaints), A.fuel_economy_by_model(vehicles))
    diff = compare.snapshot_changes(silver.silver_frame(spark, landing, "complaints", PREVIOUS), complaints,
                                    ["odi_number"])
    for df in (trends, diff):
        text = plan_text(df, capsys)
        assert not any(node in text for node in PYTHON_NODES)
        assert "Window" not in text
    assert "CartesianProduct" not in plan_text(trends, capsys)
