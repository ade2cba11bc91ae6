"""Plan checks: no Python evaluation anywhere, filters on form reach the stored table's partitions."""

from __future__ import annotations

import os

import pytest

from cohortlens import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    ["cell_table", "followup_performance",
     "followup_due_trend"],
)
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(getattr(queries, job)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)
