"""Plan checks over every job: Python runs only where Spark has no built-in, and only on distinct names."""

import os
import re

import pytest

from panelmart import jobs
from panelmart.oracles import oracle_queries

JOB_NAMES = {"build_star": "build_star_job"}
NAMES = sorted(
    {n for n in oracle_queries() if not n.startswith("stream_")}
    | {"approx_source_profile", "profile_shape", "profile_sources", "check_magnitude"}
)


def _python_inputs(plan: str) -> list[str]:
    """For each Python evaluation in a plan tree, the first aggregate or scan beneath it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "EvalPython" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-*"))
        for below in lines[i + 1:]:
            if len(below) - len(below.lstrip(" :+-*")) <= depth:
                break
            m = re.search(r"(HashAggregate|ObjectHashAggregate|SortAggregate|Scan|FileScan)", below)
            if m:
                found.append(m.group(1))
                break
    return found


@pytest.mark.parametrize("name", NAMES)
def test_no_row_at_a_time_python_and_python_only_on_aggregates(spark, data_root, name):
    df = getattr(jobs, JOB_NAMES.get(name, name))(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert all(kind.endswith("Aggregate") for kind in _python_inputs(plan)), plan
