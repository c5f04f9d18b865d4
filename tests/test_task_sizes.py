"""Tests that order-dependent reports scale by adding tasks while keeping task size bounded."""

import re

import pytest

from hazeline.quality.faults import stuck_runs
from hazeline.reports.exposure import episodes


@pytest.mark.parametrize("analysis", [episodes, stuck_runs])
def test_run_detection_bounds_rows_per_task(sample, configure, analysis):
    configure({"spark.hazeline.taskRows": "4000"})
    plan_text = (
        analysis(sample.readings)._jdf.queryExecution().executedPlan().toString()
    )
    partition_counts = [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_text)
    ]
    assert sample.readings.count() / min(partition_counts) <= 4000
