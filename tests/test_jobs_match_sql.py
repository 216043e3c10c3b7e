"""Test that each job with reference SQL returns the same rows as that SQL and uses a scalable physical plan."""

import importlib
import importlib.util
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rookwork.cli import discover_jobs
from tests.support import assert_same_rows, get_final_plan, run_sql

UNPARTITIONED_WINDOW_PATTERN = (
    r"windowspecdefinition\(([^,]* (ASC|DESC) NULLS|specifiedwindowframe)"
)


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    spec = importlib.util.find_spec(module_name)
    return spec and getattr(
        importlib.import_module(module_name), job.__name__.upper(), None
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, small_dir):
    """Yield a (rows, plan) future per selected job. Four jobs run concurrently because one leaves most cores idle."""

    def run_job(name):
        result_df = discover_jobs()[name](spark, small_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in discover_jobs().items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(outcomes, small_dir, name):
    rows, plan = outcomes[name].result()
    assert_same_rows(rows, run_sql(get_reference_sql(discover_jobs()[name]), small_dir))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(UNPARTITIONED_WINDOW_PATTERN, plan)


@pytest.mark.parametrize(
    "window", ["", "ORDER BY id", "PARTITION BY id", "PARTITION BY id ORDER BY id"]
)
def test_plan_check_detects_unpartitioned_windows(spark, window):
    plan = get_final_plan(spark.range(3).selectExpr(f"sum(id) OVER ({window})"))
    assert bool(re.search(UNPARTITIONED_WINDOW_PATTERN, plan)) == (
        "PARTITION" not in window
    )
