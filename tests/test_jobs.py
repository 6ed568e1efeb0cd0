"""Check every job that produces exact results against its reference SQL query."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from monthfold import Warehouse, plans
from monthfold.plans.sql import load_reference_queries
from tests.compare import assert_matches_sql
from tests.rows import physical_plan

REFERENCE_QUERIES = load_reference_queries()
UNSCALABLE_OPERATORS = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition"
)
READER_JOBS = [
    name
    for name in REFERENCE_QUERIES
    if getattr(plans, name).__module__.rpartition(".")[2]
    in ("audits", "exchange", "layouts", "reports", "rollups")
    and "warehouse" in inspect.signature(getattr(plans, name)).parameters
]


def run_concurrently(request, test_func, run_job):
    """Run the selected cases of ``test_func`` concurrently, since scheduling overhead dominates on small inputs."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]

    def check_plan_and_collect(job):
        df = run_job(job)
        assert not re.findall(UNSCALABLE_OPERATORS, physical_plan(df))
        return df.toArrow()

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(check_plan_and_collect, getattr(plans, name))
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from run_concurrently(
        request, test_job_matches_sql_on_odd_rows, lambda job: job(spark, odd_dir)
    )


@pytest.fixture(scope="module")
def stored_results(request, spark, sample_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for build in (
        plans.build_daily_fact,
        plans.build_compact_fact,
        plans.compact_telemetry,
    ):
        build(spark, sample_dir, warehouse)
    test_func = test_report_matches_sql_on_stored_sample
    yield from run_concurrently(
        request, test_func, lambda job: job(spark, sample_dir, warehouse)
    )


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_odd_rows(name, odd_results, odd_dir):
    result = odd_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, REFERENCE_QUERIES[name], odd_dir)


@pytest.mark.parametrize("name", READER_JOBS)
def test_report_matches_sql_on_stored_sample(name, stored_results, sample_dir):
    assert_matches_sql(
        stored_results[name].result(), REFERENCE_QUERIES[name], sample_dir
    )
