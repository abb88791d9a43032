"""Test that every job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from inspect import isfunction

import pytest

from tests.support import (
    LARGE_DATA_SETTINGS,
    NON_UTC_SETTINGS,
    assert_same_rows,
    run_sql,
    settings,
    collect_tuples,
)

MODULES = (
    "loading",
    "cleaning",
    "reporting",
    "answering",
    "upkeep",
    "streams",
    "modelling",
    "retrieval",
)


def discover_jobs_with_sql():
    """Yield (job, SQL) pairs by looking up each job's uppercased name in the sibling `_sql` module."""
    for module in MODULES:
        queries = vars(import_module(f"spendmill.plans.{module}_sql"))
        for name, job in vars(import_module(f"spendmill.plans.{module}")).items():
            if isfunction(job) and not name.startswith("_") and name.upper() in queries:
                yield job, queries[name.upper()]


REFERENCE_QUERIES = dict(discover_jobs_with_sql())

# Maps each dataset fixture to the Spark session settings used to read it.
SCENARIOS = {
    "medium_dir": {},
    "odd_dir": LARGE_DATA_SETTINGS | NON_UTC_SETTINGS,
    "empty_dir": {},
}

# Columns the reference SQL cannot reproduce. The loading tests cover them.
EXCLUDED_COLUMNS = {"load_landing_files": "load_date", "load_report": "error"}

ORDERED_JOBS = {
    "kpi_compare",
    "kpi_compare_by_platform",
    "kpi_compare_net",
    "kpi_single",
    "kpi_single_by_platform",
    "kpi_single_by_platform_country",
    "kpi_single_all_dimensions",
    "kpi_single_default_window",
    "load_then_compare",
}


def check(spark, job, sql: str, data_dir: str) -> None:
    actual = job(spark, data_dir).drop(EXCLUDED_COLUMNS.get(job.__name__, "")).toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(
        collect_tuples(actual),
        collect_tuples(expected),
        ordered=job.__name__ in ORDERED_JOBS,
    )


@pytest.fixture(scope="module", params=SCENARIOS)
def checks(request, spark):
    """Map each selected job to a future that checks it on one dataset. Small jobs mostly wait, so five run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    jobs = [
        params["job"] for params in selected_params if params["checks"] == request.param
    ]
    with settings(spark, SCENARIOS[request.param]), ThreadPoolExecutor(5) as pool:
        yield {
            job: pool.submit(check, spark, job, REFERENCE_QUERIES[job], data_dir)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
def test_job_matches_reference_sql(checks, job):
    checks[job].result()
