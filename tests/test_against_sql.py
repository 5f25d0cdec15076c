"""Test that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import as_if_huge, to_multiset, run_sql
from wreckon.cli import find_jobs
from wreckon.plans import analyses_sql, revisions_sql
from wreckon.streaming import answers_sql

JOBS = find_jobs()


def _find_job_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := _find_job_sql(job))
} | {
    "crash_study_answers": analyses_sql.STUDY_ANSWERS,
    "stream_male_fatality_alerts": analyses_sql.MALE_FATALITY_CRASHES,
    "stream_hit_and_run_matches": analyses_sql.LICENSED_HIT_AND_RUN,
    "stream_alcohol_zip_counts": analyses_sql.ALCOHOL_PAIRS_BY_ZIP,
    "stream_casualty_makes": answers_sql.CASUALTY_RANKING,
    "stream_daily_revisions": answers_sql.DAILY_REVISIONS,
    "stream_latest_units": revisions_sql.LATEST_REVISIONS,
}
SQL_BY_JOB |= {
    f"store_{name}": sql for name, sql in SQL_BY_JOB.items() if f"store_{name}" in JOBS
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Run the selected jobs concurrently and return the data directory and a future per job."""
    data_dir = request.getfixturevalue(request.param)
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in module_tests)

    def run_job(name: str):
        result = JOBS[name](spark, data_dir)
        return result.columns, to_multiset(result)

    scale_context = (
        as_if_huge(spark) if request.param == "awkward_dir" else nullcontext()
    )
    with scale_context, ThreadPoolExecutor(6) as pool:
        return data_dir, {name: pool.submit(run_job, name) for name in job_names}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(outcomes, name):
    data_dir, futures = outcomes
    columns, rows = futures[name].result()
    expected = run_sql(data_dir, SQL_BY_JOB[name])
    assert columns == [column[0] for column in expected.description]
    assert rows == to_multiset(expected.fetchall())


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_reference_sql_returns_rows_on_edge_case_data(awkward_dir, name):
    assert run_sql(awkward_dir, SQL_BY_JOB[name]).fetchone()
