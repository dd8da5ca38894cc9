"""Check that every job with an exact expected result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql
from veedor.cli import JOB_PACKAGES
from veedor.plain_sql import build_statement
from veedor.plans import queries as plans

# Pipeline stages return a summary, and their SQL file is named after that summary.
# Other jobs have the same name as their SQL file.
JOBS = {
    "core_row_counts": plans.rebuild_core,
    "metrics_row_counts": plans.rebuild_metrics,
    "recalibrated_flag_frequencies": plans.recalibrate_and_rebuild,
    "metrics_anchors": plans.verify_metrics_anchors,
}
for package in JOB_PACKAGES:
    module = import_module(f"veedor.{package}.queries")
    for sql_path in sorted(Path(module.__file__).parent.glob("sql/*.sql")):
        if hasattr(module, sql_path.stem):
            JOBS[sql_path.stem] = getattr(module, sql_path.stem)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs in a thread pool and yield their futures, keyed by job name.

    The jobs run concurrently because each one uses only one core on such a small dataset.
    """

    def run_job(name):
        df = JOBS[name](spark, data_dir)
        return df.columns, df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(name, results, data_dir):
    expected_columns, expected_rows = run_sql(build_statement(name), data_dir)
    columns, rows = results[name].result()
    assert columns == expected_columns
    assert rows
    assert_same_rows(rows, expected_rows)
