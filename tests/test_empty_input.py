"""Test that jobs succeed when all input tables are empty."""

import pytest

from cardtape.jobs import JOBS
from cardtape.sources.schemas import SCHEMAS
from tests.support import add_rows, run_requested_jobs

CALENDAR_ROW_COUNTS = {"calendar_daily": 2_557, "calendar_15min": 245_472}


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        add_rows(data_dir, table, [])
    return run_requested_jobs(request, spark, str(data_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == CALENDAR_ROW_COUNTS.get(name, 0)
