"""Check every report that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlake.cross_checks import sql_statements
from matchlake.reports import REPORTS
from tests.compare import assert_same_table, run_sql

REPORT_SQL_STATEMENTS = {
    name: sql for name, sql in sql_statements().items() if name in REPORTS
}


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward):
    """Yield an (actual, expected) future per selected case. Results are small, so run concurrently."""
    data_dirs = {"sample": sample, "awkward": awkward}

    def run_report_and_sql(name: str, data: str):
        data_dir = data_dirs[data]
        return REPORTS[name](spark, data_dir).toArrow(), run_sql(
            data_dir, REPORT_SQL_STATEMENTS[name]
        )

    selected_cases = [
        i.callspec.params for i in request.session.items if "results" in i.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_report_and_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", REPORT_SQL_STATEMENTS)
def test_report_matches_reference_sql(results, name, data):
    actual, expected = results[name, data].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
