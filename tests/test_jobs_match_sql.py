"""Run every job on sample, edge-case and empty tables, and compare its output with its reference SQL, if any."""

import re

import pytest

from adloom.catalog import jobs, list_statement_names
from tests.support import assert_same_table, run_reference_query

# The reference queries omit the build timestamp and free-text columns.
EXCLUDED_COLUMNS = ("updated_timestamp", "detail")


@pytest.mark.parametrize("job_name", jobs())
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job(request, job_runs, tables, job_name):
    actual, plans = job_runs[tables, job_name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert actual.num_rows > 0 or tables == "empty"
    if job_name in list_statement_names():
        compared_columns = [
            column for column in actual.column_names if column not in EXCLUDED_COLUMNS
        ]
        assert_same_table(
            actual.select(compared_columns),
            run_reference_query(request.getfixturevalue(tables), job_name),
        )
