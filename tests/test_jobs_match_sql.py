"""Check each job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from stockyard.catalog import JOBS
from tests.support import assert_same_rows, run_sql, get_reference_sql

JOBS_WITH_SQL = [job for job in JOBS if get_reference_sql(job)]

# Jobs that split groups into slices. With a small task size, many groups span multiple slices.
GROUP_SPLITTING_JOBS = [
    "trailing_window_throughput",
    "running_inventory_totals",
    "volume_window_statistics",
    "value_window_statistics",
    "hourly_inventory_metrics",
    "zone_stock_listing",
    "active_supplier_directory",
    "picking_allocation",
    "picking_worklists",
    "order_search",
    "customer_order_documents",
]


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, get_reference_sql(job))
    assert expected
    assert_same_rows(JOBS[job](spark, data_dir), expected)


@pytest.mark.parametrize("job", GROUP_SPLITTING_JOBS)
def test_splitting_large_groups_preserves_results(spark, data_dir, small_tasks, job):
    assert_same_rows(
        JOBS[job](spark, data_dir), run_sql(data_dir, get_reference_sql(job))
    )


@pytest.mark.parametrize(
    "wrong",
    [
        [],
        [{"a": 1, "b": 0.5}] * 2,
        [{"a": 2, "b": 0.5}],
        [{"a": 1, "b": 0.500001}],
        [{"a": 1, "b": None}],
        [{"a": 1}],
    ],
)
def test_assert_same_rows_detects_mismatches(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [{"a": 1, "b": 0.5}])
