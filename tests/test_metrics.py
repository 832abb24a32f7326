import pytest

from stockyard.plans import metrics as jobs
from tests.builders import make_metric_point
from tests.support import index_by, collect_rows, when, write_tables


@pytest.fixture
def points(spark, tmp_path):
    """Metrics with a duplicate, a second series at the same timestamp, and points around an hour boundary."""
    end_of_hour = when(hours=1, microseconds=-1)
    rows = [
        make_metric_point(1),
        make_metric_point(1),
        make_metric_point(2, node=""),
        make_metric_point(4, point_time=end_of_hour),
        make_metric_point(8, point_time=when(hours=1)),
    ]
    return write_tables(tmp_path, metric_points=rows)


def test_windows_are_labelled_by_end_time_and_deduplicate_points(spark, points):
    panel_df = jobs.metric_dashboard_panels(spark, points, every_seconds=1800)
    assert index_by(panel_df, "window_end", "panel_value") == {
        when(minutes=30): 3,
        when(minutes=60): 4,
        when(minutes=90): 8,
    }


def test_range_is_half_open_and_tag_filters_exclude_nulls(spark, points):
    def lookup_values(**tags):
        result = jobs.metric_range_lookup(
            spark, points, start=when(), stop=when(hours=1), tags=tags
        )
        return sorted(row["field_value"] for row in collect_rows(result))

    assert lookup_values() == [1, 2, 4]
    assert lookup_values(node="") == [2]


def test_latest_points_are_sorted_newest_first(spark, points):
    latest_df = jobs.latest_metric_points(spark, points, limit=2, as_of=when(hours=1))
    assert index_by(latest_df, "rank_no", "field_value") == {1: 4, 2: 1}
