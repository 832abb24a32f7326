from stockyard.plans import orders as jobs
from tests.builders import order, make_shipment
from tests.support import MONDAY, index_by, collect_rows, when, write_tables


def make_delivery_attempts(*attempts):
    return [
        {"attempt_number": number, "attempt_date": MONDAY, "outcome": outcome}
        for number, outcome in attempts
    ]


SHIPMENTS = [
    make_shipment("early", actual_delivery_date=when(hours=-1), order_id="unknown"),
    make_shipment(
        "$1",
        status="delivered",
        actual_delivery_date=when(hours=47),
        tracking_url_template="track/{tracking_number}?{other}={tracking_number}",
        delivery_attempts=make_delivery_attempts(
            (2, "successful"), (2, "failed_refused"), (1, "failed_absent")
        ),
    ),
    make_shipment("", tracking_url_template="track/{tracking_number}"),
]


def test_delivery_days_round_down_and_latest_attempt_ties_use_last_entry(
    spark, tmp_path
):
    status_df = jobs.shipment_tracking_status(
        spark, write_tables(tmp_path, shipments=SHIPMENTS)
    )
    assert index_by(
        status_df, "shipment_id", "delivery_days", "tracking_url", "last_outcome"
    ) == {
        "early": (-1, None, None),
        "$1": (1, "track/$1?{other}=$1", "failed_refused"),
        "": (None, None, None),
    }


def test_shipment_is_late_only_when_matched_order_is_past_required_date(
    spark, tmp_path
):
    orders = [order("o", "shipped", required_date=when(hours=-5))]
    input_dir = write_tables(tmp_path, shipments=SHIPMENTS, customer_orders=orders)
    (carrier,) = collect_rows(jobs.carrier_delivery_performance(spark, input_dir))
    assert (
        carrier["late_count"],
        carrier["failed_attempts"],
        carrier["avg_delivery_days"],
    ) == (1, 2, 0)
