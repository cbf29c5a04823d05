"""Edge case tests that run jobs on small inputs against hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import timestamp_at, make_checkout, event, rows_of, write_tables
from tillhouse.jobs import JOBS

MICROSECOND = timedelta(microseconds=1)
NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: rows_of(
        JOBS[job_name](spark, write_tables(tmp_path, **tables))
    )


def order(order_key, customer_key=1, order_date=None, price=None):
    return dict(
        o_orderkey=order_key,
        o_custkey=customer_key,
        o_orderdate=order_date,
        o_totalprice=price,
    )


def year_start(year):
    return datetime(year, 1, 1)


def test_date_extract_includes_start_and_excludes_end(run):
    timestamps = [
        year_start(1997) - MICROSECOND,
        year_start(1997),
        year_start(1998) - MICROSECOND,
        year_start(1998),
        None,
    ]
    orders = [order(key, None, ts) for key, ts in enumerate(timestamps)]
    assert run("orders_date_extract", orders=orders) == [
        (n, None, timestamps[n], None) for n in (1, 2)
    ]


def test_revenue_rounds_each_price_and_counts_orders_with_invalid_prices(run):
    prices = [(1, 1.005), (1, 0.005), (1, 1e16), (2, NAN), (3, 50.0), (None, 50.0)]
    assert run(
        "revenue_rollup_by_region",
        orders=[
            order(key, customer, price=price)
            for key, (customer, price) in enumerate(prices)
        ],
        customer=[dict(c_custkey=key, c_nationkey=key) for key in (1, 2, 3)],
        nation=[
            dict(n_nationkey=key, n_name=f"N{key}", n_regionkey=1) for key in (1, 2)
        ],
        region=[dict(r_regionkey=1, r_name="R")],
    ) == [
        (0, "R", "N1", 3, Decimal("1.02")),
        (0, "R", "N2", 1, None),
        (1, "R", None, 4, Decimal("1.02")),
        (3, None, None, 4, Decimal("1.02")),
    ]


def test_orders_with_and_without_lines_are_complementary(run):
    tables = dict(
        orders=[order(1), order(2)],
        lineitem=[dict(l_orderkey=key) for key in (1, 1, 9)],
    )
    assert run("orders_with_lines", **tables) == [(1, 1, None, None, None)]
    assert run("orders_without_lines", **tables) == [(2, 1, None, None, None)]


def test_top_orders_skip_invalid_prices_and_break_ties_by_key(run):
    prices = [NAN, INFINITY, None, *[5.0] * 150, 6.0]
    orders = [order(key, price=price) for key, price in enumerate(prices)]
    top_orders = run("top_orders_overall", orders=orders)
    assert [row[:2] for row in top_orders] == list(enumerate([153, *range(3, 102)], 1))


def test_customer_retention_status_uses_calendar_year_boundaries(run):
    customer_dates = [
        (1, year_start(1996)),
        (1, year_start(1998) - MICROSECOND),
        (2, year_start(1997) - MICROSECOND),
    ]
    customer_dates += [
        (2, year_start(1998)),
        (3, year_start(1996) - MICROSECOND),
        (3, year_start(1997)),
    ]
    customer_dates += [(4, None), (None, year_start(1997))]
    orders = [order(key, *values) for key, values in enumerate(customer_dates)]
    statuses = run("customers_kept_lost_gained", orders=orders)
    assert statuses == [(1, "kept"), (2, "lost"), (3, "gained")]


def test_tied_customers_share_lower_rfm_score(run):
    order_values = [
        (1, timestamp_at(), 10.0),
        (2, timestamp_at(hours=23), 10.0),
        (3, timestamp_at(days=1), 10.0),
        (4, timestamp_at(days=3), NAN),
    ]
    order_values += [(4, timestamp_at(), 9.99), (4, None, 500.0)]
    assert run(
        "customer_rfm_scores",
        orders=[order(n, *row) for n, row in enumerate(order_values)],
    ) == [
        (1, 3, 1, 10, 1, 1, 2),
        (2, 3, 1, 10, 1, 1, 2),
        (3, 2, 1, 10, 3, 1, 2),
        (4, 0, 2, Decimal("9.99"), 4, 4, 1),
    ]


def test_column_profile_distinguishes_case_whitespace_and_empty_strings(run):
    skus = ["a", "a", "A", "a ", "", None, "😀😀😀"]
    events = [event(max(n, 1), timestamp_at(), sku=sku) for n, sku in enumerate(skus)]
    profile = {
        row[0]: row[1:] for row in run("activity_column_profile", activity_log=events)
    }
    assert profile["sku"] == (7, 1, 5, 2, 3)
    assert profile["event_id"] == (7, 0, 6, 2, None)
    assert profile["payload"] == (7, 7, 0, 0, None)


def test_funnel_enforces_168_hour_window_and_strict_step_order(run):
    cutoff_ts = timestamp_at(hours=168)
    early_ts = timestamp_at(hours=1)
    journeys = [
        (early_ts, cutoff_ts),
        (early_ts, cutoff_ts + MICROSECOND),
        (cutoff_ts, cutoff_ts),
        (cutoff_ts + MICROSECOND, early_ts),
        (timestamp_at(), early_ts),
    ]
    events = [
        event(10 * account_id + step, ts, event_type, account_id=account_id)
        for account_id, timestamps in enumerate(journeys)
        for step, (ts, event_type) in enumerate(
            zip([timestamp_at(), *timestamps], [" View", "cart", "purchase"])
        )
    ]
    assert run("conversion_funnel", activity_log=events) == [
        (date(2024, 3, 10), 5, 3, 1)
    ]


def test_retention_cohorts_include_inactive_weeks(run):
    visits = [
        (1, timestamp_at(days=1) - MICROSECOND),
        (2, timestamp_at()),
        (1, timestamp_at(days=8)),
        (3, timestamp_at(days=8)),
    ]
    events = [
        event(n, ts, account_id=account_id) for n, (account_id, ts) in enumerate(visits)
    ]
    assert run("weekly_retention_cohorts", activity_log=events) == [
        (date(2024, 3, 4), 0, 2, 2, 1.0),
        (date(2024, 3, 4), 1, 2, 0, 0.0),
        (date(2024, 3, 4), 2, 2, 1, 0.5),
        (date(2024, 3, 18), 0, 1, 1, 1.0),
    ]


def test_events_up_to_two_hours_late_or_early_are_on_time(run):
    timestamps = [
        timestamp_at(hours=10),
        timestamp_at(hours=10) - MICROSECOND,
        timestamp_at(hours=14),
        timestamp_at(hours=14) + MICROSECOND,
        None,
    ]
    events = [
        event(n, ts, received_ts=timestamp_at(hours=12))
        for n, ts in enumerate(timestamps)
    ]
    assert run("feed_delivery_report", activity_log=events + events[1:2] * 2) == [
        (date(2024, 3, 10), 5, 2, 1, 1, 1, 7_200_000_001)
    ]


def test_very_late_event_merges_two_sessions(run):
    late_event = event(
        2,
        timestamp_at(minutes=30),
        received_ts=timestamp_at(days=5),
        amount=Decimal("2.50"),
    )
    events = [
        event(1, timestamp_at()),
        event(3, timestamp_at(hours=1)),
        event(4, timestamp_at(minutes=90) + MICROSECOND),
    ]
    events += [late_event, late_event]
    assert run("restated_sessions", activity_log=events) == [
        (1, timestamp_at(), timestamp_at(hours=1), 3, Decimal("2.50")),
        (
            1,
            timestamp_at(minutes=90) + MICROSECOND,
            timestamp_at(minutes=90) + MICROSECOND,
            1,
            0,
        ),
    ]


def test_promotion_end_time_is_exclusive(run):
    end_timestamps = [timestamp_at(days=1), None, timestamp_at()]
    promotions = [
        dict(promo_id=n, sku="A", starts_ts=timestamp_at(), ends_ts=end_ts)
        for n, end_ts in enumerate(end_timestamps)
    ]
    orders = [
        make_checkout(
            1, timestamp_at() - MICROSECOND, [("A", 100, None)], account_id=1
        ),
        make_checkout(
            2,
            timestamp_at(),
            [("A", 1, None), ("A", 2, None), ("A", -1, None), ("a", 9, None)],
        ),
        make_checkout(3, timestamp_at(days=1), [("A", 10, None)], account_id=1),
    ]
    assert run("promotion_sales", promotions=promotions, checkouts=orders) == [
        (0, "A", 3, 1, 0),
        (1, "A", 13, 2, 1),
        (2, "A", 0, 0, 0),
    ]


def test_daily_trend_extends_to_latest_checkout_of_any_product(run):
    orders = [
        make_checkout(1, timestamp_at(), [("A", 420, None)]),
        make_checkout(2, timestamp_at(days=7), [("B", 0, None)]),
    ]
    trend = run("product_daily_trend", checkouts=orders)
    assert [row[:2] for row in trend] == [
        ("A", date(2024, 3, day)) for day in range(10, 18)
    ]
    assert [row[2] for row in trend] == [420] + [0] * 7
    assert [row[3] for row in trend] == [420, 210, 140, 105, 84, 70, 60, 0]
    assert [row[4] for row in trend] == [None] * 7 + [-420]


def test_resent_payment_is_reassigned_to_new_order(run):
    # Synthetic payments. The last line is malformed, so it does not supersede an earlier record.
    payments = [
        "P1,R1,{},10.00,",
        "P1,R2,{},10.00,moved",
        "P2,R3,{},12.00,",
        "P3,R3,{},-2.01,",
    ]
    payments += ['P4,R4,{},10.01,"a, b"', "P5,R9,{},1.00,", "P1,R1,{},10.0,"]
    lines = [
        dict(
            line_id=n,
            file_name="f",
            received_ts=timestamp_at(),
            raw_line=line.format(timestamp_at()),
        )
        for n, line in enumerate(payments)
    ]
    orders = [
        make_checkout(n, timestamp_at(), [("A", 2, Decimal(5)), ("B", 1, None)])
        for n in range(1, 5)
    ]
    assert run("payment_reconciliation", payment_lines=lines, checkouts=orders) == [
        ("R1", 10, 0, 0, "unpaid"),
        ("R2", 10, 1, 10, "settled"),
        ("R3", 10, 2, Decimal("9.99"), "short"),
        ("R4", 10, 1, Decimal("10.01"), "over"),
        ("R9", None, 1, 1, "unknown_order"),
    ]
