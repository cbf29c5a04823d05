"""Test lookalike, risk, privacy and behaviour jobs against brute-force or hand-computed results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import product

import pytest

from tests.support import (
    timestamp_at,
    make_account_update,
    make_checkout,
    event,
    rows_of,
    write_tables,
)
from tillhouse.operators.ordered import KeyRangePartitioner
from tillhouse.operators.subsequences import subsequence_support
from tillhouse.plans.accounts.lookalikes import lookalike_accounts
from tillhouse.plans.activity.anomalies import traffic_anomaly_report
from tillhouse.plans.orders.suppliers import supplier_scorecard
from tillhouse.plans.sales.release import (
    GroupTooSmallError,
    check_group_sizes,
    masked_order_release,
)
from tillhouse.plans.sales.repeat_purchases import repeat_purchase_survival
from tillhouse.plans.sales.risk_signals import checkout_risk_signals

MICROSECOND = timedelta(microseconds=1)


def reference_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for a in source:
        previous_row, row = row, [row[0] + 1]
        for n, b in enumerate(target):
            row.append(
                min(previous_row[n] + (a != b), previous_row[n + 1] + 1, row[n] + 1)
            )
    return row[-1]


def test_lookalikes_match_brute_force(spark, at_both_scales, tmp_path):
    # All email addresses are synthetic.
    rng, long_name = random.Random(1), "abcdefg" * 10
    mailboxes = [
        "".join(rng.choices("abé😀.", k=rng.randint(1, 8))) for _ in range(160)
    ]
    mailboxes += [
        long_name,
        "xy" + long_name,
        long_name + "xyz",
        long_name[:62] + long_name[64:],
        *["info"] * 40,
    ]
    addresses = {n: (mailbox, rng.choice("xyz")) for n, mailbox in enumerate(mailboxes)}
    emails = [f" {mailbox}@{domain}".upper() for mailbox, domain in addresses.values()]
    emails += ["a@b@x", "@x", "a@", "a", None]
    updates = [
        make_account_update(n, n, timestamp_at(), email=email)
        for n, email in enumerate(emails)
    ]
    updates += [
        make_account_update(900, -1, timestamp_at(), email="info@x"),
        make_account_update(901, -1, timestamp_at(), "delete"),
    ]

    expected = []
    for account, (mailbox, domain) in addresses.items():
        candidates = (
            (reference_edit_distance(mailbox, m), d != domain, n)
            for n, (m, d) in addresses.items()
        )
        distance, _, match = min(
            candidate for candidate in candidates if candidate[2] != account
        )
        expected.append(
            (account, match, distance) if distance <= 2 else (account, None, None)
        )
    assert {row[2] for row in expected} == {0, 1, 2, None}
    data_dir = write_tables(tmp_path, account_updates=updates)
    assert rows_of(lookalike_accounts(spark, data_dir)) == expected


def test_subsequence_support_matches_brute_force_including_long_sequences(
    spark, at_scale
):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [200, 9, 1], k=size) for size in [2000, 300, 90, 40]
    ]
    sequences += [rng.choices(range(3), k=rng.randint(1, 12)) for _ in range(60)]

    def has_subsequence(sequence, pattern):
        remaining = iter(sequence)
        return all(symbol in remaining for symbol in pattern)

    patterns = [
        pattern for length in range(5) for pattern in product(range(3), repeat=length)
    ]
    expected = Counter(
        pattern
        for seq in sequences
        for pattern in patterns
        if has_subsequence(seq, pattern)
    )
    rows = [
        (key, *entry) for key, seq in enumerate(sequences) for entry in enumerate(seq)
    ]
    df = spark.createDataFrame(rows, "key int, place int, symbol int")
    result = subsequence_support(df, KeyRangePartitioner(df, ["key"], ["place"]), 3, 4)
    assert rows_of(result) == sorted(
        (list(pattern), count) for pattern, count in expected.items()
    )


def test_risk_signals_are_point_in_time_correct(spark, tmp_path):
    now = timestamp_at(days=30)
    make_purchase = partial(event, event_type="purchase", amount=Decimal(5))
    events = [
        event(1, now - timedelta(days=1), device_id=1),
        event(2, now - timedelta(days=1) - MICROSECOND, device_id=1),
        event(3, now - timedelta(days=7), device_id=2, received_ts=now - MICROSECOND),
        make_purchase(4, now - timedelta(days=28), device_id=3),
        make_purchase(5, now - timedelta(days=28) - MICROSECOND),
        make_purchase(6, now - MICROSECOND, device_id=4, received_ts=now),
        make_purchase(7, now, device_id=5, received_ts=now - MICROSECOND),
        event(8, timestamp_at(), account_id=2, received_ts=timestamp_at(days=29)),
    ]
    orders = [
        make_checkout(n, time, account_id=1)
        for n, time in enumerate([timestamp_at(), now, now])
    ]
    orders += [make_checkout(3, now), make_checkout(4, now, account_id=2)]
    data_dir = write_tables(tmp_path, activity_log=events * 2, checkouts=orders)
    for _ in range(2):
        assert rows_of(
            checkout_risk_signals(spark, data_dir, str(tmp_path / "out"))
        ) == [
            (0, 1, 0, 0, 0, 0, None),
            *[(n, 1, 1, 2, 5, 1, 86_400_000_000) for n in (1, 2)],
            (3, None, 0, 0, 0, 0, None),
            (4, 2, 0, 0, 0, 0, 30 * 86_400_000_000),
        ]


def test_risk_signals_with_nulls_duplicates_and_late_events(
    spark, at_both_scales, tmp_path
):
    now = timestamp_at(days=30)
    make_purchase = partial(event, event_type="purchase", amount=Decimal(5))
    events = [
        *[
            make_purchase(n, timestamp_at(days=29, minutes=n), device_id=n % 2)
            for n in range(20)
        ],
        make_purchase(20, timestamp_at(days=29), amount=Decimal(-3), received_ts=None),
        make_purchase(21, timestamp_at(days=29), amount=None),
        make_purchase(
            22, timestamp_at(days=20), device_id=2, received_ts=timestamp_at(days=29)
        ),
        make_purchase(23, None, device_id=3, received_ts=timestamp_at(days=29)),
        make_purchase(24, timestamp_at(days=29), device_id=4, account_id=None),
        make_purchase(
            25,
            timestamp_at(),
            device_id=5,
            account_id=2,
            received_ts=timestamp_at(days=28),
        ),
    ]
    order_specs = [
        (1, 1, None),
        (None, 1, timestamp_at()),
        (2, 1, now),
        (2, 1, now),
        (3, 1, timestamp_at(days=60)),
    ]
    order_specs += [(4, None, timestamp_at()), (5, None, now), (6, 2, now)]
    orders = [
        make_checkout(n, time, account_id=account) for n, account, time in order_specs
    ]
    data_dir = write_tables(tmp_path, activity_log=events * 2, checkouts=orders)
    minute_us, day_us = 60_000_000, 86_400_000_000
    assert rows_of(checkout_risk_signals(spark, data_dir)) == [
        (1, 1, 0, 0, 0, 0, None),
        *[(2, 1, 22, 2, 102, 0, day_us - 19 * minute_us)] * 2,
        (3, 1, 0, 0, 0, 2, 31 * day_us - 19 * minute_us),
        *[(n, None, 0, 0, 0, 0, None) for n in (4, 5)],
        (6, 2, 0, 0, 0, 0, 30 * day_us),
    ]


def test_masked_release_generalises_until_groups_meet_minimum_size(spark, tmp_path):
    # One (day of March 2024, market, account ID) tuple per checkout.
    order_specs = [
        (4, "x", 1),
        (4, "x", 2),
        (4, "x", None),
        (5, "x", 3),
        (10, "x", 4),
        (5, None, 5),
    ]
    order_specs += [(5, None, 5), (11, "x", 6), (32, "x", 7), (32, "x", None)]
    orders = [
        make_checkout(
            n,
            timestamp_at(days=day - 10),
            [("A", n, None)],
            account_id=account,
            shipping=(market, None),
        )
        for n, (day, market, account) in enumerate(order_specs)
    ]
    data_dir = write_tables(tmp_path / "data", checkouts=orders)
    for secret in ("made-up", "also made-up"):
        release = masked_order_release(spark, data_dir, str(tmp_path), 2, secret)
        assert rows_of(release.select("units", "grain", "period_start", "market")) == [
            *[(n, "day", date(2024, 3, 4), "x") for n in (0, 1, 2)],
            *[(n, "week", date(2024, 3, 4), "x") for n in (3, 4)],
            *[(n, "month", date(2024, 3, 1), None) for n in (5, 6, 7)],
        ]
    assert rows_of(spark.read.parquet(str(tmp_path / "withheld"))) == [(8,), (9,)]
    with pytest.raises(GroupTooSmallError):
        check_group_sizes(release, 3)


def test_hourly_traffic_is_anomalous_only_beyond_the_threshold(spark, tmp_path):
    baseline = [9, 11] * 14
    counts = {
        0: [*baseline, 15],
        1: [*baseline, 16],
        2: [*baseline, 0],
        3: [0] * 28 + [5],
    }
    times = [
        timestamp_at(days=day, hours=hour, seconds=second)
        for hour, daily_counts in counts.items()
        for day, count in enumerate(daily_counts)
        for second in range(count)
    ]
    events = [event(event_id, time, None) for event_id, time in enumerate(times)]
    data_dir = write_tables(tmp_path, activity_log=events * 2)
    assert rows_of(traffic_anomaly_report(spark, data_dir)) == [
        (None, timestamp_at(days=28, hours=0), 15, 10, 1, "normal"),
        (None, timestamp_at(days=28, hours=1), 16, 10, 1, "spike"),
        (None, timestamp_at(days=28, hours=2), 0, 10, 1, "drop"),
        (None, timestamp_at(days=28, hours=3), 5, 0, 0, "normal"),
    ]


def test_second_order_on_the_first_day_is_not_a_repeat_purchase(spark, tmp_path):
    order_specs = [
        (1, 0),
        (1, 0),
        (1, 2),
        (2, 0),
        (2, 0),
        (3, 3),
        (4, 1),
        (4, 4),
        (None, 5),
    ]
    orders = [
        make_checkout(n, timestamp_at(days=day), account_id=account)
        for n, (account, day) in enumerate(order_specs)
    ]
    assert rows_of(
        repeat_purchase_survival(spark, write_tables(tmp_path, checkouts=orders))
    ) == [
        (None, 2, 4, 1, 1, 0.75),
        (None, 3, 2, 1, 0, 0.375),
        (None, 5, 1, 0, 1, 0.375),
    ]


def test_revenue_classes_end_at_exactly_80_and_95_percent(spark, tmp_path):
    prices = [40.0, 40.0, 7.5, 7.5, 5.0, -3.0]
    line_items = [
        dict(
            l_orderkey=1,
            l_suppkey=n,
            l_extendedprice=price,
            l_shipdate=datetime(2024, 1, 1 + n),
        )
        for n, price in enumerate(prices)
    ]
    orders = [dict(o_orderkey=1, o_orderdate=datetime(2024, 1, 2, 23))]
    suppliers = [dict(s_suppkey=key) for key in range(7)]
    data_dir = write_tables(
        tmp_path, lineitem=line_items, orders=orders, supplier=suppliers
    )
    scorecards = rows_of(supplier_scorecard(spark, data_dir))
    assert [row[-2:] for row in scorecards] == list(
        zip([None, 0, 1, 2, 3, 4, None], "AABBCCC")
    )
