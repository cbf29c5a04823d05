"""Streaming tests with manually supplied input. The job restarts after every input batch."""

from decimal import Decimal
from functools import partial
from itertools import count

import pytest

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    event,
    make_input_df,
    rows_of,
    stopping_at,
)
from tillhouse.jobs import JOBS
from tillhouse.runtime import files
from tillhouse.streaming import journeys
from tillhouse.streaming.feed import EventFeed, FeedClosedError
from tillhouse.streaming.journeys import (
    abandoned_cart_alerts,
    click_purchase_pairs,
    compute_salt_counts,
)
from tillhouse.streaming.ledgers import (
    event_table,
    running_brand_totals,
    totals_table,
    unique_events,
)
from tillhouse.streaming.running import (
    CLUSTER_DEFAULTS,
    process_available,
    replay,
    start,
)
from tillhouse.streaming.windows import (
    account_sessions,
    hourly_counts,
    stream_sliding_counts,
    trailing_hour_counts,
)

WATERMARKED_JOBS = [
    name
    for name in JOBS
    if name.startswith("stream_") and not name.endswith(("events", "totals"))
]


class StreamHarness:
    """Run a streaming job with an isolated feed and output directory."""

    def __init__(self, spark, directory, job):
        self.folder = directory
        self.job = job
        self.numbers = count()
        self.feed = EventFeed(spark, str(directory / "feed"))

    def deliver(self, *events):
        df = make_input_df(self.feed.spark, "activity_log", events)
        self.feed.deliver(df, f"delivery-{next(self.numbers)}")

    def process(self, *events):
        self.deliver(*events)
        process_available(self.job, self.feed, str(self.folder))

    def finish(self):
        self.feed.close()
        process_available(self.job, self.feed, str(self.folder))

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in self.folder.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)

    def table(self, name, *columns):
        return rows_of(
            self.feed.spark.read.parquet(str(self.folder / name)).select(*columns)
        )


@pytest.fixture
def stream_of(spark, tmp_path):
    return partial(StreamHarness, spark, tmp_path)


def test_watermark_tolerates_max_clock_skew_in_both_directions(stream_of):
    stream = stream_of(hourly_counts)
    noon = timestamp_at(hours=12)
    early_event = event(1, timestamp_at(hours=14), received_ts=noon)
    late_event = event(2, timestamp_at(hours=10), received_ts=noon)
    too_late_event = event(3, timestamp_at(hours=10, microseconds=-1), received_ts=noon)
    stream.process(early_event)
    stream.process(
        late_event,
        early_event,
        too_late_event,
        event(4, None, received_ts=noon),
        event(5, timestamp_at(hours=16)),
    )
    assert stream.table("windows", "window_start", "event_count") == [
        (timestamp_at(hours=10), 1)
    ]

    stream.forget_last_commit()
    stream.deliver(late_event, too_late_event, too_late_event)
    stream.finish()
    expected = [(timestamp_at(hours=hour), 1) for hour in (10, 14, 16)]
    assert stream.table("windows", "window_start", "event_count") == expected
    assert stream.table("untimely", "event_id") == [(3,), (4,)]


def test_late_event_merges_two_open_sessions(stream_of):
    stream = stream_of(account_sessions)
    after_gap_ts = timestamp_at(minutes=90, microseconds=1)
    stream.process(
        event(1, timestamp_at()),
        event(2, timestamp_at(minutes=60)),
        event(3, after_gap_ts),
    )
    stream.deliver(
        event(4, timestamp_at(minutes=30), received_ts=timestamp_at(hours=2))
    )
    stream.finish()
    assert stream.table("sessions", "first_ts", "last_ts", "event_count") == [
        (timestamp_at(), timestamp_at(minutes=60), 3),
        (after_gap_ts, after_gap_ts, 1),
    ]


def test_session_stays_open_across_restarts_and_watermarks(stream_of):
    stream = stream_of(account_sessions)
    events = [event(n, timestamp_at(minutes=30 * n)) for n in range(30)]
    stream.process(
        *events[:12], event(100, timestamp_at(hours=6, seconds=1), account_id=None)
    )
    stream.process(*events[12:])
    stream.finish()
    assert stream.table("sessions", "first_ts", "event_count") == [(timestamp_at(), 30)]


def test_click_purchase_join_matches_across_batches(stream_of):
    stream = stream_of(click_purchase_pairs)
    purchase = event(9, timestamp_at(minutes=90), "purchase")
    stream.process(purchase)
    timestamps = [
        timestamp_at(minutes=boundary, microseconds=offset)
        for boundary in (30, 90)
        for offset in (-1, 0, 1)
    ]
    clicks = [
        event(n, ts, "click", received_ts=timestamp_at(hours=2))
        for n, ts in enumerate(timestamps)
    ]
    # The watermark passes the early clicks first, and the purchase only after another restart.
    stream.process(
        purchase, *clicks, *clicks, event(10, timestamp_at(hours=5, minutes=30))
    )
    stream.process(event(11, timestamp_at(hours=6)))
    assert stream.table("pairs", "click_id", "purchase_id") == [
        (1, 9),
        (2, 9),
        (3, 9),
        (4, 9),
    ]


def test_cart_alert_is_emitted_only_after_watermark_passes_purchase_window(stream_of):
    stream = stream_of(abandoned_cart_alerts)
    stream.process(
        *[
            event(n, timestamp_at(minutes=59), "cart", sku=sku)
            for n, sku in enumerate("ABC")
        ]
    )
    arrival_cutoff_ts = timestamp_at(hours=3, minutes=59)
    stream.process(
        event(10, timestamp_at(hours=5, minutes=59), received_ts=arrival_cutoff_ts)
    )
    assert stream.table("alerts", "cart_id") == []

    make_purchase = partial(event, event_type="purchase", received_ts=arrival_cutoff_ts)
    stream.process(
        make_purchase(11, timestamp_at(minutes=119), sku="A"),
        make_purchase(12, timestamp_at(minutes=119, microseconds=1), sku="B"),
        event(13, timestamp_at(hours=9), "cart"),
    )
    assert stream.table("alerts", "cart_id") == [(1,), (2,)]
    stream.finish()
    assert stream.table("alerts", "cart_id") == [(1,), (2,), (13,)]


@pytest.mark.parametrize(
    "job", [click_purchase_pairs, abandoned_cart_alerts, account_sessions]
)
def test_state_older_than_watermark_is_evicted(stream_of, job):
    stream = stream_of(job)
    event_types = ["click", "cart", "purchase"] * 10
    stream.deliver(
        *[
            event(n, timestamp_at(minutes=20 * n), event_type)
            for n, event_type in enumerate(event_types)
        ]
    )
    stream.deliver(event(99, timestamp_at(days=1), account_id=None))
    (query,) = start(job, stream.feed, str(stream.folder), availableNow=True)
    query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in query.recentProgress[0].stateOperators) > 0
    )
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 0


@pytest.mark.parametrize(
    ("job", "table", "column", "expected"),
    [
        (trailing_hour_counts, "windows", "event_count", [1] * 8),
        (account_sessions, "sessions", "event_count", [1, 1]),
        (abandoned_cart_alerts, "alerts", "cart_id", [7]),
    ],
)
def test_duplicates_are_dropped_before_and_after_watermark(
    stream_of, job, table, column, expected
):
    stream = stream_of(job)
    cart = event(7, timestamp_at(), "cart")
    stream.process(cart)
    stream.process(cart, event(8, timestamp_at(days=1)))
    stream.deliver(cart)
    stream.finish()
    assert stream.table(table, column) == [(value,) for value in expected]


def test_backfilled_stream_accepts_live_events_until_feed_is_closed(spark, stream_of):
    stream = stream_of(account_sessions)
    backfill_df = make_input_df(spark, "activity_log", [event(1, timestamp_at())])
    replay(account_sessions, backfill_df, str(stream.folder), close=False)
    stream.deliver(event(2, timestamp_at(minutes=30)))
    stream.finish()
    assert stream.table("sessions", "first_ts", "event_count") == [(timestamp_at(), 2)]
    with pytest.raises(FeedClosedError):
        stream.deliver(event(3, timestamp_at(hours=1)))


def test_only_hot_keys_are_salted_and_cluster_state_uses_rocksdb(
    spark, at_scale, stream_of
):
    hot_key_clicks = [
        event(n, timestamp_at(minutes=59), "click", sku="hot") for n in range(10, 50)
    ]
    make_purchase = partial(
        event, event_ts=timestamp_at(hours=1), event_type="purchase"
    )
    events = [*hot_key_clicks, make_purchase(0, sku="A"), make_purchase(1, sku="hot")]
    salt_counts = compute_salt_counts(make_input_df(spark, "activity_log", events))
    assert salt_counts == {(1, "hot"): 5}

    stream = stream_of(partial(click_purchase_pairs, salts=salt_counts))
    stream.deliver(*events)
    stream.feed.close()
    output_dir = str(stream.folder)
    (query,) = start(
        stream.job, stream.feed, output_dir, CLUSTER_DEFAULTS, availableNow=True
    )
    query.awaitTermination()
    (join_state,) = (
        state
        for state in query.lastProgress.stateOperators
        if "Join" in state.operatorName
    )
    assert any(name.startswith("rocksdb") for name in join_state.customMetrics)
    assert stream.table("pairs", "click_id", "purchase_id") == [
        (n, 1) for n in range(10, 50)
    ]

    restored_salt_col = journeys._explode_salts(
        journeys._salt_count(spark, output_dir, None)
    )
    salted_df = make_input_df(spark, "activity_log", events[-2:]).select(
        "sku", restored_salt_col
    )
    assert rows_of(salted_df) == [("A", 0), *(("hot", salt) for salt in range(5))]


def test_duplicates_are_dropped_after_one_year_and_on_batch_replay(spark, stream_of):
    stream = stream_of(unique_events)
    original = event(1, None, received_ts=timestamp_at())
    stream.process(original, original, event(2, timestamp_at(days=365)))
    stream.forget_last_commit()
    stream.process(original, original | {"event_id": 3})
    stored_df = event_table(spark, str(stream.folder)).read()
    assert rows_of(stored_df.select("event_id")) == [(1,), (2,), (3,)]


def test_replayed_batch_is_not_double_counted_in_brand_totals(spark, stream_of):
    products_df = make_input_df(
        spark, "products", [dict(sku="A", title="a", brand="Acme")]
    )
    stream = stream_of(partial(running_brand_totals, products=products_df))
    first_purchase = event(1, timestamp_at(days=9), "purchase", amount=Decimal("5.00"))
    stream.process(
        first_purchase, event(2, None, "purchase", received_ts=timestamp_at(), sku=None)
    )
    stream.process(
        first_purchase,
        event(3, timestamp_at(days=1), "purchase", amount=Decimal("-1.50")),
    )
    stream.forget_last_commit()
    stream.process(event(4, timestamp_at(days=10)))
    assert rows_of(totals_table(spark, str(stream.folder)).read()) == [
        (None, 1, 0, None),
        ("Acme", 2, Decimal("3.50"), timestamp_at(days=9)),
    ]


def test_replay_resumes_after_failure(spark, awkward_dir, tmp_path):
    with stopping_at(
        files,
        "publish",
        lambda _spark, _staging_path, target: target.endswith("replayed"),
    ):
        stream_sliding_counts(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        result_df = stream_sliding_counts(spark, awkward_dir, str(tmp_path))
        assert_matches_sql(stream_sliding_counts, result_df, awkward_dir)
